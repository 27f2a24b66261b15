"""Personal data in texts: patterns, and a skip-chain random field that finds their repeats."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_ROWS = 20_000
SHAPES = 4096
ROUNDS = 12
# Potentials are logarithms of odds.  A shape seen often outweighs personal data on both
# sides of a token; a repeat of personal data outweighs the shape and both neighbours.
STRONGEST_LINK = 4.0
STRONGEST_SHAPE = 2 * STRONGEST_LINK + 1
REPEAT_LINK = STRONGEST_SHAPE + 2 * STRONGEST_LINK + 1
PRIOR_CASES = 5.0

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Tokens are words with a digit or an @, and words that repeat the name in an address.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
WORD = re.compile(r"\S+")
# Shorter names are too often other words.
FEWEST_LETTERS = 5
# Numbers that end in so many equal digits are the same, whatever their prefix and separators.
SAME_DIGITS = 9
NUMBER = re.compile(r"[0-9+()./-]+")
# Mailboxes of an office, most of them from RFC 2142, are ordinary words elsewhere in a text.
OFFICES = frozenset("abuse admin contact hostmaster marketing office postmaster sales security support webmaster".split())
EDGES = "\"'`()[]{}<>,;:!?.#$%&*=|"

Span = tuple[int, int, int]


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn(numbers: list[int]) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = [n if k % 2 == 0 else sum(divmod(2 * n, 10)) for k, n in enumerate(reversed(numbers))]
    return sum(doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses.  Looks at the text around each @ only, so long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of whole addresses and numbers, in order; kinds are numbered as in ``KINDS``."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-9:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        numbers = digits(m[0]) if len(m[0]) < 40 else []
        if 12 <= len(numbers) <= 19 and luhn(numbers):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


@dataclass
class Tokens:
    """Tokens of a text that may be personal data.  ``label`` is 0 for none, else 1 + kind of the pattern they lie in."""

    spans: list[tuple[int, int]]
    shape: np.ndarray
    label: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def shape_of(word: str) -> int:
    """Number of the word's shape: 9 for a digit, a for letters.  Numbers that a card's check digit rules out are apart."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    if 12 <= len(word) < 40 and CARD.fullmatch(word) and not luhn(digits(word)):
        shape += " no card"
    return crc32(shape.encode()) % SHAPES


def number_name(text: str) -> str:
    """The last digits of a card or phone number, by which its other spellings are known; empty for short ones."""
    numbers = re.sub(r"[^0-9]", "", text)
    return numbers[-SAME_DIGITS:] if len(numbers) >= SAME_DIGITS else ""


def span_name(text: str, span: Span) -> str:
    """What repeats of a pattern's match have in common with it: an address's name, a number's last digits."""
    start, kind, end = span
    if KINDS[kind] == "email":
        return text[start:end].partition("@")[0].strip(EDGES).lower()
    return text[start:end] if KINDS[kind] == "ip" else number_name(text[start:end])


def tokens_of(text: str, spans: list[Span]) -> Tokens:
    """Tokens with their shape, and pairs of neighbours and of tokens that repeat or contain each other's name.

    A number's name is its last digits, so that a prefix or separators don't hide a repeat.

    Repeats are paired with one token of the same name, if possible one in a pattern.  So
    each hears of the pattern directly, and pairs grow with the text, not with its square.
    """
    names = [span_name(text, span) for span in spans]
    wanted = {name for name, span in zip(names, spans) if span[1] == 0 and len(name) >= FEWEST_LETTERS} - OFFICES
    places, shapes, labels, neighbours, repeats = [], [], [], [], []
    named: dict[str, list[int]] = defaultdict(list)
    inside = 0
    for m in (WORD if wanted else TOKEN).finditer(text):
        word = m[0].strip(EDGES)
        if wanted and word.lower() not in wanted and not TOKEN.match(m[0]):
            continue
        start = m.start() + m[0].find(word)
        end = start + len(word)
        if not word:
            continue
        while inside < len(spans) and spans[inside][2] <= start:
            inside += 1
        label = next((1 + kind for a, kind, b in spans[inside:inside + 4] if a < end and start < b), 0)
        own = {word.lower(), word.lower().partition("@")[0]}
        if NUMBER.fullmatch(word):
            own.add(number_name(word))
        at = inside
        while at < len(spans) and spans[at][0] < end:
            own.add(names[at])
            at += 1
        k = len(places)
        if k and text[places[-1][1]:start].isspace():
            neighbours.append((k - 1, k))
        for name in own - OFFICES:
            if len(name) >= FEWEST_LETTERS:
                named[name].append(k)
        places.append((start, end))
        shapes.append(shape_of(word))
        labels.append(label)
    for alike in named.values():
        first = next((k for k in alike if labels[k]), alike[0])
        repeats += [(first, k) for k in alike if k != first]
    pairs = lambda found: np.array(found, int).reshape(-1, 2)
    return Tokens(places, np.array(shapes, int), np.array(labels, int), pairs(neighbours), pairs(repeats))


@dataclass
class FieldModel:
    """Log potentials: ``unary`` for a shape and label; ``near`` and ``far`` for neighbours and repeats that agree."""

    unary: np.ndarray
    near: float
    far: float


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> FieldModel:
    """Fit each potential on its own, by counts over at most ``rows`` texts in which the patterns give the labels.

    The texts are drawn by a hash.  A shape's potential is the share of each label among its
    tokens; that of neighbours is the odds that their labels agree where either is personal data.
    Patterns can't label a repeat outside them, so no count tells its link, which is ``REPEAT_LINK``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cases: dict[tuple[str, int, int], int] = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                found = tokens_of(text, pattern_spans(text))
                for shape, label in zip(found.shape.tolist(), found.label.tolist()):
                    cases["shape", shape, label] += 1
                for a, b in found.label[found.neighbours].tolist():
                    if a or b:
                        cases["near", 0, int(a == b)] += 1
        yield pd.DataFrame([(*key, n) for key, n in cases.items()], columns=["part", "at", "label", "cases"])

    drawn = docs.select("text").dropna().filter(F.col("text").rlike("[0-9@]"))
    total = max(docs.count(), 1)
    drawn = drawn.filter(F.pmod(F.xxhash64("text"), F.lit(total)) < rows)
    counted = (drawn.mapInPandas(count, "part string, at int, label int, cases bigint")
               .groupBy("part", "at", "label").agg(F.sum("cases").alias("cases")).toPandas())
    table = np.zeros((SHAPES, 1 + len(KINDS)))
    shapes = counted[counted["part"] == "shape"]
    table[shapes["at"], shapes["label"]] = shapes["cases"]
    table[:, 0] += PRIOR_CASES
    unary = np.log((table + 0.01) / (table + 0.01).sum(axis=1, keepdims=True))
    unary = np.maximum(unary, unary.max(axis=1, keepdims=True) - STRONGEST_SHAPE)
    near = counted[counted["part"] == "near"].groupby("label")["cases"].sum()
    agree = float(np.clip(np.log((near.get(1, 0) + 1) / (near.get(0, 0) + 1)), 0, STRONGEST_LINK))
    return FieldModel(unary, agree, REPEAT_LINK)


def beliefs(found: Tokens, model: FieldModel) -> np.ndarray:
    """Chance of every label for every token, by loopy belief propagation; pattern tokens keep their label."""
    own = model.unary[found.shape].copy()
    fixed = found.label > 0
    own[fixed] = -50.0
    own[fixed, found.label[fixed]] = 0.0
    pairs = np.concatenate([found.neighbours, found.repeats])
    agree = np.repeat([model.near, model.far], [len(found.neighbours), len(found.repeats)])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T if len(pairs) else np.zeros((2, 0), int)
    gain = np.expm1(np.concatenate([agree, agree]))[:, None]
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(ROUNDS if len(pairs) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        rest = total[source] - messages[back]
        shares = np.exp(rest - rest.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        fresh = np.log1p(gain * shares)
        messages = 0.5 * messages + 0.5 * (fresh - fresh.mean(axis=1, keepdims=True))
    np.add.at(own, target, messages)
    chances = np.exp(own - own.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def find(text: str | None, model: FieldModel) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and all spans: these and the tokens that more likely than not are personal data."""
    base = pattern_spans(text or "")
    found = tokens_of(text or "", base)
    if not base and (model.unary[found.shape, 0] >= np.log(0.5)).all():
        # Neither a pattern nor a shape speaks for personal data, so links have nothing to spread.
        return base, base
    chances = beliefs(found, model)
    more = [(*found.spans[k][:1], int(chances[k, 1:].argmax()), found.spans[k][1])
            for k in np.flatnonzero((found.label == 0) & (chances[:, 0] < 0.5))]
    return base, sorted(base + more)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in every whole text.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id, n_email, n_ip,
    n_card and n_phone (spans by pattern), base_sha256 (of the list of these spans) and
    spans, the list with the repeats that the random field adds.  A span is kind:start:end
    in characters, the end not included.  A null text has none.
    """
    fields = ", ".join([*(f"n_{kind} bigint" for kind in KINDS), "base_sha256 string", "spans string"])

    @F.pandas_udf(fields)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find(text, model)
            numbers = np.bincount([kind for _, kind, _ in base], minlength=len(KINDS)) if base else [0] * len(KINDS)
            rows.append((*numbers, sha256(listed(base).encode()).hexdigest(), listed(spans)))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")])

    return docs.select("doc_id", search("text").alias("_found")).select("doc_id", "_found.*")


def redact(text: str, spans: str) -> str:
    """The text with every listed span replaced by its kind in angle brackets."""
    parts, end = [], 0
    for kind, start, stop in (span.split(":") for span in spans.split(",") if span):
        if int(start) >= end:
            parts += [text[end:int(start)], f"<{kind}>"]
        end = max(end, int(stop))
    return "".join([*parts, text[end:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs, train(docs))
