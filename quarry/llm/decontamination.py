"""Documents that hold benchmark items, also reworded ones, found by latent semantic search."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import document_frequency, plain, word_hashes
from quarry.runtime import cut

BUCKETS = 1 << 17
# Items are searched in passages of at most so many words, in windows of the same length.
WINDOW_WORDS = 64
STRIDE_WORDS = 16
FEWEST_WORDS = 5
# Dimensions of the latent space, spare ones while it is computed, and products with the passages' matrix.
RANK = 64
OVERSAMPLE = 16
PASSES = 4
# Passages searched in one scan of the documents, which bounds what it broadcasts to about 50 MB.
SCAN_PASSAGES = 1 << 15
# Numbers that a comparison of windows holds at a time.
PIECE_CELLS = 1 << 21
# A window is a candidate if it points where the passage does, and reaches so far in that direction.
MIN_COSINE = 0.4
MIN_REACH = 0.4
MIN_COMMON = 0.6
MIN_ANSWER = 0.5


# Letters of Thai, Lao, Burmese, Khmer, Chinese and Japanese with their vowel and tone marks, and these scripts' punctuation.
UNSPACED = re.compile(r"[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
                      r"[\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0ebc\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3\u3099\u309a]*")
WIDE_MARKS = re.compile(r"[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def spaced(text: str | None) -> str:
    """The text with every letter of a script without spaces as a word of its own."""
    if not text or text.isascii() or not UNSPACED.search(text):
        return text or ""
    return UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))


def buckets(text: str | None) -> np.ndarray:
    return (word_hashes(spaced(text)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def answer_words(text: str) -> int:
    """Number of words in the last sentence of an item, which holds its answer."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|(?<=[。！？])", text.strip()) if plain(spaced(s)).split()]
    return len(plain(spaced(sentences[-1])).split()) if sentences else 0


def passages(benchmark: DataFrame) -> DataFrame:
    """Items as passages (item, item_id, text, answer): equal parts of at most ``WINDOW_WORDS`` words.

    ``answer`` is the number of words at the end of a passage that belong to the
    item's last sentence.  Items of fewer than ``FEWEST_WORDS`` words, which ordinary
    text holds by chance, and null texts have none.  Repeated items count once;
    different texts with one id are items of their own.  In scripts without spaces
    each letter is a word.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, name, text in zip(batch["item"], batch["item_id"], batch["text"]):
                words = plain(spaced(text)).decode().split()
                if len(words) >= FEWEST_WORDS:
                    cuts = np.linspace(0, len(words), -(-len(words) // WINDOW_WORDS) + 1).astype(int)
                    first = len(words) - answer_words(text)
                    rows += [(item, name, " ".join(words[a:b]), max(0, b - max(a, first)))
                             for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pd.DataFrame(rows, columns=["item", "item_id", "text", "answer"])

    # Ids travel as text, since pandas would round large ones in a column with nulls.
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset=["text"]).distinct()
    return (items.withColumn("item", F.xxhash64("item_id", "text"))
            .mapInPandas(split, "item bigint, item_id string, text string, answer int"))


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passage's word buckets, each once, and their weights, scaled to unit length."""
    at, counts = np.unique(buckets(text), return_counts=True)
    weights = counts * idf[at]
    return at, weights / np.linalg.norm(weights)


@dataclass
class Space:
    """Latent space of all passages: ``words[k]`` is the direction of the word bucket ``vocabulary[k]``, times its weight."""

    vocabulary: np.ndarray
    words: np.ndarray


def latent_space(split: DataFrame, idf: np.ndarray, rank: int = RANK, seed: int = 0) -> Space:
    """Leading right singular vectors of the passages' TF-IDF matrix A, by a distributed randomised SVD.

    Every pass multiplies a basis of word directions by A'A.  Tasks multiply their own
    passages and send one row per word; Spark adds these up.  The driver only holds the
    basis, of at most ``BUCKETS`` rows, and makes it orthonormal.
    """
    width = rank + OVERSAMPLE
    basis, vocabulary = np.random.default_rng(seed).standard_normal((BUCKETS, width)).astype(np.float32), np.arange(BUCKETS)
    for _ in range(PASSES):
        product = multiply(split, idf, vocabulary, basis)
        if product.empty:
            return Space(np.zeros(0, int), np.zeros((0, rank), np.float32))
        rows = np.searchsorted(vocabulary, product["at"])
        image = product.drop(columns="at").to_numpy(float)
        gram = basis[rows].T @ image
        last, vocabulary, basis = basis[rows], product["at"].to_numpy(int), np.linalg.qr(image)[0].astype(np.float32)
    # Within the last orthonormal basis, the small matrix tells the strongest directions.
    _, turn = np.linalg.eigh((gram + gram.T) / 2)
    directions = last @ turn[:, ::-1][:, :rank]
    return Space(vocabulary, (directions * idf[vocabulary, None]).astype(np.float32))


def multiply(split: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, basis: np.ndarray) -> pd.DataFrame:
    """A'A times ``basis``, whose rows belong to ``vocabulary``: one row per word of the passages, in order."""
    names = [f"d{k}" for k in range(basis.shape[1])]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row_of = np.full(BUCKETS, -1, np.int32)
        row_of[vocabulary] = np.arange(len(vocabulary))
        for batch in batches:
            ats, rows = [], []
            for text in batch["text"]:
                at, weights = tf_idf(text, idf)
                ats.append(at)
                rows.append(np.outer(weights, weights @ basis[row_of[at]]))
            if ats:
                found, where = np.unique(np.concatenate(ats), return_inverse=True)
                total = np.zeros((len(found), len(names)))
                np.add.at(total, where, np.concatenate(rows))
                yield pd.DataFrame(total, columns=names).assign(at=found)

    fields = ", ".join(f"{name} double" for name in names)
    return (split.select("text").mapInPandas(part, f"{fields}, at bigint").groupBy("at")
            .agg(*[F.sum(name).alias(name) for name in names]).toPandas().sort_values("at"))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def enough(common: int, words: int) -> bool:
    """Whether so many common words make a match; one more than the share, since short texts share some by chance."""
    return common >= MIN_COMMON * words + 1


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        places[word] |= 1 << k
    every = (1 << len(item)) - 1
    open_ends = every
    for word in words:
        matched = open_ends & places.get(word, 0)
        open_ends = ((open_ends + matched) | (open_ends - matched)) & every
    return len(item) - open_ends.bit_count()


class Search:
    """Looks for a bounded number of passages in whole texts."""

    def __init__(self, rows: pd.DataFrame, space: Space):
        self.space = space
        self.row_of = np.full(BUCKETS, -1, np.int32)
        self.row_of[space.vocabulary] = np.arange(len(space.vocabulary))
        self.wanted = [word_hashes(text).tolist() for text in rows["text"]]
        self.answers, self.items, self.names = (rows[c].tolist() for c in ("answer", "item", "item_id"))
        places = np.stack([space.words[self.row_of[buckets(text)]].sum(axis=0) for text in rows["text"]])
        self.points, self.reach = unit(places), MIN_REACH * np.linalg.norm(places, axis=1)
        # Words, and words of the last sentence, of each item.
        self.sizes: dict[int, list[int]] = defaultdict(lambda: [0, 0])
        for item, words, answer in zip(self.items, self.wanted, self.answers):
            self.sizes[item][0] += len(words)
            self.sizes[item][1] += answer

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Windows (by their first word) and passages that are close in the latent space, with their cosine."""
        at = self.row_of[(words & np.uint64(BUCKETS - 1)).astype(np.int64)]
        span = WINDOW_WORDS // STRIDE_WORDS
        steps = -(-len(at) // STRIDE_WORDS)
        piece = max(1, PIECE_CELLS // max(len(self.points), RANK * STRIDE_WORDS))
        for first in range(0, max(steps - span + 1, min(steps, 1)), piece):
            own = at[first * STRIDE_WORDS:(first + piece + span - 1) * STRIDE_WORDS]
            known = np.flatnonzero(own >= 0)
            if not len(known):
                continue
            sums = np.zeros((max(-(-len(own) // STRIDE_WORDS), span), self.points.shape[1]), np.float32)
            step = known // STRIDE_WORDS
            begin = np.flatnonzero(np.diff(step, prepend=-1))
            sums[step[begin]] = np.add.reduceat(self.space.words[own[known]], begin, axis=0)
            windows = sum(sums[k:len(sums) - span + 1 + k] for k in range(span))
            along = windows @ self.points.T
            lengths = np.sqrt(np.einsum("wd,wd->w", windows, windows))
            needed = np.maximum(self.reach, MIN_COSINE * lengths[:, None])
            for window, passage in np.argwhere(along >= np.maximum(needed, 1e-6)).tolist():
                yield (first + window) * STRIDE_WORDS, passage, float(along[window, passage] / lengths[window])

    def __call__(self, text: str | None) -> list[tuple]:
        """Items in the text: (item_id, common_share, answer_share, cosine)."""
        words = word_hashes(spaced(text))
        best: dict[int, tuple[int, int, float]] = {}
        here, around = -1, set()
        for start, k, cosine in self.candidates(words):
            wanted, answer = self.wanted[k], self.answers[k]
            if start != here:
                here, around = start, set(words[max(0, start - WINDOW_WORDS):start + 2 * WINDOW_WORDS].tolist())
            # Words in any order are at least as many as those in the passage's order.
            if not enough(sum(map(around.__contains__, wanted)), len(wanted)):
                continue
            region = words[max(0, start - len(wanted)):start + WINDOW_WORDS + len(wanted)].tolist()
            common = common_words(wanted, region)
            if enough(common, len(wanted)) and common > best.get(k, (0,))[0]:
                best[k] = common, common_words(wanted[-answer:], region) if answer else 0, cosine
        held: dict[int, list] = {}
        for k, (common, ending, cosine) in best.items():
            so_far = held.setdefault(self.items[k], [self.names[k], 0, 0, 0.0])
            so_far[1:] = so_far[1] + common, so_far[2] + ending, max(so_far[3], cosine)
        found = []
        for item, (name, common, ending, cosine) in held.items():
            size, answer = self.sizes[item]
            if enough(common, size) and ending >= MIN_ANSWER * answer:
                found.append((name, common / size, ending / answer if answer else 1.0, cosine))
        return found


def searches(docs: DataFrame, benchmark: DataFrame) -> Iterator[Callable[[], Search]]:
    """Searches for all benchmark items, for about ``SCAN_PASSAGES`` passages each, to be built in the tasks.

    One scan of the documents serves each, so all but huge benchmarks need one.
    """
    split = cut(passages(benchmark))
    total, seen = document_frequency(docs, buckets, BUCKETS)
    space = latent_space(split, np.log((1 + total) / (1 + seen)) + 0.1)
    parts = -(-split.count() // SCAN_PASSAGES)
    for part in range(parts):
        rows = split.filter(F.pmod("item", F.lit(parts)) == part).toPandas()
        if len(rows):
            yield lambda rows=rows: Search(rows, space)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, verbatim or reworded.

    All passages of the benchmark span one latent space of ``RANK`` dimensions, by a
    distributed randomised SVD of their TF-IDF vectors; word weights come from all
    documents.  Every window of every whole document is compared with all passages by
    their cosine there.  A candidate counts if its longest common subsequence has
    ``MIN_COMMON`` of the passage's words, and one more.  An item counts if its passages, those not
    found as 0, have the same share of its words and ``MIN_ANSWER`` of its last
    sentence, so that shared questions without their answer don't.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Returns doc_id,
    item_id, common_share, answer_share and cosine; documents without an item, or with
    a null text, have no row.  Ids may be null or repeat: each row of ``docs`` has rows
    of its own.
    """
    fields = "doc_id string, item_id string, common_share double, answer_share double, cosine double"
    rows = docs.select(F.col("doc_id").cast("string"), "text")
    found = docs.sparkSession.createDataFrame([], fields)
    for build in searches(docs, benchmark):

        def scan(batches: Iterator[pd.DataFrame], build: Callable[[], Search] = build) -> Iterator[pd.DataFrame]:
            search = build()
            for batch in batches:
                yield pd.DataFrame([(doc, *match) for doc, text in zip(batch["doc_id"], batch["text"]) for match in search(text)],
                                   columns=["doc_id", "item_id", "common_share", "answer_share", "cosine"])

        found = found.unionByName(rows.mapInPandas(scan, fields))
    return found.withColumns({name: F.col(name).cast("bigint") for name in ("doc_id", "item_id")})


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with their columns as they were.

    Each row is judged by its own text, so null and repeated ids don't matter.
    """
    for build in searches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")):
        docs = docs.filter(is_clean(build)("text"))
    return docs


def is_clean(build: Callable[[], Search]) -> Callable[[str], Column]:
    """Whether a text holds none of the items that the search looks for."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = build()
        for texts in batches:
            yield pd.Series([not search(text) for text in texts], dtype=bool)

    return clean
