"""Language of a text from a sparse multinomial model over character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ftrl import Ftrl
from quarry.llm.text import document_frequency, examples
from quarry.llm.toxicity import sample_examples

FEATURES = 1 << 15
TRAINING_ROWS = 4_000
EPOCHS = 2
UNKNOWN = "und"
# Long texts are counted in pieces of so many characters, to bound memory.
PIECE = 1 << 20


def features(text: str) -> np.ndarray:
    """Buckets of all sequences of one, two and three characters of the lower-cased text."""
    c = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE35)
    return np.concatenate([one, two, three]) >> np.uint32(17)


def counts(text: str) -> np.ndarray:
    total = np.zeros(FEATURES)
    for start in range(0, len(text), PIECE):
        total += np.bincount(features(text[start:start + PIECE + 2]), minlength=FEATURES)
    return total


def frequencies(text: str, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of every bucket, scaled to unit length."""
    x = counts(text) * idf
    return x / max(np.sqrt(x @ x), 1e-12)


@dataclass
class LanguageModel:
    """Class scores are ``(tf-idf @ weights + bias) / temperature``, turned into shares by softmax."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax((frequencies(text, self.idf) @ self.weights + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(rows: Iterable[tuple[str, str]], idf: np.ndarray) -> LanguageModel:
    """Learn from four fifths of the (text, language) rows; the others set the temperature.

    The temperature is the one under which those examples are likeliest, so that
    a score of 0.9 is right nine times in ten.  Texts without a letter are skipped.
    """
    found, labels = [], []
    for text, label in rows:
        if any(map(str.isalpha, text)):
            x = frequencies(text, idf)
            at = np.flatnonzero(x)
            found.append((np.append(at, FEATURES).astype(np.int32), np.append(x[at], 1.0).astype(np.float32)))
            labels.append(label)
    languages = sorted(set(labels))
    truth = np.array([[label == language for language in languages] for label in labels], float)
    model = Ftrl(FEATURES + 1, len(languages), alpha=0.5, l1=0.02, l2=0.01)
    for _ in range(EPOCHS):
        for k, (at, x) in enumerate(found):
            if k % 5 != 4:
                model.learn(at, x, lambda scores: softmax(scores) - truth[k])
    weights = model.weights()
    temperature = 1.0
    if len(found) >= 5:
        scores = np.array([x @ weights[at] for at, x in found[4::5]])
        losses = {t: -np.log((softmax(scores / t) * truth[4::5]).sum(axis=1) + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
        temperature = float(min(losses, key=losses.get))
    return LanguageModel(languages, idf, weights[:FEATURES], weights[FEATURES], temperature)


def train(docs: DataFrame, labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` rows (text, label), whose number the caller bounds; ``docs`` give the document frequencies.

    Document frequencies cover every row of ``docs``.  Examples with a null or
    without a letter are skipped; if none is left, every prediction is "und".
    """
    total, seen = document_frequency(docs, features, FEATURES)
    idf = np.log((1 + total) / (1 + seen)) + 0.1

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = fit(examples(batches), idf)
        for k, language in enumerate(m.languages):
            at = np.flatnonzero(m.weights[:, k])
            yield pd.DataFrame({"language": language, "feature": [*at, FEATURES, FEATURES + 1],
                                "weight": [*m.weights[at, k], m.bias[k], m.temperature]})

    # The order of examples matters a little, so it must not depend on how the table is stored.
    usable = labelled.select("text", "label").dropna().repartition(1).sortWithinPartitions(F.xxhash64("text", "label"))
    found = usable.mapInPandas(learn, "language string, feature bigint, weight double").toPandas()
    languages = sorted(set(found["language"]))
    table = np.zeros((FEATURES + 2, len(languages)))
    table[found["feature"].to_numpy(int), [languages.index(x) for x in found["language"]]] = found["weight"]
    return LanguageModel(languages, idf, table[:FEATURES], table[FEATURES], float(table[-1, 0]) if languages else 1.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) for the whole text of every row.

    A text that is null, empty or without a letter is "und" with score 0.  Columns
    of these names are replaced.
    """

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["language", "score"])

    named = docs.withColumn("_named", predict("text"))
    return (named.withColumn("language", F.col("_named.language"))
            .withColumn("language_score", F.col("_named.score")).drop("_named"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from documents whose language is known.

    A quarter of the ids, by checksum, is held out from learning, word weights included.  Returns doc_id,
    held_out, lang_pred and score.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learnt = docs.filter(~held_out).dropna(subset=["text", "lang"])
    known = sample_examples(learnt, learnt, "lang", TRAINING_ROWS)
    return identify(docs.select("doc_id", "text"), train(learnt, known)).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
