"""Expected quality grade of a text from an ordinal cumulative-link regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import examples, hash_spans, mix, word_hashes, words
from quarry.llm.toxicity import sample_examples

FEATURES = 1 << 18
TRAINING_ROWS = 12_000
EPOCHS = 5
RATE = 0.5
SHRINK = 1e-5

# Letters keep only their case, digits become 9; other bytes stay.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 57 if 48 <= b <= 57 else b
               for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Buckets of the words, of neighbouring words that repeat, and of the shapes of token endings."""
    plain_words = word_hashes(text)
    codes, starts, ends = words((text or "").encode().translate(SHAPES))
    endings = hash_spans(codes, np.maximum(starts, ends - 3), ends)
    repeats = plain_words[1:] == plain_words[:-1]
    grams = np.concatenate([plain_words, mix(endings, salt=1), mix(repeats, salt=2)])
    return (grams & np.uint64(FEATURES - 1)).astype(np.int64)


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's features, each once, and their frequencies scaled to unit length."""
    at, counts = np.unique(features(text), return_counts=True)
    return at, counts / max(np.sqrt((counts ** 2.0).sum()), 1.0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """P(grade > grades[k]) = sigmoid(weights of the text - thresholds[k]), thresholds ascending."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tails(self, sums: np.ndarray) -> np.ndarray:
        return sigmoid(np.asarray(sums, float)[:, None] - self.thresholds)


def fit(rows: Iterable[tuple[str, int]]) -> QualityModel | None:
    """Maximum likelihood by stochastic gradients with a rate of its own for every coordinate.

    Takes texts and their grades.  All grades share the weights.  Thresholds are kept in
    ascending order.  Without rows there is no model.
    """
    found, ratings = [], []
    for text, rating in rows:
        at, x = shares(text)
        found.append((at.astype(np.int32), x.astype(np.float32)))
        ratings.append(int(rating))
    if not found:
        return None
    grades, grade = np.unique(ratings, return_inverse=True)
    cuts = max(len(grades) - 1, 0)
    above = np.array([(grade > k).mean() for k in range(cuts)])
    thresholds = -np.log(above / (1 - above))
    weights, squares, cut_squares = np.zeros(FEATURES), np.full(FEATURES, 1e-8), np.full(cuts, 100.0)
    for _ in range(EPOCHS if cuts else 0):
        for (at, x), y in zip(found, grade):
            # Likelihood of a grade: the chance of exceeding the one below, less that of exceeding itself.
            tail = np.concatenate([[1.0], sigmoid(weights[at] @ x - thresholds), [0.0]])
            slope = tail * (1 - tail)
            chance = max(tail[y] - tail[y + 1], 1e-3)
            pull = (slope[y] - slope[y + 1]) / chance
            gradient = -pull * x + SHRINK * weights[at]
            squares[at] += gradient ** 2
            weights[at] -= RATE * gradient / np.sqrt(squares[at])
            for k, push in ((y - 1, slope[y]), (y, -slope[y + 1])):
                if 0 <= k < cuts:
                    cut_squares[k] += (push / chance) ** 2
                    thresholds[k] -= RATE * push / chance / np.sqrt(cut_squares[k])
            thresholds = np.maximum.accumulate(thresholds)
    kept = np.flatnonzero(weights)
    return QualityModel(grades.astype(float), thresholds, kept, weights[kept])


def train(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` rows (text, label), whose number the caller bounds, in one task.

    Labels are grades, whole numbers in ascending order of quality.  Rows with a
    null are skipped.  At least one example is needed.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = fit(examples(batches))
        if m:
            parts = (("grade", range(len(m.grades)), m.grades), ("cut", range(len(m.thresholds)), m.thresholds),
                     ("weight", m.features, m.weights))
            yield pd.concat([pd.DataFrame({"part": part, "at": at, "value": value}) for part, at, value in parts])

    usable = labelled.select("text", "label").dropna().repartition(1)
    found = usable.mapInPandas(learn, "part string, at bigint, value double").toPandas()
    if found.empty:
        raise ValueError("no rated text to learn from")
    parts = {part: found[found["part"] == part].sort_values("at") for part in ("grade", "cut", "weight")}
    return QualityModel(parts["grade"]["value"].to_numpy(), parts["cut"]["value"].to_numpy(),
                        parts["weight"]["at"].to_numpy(), parts["weight"]["value"].to_numpy())


def score(docs: DataFrame, model: QualityModel, at_least: float) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of a grade of ``at_least`` or better.

    Null and empty texts are scored by the thresholds alone.  Columns of these names are replaced.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.zeros(FEATURES)
        table[model.features] = model.weights
        cut = int(np.searchsorted(model.grades, at_least))
        for texts in batches:
            sums = []
            for text in texts:
                at, x = shares(text)
                sums.append(table[at] @ x)
            tails = model.tails(np.array(sums))
            ends = np.hstack([np.ones((len(tails), 1)), tails, np.zeros((len(tails), 1))])
            yield pd.DataFrame({"expected_grade": model.grades[0] + tails @ np.diff(model.grades),
                                "tail_probability": ends[:, cut]})

    rated = docs.withColumn("_rated", rate("text"))
    return (rated.withColumn("expected_grade", F.col("_rated.expected_grade"))
            .withColumn("tail_probability", F.col("_rated.tail_probability")).drop("_rated"))


def graded(labels: DataFrame) -> DataFrame:
    """Grade labelled documents: 0 poor, 1 good but toxic, 2 good.  Unlabelled ones have no grade."""
    good_grade = F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, good_grade).alias("grade"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is worth keeping.

    Learns from labelled documents except a fifth, by checksum of the id, that is
    held out.  Returns doc_id, held_out, expected_grade (0 to 2), tail_probability
    (of grade 1 or better) and selected (tail_probability of 0.5 or more).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(sample_examples(docs, graded(labels).filter(~held_out), "grade", TRAINING_ROWS))
    return score(docs, model, at_least=1).select(
        "doc_id", held_out.alias("held_out"), "expected_grade", "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("selected"))
