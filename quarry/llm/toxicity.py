"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ftrl import Ftrl
from quarry.llm.text import examples, hash_spans, mix, plain, words

FEATURES = 1 << 20
TRAINING_ROWS = 12_000
EPOCHS = 4
L1 = 8.5
STEM_BYTES = 5
SET_ASIDE = 5
CALIBRATION_STEPS = 50
CALIBRATION_PRIOR = 0.1


def features(text: str | None) -> np.ndarray:
    """Buckets of the words, their stems, neighbouring pairs and pairs one or two words apart.

    A stem is a word's first bytes, so that inflected forms share a feature.
    """
    codes, starts, ends = words(plain(text))
    h = hash_spans(codes, starts, ends)
    grams = [h, mix(hash_spans(codes, starts, np.minimum(ends, starts + STEM_BYTES)), salt=4)]
    grams += [mix(h[:-gap], h[gap:], salt=gap) for gap in (1, 2, 3) if len(h) > gap]
    return (np.concatenate(grams) & np.uint64(FEATURES - 1)).astype(np.int64)


def descend(found: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all features, the bias last, after ``EPOCHS`` passes over the examples' features."""
    model = Ftrl(FEATURES + 1, alpha=1.0, l1=L1)
    for _ in range(EPOCHS):
        for at, label in zip(found, labels):
            model.learn(at, np.ones(len(at)), lambda s, y=label: sigmoid(s) - y)
    return model.weights()[:, 0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and offset that make ``sums`` the log odds of the labels, by Newton steps of a logistic regression.

    Both stay near 1 and 0 where few examples speak for a change.
    """
    x = np.column_stack([sums, np.ones(len(sums))])
    start = found = np.array([1.0, 0.0])
    for _ in range(CALIBRATION_STEPS):
        chance = sigmoid(x @ found)
        slope = x.T @ (chance - labels) + CALIBRATION_PRIOR * (found - start)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + CALIBRATION_PRIOR * np.eye(2)
        found = found - np.linalg.solve(curve, slope)
    return float(found[0]), float(found[1])


def fit(rows: Iterable[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from texts and their 0/1 labels; returns the features with a weight, the weights and the bias.

    An example moves a coordinate by at most 1 an epoch, so features of too few
    texts can never outweigh the L1 penalty; they are left out from the start.
    The penalty also pulls scores towards the more frequent label.  A first model, learnt
    without every ``SET_ASIDE``-th example, shows on these how far, and the final one,
    learnt from all, is corrected by as much.
    """
    found, labels, seen = [], [], np.zeros(FEATURES + 1, np.int32)
    for text, label in rows:
        at = np.unique(features(text)).astype(np.int32)
        seen[at] += 1
        found.append(at)
        labels.append(int(label))
    if not found:
        return np.zeros(0, int), np.zeros(0), -30.0
    able = seen * EPOCHS > L1
    for k, at in enumerate(found):
        found[k] = np.append(at[able[at]], np.int32(FEATURES))
    truth = np.array(labels)
    aside = np.arange(len(found)) % SET_ASIDE == 0
    factor, offset = 1.0, 0.0
    if len(np.unique(truth[aside])) == len(np.unique(truth[~aside])) == 2:
        first = descend([at for at, out in zip(found, aside) if not out], truth[~aside])
        factor, offset = calibrate(np.array([first[at].sum() for at, out in zip(found, aside) if out]), truth[aside])
    weights = descend(found, truth) * factor
    kept = np.flatnonzero(weights[:FEATURES])
    return kept, weights[kept], float(weights[FEATURES] + offset)


@dataclass
class ToxicityModel:
    """Sparse weights: ``features[i]`` counts ``weights[i]`` when a text has it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on ``labelled`` rows (text, label 0/1), which ``sample_examples`` keeps bounded.

    One task learns, since each step depends on the one before; it returns the
    non-zero weights only.  Rows without a text or label are skipped.  Without
    examples, no text counts as toxic.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, weights, bias = fit(examples(batches))
        yield pd.DataFrame({"feature": [*kept, FEATURES], "weight": [*weights, bias]})

    usable = labelled.select("text", "label").dropna().repartition(1)
    found = usable.mapInPandas(learn, "feature bigint, weight double").toPandas()
    own = found["feature"] < FEATURES
    return ToxicityModel(found["feature"][own].to_numpy(), found["weight"][own].to_numpy(),
                         float(found["weight"][~own].iloc[0]) if len(found) else -30.0)


def sample_examples(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, drawn by a hash of their id.

    Returns (text, label).  Ids are drawn first, so only the chosen texts move.
    """
    drawn = (labels.select("doc_id", F.col(label).alias("label")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic, to every row.

    Null and empty texts get the model's base rate.  A column of that name is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(FEATURES)
        table[model.features] = model.weights
        for texts in batches:
            sums = []
            for text in texts:
                at = features(text)
                sums.append(table[np.unique(at[table[at] != 0])].sum() + model.bias)
            yield pd.Series(sigmoid(np.array(sums, float)))

    return docs.withColumn("toxicity", toxicity("text"))


def training_ids(labels: DataFrame) -> DataFrame:
    """Labels that may be learnt from: a fifth of the ids, by checksum, is held out for testing."""
    return labels.filter(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(sample_examples(docs, training_ids(labels), "toxic"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.5, with their columns as they were."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(sample_examples(docs, training_ids(labels), "toxic"))
    return score(docs, model).filter(F.col("toxicity") < 0.5).select(*docs.columns)
