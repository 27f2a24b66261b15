"""Hard negatives for training embeddings: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import cut

# Components become whole steps of 1 / SCALE, so that scores are exact integers.
SCALE = 256
# Rows in a block, which has a sorted list for each dimension.
BLOCK_ROWS = 1024
# Rows read from each list at first; the number then doubles.
FIRST_ROWS = 8


class Block:
    """Some rows with, for each dimension, the list of all rows sorted by it."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows[~rows["vec_id"].duplicated()]
        self.ids = rows["vec_id"].to_numpy(np.int64)
        self.labels = rows["label"].to_numpy(np.int64)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        # Floating-point products are exact while no sum can leave 53 bits, and much faster.
        self.vectors = vectors.astype(np.float64) if np.abs(vectors).max(initial=0) < 1 << 22 else vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.falling, self.columns = self.rising[::-1], np.arange(vectors.shape[1])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ranges: list[tuple[float, float]], most: int) -> list[tuple]:
        """The ``most`` best allowed rows of each range of scores, as arrays of row numbers and scores.

        This is the threshold algorithm: the sorted lists are read from the end that suits the
        anchor's sign, every row met is scored in full, and reading stops once no unread row can
        reach the last score kept in any range.  Equal scores are all read, so ties can go by id.
        """
        anchor = anchor.astype(self.vectors.dtype)
        scores, seen = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool)
        depth, step = 0, FIRST_ROWS
        while not seen.all():
            lists = np.where(anchor > 0, self.falling[depth:depth + step], self.rising[depth:depth + step])
            met = np.zeros(len(seen), bool)
            met[lists] = True
            met = np.flatnonzero(met & ~seen)
            scores[met] = self.vectors[met] @ anchor
            seen[met] = True
            depth, step = depth + step, 2 * step
            # No unread row is further along in any list than the last row read from it.
            bound = self.vectors[lists[-1], self.columns] @ anchor
            found = scores[seen & allowed]
            if all(bound < last_score(found, low, high, most) for low, high in ranges):
                break
        rows = np.flatnonzero(seen & allowed)
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))]
        found = scores[rows]
        kept = [rows[(found >= low) & (found <= high)][:most] for low, high in ranges]
        return [(picked, scores[picked]) for picked in kept]


def last_score(scores: np.ndarray, low: float, high: float, most: int) -> float:
    """The score that an unread row must reach to count among the ``most`` best from ``low`` to ``high``."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, len(inside) - most)[len(inside) - most] if len(inside) >= most else low


def search(rows: DataFrame, anchors: DataFrame, blocks: int, match, schema: str) -> DataFrame:
    """Call ``match(block, anchor row)`` for every anchor and every block of rows.

    A task reads the rows of a block first and then the anchors, a batch at a time, so it
    holds one block and never all anchors.
    """
    place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    extra = [f for f in anchors.schema if f.name not in rows.columns]
    held = rows.select(place.alias("block"), F.lit(False).alias("asks"), *rows.columns,
                       *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts, block = None, [], None
        for batch in batches:
            for (at, asks), part in batch.groupby(["block", "asks"]):
                if at != number:
                    number, parts, block = at, [], None
                if not asks:
                    parts.append(part)
                elif parts:
                    block = block or Block(pd.concat(parts))
                    yield pd.DataFrame([row for anchor in part.itertuples() for row in match(block, anchor)],
                                       columns=[name.split()[0] for name in schema.split(", ")])

    return (held.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks", "vec_id", "label", "vector")
            .mapInPandas(run, schema))


def usable_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, label, vector in whole steps) of the rows that take part, and the length of the vectors."""
    rows = rows.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding").dropna()
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    # Every score, taken 100 times, must fit in 64 bits.
    most = isqrt((1 << 63) // (100 * max(size, 1)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < most, F.lit(False)))
    padded = F.concat(steps, F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("embedding")))
    return rows.filter(fits).select("vec_id", "label", F.transform(padded, lambda x: x.cast("int")).alias("vector")), size


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little less.

    ``rows`` needs vec_id, label and embedding.  A score is the inner product of two vectors in
    steps of 1/256; higher ones come first, equal ones by vec_id.  An anchor's positives are the
    best ``positives`` other rows of its label.  A negative has another label and scores from
    ``lowest`` to ``highest`` percent of the positive.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows take no part if their id, label or vector is null, or if a component is null, not
    finite or so large that scores would leave 64 bits.  Shorter vectors count as zero where
    they end.  Of rows that share a vec_id, the one with the smallest label, then vector, counts.
    Positives with a negative score have no negatives.
    """
    rows, _ = usable_rows(rows)
    rows = cut(rows)
    blocks = rows.count() // BLOCK_ROWS + 1
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*")

    def same_label(block: Block, anchor) -> Iterator[tuple]:
        allowed = (block.labels == anchor.label) & (block.ids != anchor.vec_id)
        if allowed.any():
            (found, scores), = block.best(anchor.vector, allowed, [(-np.inf, np.inf)], positives)
            yield from zip([anchor.vec_id] * len(found), block.ids[found], scores)

    def other_labels(block: Block, anchor) -> Iterator[tuple]:
        ranges = [(-(-lowest * s // 100), highest * s // 100) for s in anchor.scores]
        for positive, score, (found, scores) in zip(
                anchor.positives, anchor.scores, block.best(anchor.vector, block.labels != anchor.label, ranges, negatives)):
            for row in zip(block.ids[found], scores):
                yield anchor.vec_id, positive, score, *row

    def first(found: DataFrame, most: int, keys: list[str], other: str, score: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    best = first(search(rows, anchors, blocks, same_label, "vec_id bigint, positive_id bigint, positive_score bigint"),
                 positives, ["vec_id"], "positive_id", "positive_score")
    # At most ``positives`` rows an anchor are gathered.
    pairs = best.filter("positive_score >= 0").groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("_found"))
    asked = cut(anchors.join(pairs, "vec_id").select("vec_id", "label", "vector", F.col("_found.positive_id").alias("positives"),
                                                     F.col("_found.positive_score").alias("scores")))
    found = search(rows, asked, blocks, other_labels,
                   "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return first(found, negatives, ["anchor_id", "positive_id"], "negative_id", "negative_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
