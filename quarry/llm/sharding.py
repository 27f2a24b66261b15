"""Placement of documents in a tree of regions, racks and shards by weighted hash draws."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import mix
from quarry.runtime import cut

SHARDS = 40
# Rows that one task numbers, at about this many a time.
SLOT_ROWS = 100_000
RESULTS = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


@dataclass
class Node:
    """A region, rack or shard.  ``name`` seeds a shard's draws; only shards have a number and weight of their own."""

    name: int
    children: list[Node] = field(default_factory=list)
    shard: int = -1
    own_weight: float = 1.0


def layout(shards: int, racks: int = 2, shards_per_rack: int = 5) -> Node:
    """A tree of equal shards, ``shards_per_rack`` to a rack and ``racks`` to a region."""
    root = Node(0)
    for shard in range(shards):
        if shard % (racks * shards_per_rack) == 0:
            root.children.append(Node(1_000_000 + shard))
        region = root.children[-1]
        if shard % shards_per_rack == 0:
            region.children.append(Node(2_000_000 + shard))
        region.children[-1].children.append(Node(3_000_000 + shard, shard=shard))
    return root


def place(keys: np.ndarray, tree: Node) -> np.ndarray:
    """Shard of every 64-bit key: from the root down, the child with the least draw wins."""
    return descend(keys, tree)[1]


def descend(keys: np.ndarray, node: Node) -> tuple[np.ndarray, np.ndarray]:
    """The subtree's draw for every key, and the shard that the key reaches in it.

    A shard draws a number from the key and its name, divided by its weight.  A
    region or rack draws the least of its children's numbers, which lets it win in
    proportion to its whole weight.  No draw depends on other subtrees, so a change
    of weight, or a new shard, moves keys only to or from the shards that changed.
    """
    if not node.children:
        uniform = ((mix(keys, np.full(len(keys), node.name)) >> np.uint64(11)).astype(float) + 0.5) / 2 ** 53
        with np.errstate(divide="ignore"):
            return -np.log(uniform) / node.own_weight, np.full(len(keys), node.shard)
    best, shards = descend(keys, node.children[0])
    for child in node.children[1:]:
        draw, inside = descend(keys, child)
        shards = np.where(draw < best, inside, shards)
        best = np.minimum(best, draw)
    return best, shards


def assign(rows: DataFrame, key: Column, tree: Node, name: str = "shard") -> DataFrame:
    """Add the shard of every row as column ``name``, which is replaced if it exists.  Equal keys share a shard."""

    @F.pandas_udf("int")
    def shard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(place(keys.to_numpy(np.int64).view(np.uint64), tree))

    return rows.withColumn(name, shard(F.xxhash64(key)))


def number_slots(rows: DataFrame, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Add ``slot``, which counts the rows of every ``shard`` from 0 without gaps.

    Rows are dealt by a hash into buckets of about ``slot_rows``.  Each bucket is
    numbered by doc_id in a task of its own, from where the bucket before it ends.
    """
    rows = cut(rows)
    shards = max(rows.select("shard").distinct().count(), 1)
    buckets = max(rows.count() // (shards * slot_rows) + 1, 1)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).cast("int"))
    before = ("sum(_rows) over (partition by shard order by _bucket "
              "rows between unbounded preceding and 1 preceding)")
    starts = (dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_bucket", F.coalesce(F.expr(before), F.lit(0)).alias("_start")))
    own = "row_number() over (partition by shard, _bucket order by doc_id, text_crc32, size) - 1"
    return (dealt.withColumn("_own", F.expr(own)).join(starts, ["shard", "_bucket"])
            .withColumn("slot", (F.col("_start") + F.col("_own")).cast("bigint")).drop("_bucket", "_own", "_start"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, carried: tuple[str, ...] = ()) -> DataFrame:
    """Place every document by its id in one of ``shards`` shards.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id, size
    (bytes of the text in UTF-8, and 16 more), text_crc32, law (``key``: only the
    id and the number of shards decide), shard, slot (position in the shard) and
    grown_shard, the shard if there were one more, and the columns of ``docs`` named in
    ``carried``.  A null text has no bytes; rows without an id share a shard.
    """
    tree = layout(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", *carried, (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = assign(assign(rows, F.col("doc_id"), tree), F.col("doc_id"), layout(shards + 1), "grown_shard")
    return number_slots(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
                                     *carried)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def shard_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and slot.

    Columns of the documents that are named like one of the results are replaced.
    """
    return shard_documents(docs, carried=tuple(name for name in docs.columns if name not in RESULTS))
