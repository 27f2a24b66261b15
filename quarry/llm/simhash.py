"""Near-duplicate groups from SimHash fingerprints a few bits apart."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.runtime import cut, join_unique, number_rows

SHINGLE_WORDS = 4
MAX_BITS = 4
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles are hashed and counted in pieces, to bound memory for long texts.
PIECE = 1 << 16

# Segments of two bits, in six blocks of five or six segments.
BLOCKS = [(0, 10), (10, 20), (20, 30), (30, 40), (40, 52), (52, 64)]
# A cell with more fingerprints is compared in parts of this size.
CELL_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the whole text, as a signed integer.

    Words are split at ASCII white space and lower-cased from A to Z.  A bit is
    set if more than half of the word shingles have it in their XXH64 (seed 42).
    A text of fewer words is one shingle; a text without words gives 0.
    """
    words = WORD.findall((text or "").encode().translate(UPPER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        part = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def popcounts(v: np.ndarray) -> np.ndarray:
    """Bits set in each two-bit segment, in unary: 0 is 00, 1 is 01 and 2 is 11.

    So the Manhattan distance of two vectors of counts is the number of bits in
    which these codes differ; it never exceeds that of the fingerprints.
    """
    low = np.uint64(0x5555555555555555)
    high = v >> np.uint64(1)
    return ((v | high) & low) | ((v & high & low) << np.uint64(1))


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (signed 64 bits) to every row; a column of that name is replaced."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash("text"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Fingerprints become points: the bit counts of their 32 segments.  Between two
    points within Manhattan distance 4, at most four of the six blocks of
    coordinates differ, so the points share the grid cell of some two blocks.
    Each cell is searched in one task: counts first, as the lower bound, then the
    fingerprints themselves.  Of the links in a cell, those that connect the same
    fingerprints as all of them are returned, so dense groups don't yield all pairs.
    """
    if not 0 <= max_bits <= len(BLOCKS) - 2:
        raise ValueError(f"max_bits must be from 0 to {len(BLOCKS) - 2}")
    masks = [sum(((1 << b) - 1) ^ ((1 << a) - 1) for a, b in pair) for pair in combinations(BLOCKS, 2)]

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = batch["fingerprint"].to_numpy(np.int64)
            points = popcounts(v.view(np.uint64))
            for k, mask in enumerate(masks):
                yield pd.DataFrame({"grid": k, "cell": (points & np.uint64(mask)).view(np.int64), "fingerprint": v})

    placed = prints.select("fingerprint").mapInPandas(cells, "grid int, cell bigint, fingerprint bigint")
    placed = cut(placed)
    large = (placed.groupBy("grid", "cell").count().filter(F.col("count") > CELL_ROWS)
             .select("grid", "cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")))
    large = cut(large)
    placed = placed.withColumns({"part": F.lit(0), "other": F.lit(0)})
    if not large.isEmpty():
        # Every two parts of a large cell meet in a task of their own.
        part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        split = (placed.drop("part", "other").join(large, ["grid", "cell"]).withColumn("own", part)
                 .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select("grid", "cell", "fingerprint", F.least("own", "with").alias("part"),
                         F.greatest("own", "with").alias("other")))
        placed = placed.join(large, ["grid", "cell"], "left_anti").unionByName(split)
    key = ["grid", "cell", "part", "other"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[key] == rows[key].iloc[-1]).all(axis=1).to_numpy()
            rest = rows[last]
            yield spanning_links(rows[~last], key, max_bits)
        if rest is not None:
            yield spanning_links(rest, key, max_bits)

    return (placed.repartition(*[F.col(c) for c in key]).sortWithinPartitions(*key)
            .mapInPandas(search, "src bigint, dst bigint").distinct())


def spanning_links(rows: pd.DataFrame, key: list[str], max_bits: int) -> pd.DataFrame:
    """Links that connect, within each run of equal ``key``, the fingerprints at most ``max_bits`` apart."""
    v = rows["fingerprint"].to_numpy(np.int64)
    codes = v.view(np.uint64)
    points = popcounts(codes)
    fresh = np.ones(len(v), bool)
    if len(v):
        keys = rows[key].to_numpy()
        fresh[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    starts = np.flatnonzero(fresh)
    ends = np.repeat(np.append(starts[1:], len(v)), np.diff(np.append(starts, len(v))))
    root, links = np.arange(len(v)), []
    first, gap = np.arange(len(v)), 0
    while len(first):
        gap += 1
        first = first[first + gap < ends[first]]
        a, b = first, first + gap
        near = np.bitwise_count(points[a] ^ points[b]) <= max_bits
        a, b = a[near], b[near]
        near = (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits) & (root[a] != root[b])
        if near.any():
            for x, y in zip(a[near].tolist(), b[near].tolist()):
                x_root, y_root = x, y
                while root[x_root] != x_root:
                    x_root = root[x_root]
                while root[y_root] != y_root:
                    y_root = root[y_root]
                if x_root != y_root:
                    root[max(x_root, y_root)] = min(x_root, y_root)
                    links.append((x, y))
            while (root[root] != root).any():
                root = root[root]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"src": v[pairs[:, 0]], "dst": v[pairs[:, 1]]})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    by_row: bool = False) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of
    the group.  Texts without words have fingerprint 0 and group like any other.
    Rows without a doc_id are grouped too, but never name a group, unless all of it lacks ids.
    With ``by_row``, ``docs`` also needs _row; it is returned too, with _group, which tells groups
    apart even if they share a component_id because different texts have the same id.
    """
    own = ["doc_id", "_row"] if by_row else ["doc_id"]
    prints = cut(add_fingerprints(docs.select(*own, "text"), shingle_words).select(*own, "fingerprint"))
    owners = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("owner")))
    links = cut(near_links(owners, max_bits))
    if links.isEmpty():
        groups = owners.select("fingerprint", F.col("owner").alias("component_id"), F.col("fingerprint").alias("_group"))
    else:
        nodes = owners.select(F.col("fingerprint").alias("node"))
        parts = connected_components(nodes, links).join(owners.withColumnRenamed("fingerprint", "node"), "node")
        parts = cut(parts)
        names = parts.groupBy("component").agg(F.min("owner").alias("component_id"))
        groups = join_unique(parts, names, "component").select(F.col("node").alias("fingerprint"), "component_id", F.col("component").alias("_group"))
    return join_unique(prints, cut(groups), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        *(["_row", "_group"] if by_row else []))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with its columns as they were.

    One row of each group stays, also if ids repeat within it or in other groups.  A row
    without an id stays only if its whole group lacks ids.
    """
    rows = number_rows(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = near_duplicates(rows, by_row=True).groupBy("_group").agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
