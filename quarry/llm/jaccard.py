"""Groups of documents that share most of their word n-grams, found by an exact similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import document_frequency, hash_spans, mix, words
from quarry.operators.graph import connected_components
from quarry.runtime import cut, join_unique, release

SHINGLE_WORDS = 3
PERCENT = 90
UPPER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles are counted in so many buckets, to tell rare ones from common ones.
BUCKETS = 1 << 18
# A prefix grows until candidates must share at most so many of its shingles.
MOST_SHARED = 8
# Comparing a candidate costs about as much as reading so many entries of a list.
COMPARE_COST = 16
# A longer list of documents is searched in parts of this size.
LIST_ROWS = 2048
# Bits of the wide sketches, as a power of two.
SKETCH_POWER = 13
# In the first search a document meets only so many others of a list, and keeps the closest few.
NEIGHBOURS, CLOSEST = 16, 3


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct word n-grams of the whole text, sorted; a shorter text is one n-gram."""
    hashes = hash_spans(*words((text or "").encode().translate(UPPER)))
    size = min(shingle_words, len(hashes))
    if not size:
        return np.empty(0, np.uint64)
    return np.unique(mix(*[hashes[k:len(hashes) - size + 1 + k] for k in range(size)], salt=size))


def up(a: int, b: int) -> int:
    """a / b, rounded up."""
    return -(-a // b)


def choose_prefix(partners: np.ndarray, percent: int) -> tuple[int, int]:
    """Length of a document's prefix, and how many of its shingles a candidate must share.

    ``partners`` estimates how many other documents hold each shingle, in the order of prefixes.
    Two sets of at least ``percent`` similarity share one shingle of their shortest prefixes, and
    one more for every shingle by which both prefixes grow.  Longer prefixes mean more entries to
    read but fewer documents to compare, so the cheapest sum is taken.
    """
    least = up(percent * len(partners), 100)
    shared = np.arange(1, min(MOST_SHARED, least) + 1)
    read = np.cumsum(partners)[len(partners) - least + shared - 1]
    need = int(shared[np.argmin(read * (1 + COMPARE_COST / shared))])
    return len(partners) - least + need, need


def parity(tokens: np.ndarray, power: int) -> bytes:
    """2 ** power bits, each the parity of the shingles that fall on it; they differ in at most as many as the sets do."""
    return np.packbits(np.bincount((tokens >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power) & 1).tobytes()


def close_enough(apart: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``both`` shingles together, at least ``apart`` of them in one set only, may be similar."""
    return apart <= both - 2 * -(-percent * both // (100 + percent))


def shared_lists(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``entries`` of tokens that several documents hold, with their documents' size, need and sketch.

    A token's list is dealt into ``parts``; ``own`` is the document's part.  Tokens with several parts are
    at most one per ``LIST_ROWS`` entries, so they are broadcast; the others have short lists.
    """
    counts = cut(entries.groupBy("token").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
                 .select("token", F.ceil(F.col("rows") / LIST_ROWS).cast("int").alias("parts")))
    known = entries.join(F.broadcast(counts.filter("parts > 1")), "token", "left")
    short = known.filter("parts IS NULL").drop("parts").join(counts.filter("parts = 1").hint("merge"), "token")
    found = known.filter("parts IS NOT NULL").unionByName(short).join(nodes.hint("merge"), "node")
    lists = cut(found.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    release(counts)
    return lists


def open_lists(placed: DataFrame) -> DataFrame:
    """Those of the lists in ``placed`` that hold documents of different components."""
    tokens = (placed.groupBy("token", "parts").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
              .filter("_a <> _b").select("token", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own")))
    return placed.join(tokens.hint("merge"), ["token", "own"], "left_semi")


def add_prefixes(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: its set's size, digest, sketch and prefix, rarest shingles first."""
    total, counts = document_frequency(docs, lambda text: (shingles(text, shingle_words) % BUCKETS).astype(np.int64), BUCKETS)
    # Rare shingles fill all buckets alike; what a bucket has beyond that comes from common ones.
    usual = np.median(counts)
    partners = np.maximum(counts - usual - 4 * np.sqrt(usual) - 1, 0).astype(np.float32)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                tokens = shingles(text, shingle_words)
                if not len(tokens):
                    rows.append((0, None, None, 0, 0, None))
                    continue
                others = partners[tokens % BUCKETS]
                order = np.lexsort((tokens, others))
                size, need = choose_prefix(others[order], percent)
                # The smaller set of a pair needs a shorter prefix still.
                indexed = len(tokens) - up(2 * percent * len(tokens), 100 + percent) + need
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), parity(tokens, 9), need, indexed,
                             tokens[order[:size]].view(np.int64)))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(
                rows, columns=["size", "digest", "sketch", "need", "indexed", "prefix"])], axis=1)

    schema = ("doc_id bigint, text_hash bigint, size bigint, digest binary, sketch binary, need int, indexed int, "
              "prefix array<bigint>")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(prefixes, schema)


def runs(frame: pd.DataFrame, key: list[str]) -> np.ndarray:
    """For every row, where its run of equal ``key`` ends."""
    keys = frame[key].to_numpy()
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    sizes = np.diff(np.append(starts, len(frame)))
    return np.repeat(starts + sizes, sizes)


def meet(frame: pd.DataFrame, key: list[str], percent: int, neighbours: int | None) -> pd.DataFrame:
    """Pairs within each run of equal ``key`` that may be similar enough and aren't known to be connected."""
    ends = runs(frame, key)
    node, size, need, known, own = (frame[c].to_numpy() for c in ("node", "size", "need", "component", "own"))
    indexed, inside = frame["indexed"].to_numpy(bool), (frame["part"] == frame["other"]).to_numpy()
    sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint64).reshape(-1, 8)
    found, first, gap = [], np.arange(len(frame)), 0
    while len(first) and gap != neighbours:
        gap += 1
        first = first[first + gap < ends[first]]
        a, b = first, first + gap
        fresh = (known[a] != known[b]) & (inside[a] | (own[a] != own[b]))
        a, b = a[fresh], b[fresh]
        smaller = np.where((size[a] < size[b]) | ((size[a] == size[b]) & (node[a] < node[b])), a, b)
        fits = indexed[smaller] & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        a, b = a[fits], b[fits]
        both = size[a] + size[b]
        apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        near = close_enough(apart, both, percent)
        a, b = a[near], b[near]
        found.append(pd.DataFrame({"src": np.minimum(node[a], node[b]), "dst": np.maximum(node[a], node[b]),
                                   "need": np.minimum(need[a], need[b]), "apart": apart[near]}))
    return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("src", "dst", "need", "apart")})


def candidates(lists: DataFrame, percent: int, neighbours: int | None = None) -> DataFrame:
    """Pairs (src, dst) of ``lists`` that share as many prefix shingles as they must.

    With ``neighbours``, each document meets only the next few of each list, so some pairs are missed
    and what the others share isn't fully counted; all pairs met are returned.
    """
    if neighbours:
        lists = lists.withColumns({"part": F.col("own"), "other": F.col("own")})
    else:
        # Every two parts of a long list meet in a task of their own.
        lists = (lists.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .withColumns({"part": F.least("own", "with"), "other": F.greatest("own", "with")}).drop("with"))
    key = ["token", "part", "other"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (frame[key] == frame[key].iloc[-1]).all(axis=1).to_numpy()
            rest = frame[last]
            if not last.all():
                yield meet(frame[~last], key, percent, neighbours)
        if rest is not None:
            yield meet(rest, key, percent, neighbours)

    return (lists.repartition(*key).sortWithinPartitions(*key, F.xxhash64("node"))
            .mapInPandas(search, "src bigint, dst bigint, need int, apart int")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared"), F.max("need").alias("need"), F.max("apart").alias("apart"))
            .filter(F.lit(True) if neighbours else F.col("shared") >= F.col("need")))


def similar(docs: DataFrame, prefixes: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole sets are at least ``percent`` similar."""
    ends = cut(pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    wanted = cut(prefixes.join(ends, "node").select("node", F.col("doc_id").alias("_id"), "text_hash"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [shingles(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "tokens": [t.view(np.int64) for t in tokens],
                                "sketch": [parity(t, SKETCH_POWER) for t in tokens]})

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series, both: pd.Series) -> pd.Series:
        bits = [np.frombuffer(b"".join(side), np.uint64).reshape(-1, 1 << SKETCH_POWER - 6) for side in (a, b)]
        return pd.Series(close_enough(np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64), both.to_numpy(), percent))

    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
             .filter(F.col("doc_id").eqNullSafe(F.col("_id"))).select("node", "text"))
    tokens = cut(texts.mapInPandas(sets, "node bigint, tokens array<bigint>, sketch binary"))
    if tokens.count() > wanted.count():  # only if rows repeat both id and text
        tokens = cut(tokens.dropDuplicates(["node"]))
    a, b = (tokens.select(F.col("node").alias(end), F.col("sketch").alias(f"_{end}"), F.size("tokens").alias(f"_{end}_size")) for end in ("src", "dst"))
    # Wide sketches spare most of the pairs that aren't similar the sending of whole sets.
    pairs = cut(pairs.join(a, "src").join(b, "dst").filter(close("_src", "_dst", F.col("_src_size") + F.col("_dst_size"))).select("src", "dst"))
    # Only the sets that the rest need are sent.
    a, b = (tokens.select(F.col("node").alias(end), F.col("tokens").alias(f"_{end}")).join(pairs.select(end).distinct(), end, "left_semi")
            for end in ("src", "dst"))
    shared = F.size(F.array_intersect("_src", "_dst"))
    union = F.size("_src") + F.size("_dst") - shared
    links = cut(pairs.select("src", "dst").join(a, "src").join(b, "dst").filter(100 * shared >= percent * union).select("src", "dst"))
    release(ends, wanted, tokens)
    return links


def group_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` Jaccard similarity of their word n-grams.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id, n_shingles (distinct
    n-grams) and component_id, the smallest doc_id of the group.

    Documents with equal sets are one from the start.  Each other set has a prefix of its rarest
    n-grams, longer where more candidates are expected, and similar sets share as many of them as
    their prefixes are longer.  A first search links every set with a few close ones, which joins
    most groups; the second then finds every pair left between different groups.  No step lists
    all pairs of a group.

    Texts without words have no n-grams and are linked with nothing.  Rows without a doc_id take
    part, but name a group only if all of it lacks ids.
    """
    docs = docs.select("doc_id", "text")
    prefixes = cut(add_prefixes(docs, shingle_words, percent).withColumn("node", F.monotonically_increasing_id()))
    owners = cut(prefixes.filter("size > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("owner")))
    nodes = cut(prefixes.join(owners.select("node"), "node", "left_semi").select("node", "size", "need", "indexed", "sketch", "prefix"))
    entries = nodes.select("node", F.posexplode("prefix").alias("place", "token"), (F.col("place") < F.col("indexed")).alias("indexed"))
    lists = shared_lists(entries.select("node", "token", "indexed"), nodes.select("node", "size", "need", "sketch"))

    closest = Window.partitionBy("src").orderBy("apart", "dst")
    near = cut(candidates(lists.withColumn("component", F.col("node")), percent, NEIGHBOURS)
               .withColumn("_rank", F.row_number().over(closest)).filter(F.col("_rank") <= CLOSEST))
    links = similar(docs, prefixes, near, shingle_words, percent)
    groups = components(owners, links)
    rest = cut(candidates(open_lists(lists.join(groups.hint("merge"), "node")), percent))
    release(nodes, lists, near)
    if not rest.isEmpty():
        groups = components(owners, links.unionByName(similar(docs, prefixes, rest, shingle_words, percent)))

    owned = cut(owners.join(groups, "node"))
    names = owned.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = join_unique(owned, cut(names), "component").select("digest", "component_id")
    name = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return join_unique(prefixes.select("doc_id", "size", "digest"), cut(named), "digest").select(
        "doc_id", F.col("size").alias("n_shingles"), name.alias("component_id"))


def components(owners: DataFrame, links: DataFrame) -> DataFrame:
    return cut(connected_components(owners.select("node"), links))


def document_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared three-word n-grams."""
    return group_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
