"""Exact duplicates, found by shuffling only the texts that may have a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import cut, join_unique

# Texts for each word of 64 bits in the Bloom filter; about one unique text in a hundred passes it.
WORD_TEXTS = 4
# The filter takes at most 16 bytes a word to broadcast, so it stops growing here.
MOST_WORDS = 1 << 22


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_possible_copies(digests: DataFrame, filter_words: int | None = None) -> DataFrame:
    """Add ``_may_repeat``: false only for rows whose ``text_sha256`` no other row has.

    Each hash sets up to three bits in one word of a Bloom filter.  The filter keeps the bits
    that two or more rows set, and only words that some hash passes.  It has a word for every
    ``WORD_TEXTS`` rows, at most ``MOST_WORDS``, unless ``filter_words`` says otherwise.
    """
    words = filter_words or min(digests.count() // WORD_TEXTS + 1, MOST_WORDS)
    # Each bit's place comes from six high bits of the hash, the word from the low ones.
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_hash, {64 - 6 * k}) & 63 AS int))") for k in (1, 2, 3)]
    marked = (digests.withColumn("_hash", F.xxhash64("text_sha256"))
              .withColumn("_word", F.pmod("_hash", F.lit(words)))
              .withColumn("_bits", bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])).drop("_hash"))
    # Tasks merge equal bits on their own, so a word's list is short however often a text occurs.
    sets = (marked.groupBy("_word", "_bits").agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy("_word").agg(F.collect_list(F.struct("_bits", "_rows")).alias("_sets")))
    twice = F.expr("""aggregate(_sets, struct(0L AS once, 0L AS twice), (seen, s) -> struct(
        seen.once | s._bits AS once,
        seen.twice | (seen.once & s._bits) | if(s._rows > 1, s._bits, 0L) AS twice), seen -> seen.twice)""")
    repeated = (sets.withColumn("_twice", twice).filter("exists(_sets, s -> (s._bits & _twice) = s._bits)")
                .select("_word", "_twice"))
    may_repeat = F.coalesce(F.col("_twice").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return (marked.join(F.broadcast(repeated), "_word", "left")
            .select(*digests.columns, may_repeat.alias("_may_repeat")))


def find_duplicates(docs: DataFrame, filter_words: int | None = None) -> DataFrame:
    """Name, for every document, the one to keep among those with equal text.

    First pass: a Bloom filter learns which bits of the texts' hashes occur twice.
    Second pass: texts whose bits all do are grouped by their SHA-256; the others
    can't have a copy and pass through.  A small filter only lets more texts
    through to the grouping; it never changes the result.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id, keep_id
    (smallest doc_id with the text), group_size, kept, text_sha256 (of the text
    with white space normalised).
    """
    digests = cut(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")))
    tested = cut(mark_possible_copies(digests, filter_words))

    candidates = tested.filter("_may_repeat").drop("_may_repeat")
    groups = cut(candidates.groupBy("text_sha256")
                 .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    copies = join_unique(candidates, groups, "text_sha256")
    unique = tested.filter("NOT _may_repeat").select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    return copies.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return find_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
