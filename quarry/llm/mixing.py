"""Mixing of sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.runtime import cut, join_unique, number_rows

BLOCK_WORDS = 64
# A source is cut into parts of about this many words, each mixed in a task of its own.
PART_WORDS = 1 << 20
MOST_PASSES = 3
WEIGHTS = (5, 2, 1)
SEED = 7


def fill_targets(sources: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Add ``target``: the words each source gives to the mix, in proportion to ``weight``.

    ``sources`` has one row per ``key`` with source_size and weight (above 0).  Targets
    add up to all words.  None exceeds ``most`` times its source's size; what is cut
    off goes to the others by weight, until none is above.  Sources are taken in the
    order in which a rising common level fills them, so one pass finds that level.
    """
    everything = Window.partitionBy()
    filling = everything.orderBy("_full_at", "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (sources.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("_full_at", F.col("_cap") / F.col("weight"))
              .withColumn("_all", F.sum("source_size").over(everything))
              .withColumn("_level", (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward))
              .withColumn("_full", F.col("_full_at") < F.col("_level")))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(level * F.col("weight"))
    return levels.withColumn("target", target).drop("_cap", "_full_at", "_all", "_level", "_full")


def apportion(units: DataFrame, group: list[str], unit: str, share: str, seats: str) -> DataFrame:
    """Add ``blocks``: how many of its group's ``seats`` each unit gets by the Sainte-Laguë method.

    Seats go to the highest quotients share / 1, share / 3, share / 5 and so on.  Rounded
    proportions already are such an outcome for nearly the right number of seats, at most
    half a seat a unit away.  So only the quotients next to each unit's last seat are
    compared, for the seats that are still missing or too many.
    """
    all_of = Window.partitionBy(*group)
    near = (units.withColumn("_shares", F.sum(share).over(all_of)).withColumn("_units", F.count(F.lit(1)).over(all_of))
            .withColumn("_fraction", F.when(F.col("_shares") > 0, F.col(share) / F.col("_shares")).otherwise(F.lit(0.0)))
            .withColumn("_base", F.round(F.col(seats) * F.col("_fraction")).cast("bigint"))
            .withColumn("_missing", F.col(seats) - F.sum("_base").over(all_of)))
    near = cut(near)
    reach = F.ceil(1.5 * F.col("_units") * F.col("_fraction")).cast("bigint")
    seat = F.when(F.col("_missing") > 0, F.col("_base") + F.col("_step")).otherwise(F.col("_base") - 1 - F.col("_step"))
    tried = (near.filter((F.col("_missing") != 0) & (F.col(share) > 0))
             .withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), reach))).withColumn("_seat", seat)
             .filter("_seat >= 0").withColumn("_quotient", F.col(share) / (2 * F.col("_seat") + 1)))
    best = Window.partitionBy(*group).orderBy(
        F.when(F.col("_missing") > 0, -F.col("_quotient")).otherwise(F.col("_quotient")), unit, "_step")
    changed = (tried.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= F.abs("_missing"))
               .groupBy(*group, unit).agg(F.sum(F.signum("_missing")).cast("bigint").alias("_change")))
    return (near.join(changed, [*group, unit], "left")
            .withColumn("blocks", F.col("_base") + F.coalesce("_change", F.lit(0)))
            .drop("_shares", "_units", "_fraction", "_base", "_missing", "_change"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
        part_words: int = PART_WORDS, seed: int = SEED, carried: tuple[str, ...] = ()) -> DataFrame:
    """Decide how many words of every document the mix takes.

    Sources, in order of their names and null last, weigh as ``weights`` says, over
    and over.  A source's blocks are shared out to its parts by size.  In each part
    the documents stand in an order drawn by ``seed``; the mix takes blocks from the
    front, and begins again, at most three times in all, when a part is used up.  So
    all but one document of a part are taken whole.

    ``docs`` needs doc_id, text and source.  Returns one row per input row: doc_id, size
    (words between ASCII white space; none if null), source_size, target (words of its
    source in the mix), taken (words of the document in the mix, repeats counted) and
    the columns of ``docs`` named in ``carried``.
    """
    # A null source is a source of its own, apart from one with an empty name.
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source")))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = cut(docs.select("doc_id", *carried, key.alias("key"), words.alias("size")))
    names = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.partitionBy().orderBy("key"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order - 1) % len(weights) + 1)
    parts = F.ceil(F.greatest("source_size", F.lit(1)) / part_words).cast("int")
    sources = cut(fill_targets(names.withColumn("weight", weight)).withColumn("_parts", parts))

    total = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("bigint")
    quotas = apportion(sources.withColumn("_seats", total), [], "key", "target", "_seats")
    part = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("_parts")).cast("int")
    placed = cut(join_unique(sized, sources.select("key", "source_size", "target", "_parts"), "key")
                 .withColumn("_part", part).drop("_parts"))
    part_sizes = placed.groupBy("key", "_part").agg(F.sum("size").alias("_part_size"))
    part_seats = part_sizes.join(quotas.select("key", F.col("blocks").alias("_seats")), "key")
    part_quotas = cut(apportion(part_seats, ["key"], "_part", "_part_size", "_seats")
                      .select("key", "_part", "_part_size", F.least(F.col("blocks") * block_words,
                                                                   F.col("_part_size") * MOST_PASSES).alias("_quota")))

    drawn = Window.partitionBy("key", "_part").orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), "doc_id", "size")
    start = F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    passes = F.when(F.col("_part_size") > 0, F.floor(F.col("_quota") / F.col("_part_size"))).otherwise(0)
    last = F.col("_quota") - F.col("_passes") * F.col("_part_size") - F.col("_start")
    taken = F.col("_passes") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))
    return (placed.withColumn("_start", start).join(part_quotas, ["key", "_part"]).withColumn("_passes", passes)
            .select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"), *carried))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def mix_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, rounded to whole documents, with its columns as they were.

    Documents without words stay once, as they don't count towards any target.  Rows
    without a doc_id, or with the same one, are documents like any other.
    """
    rows = number_rows(docs)
    copies_of = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    taken = mix(rows, carried=("_row",)).select("_row", copies_of.alias("_copies"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return rows.join(taken.filter("_copies > 0"), "_row").withColumn("_copy", copies).select(*docs.columns)
