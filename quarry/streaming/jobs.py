"""Streaming jobs: running event statistics, hourly event-time windows with a
lateness bound, running item supports, and point assignment to fixed CURE
representatives.

Each job streams a stored table's own files, in whatever order they are listed.
It reduces every micro-batch to partial sums, stores these under the batch's id
and adds them up on reading.  So no result depends on file order, batch borders
or restarts, no line is lost to a watermark, and no state is kept between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import clustering as cl
from quarry.operators import events as ev
from quarry.operators import itemsets as it
from quarry.plans.clustering import fit_representatives, sample_members
from quarry.runtime import cut, new_run_dir
from quarry.sources.tables import BASKET_LINES, EVENT_LINES, POINTS
from quarry.streaming.batches import BatchSink, run_available

LATENESS_HOURS = 6
# New files in one micro-batch at most.
BATCH_FILES = 200


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 write: Callable[[DataFrame, int], None], checkpoint: str, batch_files: int = BATCH_FILES) -> None:
    """Pass the files of a stored table that ``checkpoint`` hasn't seen to ``write``, batch by batch."""
    # The asterisk lets a table be a single file as well as a folder.
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", batch_files)
            .parquet(f"{tables_dir}/{name}.parquet*"))
    run_available(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- events

def event_stats_streaming(spark: SparkSession, tables_dir: str, run: str | None = None,
                          batch_files: int = BATCH_FILES) -> DataFrame:
    """Per-name count, total and mean of the streamed event log.

    With a ``run`` folder of an earlier call, only files that are new since then are read.
    """
    run = run or new_run_dir(spark, "event-stream")
    sums = BatchSink(f"{run}/sums", "event string, n bigint, total double")

    def write(batch: DataFrame, batch_id: int) -> None:
        sums(ev.accepted(ev.parse_event_lines(batch)).groupBy("event").agg(
            F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")), batch_id)

    stream_table(spark, tables_dir, "event_lines", EVENT_LINES, write, f"{run}/checkpoint", batch_files)
    totals = sums.read(spark).groupBy("event").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return totals.withColumn("avg_value", F.col("total") / F.col("n"))


def event_hourly_windows_streaming(spark: SparkSession, tables_dir: str, run: str | None = None,
                                   batch_files: int = BATCH_FILES) -> DataFrame:
    """Count and total per name and event-time hour of the streamed event log.

    A line whose event is more than ``LATENESS_HOURS`` before its ingestion is late and
    doesn't count; ``late`` in the run folder has the number of late lines per file and batch.
    """
    run = run or new_run_dir(spark, "event-windows")
    sums = BatchSink(f"{run}/sums", "event string, window_start timestamp, n bigint, total double")
    late = BatchSink(f"{run}/late", "file_name string, late_lines bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.accepted(ev.parse_event_lines(batch)).filter(F.col("event_time").isNotNull())
        lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
        is_late = lag > LATENESS_HOURS * 3_600_000_000
        sums(parsed.filter(~is_late).groupBy("event", F.window("event_time", "1 hour")["start"].alias("window_start"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")), batch_id)
        late(parsed.filter(is_late).groupBy("file_name").agg(F.count(F.lit(1)).alias("late_lines")), batch_id)

    stream_table(spark, tables_dir, "event_lines", EVENT_LINES, write, f"{run}/checkpoint", batch_files)
    return sums.read(spark).groupBy("event", "window_start").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


# --------------------------------------------------------------- baskets

def streaming_frequent_items(spark: SparkSession, tables_dir: str, support: str = "0.01", run: str | None = None,
                             batch_files: int = BATCH_FILES) -> DataFrame:
    """Items in at least ``support`` of the streamed baskets.  A null item counts the baskets themselves."""
    run = run or new_run_dir(spark, "basket-stream")
    sums = BatchSink(f"{run}/sums", "item bigint, support bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        basket = F.array(F.lit(None).cast("bigint"))
        items = F.explode(F.concat(F.col("items").cast("array<bigint>"), basket)).alias("item")
        sums(it.ok_baskets(it.clean_baskets(batch)).select(items).groupBy("item")
             .agg(F.count(F.lit(1)).alias("support")), batch_id)

    stream_table(spark, tables_dir, "basket_lines", BASKET_LINES, write, f"{run}/checkpoint", batch_files)
    supports = cut(sums.read(spark).groupBy("item").agg(F.sum("support").alias("support")))
    baskets = supports.filter(F.col("item").isNull()).select(F.col("support").alias("n"))
    least = F.broadcast(baskets.select(it.min_count_for(support, "n").alias("min_count")))
    return (supports.filter(F.col("item").isNotNull()).crossJoin(least)
            .filter(F.col("support") >= F.col("min_count")).select("item", "support"))


# ---------------------------------------------------------------- points

def streaming_point_assignment(spark: SparkSession, tables_dir: str, run: str | None = None,
                               batch_files: int = BATCH_FILES) -> DataFrame:
    """Cluster of every complete streamed point, by the nearest of the sample's fixed representatives.

    Points without a coordinate are stored as ``aside`` in the run folder.
    """
    run = run or new_run_dir(spark, "point-stream")
    shrunk = cut(fit_representatives(sample_members(spark, tables_dir))[1])
    assigned = BatchSink(f"{run}/assigned", "point_id bigint, cluster_id int")
    aside = BatchSink(f"{run}/aside", "point_id bigint, x double, y double")

    def write(batch: DataFrame, batch_id: int) -> None:
        assigned(cl.assign(batch, shrunk).select("point_id", "cluster_id"), batch_id)
        aside(batch.filter(F.col("x").isNull() | F.col("y").isNull()).select("point_id", "x", "y"), batch_id)

    stream_table(spark, tables_dir, "points", POINTS, write, f"{run}/checkpoint", batch_files)
    return assigned.read(spark)
