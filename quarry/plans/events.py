"""Event log jobs: per-name sums and averages, audits of the cleaning rule,
quarantine of rejected lines, roll-ups, lateness and approximate statistics.

Every job reads ``event_lines`` from ``tables_dir`` and runs as one Catalyst plan
from the Parquet scan (only ``line`` and the needed metadata columns are read) to
a grouped aggregate with partial aggregation, so hot names such as the page-view
event are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utc_day
from quarry.operators import events as ev
from quarry.runtime import new_run_dir, read_stored, save
from quarry.sources import sinks
from quarry.sources.days import changed_days, record_days, rows_of
from quarry.sources.tables import read_table

LATENESS_HOURS = 6
PARSED_EVENTS = "line_id bigint, raw_event string, event string, value double, event_time timestamp, ingest_day date"
DAILY_STATS = "event string, n bigint, total double, ingest_day date"


def _parsed(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "event_lines").select("line", *extra)
    return ev.parse_event_lines(lines)


def event_sum_average_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sum and mean of the measure per cleaned event name.

    Writes the result table, its key-ordered text form (``key    total    mean``)
    and the rejected lines beside it; returns the result table.
    """
    out = out_dir or new_run_dir(spark, "event-sums")
    parsed = _parsed(spark, tables_dir, "line_id", "file_name", "line_no")
    result = save(ev.event_sum_avg(ev.accepted(parsed)).drop("n"), f"{out}/result")
    sinks.write_event_sums(result, f"{out}/text")
    _quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def event_count_rounded_average_job(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Line count and mean of half-up rounded measures per cleaned name; only a
    raw field 3 of exactly 'event' is treated as a header."""
    out = out_dir or new_run_dir(spark, "event-counts")
    parsed = _parsed(spark, tables_dir)
    result = save(ev.event_count_avg(ev.accepted_raw_header_rule(parsed)), f"{out}/result")
    sinks.write_event_counts(result, f"{out}/text")
    return result


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def event_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with the first rule it fails."""
    return _quarantine(_parsed(spark, tables_dir, "line_id", "file_name", "line_no"))


def event_key_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw name (lines with enough fields) and its cleaned key."""
    return ev.key_spellings(_parsed(spark, tables_dir))


def event_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned key: number of raw spellings, lines and the commonest spelling."""
    return ev.key_variants(ev.key_spellings(_parsed(spark, tables_dir)))


def event_sum_average_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and means after dropping redelivered copies (identical line text)."""
    lines = read_table(spark, tables_dir, "event_lines").select("line").distinct()
    valid = ev.accepted(ev.parse_event_lines(lines))
    return ev.event_sum_avg(valid).withColumnRenamed("n", "lines")


def event_variant_comparison_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean measure of every event name in both test variants, and how significant the difference is.

    Redelivered copies of a line count once.  The result table is written to ``out_dir``.
    """
    lines = read_table(spark, tables_dir, "event_lines").select("line").distinct().withColumn("variant", ev.variant_of())
    compared = ev.compare_variants(ev.accepted(ev.parse_event_lines(lines)))
    return save(compared, f"{out_dir or new_run_dir(spark, 'event-variants')}/result")


def top_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cleaned names with the most valid lines."""
    valid = ev.accepted(_parsed(spark, tables_dir))
    per_key = valid.groupBy("event").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    top = ev.ranked_top(per_key, [F.col("n").desc(), F.col("event").asc()], 20)
    return top.select("place", "event", "n", "total")


def _timed(parsed: DataFrame) -> DataFrame:
    return ev.accepted(parsed).filter(F.col("event_time").isNotNull())


def event_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and totals per (name, event day), per name, and overall."""
    timed = _timed(_parsed(spark, tables_dir)).withColumn("day", utc_day("event_time"))
    return timed.rollup("event", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")
    )


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest file: valid lines, lines later than the lateness bound, and the
    largest lag in whole seconds (rounded down)."""
    timed = _timed(_parsed(spark, tables_dir, "file_name", "ingested_at"))
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return (
        timed.withColumn("lag_us", lag_us)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("valid_lines"),
            F.count_if(F.col("lag_us") > F.lit(LATENESS_HOURS * 3600 * 1_000_000)).alias("late_lines"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .select(
            "file_name", "valid_lines", "late_lines",
            F.expr("(max_lag_us - pmod(max_lag_us, 1000000)) div 1000000").alias("max_lag_seconds"),
        )
    )


def event_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per name.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a hot
    name is summarised map-side; accuracy 10000 bounds the rank error by n/10000,
    well inside the 1% allowed, and the values returned are observed measures.
    """
    valid = ev.accepted(_parsed(spark, tables_dir))
    return valid.groupBy("event").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], 10000).alias("_q"),
    ).select("event", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def distinct_users_per_event_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct user tokens per name with a HyperLogLog++ sketch
    (relative standard deviation 1%, against a 5% tolerance)."""
    valid = ev.accepted(_parsed(spark, tables_dir))
    return valid.groupBy("event").agg(
        F.approx_count_distinct("user_token", rsd=0.01).alias("users_est")
    )


def parsed_event_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed table of accepted lines, written partitioned by ingest day with the
    rejected lines in a quarantine table beside it.

    Writes use dynamic partition overwrite, so re-running a day replaces only
    that day's partition.
    """
    out = out_dir or new_run_dir(spark, "parsed-events")
    write_parsed_events(read_table(spark, tables_dir, "event_lines"), out)
    return read_stored(spark, f"{out}/accepted", PARSED_EVENTS).select(
        "line_id", "ingest_day", "raw_event", "event", "value", "event_time"
    )


def write_parsed_events(lines: DataFrame, out: str) -> None:
    """Parse ``lines`` and write accepted and rejected rows by ingest day."""
    spark = lines.sparkSession
    parsed = ev.parse_event_lines(lines).withColumn("ingest_day", utc_day("ingested_at"))
    (ev.accepted(parsed)
     .select("line_id", "raw_event", "event", "value", "event_time", "ingest_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_day").parquet(f"{out}/accepted"))
    (parsed.filter(F.col("reason").isNotNull())
     .select("line_id", "file_name", "line_no", "reason", "ingest_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_day").parquet(f"{out}/quarantine"))


def event_stats_incremental_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-name statistics kept current by merging one ingest day at a time.

    Lines are parsed once into a table partitioned by ingest day (rejected
    lines go to a per-day quarantine).  The statistics store is log-structured:
    each merged day is one partition holding that day's count and total per
    name, written with partition overwrite, so re-merging a day leaves the
    store unchanged and the set of partitions is the record of merged days.
    The current table sums the partitions; ``last_day`` is the latest day that
    contributed to a name.  A later call with the same ``out_dir`` parses only days that
    are new or got more lines since; such a day is merged again as a whole.
    """
    out = out_dir or new_run_dir(spark, "event-merge")
    lines, day = read_table(spark, tables_dir, "event_lines"), utc_day("ingested_at")
    days = changed_days(lines, day, ["line_id"], f"{out}/merged")
    if not days.isEmpty():
        write_parsed_events(rows_of(lines, day, days), f"{out}/parsed")
        merge_event_days(rows_of(read_stored(spark, f"{out}/parsed/accepted", PARSED_EVENTS), F.col("ingest_day"), days), f"{out}/store")
        record_days(days, f"{out}/merged")
    return event_stats_table(spark, f"{out}/store")


def merge_event_days(accepted_lines: DataFrame, store: str) -> None:
    """Upsert the per-name count and total of each ingest day present in
    ``accepted_lines`` into ``store`` (one partition per day)."""
    spark = accepted_lines.sparkSession
    daily = accepted_lines.groupBy("ingest_day", "event").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_day").parquet(store)


def event_stats_table(spark: SparkSession, store: str) -> DataFrame:
    """The current statistics: sums over every merged day."""
    return read_stored(spark, store, DAILY_STATS).groupBy("event").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("ingest_day").alias("last_day")
    ).select("event", "n", "total", (F.col("total") / F.col("n")).alias("avg_value"), "last_day")


# Reference SQL (DuckDB) over the raw table ``event_lines``, used by the tests.
# The shared prefix parses lines exactly as ``parse_event_lines`` does.
_PARSED_LINES_SQL = r"""
WITH p AS (
  SELECT line_id, file_name, line_no, ingested_at, line, string_split(line, ',') AS f FROM event_lines
), c AS (
  SELECT *, len(f) AS n_fields, f[4] AS raw_event,
    trim(regexp_replace(lower(regexp_replace(regexp_replace(f[4], '[-'']', '', 'g'),
         '[^A-Za-z0-9_]', ' ', 'g')), ' {2,}', ' ', 'g')) AS event,
    CASE WHEN regexp_full_match(trim(f[19]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN trim(f[19])::DOUBLE END AS value,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
         THEN f[2]::TIMESTAMPTZ END AS event_time,
    nullif(f[5], '') AS user_token
  FROM p
), v AS (
  SELECT *, CASE WHEN n_fields < 19 THEN 'short' WHEN event = 'event' THEN 'header'
                 WHEN event = '' THEN 'empty_name' WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM c
)
"""

EVENT_SUM_AVERAGE_SQL = _PARSED_LINES_SQL + """
SELECT event, sum(value) AS total, sum(value) / count(*) AS avg_value
FROM v WHERE reason IS NULL GROUP BY event
"""

EVENT_COUNT_ROUNDED_AVERAGE_SQL = _PARSED_LINES_SQL + """
SELECT event, count(*) AS n, avg(floor(value + 0.5)) AS avg_value
FROM v WHERE n_fields >= 19 AND raw_event <> 'event' AND event <> '' AND value IS NOT NULL
GROUP BY event
"""

EVENT_LINE_QUARANTINE_SQL = _PARSED_LINES_SQL + """
SELECT line_id, file_name, line_no, reason FROM v WHERE reason IS NOT NULL
"""

EVENT_KEY_CLEANING_SQL = _PARSED_LINES_SQL + """
SELECT raw_event, any_value(event) AS event_key, count(*) AS lines
FROM v WHERE n_fields >= 19 GROUP BY raw_event
"""

EVENT_KEY_VARIANTS_SQL = _PARSED_LINES_SQL + """
, s AS (SELECT raw_event, any_value(event) AS event_key, count(*) AS lines
        FROM v WHERE n_fields >= 19 GROUP BY raw_event)
SELECT event_key, count(*) AS spellings, sum(lines) AS lines,
       arg_min(raw_event, (-lines, raw_event)) AS top_spelling
FROM s WHERE event_key <> '' GROUP BY event_key
"""

_DISTINCT_LINES_SQL = _PARSED_LINES_SQL.replace(
    "FROM event_lines", "FROM (SELECT DISTINCT line, 0 AS line_id, '' AS file_name, 0 AS line_no, "
    "NULL::TIMESTAMPTZ AS ingested_at FROM event_lines)")

EVENT_SUM_AVERAGE_DEDUP_SQL = _DISTINCT_LINES_SQL + """
SELECT event, sum(value) AS total, sum(value) / count(*) AS avg_value, count(*) AS lines
FROM v WHERE reason IS NULL GROUP BY event
"""

EVENT_VARIANT_COMPARISON_SQL = _DISTINCT_LINES_SQL + """
, s AS (
  SELECT event, f[14] AS variant, count(*) AS n, avg(value) AS mean,
         CASE WHEN min(value) = max(value) THEN 0 ELSE var_samp(value) END AS spread
  FROM v WHERE reason IS NULL AND f[14] IN ('A', 'B') GROUP BY event, variant HAVING count(*) > 1
)
SELECT a.event, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
       CASE WHEN a.spread + b.spread > 0 THEN round((b.mean - a.mean) / sqrt(a.spread / a.n + b.spread / b.n), 6) END AS t
FROM s a JOIN s b ON a.event = b.event AND a.variant = 'A' AND b.variant = 'B'
"""

TOP_EVENT_KEYS_SQL = _PARSED_LINES_SQL + """
, k AS (SELECT event, count(*) AS n, sum(value) AS total FROM v WHERE reason IS NULL GROUP BY event)
SELECT (row_number() OVER (ORDER BY n DESC, event))::INTEGER AS place, event, n, total
FROM k ORDER BY n DESC, event LIMIT 20
"""

EVENT_DAILY_ROLLUP_SQL = _PARSED_LINES_SQL + """
SELECT event, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(value) AS total
FROM v WHERE reason IS NULL AND event_time IS NOT NULL
GROUP BY ROLLUP (event, day)
"""

LATE_EVENT_REPORT_SQL = _PARSED_LINES_SQL + """
, t AS (SELECT file_name, epoch_us(ingested_at) - epoch_us(event_time) AS lag_us
        FROM v WHERE reason IS NULL AND event_time IS NOT NULL)
SELECT file_name, count(*) AS valid_lines, count(*) FILTER (WHERE lag_us > 21600000000::BIGINT) AS late_lines,
       floor(max(lag_us) / 1000000)::BIGINT AS max_lag_seconds
FROM t GROUP BY file_name
"""

PARSED_EVENT_TABLE_SQL = _PARSED_LINES_SQL + """
SELECT line_id, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_day, raw_event, event, value,
       event_time AT TIME ZONE 'UTC' AS event_time
FROM v WHERE reason IS NULL
"""

EVENT_STATS_INCREMENTAL_MERGE_SQL = _PARSED_LINES_SQL + """
SELECT event, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS avg_value,
       max((ingested_at AT TIME ZONE 'UTC')::DATE) AS last_day
FROM v WHERE reason IS NULL GROUP BY event
"""

EVENT_STATS_STREAMING_SQL = _PARSED_LINES_SQL + """
SELECT event, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS avg_value
FROM v WHERE reason IS NULL GROUP BY event
"""

EVENT_HOURLY_WINDOWS_STREAMING_SQL = _PARSED_LINES_SQL + """
SELECT event, time_bucket(INTERVAL 1 HOUR, event_time) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n, sum(value) AS total
FROM v WHERE reason IS NULL AND event_time IS NOT NULL
  AND epoch_us(ingested_at) - epoch_us(event_time) <= 21600000000::BIGINT
GROUP BY ALL
"""
