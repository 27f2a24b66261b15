"""Event log operators: parse raw comma-separated lines, clean names, validate
measures, and aggregate per cleaned name.

A log line is split on every comma (no quoting).  Field 1 is the event time,
field 3 the event name, field 4 the user token and field 18 the measure.  A line
with fewer than 19 fields is malformed.  Everything here is a projection or a
grouped aggregate, so one Catalyst plan covers scan to result with partial
(map-side) aggregation before the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    clean_key,
    parse_decimal,
    parse_iso_timestamp,
    round_half_up,
    split_plain,
)

MIN_FIELDS = 19
TIME_FIELD, NAME_FIELD, USER_FIELD, VARIANT_FIELD, VALUE_FIELD = 1, 3, 4, 13, 18
HEADER_KEY = "event"


def parse_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of each raw line.

    Adds ``n_fields``, ``raw_event`` (field 3 as written), ``event`` (cleaned
    name), ``value`` (measure, null unless a plain decimal), ``event_time``
    (field 1, null unless ISO-8601 UTC), ``user_token`` (field 4, null if empty)
    and ``reason``: null for an accepted line, else the first of 'short',
    'header', 'empty_name', 'bad_value'.
    """
    fields = split_plain(line_col)
    parsed = (
        lines.withColumn("_f", fields)
        .withColumn("n_fields", F.size("_f"))
        .withColumn("raw_event", F.get("_f", NAME_FIELD))
        .withColumn("event", clean_key(F.get("_f", NAME_FIELD)))
        .withColumn("value", parse_decimal(F.get("_f", VALUE_FIELD)))
        .withColumn("event_time", parse_iso_timestamp(F.get("_f", TIME_FIELD)))
        .withColumn("user_token", F.nullif(F.get("_f", USER_FIELD), F.lit("")))
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, "short")
        .when(F.col("event") == HEADER_KEY, "header")
        .when(F.col("event") == "", "empty_name")
        .when(F.col("value").isNull(), "bad_value")
    )
    return parsed.withColumn("reason", reason).drop("_f")


def accepted(parsed: DataFrame) -> DataFrame:
    """Lines that pass every check (cleaned header names are rejected)."""
    return parsed.filter(F.col("reason").isNull())


def accepted_raw_header_rule(parsed: DataFrame) -> DataFrame:
    """Lines valid under the raw-header rule: only a raw field 3 of exactly
    'event' is a header, so a raw 'Event' counts under the cleaned name 'event'."""
    ok = (
        (F.col("n_fields") >= MIN_FIELDS)
        & (F.col("raw_event") != HEADER_KEY)
        & (F.col("event") != "")
        & F.col("value").isNotNull()
    )
    return parsed.filter(ok)


def event_sum_avg(valid: DataFrame) -> DataFrame:
    """Per cleaned name: sum of measures and their mean."""
    return valid.groupBy("event").agg(
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("n"),
    ).select("event", "total", (F.col("total") / F.col("n")).alias("avg_value"), "n")


def event_count_avg(valid: DataFrame) -> DataFrame:
    """Per cleaned name: line count and mean of measures rounded half up."""
    return valid.groupBy("event").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(round_half_up("value")).alias("avg_value"),
    )


def variant_of(line_col: str = "line") -> Column:
    """The test variant of a raw line, as written."""
    return F.get(split_plain(line_col), F.lit(VARIANT_FIELD))


def compare_variants(valid: DataFrame) -> DataFrame:
    """Per cleaned name: lines and mean measure of ``variant`` A and B, and Welch's t of their difference.

    Names with fewer than two lines of either variant have no row.  ``t`` is null if no
    measure differs from others of its variant.
    """
    columns, errors = [], []
    for side in ("A", "B"):
        n, mean, spread = f"n_{side.lower()}", f"mean_{side.lower()}", f"_spread_{side.lower()}"
        own = F.when(F.col("variant") == side, F.col("value"))
        # Equal measures have no variance, whatever rounding makes of their squares.
        columns += [F.count(own).alias(n), F.avg(own).alias(mean),
                    F.when(F.min(own) < F.max(own), F.var_samp(own)).otherwise(0.0).alias(spread)]
        errors.append(F.col(spread) / F.col(n))
    error = errors[0] + errors[1]
    t = F.when(error > 0, F.round((F.col("mean_b") - F.col("mean_a")) / F.sqrt(error), 6))
    return (valid.filter(F.col("variant").isin("A", "B")).groupBy("event").agg(*columns)
            .filter("n_a > 1 AND n_b > 1").select("event", "n_a", "n_b", "mean_a", "mean_b", t.alias("t")))


def key_spellings(parsed: DataFrame) -> DataFrame:
    """Each distinct raw name among lines with enough fields, with its cleaned key."""
    return (
        parsed.filter(F.col("n_fields") >= MIN_FIELDS)
        .groupBy("raw_event")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_event", clean_key("raw_event").alias("event_key"), "lines")
    )


def key_variants(spellings: DataFrame) -> DataFrame:
    """Per non-empty cleaned key: distinct spellings, lines and the top spelling
    (most lines, ties to the smallest string in code-point order)."""
    return (
        spellings.filter(F.col("event_key") != "")
        .groupBy("event_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("lines").alias("lines"),
            F.min(F.struct(-F.col("lines"), F.col("raw_event"))).alias("_top"),
        )
        .select("event_key", "spellings", "lines", F.col("_top.raw_event").alias("top_spelling"))
    )


def ranked_top(df: DataFrame, order: list[Column], n: int, place_col: str = "place") -> DataFrame:
    """The first ``n`` rows by ``order`` with a gap-free 1-based place.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of at
    most ``n`` rows per partition, so no full sort or single-task shuffle occurs.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(place_col, F.row_number().over(Window.orderBy(*order)))
