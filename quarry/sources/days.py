"""Record of the days that an incremental job has merged, and of what they held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.runtime import cut, path_exists


def changed_days(rows: DataFrame, day: Column, key: list[str], record: str) -> DataFrame:
    """Days that ``record`` lacks or that held other rows when they were merged, each with its mark.

    A mark is the number of rows and a checksum of their ``key``, so only those columns are read.
    """
    marks = rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*key)).alias("mark"))
    if path_exists(rows.sparkSession, f"{record}/_SUCCESS"):
        marks = marks.join(rows.sparkSession.read.parquet(record), ["day", "rows", "mark"], "left_anti")
    return cut(marks)


def rows_of(rows: DataFrame, day: Column, days: DataFrame) -> DataFrame:
    """The rows that fall on one of ``days``."""
    return rows.join(F.broadcast(days.select("day")), day.eqNullSafe(F.col("day")), "left_semi")


def record_days(days: DataFrame, record: str) -> None:
    """Keep the marks of ``days``, once their results are stored."""
    (days.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(record))
