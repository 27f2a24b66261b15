"""Readers for raw delimited text inputs, producing the same columns as the
Parquet tables so every job can start from either.

Where file order matters (a later rating supersedes an earlier one), an ordering
id is derived without a global sort: files are ranked by path (a small table),
and within a file the id is the split's byte offset plus the row's position in
the split.  Each line takes at least one byte, so ids of consecutive splits
never overlap and the id increases in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = (1 << 33) - 1
_FILE_SHIFT = 1 << 40


def _with_order(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and an id increasing in (file path, position) order."""
    meta = lines.select("value", F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_row"))
    files = meta.select("file_name").distinct()
    ranked = F.broadcast(files.withColumn("_file", F.row_number().over(Window.orderBy("file_name")) - 1))
    return meta.join(ranked, "file_name").withColumn(
        "line_id", F.col("_file") * F.lit(_FILE_SHIFT) + F.col("_start") + F.col("_row")
    ).drop("_file", "_start", "_row")


def read_event_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log lines as ``line_id, file_name, line`` (parse with
    ``quarry.operators.events.parse_event_lines``)."""
    lines = spark.read.text(paths)
    return _with_order(lines).select("line_id", "file_name", F.col("value").alias("line"))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """One comma-separated basket per line as ``basket_id, store_id, line``."""
    lines = _with_order(spark.read.text(path))
    return lines.select(F.col("line_id").alias("basket_id"), F.lit(None).cast("int").alias("store_id"),
                        F.col("value").alias("line"))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user,item,rating[,...]`` CSV whose first line is a header, as
    ``rating_id, user_id, item_id, rating`` with rating_id in file order."""
    lines = _with_order(spark.read.text(path))
    first = lines.agg(F.min("line_id").alias("_first"))
    body = lines.crossJoin(F.broadcast(first)).filter(F.col("line_id") != F.col("_first"))
    f = F.split("value", ",", -1)
    return body.select(
        F.col("line_id").alias("rating_id"),
        F.trim(F.get(f, 0)).try_cast("bigint").alias("user_id"),
        F.trim(F.get(f, 1)).try_cast("bigint").alias("item_id"),
        F.trim(F.get(f, 2)).try_cast("double").alias("rating"),
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``x,y`` lines as ``point_id, x, y`` (point_id in file order)."""
    lines = _with_order(spark.read.text(path))
    f = F.split("value", ",", -1)
    return lines.select(F.col("line_id").alias("point_id"),
                        F.trim(F.get(f, 0)).try_cast("double").alias("x"),
                        F.trim(F.get(f, 1)).try_cast("double").alias("y"))


def _tokens(value: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(value, r"\s+", " ")), " ", -1)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """First two whitespace-separated ids per line as ``src, dst``; blank lines
    and lines whose ids are not integers are skipped."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    f = _tokens(F.col("value"))
    edges = lines.select(F.get(f, 0).try_cast("bigint").alias("src"), F.get(f, 1).try_cast("bigint").alias("dst"))
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
