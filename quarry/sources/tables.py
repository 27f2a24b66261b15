"""Readers for the Parquet tables the jobs consume, with explicit schemas.

Every table lives at ``<tables_dir>/<name>.parquet``, or as delimited text at
``<tables_dir>/<name>.txt`` (a file or folder), so every job can start from either.  Schemas are declared here
so that no job depends on inference and streams can be started from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.runtime import path_exists
from quarry.sources import text

EVENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BASKET_LINES = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

LINKS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("seen_at", T.TimestampType()),
])

FRIEND_EDGES = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

SCHEMAS = {
    "event_lines": EVENT_LINES,
    "basket_lines": BASKET_LINES,
    "ratings": RATINGS,
    "points": POINTS,
    "point_sample": POINTS,
    "links": LINKS,
    "friend_edges": FRIEND_EDGES,
}


TEXT_READERS = {
    "event_lines": text.read_event_log,
    "basket_lines": text.read_baskets,
    "ratings": text.read_ratings,
    "points": text.read_points,
    "point_sample": text.read_points,
    "links": text.read_edges,
    "friend_edges": text.read_edges,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.  Columns that a text file lacks are null."""
    lines = f"{tables_dir.rstrip('/')}/{name}.txt"
    if not path_exists(spark, table_path(tables_dir, name)) and path_exists(spark, lines):
        found = TEXT_READERS[name](spark, lines)
        return found.select(*[(F.col(field.name) if field.name in found.columns else F.lit(None)).cast(field.dataType)
                              .alias(field.name) for field in SCHEMAS[name]])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
