"""Builders for small hand-made input tables."""

from quarry.sources.tables import SCHEMAS


def write_table(spark, tables_dir, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")


def plan_text(df):
    """The physical plan, with ``ENSURE_REQUIREMENTS`` at every shuffle that Spark added by itself."""
    return df._jdf.queryExecution().executedPlan().toString()


def event_line(name, value, ts="2026-03-01T10:00:00.000000Z", user="u-1"):
    fields = ["0001", ts, "app", name, user, "s", "FR", "phone", "ios", "", "/p", "r", "c", "A", "1", "2",
              "200", "EUR", value]
    return ",".join(fields)
