"""Helpers for comparing a Spark result with a DuckDB reference query.

Rows are compared as multisets after normalising floating-point values to a
relative precision, timestamps to naive UTC and arrays to tuples.
"""

from __future__ import annotations

import datetime as _dt
import math

TABLES = ("event_lines", "basket_lines", "ratings", "points", "point_sample", "links", "friend_edges")


def duckdb_views(tables_dir: str, tables=TABLES):
    """A DuckDB connection with one view per table under ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return _norm(float(v), digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, digits: int = 9, show: int = 5):
    """None when the multisets agree, else a short description of the difference."""
    a, b = normalise(spark_result, digits), normalise(duck_result, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only reference: {only_b}"
