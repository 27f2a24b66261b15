"""Column expressions for parsing and cleaning raw text fields.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity and text are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally signed base-10 integer.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"

# ISO-8601 date-time with seconds, optional fraction and a UTC offset or Z.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def split_plain(col: Column | str, sep: str = ",") -> Column:
    """Split on every separator with no quoting, keeping empty trailing fields."""
    return F.split(F.col(col) if isinstance(col, str) else col, sep, -1)


def clean_key(col: Column | str) -> Column:
    """Normalise a free-text name so that case, punctuation and spacing do not matter.

    Hyphens and ASCII apostrophes are deleted; every other character that is not
    an ASCII letter, digit or underscore (non-ASCII characters included) becomes a
    space; letters are lower-cased; runs of spaces collapse and the ends are trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, "[-']", "")
    c = F.regexp_replace(c, "[^A-Za-z0-9_]", " ")
    c = F.lower(c)
    c = F.regexp_replace(c, " {2,}", " ")
    return F.trim(c)


def parse_decimal(col: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def parse_iso_timestamp(col: Column | str) -> Column:
    """An ISO-8601 timestamp with an explicit UTC offset, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp"))


def round_half_up(col: Column | str) -> Column:
    """Round to the nearest integer with halves going up (-2.5 gives -2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c + F.lit(0.5)).cast("double")


def utc_day(timestamp: str) -> Column:
    """Calendar day of a timestamp column in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
