"""Column expressions for fixed category codes, indicators and safe ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordinal_code(column: str | Column, levels: Sequence[str]) -> Column:
    """Position of the value in `levels` (exact match), NULL for anything else."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, level in enumerate(levels):
        expr = (F.when(c == F.lit(level), F.lit(code)) if expr is None
                else expr.when(c == F.lit(level), F.lit(code)))
    return expr.otherwise(F.lit(None)).cast("int")


def indicator(column: str, level: str) -> Column:
    """1 when the value equals `level` exactly, else 0 (unknown and variant spellings give 0)."""
    return F.when(F.col(column) == F.lit(level), F.lit(1)).otherwise(F.lit(0)).cast("int")


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level.lower()}"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def missing(column: str, dtype: str) -> Column:
    """NULL, or NaN for a floating column."""
    c = F.col(column)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalize_channel(column: str | Column) -> Column:
    """Trim, lower-case and turn '-' into '_' so spelling variants of a channel agree."""
    c = F.col(column) if isinstance(column, str) else column
    return F.translate(F.lower(F.trim(c)), "-", "_")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(column: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(column: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    c = F.col(column) if isinstance(column, str) else column
    hour = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))
