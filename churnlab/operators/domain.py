"""Domain checks: which columns of a row break the allowed ranges and category lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.schema import ATTRIBUTE_RANGES, CATEGORY_LEVELS


def range_violation(column: str, low: float | None, high: float | None,
                    floating: bool = False) -> Column:
    """True when the value is NULL, NaN (floating columns) or outside [low, high]."""
    c = F.col(column)
    broken = c.isNull()
    if floating:
        broken = broken | F.isnan(c)
    if low is not None:
        broken = broken | (c < F.lit(low))
    if high is not None:
        broken = broken | (c > F.lit(high))
    return broken


def level_violation(column: str, levels: Sequence) -> Column:
    """True when the value is NULL or not exactly one of ``levels``."""
    c = F.col(column)
    return c.isNull() | ~c.isin(*levels)


def violations(df: DataFrame, ranges: Mapping[str, tuple] | None = None,
               levels: Mapping[str, Sequence] | None = None,
               label: str | None = "churn") -> Column:
    """Array of the violated column names, in table order (empty when the row is valid)."""
    ranges = ATTRIBUTE_RANGES if ranges is None else ranges
    levels = dict(CATEGORY_LEVELS if levels is None else levels)
    if label:
        levels[label] = [0, 1]
    types = dict(df.dtypes)
    flags = []
    for column in df.columns:
        if column in ranges:
            low, high = ranges[column]
            broken = range_violation(column, low, high, types[column] in ("double", "float"))
        elif column in levels:
            broken = level_violation(column, levels[column])
        else:
            continue
        flags.append(F.when(broken, F.lit(column)))
    return F.array_compact(F.array(*flags))
