"""Profiling a raw table: schema counts, summary statistics, box plots and outliers.

All columns are profiled by the same few aggregates over the table as it is.  Exact quartiles
come from ``selection``, which narrows a bracket around each instead of sorting or shuffling
values.  What comes back is a row per column, however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlab.functions.codes import missing
from churnlab.operators.selection import number, quantiles

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_REACH = 1.5


def numeric_column_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column): ids, column_name and the value as a double; NaN becomes NULL."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(ids), list(columns), "column_name", "value")
    return long.withColumn(
        "value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")))


def column_inventory(df: DataFrame, counts: dict[str, object] | None = None) -> DataFrame:
    """One row per column: position, column_name, data_type, then the given per-column aggregates.

    ``counts`` maps an output name to a function of (column, data type) giving an aggregate
    expression; all of them are computed in a single pass and turned into rows with inline.
    """
    counts = counts or {}
    dtypes = df.dtypes
    aggs = []
    for i, (c, t) in enumerate(dtypes):
        for name, make in counts.items():
            aggs.append(make(c, t).alias(f"__{name}_{i}"))
    one_row = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(0).alias("__none"))
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(t).alias("data_type"),
                 *[F.col(f"__{name}_{i}").alias(name) for name in counts])
        for i, (c, t) in enumerate(dtypes)
    ]
    return one_row.select(F.inline(F.array(*entries)))


DESCRIPTION = ("column_name string, count bigint, mean double, std double, min double, "
               "p25 double, p50 double, p75 double, max double")
BOX = ("column_name string, q1 double, median double, q3 double, lower_fence double, "
       "upper_fence double, lower_whisker double, upper_whisker double, outliers bigint")


def _per_column(df: DataFrame, columns: Sequence[str], aggregates) -> list[Row]:
    """``aggregates(column)``, a struct, for each column from one pass over ``df``."""
    return list(df.agg(*[aggregates(c).alias(f"c{n}") for n, c in enumerate(columns)]).first())


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column_name."""
    def summary(column: str) -> Column:
        value = number(column)
        return F.struct(F.count(value).alias("count"), F.avg(value).alias("mean"),
                        F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                        F.max(value).alias("max"))

    found = dict(zip(columns, _per_column(df, columns, summary)))
    quartiles = quantiles(df, {c: row["count"] for c, row in found.items()}, QUARTILES)
    return df.sparkSession.createDataFrame(
        [(c, row["count"], row.mean, row.std, row.min, *quartiles[c], row.max)
         for c, row in found.items()], DESCRIPTION)


def fences(quartiles: Sequence[float | None], reach: float = WHISKER_REACH
           ) -> tuple[float | None, float | None]:
    """The lower and the upper fence of a box; None without quartiles."""
    if quartiles[0] is None:
        return None, None
    span = reach * (quartiles[2] - quartiles[0])
    return quartiles[0] - span, quartiles[2] + span


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float | None]]:
    counts = _per_column(df, columns, lambda c: F.count(number(c)))
    return quantiles(df, dict(zip(columns, counts)), QUARTILES)


def box_stats(df: DataFrame, columns: Sequence[str], reach: float = WHISKER_REACH) -> DataFrame:
    """Quartiles, fences, whiskers (clamped to the box) and outlier count per column_name."""
    quartiles = exact_quartiles(df, columns)

    def whiskers(column: str) -> Column:
        value = number(column)
        low, high = map(F.lit, fences(quartiles[column], reach))
        return F.struct(F.min(F.when(value >= low, value)).alias("low"),
                        F.max(F.when(value <= high, value)).alias("high"),
                        F.count_if((value < low) | (value > high)).alias("outliers"))

    rows = []
    for column, row in zip(columns, _per_column(df, columns, whiskers)):
        q1, median, q3 = quartiles[column]
        ends = (None, None) if q1 is None else (min(row.low, q1), max(row.high, q3))
        rows.append((column, q1, median, q3, *fences(quartiles[column], reach), *ends,
                     row.outliers))
    return df.sparkSession.createDataFrame(rows, BOX)


def outlier_rows(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                 reach: float = WHISKER_REACH) -> DataFrame:
    """(ids, column_name, value, lower_fence, upper_fence) of every value beyond its fences.

    The fences are constants of the plan, so rows are filtered where they are read.
    """
    limits = {c: fences(q, reach) for c, q in exact_quartiles(df, columns).items()}
    entries = [F.when((number(c) < low) | (number(c) > high), F.struct(
        F.lit(c).alias("column_name"), number(c).alias("value"), F.lit(low).alias("lower_fence"),
        F.lit(high).alias("upper_fence"))) for c, (low, high) in limits.items() if low is not None]
    if not entries:
        entries = [F.lit(None).cast("struct<column_name:string,value:double,lower_fence:double,"
                                    "upper_fence:double>")]
    return df.select(*ids, F.inline(F.array_compact(F.array(*entries))))


def approx_quartiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a one-pass sketch: each is an actual value within ~1/accuracy of its rank."""
    sketch = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"))
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    span = F.lit(WHISKER_REACH) * (q3 - q1)
    return sketch.select("column_name", q1.alias("q1"), F.col("__q")[1].alias("median"),
                         q3.alias("q3"), (q1 - span).alias("lower_fence"),
                         (q3 + span).alias("upper_fence"))


def null_count(column: str, dtype: str):
    return F.count_if(missing(column, dtype))


def present_count(column: str, dtype: str):
    return F.count_if(~missing(column, dtype))
