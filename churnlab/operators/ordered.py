"""Ordered computations that stay distributed: running sums, exact quantiles, order ranks.

A window ordered over a whole group puts the group on one task.  Here the rows are first cut
into ranges of (group, order key), each range is totalled, the small table of range totals
gives every range its offset, and the running sum is then a window within the range.  Work and
memory per task are bounded by the range size, so a group holding a third of all rows is still
spread over many tasks, and no row meets another by its group alone.

Callers pre-aggregate to one row per distinct (group, key) where ties should count
together (quantiles, ROC points); for row ranks they pass tie-breakers that make the order
total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import shared_dir


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key column.

    Null-safe keys also stop the optimiser from adding not-NULL filters to one side only,
    so the repeated scans of the input stay identical and their shuffles are reused.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    condition = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        condition = term if condition is None else condition & term
    return left.join(renamed, on=condition, how=how).drop(*[f"__r_{k}" for k in keys])


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Used on pre-aggregated tables that several branches of a plan read, so the base table
    behind them is scanned once instead of once per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` cut into ranges of (group, order), each row with the number of its range."""
    shared_dir(df.sparkSession)
    at = df.repartitionByRange(*group, *order).withColumn("__range", F.spark_partition_id())
    # Written once: another run of the sampling could cut the ranges elsewhere.
    return at.checkpoint()


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                 sums: Sequence[str], totals: bool = False) -> DataFrame:
    """Add ``<s>_before``: the sum of ``s`` over earlier rows of the same group.

    With ``totals``, ``<s>_total`` is the sum over the whole group.

    Rows are cut into ranges of (group, order), each for one task, so a large group spans many
    ranges and many small groups share one.  Each range is totalled per group, and the total is
    carried to the next range; what is joined has a row per range and group that meet.  Keys may
    have any type that sorts; NULLs come first unless ``order`` says otherwise.  Equal rows of a
    range are in any order, so ``order`` must be total wherever that matters.
    """
    at = _in_ranges(df, group, order)
    keys = ["__range", *group]
    across = Window.partitionBy(*group).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = at.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums]).select(*keys, *[
        F.coalesce(F.sum(s).over(across), F.lit(0)).alias(f"__carried_{s}") for s in sums], *[
        F.sum(s).over(Window.partitionBy(*group)).alias(f"{s}_total") for s in sums if totals])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return _join_on(at, carried, keys, "left").withColumns({
        f"{s}_before": F.col(f"__carried_{s}") + F.coalesce(F.sum(s).over(within), F.lit(0))
        for s in sums}).drop("__range", *[f"__carried_{s}" for s in sums])


def previous_values(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    value: str) -> DataFrame:
    """Add ``<value>_previous``: the value of the row before in the same group, NULL in the first.

    A range's last value is carried to the next range that holds rows of the group.  ``value``
    may have any type but no NULLs, and ``order`` must be total within a group.
    """
    at = _in_ranges(df, group, order)
    keys = ["__range", *group]
    carried = at.groupBy(*keys).agg(F.max_by(value, F.struct(*order)).alias("__last")).select(
        *keys, F.lag("__last").over(Window.partitionBy(*group).orderBy("__range"))
        .alias("__carried"))
    within = F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    return _join_on(at, carried, keys, "left").withColumn(
        f"{value}_previous", F.coalesce(within, "__carried")).drop("__range", "__carried")


def value_counts(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, count) over non-NULL, non-NaN values; combined map-side before the shuffle."""
    kept = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    return kept.groupBy(group, value).agg(F.count(F.lit(1)).alias("count"))


def quantiles_from_counts(counts: DataFrame, group: str, value: str,
                          probabilities: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles per group from a (group, value, count) table.

    The quantile at fraction p is the value at position p*(n-1) of the ascending values,
    interpolated linearly between the neighbouring order statistics.  Returns group, n and
    one column per named probability.
    """
    ranked = running_sums(counts, [group], [value], ["count"], totals=True).withColumnRenamed(
        "count_total", "n")
    start = F.col("count_before")
    stop = F.col("count_before") + F.col("count")
    aggs = []
    for name, p in probabilities.items():
        position = F.lit(p) * (F.col("n") - 1)
        low, high = F.floor(position), F.ceil(position)
        aggs.append(F.max(F.when((start <= low) & (low < stop), F.col(value)))
                    .alias(f"__{name}_low"))
        aggs.append(F.max(F.when((start <= high) & (high < stop), F.col(value)))
                    .alias(f"__{name}_high"))
        aggs.append(F.max(position - low).alias(f"__{name}_frac"))
    picked = ranked.groupBy(group).agg(F.max("n").alias("n"), *aggs)
    return picked.select(group, "n", *[
        (F.col(f"__{name}_low")
         + (F.col(f"__{name}_high") - F.col(f"__{name}_low")) * F.col(f"__{name}_frac"))
        .alias(name)
        for name in probabilities
    ])
