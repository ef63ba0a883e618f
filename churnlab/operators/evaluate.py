"""Evaluating predictions: confusion counts, the four metrics, ROC points and area.

All metrics of a scoring run come from one aggregate over its rows.  ROC work first
collapses rows to one row per distinct score (tied scores form one point), then uses the
distributed running sums of ``ordered`` so a run with billions of rows never lands on a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.codes import ratio
from churnlab.operators.ordered import running_sums

CELLS = [("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1)]


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "churn",
                     prediction: str = "prediction") -> DataFrame:
    """by columns, n, tp, fp, tn, fn (positive class 1) in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from count columns; a zero denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = F.col("n") if "n" in counts.columns else tp + fp + tn + fn
    return counts.withColumns({
        "accuracy": ratio(tp + tn, n),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1_score": ratio(2 * tp, 2 * tp + fp + fn),
    })


def confusion_cells(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, zero-filled."""
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.lit(name).alias("cell"), F.col(name).cast("bigint").alias("rows"))
        for name, a, p in CELLS
    ])
    return counts.select(*by, F.inline(cells))


def score_counts(df: DataFrame, by: Sequence[str], label: str = "churn",
                 score: str = "p_churn") -> DataFrame:
    """One row per (group, distinct score): positives and negatives holding that score."""
    y = F.col(label)
    return df.where(y.isNotNull()).groupBy(*by, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "churn",
            score: str = "p_churn") -> DataFrame:
    """Exact trapezoid area under the ROC curve per group; NULL when a class is absent.

    Equals the share of (positive, negative) pairs where the positive scores higher, ties
    counting one half: each distinct score adds neg * (positives above + pos / 2).
    """
    counts = score_counts(df, by, label, score)
    above = running_sums(counts, by, [F.desc(score)], ["pos"])
    area = above.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("pos_before") + F.col("pos") / 2.0)).alias("__pairs"),
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"))
    return area.select(
        *by,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.col("__pairs") / (F.col("__p") * F.col("__n"))).alias("roc_auc"))


def approx_roc_auc(df: DataFrame, by: Sequence[str], label: str = "churn",
                   score: str = "p_churn", buckets: int = 100000) -> DataFrame:
    """ROC area from scores rounded into ``buckets`` equal-width buckets of [0, 1].

    The bucket table per group has at most ``buckets`` rows whatever the data size, so the
    running sum is a bounded window; pairs inside one bucket count one half.
    """
    y = F.col(label)
    bucket = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)),
                     F.lit(buckets - 1)).cast("int")
    hist = df.where(y.isNotNull()).groupBy(*by, bucket.alias("__bucket")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    above = Window.partitionBy(*by).orderBy(F.col("__bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.withColumn("pos_before", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    area = hist.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("pos_before") + F.col("pos") / 2.0)).alias("__pairs"),
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"))
    return area.select(
        *by,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.col("__pairs") / (F.col("__p") * F.col("__n"))).alias("auc_approx"))


def roc_points(df: DataFrame, by: Sequence[str], label: str = "churn",
               score: str = "p_churn", drop_intermediate: bool = True) -> DataFrame:
    """ROC curve per group: point_index, threshold, fpr, tpr, starting at (0, 0).

    Candidates are the distinct scores in falling order; with ``drop_intermediate`` an
    interior candidate is dropped when the counts step by the same amount into it and out
    of it (both second differences zero).  Groups lacking either class give no rows.
    """
    counts = score_counts(df, by, label, score).withColumn("__one", F.lit(1))
    ranked = running_sums(counts, by, [F.desc(score)], ["pos", "neg", "__one"], totals=True)
    ranked = ranked.where("pos_total > 0 AND neg_total > 0").select(
        *by, F.col(score).alias("threshold"), "pos", "neg",
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
        F.col("__one_before").alias("candidate"), F.col("pos_total").alias("positives"),
        F.col("neg_total").alias("negatives"))
    if drop_intermediate:
        following = ranked.select(
            *by, (F.col("candidate") - 1).alias("candidate"),
            F.col("pos").alias("__next_pos"), F.col("neg").alias("__next_neg"))
        ranked = ranked.join(following, on=[*by, "candidate"], how="left")
        same_step = (F.col("pos") == F.col("__next_pos")) & (F.col("neg") == F.col("__next_neg"))
        kept = ranked.where((F.col("candidate") == 0) | F.col("__next_pos").isNull()
                            | ~same_step)
    else:
        kept = ranked
    kept = kept.withColumn("__kept", F.lit(1))
    indexed = running_sums(kept, by, ["candidate"], ["__kept"])
    points = indexed.select(
        *by, (F.col("__kept_before") + 1).cast("int").alias("point_index"),
        F.col("threshold").cast("double").alias("threshold"),
        (F.col("fp") / F.col("negatives")).alias("fpr"),
        (F.col("tp") / F.col("positives")).alias("tpr"))
    starts = ranked.where(F.col("candidate") == 0).select(
        *by, F.lit(0).alias("point_index"),
        (F.col("threshold") + 1).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return starts.unionByName(points)


def rank_by(df: DataFrame, metric: str, tie: str, name: str = "rank") -> DataFrame:
    """1-based rank by falling ``metric``, ties by ``tie`` ascending.

    Used on per-model or per-run summaries, whose row count is the number of models.
    """
    order = Window.orderBy(F.col(metric).desc(), F.col(tie).asc())
    return df.withColumn(name, F.row_number().over(order))
