"""Holdout evaluation: metrics, confusion cells, ROC, leaderboard and monitoring rows.

Inputs are the scores written by scoring runs on the test customers (one row per run and
customer); rows whose actual label is unknown are left out of every measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.codes import ratio
from churnlab.operators import evaluate
from churnlab.operators.segments import attach_totals
from churnlab.plans.common import cleaned
from churnlab.session import scratch_path
from churnlab.sources.sinks import append_parquet
from churnlab.sources.tables import HOLDOUT_SCORES, read_table

DEFAULT_RUN_DATE = "2026-06-30"

MONITORING_COLUMNS = [
    "date", "model_name", "accuracy", "precision", "recall", "f1_score", "tp", "fp", "tn",
    "fn", "actual_ratio", "predicted_ratio", "test_sample_size", "train_sample_size",
]


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOLDOUT_SCORES).where(F.col("churn").isNotNull())


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each scoring run."""
    counts = evaluate.confusion_counts(labelled_scores(spark, root), ["run_id", "model_name"])
    return evaluate.with_metrics(counts).select(
        "run_id", "model_name", "accuracy", "precision", "recall", "f1_score")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Four (actual, predicted) cells per scoring run, zero-filled."""
    counts = evaluate.confusion_counts(labelled_scores(spark, root), ["run_id"])
    return evaluate.confusion_cells(counts, ["run_id"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per scoring run, interior collinear points dropped."""
    return evaluate.roc_points(labelled_scores(spark, root), ["run_id"])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under each scoring run's ROC curve."""
    return evaluate.roc_auc(labelled_scores(spark, root), ["run_id", "model_name"])


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Bucketed ROC area per scoring run, within 0.005 of the exact area in practice."""
    return evaluate.approx_roc_auc(labelled_scores(spark, root), ["run_id"])


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by falling test F1 (ties by name) with their four metrics."""
    counts = evaluate.confusion_counts(labelled_scores(spark, root), ["model_name"])
    board = evaluate.rank_by(evaluate.with_metrics(counts), "f1_score", "model_name")
    return board.select("rank", "model_name", "accuracy", "precision", "recall", "f1_score")


def churn_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Customer-facing verdict of each logged prediction: churn or stay."""
    scores = read_table(spark, root, HOLDOUT_SCORES)
    return scores.select(
        "run_id", "customer_id",
        F.when(F.col("prediction") == 1, F.lit("churn")).otherwise(F.lit("stay"))
        .alias("verdict"))


def monitoring_rows(scores: DataFrame, train_rows: DataFrame, run_date: str) -> DataFrame:
    """One monitoring-log row per model from labelled scores and the cleaned training rows."""
    counts = evaluate.with_metrics(evaluate.confusion_counts(scores, ["model_name"]))
    sizes = train_rows.agg(F.count(F.lit(1)).alias("train_sample_size"))
    rows = attach_totals(counts, sizes)
    return rows.select(
        F.lit(dt.date.fromisoformat(run_date)).alias("date"), "model_name",
        "accuracy", "precision", "recall", "f1_score", "tp", "fp", "tn", "fn",
        ratio(F.col("tp") + F.col("fn"), F.col("n")).alias("actual_ratio"),
        ratio(F.col("tp") + F.col("fp"), F.col("n")).alias("predicted_ratio"),
        F.col("n").alias("test_sample_size"), "train_sample_size")


def read_monitoring_partition(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    table = spark.read.parquet(path).withColumn("date", F.col("date").cast("date"))
    return table.where(F.col("date") == F.lit(dt.date.fromisoformat(run_date)))


def monitoring_record(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                      monitoring_path: str | None = None) -> DataFrame:
    """Build this run's monitoring rows, append them to the date-partitioned log, read back."""
    path = monitoring_path or scratch_path(spark, "monitoring")
    rows = monitoring_rows(labelled_scores(spark, root), cleaned(spark, root), run_date)
    append_parquet(rows, path, partition_by=["date"])
    return read_monitoring_partition(spark, path, run_date).select(*MONITORING_COLUMNS)


def holdout_evaluation_report(spark: SparkSession, root: str,
                              run_date: str = DEFAULT_RUN_DATE,
                              monitoring_path: str | None = None) -> DataFrame:
    """Per scoring run: counts, metrics, ROC area, class ratios and F1 rank.

    As a side effect the run's monitoring rows (one per model) are appended to the
    monitoring table under ``run_date``.
    """
    scores = labelled_scores(spark, root)
    counts = evaluate.with_metrics(evaluate.confusion_counts(scores, ["run_id", "model_name"]))
    areas = evaluate.roc_auc(scores, ["run_id"])
    report = counts.join(areas, on="run_id", how="left").withColumns({
        "actual_ratio": ratio(F.col("tp") + F.col("fn"), F.col("n")),
        "predicted_ratio": ratio(F.col("tp") + F.col("fp"), F.col("n")),
    })
    report = evaluate.rank_by(report, "f1_score", "model_name", "f1_rank")
    path = monitoring_path or scratch_path(spark, "monitoring")
    append_parquet(monitoring_rows(scores, cleaned(spark, root), run_date), path,
                   partition_by=["date"])
    return report.select(
        "run_id", "model_name", "n", "tp", "fp", "tn", "fn", "accuracy", "precision",
        "recall", "f1_score", "roc_auc", "actual_ratio", "predicted_ratio",
        F.col("f1_rank").cast("int").alias("f1_rank"))


_COUNTS_CTE = """
WITH counts AS (
  SELECT run_id, model_name, COUNT(*) AS n,
         COUNT_IF(churn = 1 AND prediction = 1) AS tp, COUNT_IF(churn = 0 AND prediction = 1) AS fp,
         COUNT_IF(churn = 0 AND prediction = 0) AS tn, COUNT_IF(churn = 1 AND prediction = 0) AS fn
  FROM holdout_scores WHERE churn IS NOT NULL GROUP BY run_id, model_name
), metrics AS (
  SELECT *, COALESCE((tp + tn) / NULLIF(n, 0), 0) AS accuracy,
         COALESCE(tp / NULLIF(tp + fp, 0), 0) AS precision,
         COALESCE(tp / NULLIF(tp + fn, 0), 0) AS recall,
         COALESCE(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1_score
  FROM counts
), score_counts AS (
  SELECT run_id, p_churn, COUNT_IF(churn = 1) AS pos, COUNT_IF(churn = 0) AS neg
  FROM holdout_scores WHERE churn IS NOT NULL GROUP BY run_id, p_churn
), areas AS (
  SELECT run_id, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                      THEN SUM(neg * (above + pos / 2.0)) / (SUM(pos) * SUM(neg)) END AS roc_auc
  FROM (SELECT *, COALESCE(SUM(pos) OVER (PARTITION BY run_id ORDER BY p_churn DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
        FROM score_counts)
  GROUP BY run_id
)
"""

CLASSIFICATION_METRICS_SQL = _COUNTS_CTE + """
SELECT run_id, model_name, accuracy, precision, recall, f1_score FROM metrics
"""

CONFUSION_MATRIX_SQL = _COUNTS_CTE + """
SELECT run_id, actual, predicted, cell, "rows" FROM (
  SELECT run_id, 0 AS actual, 0 AS predicted, 'tn' AS cell, tn AS "rows" FROM counts
  UNION ALL SELECT run_id, 0, 1, 'fp', fp FROM counts
  UNION ALL SELECT run_id, 1, 0, 'fn', fn FROM counts
  UNION ALL SELECT run_id, 1, 1, 'tp', tp FROM counts)
"""

ROC_AUC_SQL = _COUNTS_CTE + """
SELECT m.run_id, m.model_name, a.roc_auc FROM metrics m JOIN areas a USING (run_id)
"""

ROC_CURVE_SQL = _COUNTS_CTE + """
, totals AS (
  SELECT run_id, SUM(pos) AS positives, SUM(neg) AS negatives FROM score_counts
  GROUP BY run_id HAVING SUM(pos) > 0 AND SUM(neg) > 0
), candidates AS (
  SELECT s.run_id, p_churn, pos, neg, positives, negatives,
         SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         ROW_NUMBER() OVER (PARTITION BY s.run_id ORDER BY p_churn DESC) AS i,
         LEAD(pos) OVER (PARTITION BY s.run_id ORDER BY p_churn DESC) AS next_pos,
         LEAD(neg) OVER (PARTITION BY s.run_id ORDER BY p_churn DESC) AS next_neg
  FROM score_counts s JOIN totals t USING (run_id)
  WINDOW w AS (PARTITION BY s.run_id ORDER BY p_churn DESC ROWS UNBOUNDED PRECEDING)
), kept AS (
  SELECT * FROM candidates
  WHERE i = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg)
)
SELECT run_id, 0 AS point_index, MAX(p_churn) + 1 AS threshold, 0.0::DOUBLE AS fpr,
       0.0::DOUBLE AS tpr
FROM candidates GROUP BY run_id
UNION ALL
SELECT run_id, CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY p_churn DESC) AS INTEGER),
       p_churn, fp / negatives, tp / positives
FROM kept
"""

LEADERBOARD_SQL = """
WITH counts AS (
  SELECT model_name, COUNT(*) AS n,
         COUNT_IF(churn = 1 AND prediction = 1) AS tp, COUNT_IF(churn = 0 AND prediction = 1) AS fp,
         COUNT_IF(churn = 0 AND prediction = 0) AS tn, COUNT_IF(churn = 1 AND prediction = 0) AS fn
  FROM holdout_scores WHERE churn IS NOT NULL GROUP BY model_name
), metrics AS (
  SELECT model_name, COALESCE((tp + tn) / NULLIF(n, 0), 0) AS accuracy,
         COALESCE(tp / NULLIF(tp + fp, 0), 0) AS precision,
         COALESCE(tp / NULLIF(tp + fn, 0), 0) AS recall,
         COALESCE(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1_score
  FROM counts
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f1_score DESC, model_name) AS INTEGER) AS rank,
       model_name, accuracy, precision, recall, f1_score
FROM metrics
"""

CHURN_VERDICT_SQL = """
SELECT run_id, customer_id, CASE WHEN prediction = 1 THEN 'churn' ELSE 'stay' END AS verdict
FROM holdout_scores
"""

HOLDOUT_EVALUATION_REPORT_SQL = _COUNTS_CTE + """
SELECT m.run_id, model_name, n, tp, fp, tn, fn, accuracy, precision, recall, f1_score,
       a.roc_auc, COALESCE((tp + fn) / NULLIF(n, 0), 0) AS actual_ratio,
       COALESCE((tp + fp) / NULLIF(n, 0), 0) AS predicted_ratio,
       CAST(ROW_NUMBER() OVER (ORDER BY f1_score DESC, model_name) AS INTEGER) AS f1_rank
FROM metrics m LEFT JOIN areas a USING (run_id)
"""

MONITORING_RECORD_SQL = (
    "WITH cleaned_train AS (SELECT DISTINCT age, gender, tenure, usage_frequency,\n"
    "  support_calls, payment_delay, subscription_type, contract_length, total_spend,\n"
    "  last_interaction, churn FROM churn_train_raw\n"
    "  WHERE age IS NOT NULL AND gender IS NOT NULL AND tenure IS NOT NULL\n"
    "    AND usage_frequency IS NOT NULL AND support_calls IS NOT NULL\n"
    "    AND payment_delay IS NOT NULL AND subscription_type IS NOT NULL\n"
    "    AND contract_length IS NOT NULL AND total_spend IS NOT NULL\n"
    "    AND NOT isnan(total_spend) AND last_interaction IS NOT NULL AND churn IS NOT NULL),\n"
    "counts AS (\n"
    "  SELECT model_name, COUNT(*) AS n,\n"
    "         COUNT_IF(churn = 1 AND prediction = 1) AS tp,\n"
    "         COUNT_IF(churn = 0 AND prediction = 1) AS fp,\n"
    "         COUNT_IF(churn = 0 AND prediction = 0) AS tn,\n"
    "         COUNT_IF(churn = 1 AND prediction = 0) AS fn\n"
    "  FROM holdout_scores WHERE churn IS NOT NULL GROUP BY model_name)\n"
    "SELECT DATE '" + DEFAULT_RUN_DATE + "' AS date, model_name,\n"
    "       COALESCE((tp + tn) / NULLIF(n, 0), 0) AS accuracy,\n"
    "       COALESCE(tp / NULLIF(tp + fp, 0), 0) AS precision,\n"
    "       COALESCE(tp / NULLIF(tp + fn, 0), 0) AS recall,\n"
    "       COALESCE(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1_score,\n"
    "       tp, fp, tn, fn, (tp + fn) / n AS actual_ratio, (tp + fp) / n AS predicted_ratio,\n"
    "       n AS test_sample_size, (SELECT COUNT(*) FROM cleaned_train) AS train_sample_size\n"
    "FROM counts"
)
