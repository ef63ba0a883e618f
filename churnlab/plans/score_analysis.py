"""Closer looks at logged holdout scores: calibration, cut-offs and customer segments.

As in the other evaluation reports, rows whose actual label is unknown are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.codes import ratio
from churnlab.operators import evaluate
from churnlab.operators.calibrate import calibrate
from churnlab.operators.ordered import running_sums
from churnlab.plans.evaluation import labelled_scores
from churnlab.sources.tables import CHURN_TEST_RAW, HOLDOUT_SCORES, read_raw, read_table

BANDS = 10
SEGMENT_ATTRIBUTES = ["gender", "subscription_type", "contract_length"]


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against actual churn share in ten bands of each run's probabilities.

    A positive gap means that the model predicts too little churn.
    """
    edges = F.array(*[F.lit(n / BANDS) for n in range(1, BANDS)])
    band = F.size(F.filter(edges, lambda edge: edge <= F.col("p_churn")))
    banded = labelled_scores(spark, root).withColumn("band", band)
    return banded.groupBy("run_id", "band", "model_name").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("p_churn").alias("mean_score"),
        F.avg("churn").alias("churn_rate"),
    ).select("run_id", "band", "model_name", "customers", "mean_score", "churn_rate",
             (F.col("churn_rate") - F.col("mean_score")).alias("gap"))


CALIBRATION_FOLDS = 3


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every logged score as a probability learnt from the customers of the other folds."""
    fold = F.pmod("customer_id", F.lit(CALIBRATION_FOLDS)).cast("int")
    scores = read_table(spark, root, HOLDOUT_SCORES).select(
        "run_id", "customer_id", "model_name", fold.alias("fold"), "p_churn", "churn")
    counts = evaluate.score_counts(scores, ["run_id", "fold"])
    others = F.array_remove(F.array(*map(F.lit, range(CALIBRATION_FOLDS))), F.col("fold"))
    learnt = counts.withColumn("fold", F.explode(others)).groupBy("run_id", "fold", "p_churn").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return calibrate(scores.drop("churn"), learnt, ["run_id", "fold"], "p_churn", "p_calibrated")


#: The statistic of equally good runs exceeds this in one comparison of twenty.
LUCK_LIMIT = 3.841


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Whether one run is better than another on the customers that both scored.

    Customers on whom the same runs are right are counted together first, so pairs of runs are
    formed for each such pattern and not for each customer.
    """
    scores = labelled_scores(spark, root).select(
        "customer_id", F.struct("run_id", "model_name", (F.col("prediction") == F.col("churn"))
                                .alias("right")).alias("run"))
    patterns = scores.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("run")).alias("runs")).groupBy("runs").agg(
            F.count(F.lit(1)).alias("customers"))
    pairs = patterns.select("runs", "customers", F.posexplode("runs").alias("at", "a")).select(
        "customers", "a", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("b"))

    def only(right: str, wrong: str) -> Column:
        return F.sum(F.when(F.col(f"{right}.right") & ~F.col(f"{wrong}.right"), F.col("customers"))
                     .otherwise(0))

    counts = pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")).agg(
            F.sum("customers").alias("customers"), only("a", "b").alias("a_only_right"),
            only("b", "a").alias("b_only_right"))
    gap = F.col("a_only_right") - F.col("b_only_right")
    statistic = ratio(gap * gap, F.col("a_only_right") + F.col("b_only_right"))
    return counts.withColumns({"accuracy_gap": gap / F.col("customers"), "statistic": statistic,
                               "differs": statistic > LUCK_LIMIT})


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The cut-off of each run with the highest F1, beside the F1 of the logged classes.

    Rows are collapsed to distinct scores first, and running sums over these are spread over
    ranges, so no run has to fit into one task.  Of tied cut-offs the highest wins.
    """
    scores = labelled_scores(spark, root)
    counts = evaluate.score_counts(scores, ["run_id"])
    logged = evaluate.with_metrics(evaluate.confusion_counts(scores, ["run_id", "model_name"]))
    runs = logged.select("run_id", "model_name", (F.col("tp") + F.col("fn")).alias("churners"),
                         F.col("f1_score").alias("logged_f1"))
    ranked = running_sums(counts, ["run_id"], [F.desc("p_churn")], ["pos", "neg"])
    tp = F.col("pos_before") + F.col("pos")
    flagged = tp + F.col("neg_before") + F.col("neg")
    at = ranked.join(F.broadcast(runs.select("run_id", "churners")), "run_id").select(
        "run_id", ratio(2 * tp, flagged + F.col("churners")).alias("f1_score"),
        F.col("p_churn").alias("threshold"), flagged.alias("flagged"),
        ratio(tp, flagged).alias("precision"), ratio(tp, F.col("churners")).alias("recall"))
    best = at.groupBy("run_id").agg(F.max(F.struct(
        "f1_score", "threshold", "flagged", "precision", "recall")).alias("best"))
    return best.join(runs, "run_id").select(
        "run_id", "model_name", "best.threshold", "best.flagged", "best.precision",
        "best.recall", "best.f1_score", "logged_f1")


def holdout_segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of each run within every gender, subscription type and contract length.

    A customer whose raw rows disagree on an attribute, or have none, counts as NULL there.
    """
    raw = read_raw(spark, root, CHURN_TEST_RAW)
    agreed = raw.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(*[
        F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in SEGMENT_ATTRIBUTES])
    scores = labelled_scores(spark, root)
    joined = scores.join(agreed, scores["customer_id"] == agreed["customerid"], "left")
    segments = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value"))
                         for c in SEGMENT_ATTRIBUTES])
    counts = evaluate.confusion_counts(
        joined.select("run_id", "model_name", "churn", "prediction", F.inline(segments)),
        ["run_id", "model_name", "attribute", "value"])
    return evaluate.with_metrics(counts).select(
        "run_id", "model_name", "attribute", "value", F.col("n").alias("customers"),
        ratio(F.col("tp") + F.col("fn"), F.col("n")).alias("actual_ratio"),
        ratio(F.col("tp") + F.col("fp"), F.col("n")).alias("predicted_ratio"),
        "accuracy", "precision", "recall", "f1_score")


SCORE_CALIBRATION_SQL = """
SELECT run_id, CAST(list_sum([CAST(p_churn >= n / 10.0::DOUBLE AS INT) FOR n IN range(1, 10)])
         AS INT) AS band,
       ANY_VALUE(model_name) AS model_name, COUNT(*) AS customers, AVG(p_churn) AS mean_score,
       AVG(churn) AS churn_rate, AVG(churn) - AVG(p_churn) AS gap
FROM holdout_scores WHERE churn IS NOT NULL GROUP BY 1, 2
"""

BEST_F1_THRESHOLD_SQL = """
WITH known AS (SELECT * FROM holdout_scores WHERE churn IS NOT NULL),
runs AS (
  SELECT run_id, ANY_VALUE(model_name) AS model_name, SUM(churn) AS churners,
         COALESCE(2.0 * SUM(churn * prediction) / NULLIF(SUM(churn) + SUM(prediction), 0), 0)
           AS logged_f1
  FROM known GROUP BY run_id),
cuts AS (
  SELECT DISTINCT run_id, p_churn AS threshold,
         COUNT(*) OVER above AS flagged, SUM(churn) OVER above AS tp
  FROM known WINDOW above AS (PARTITION BY run_id ORDER BY p_churn DESC)),
rated AS (
  SELECT *, COALESCE(2.0 * tp / NULLIF(flagged + churners, 0), 0) AS f1_score
  FROM cuts JOIN runs USING (run_id))
SELECT run_id, model_name, threshold, flagged, tp / flagged AS precision,
       COALESCE(tp / NULLIF(churners, 0), 0.0) AS recall, f1_score, logged_f1
FROM rated
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY f1_score DESC, threshold DESC) = 1
"""

HOLDOUT_SEGMENT_METRICS_SQL = """
WITH agreed AS (
  SELECT customerid,
         CASE WHEN MIN(gender) = MAX(gender) THEN MIN(gender) END AS gender,
         CASE WHEN MIN(subscription_type) = MAX(subscription_type)
              THEN MIN(subscription_type) END AS subscription_type,
         CASE WHEN MIN(contract_length) = MAX(contract_length)
              THEN MIN(contract_length) END AS contract_length
  FROM churn_test_raw WHERE customerid IS NOT NULL GROUP BY customerid),
joined AS (
  SELECT h.*, a.gender, a.subscription_type, a.contract_length
  FROM holdout_scores h LEFT JOIN agreed a ON a.customerid = h.customer_id
  WHERE churn IS NOT NULL),
long AS (
  SELECT run_id, model_name, churn, prediction, 'gender' AS attribute, gender AS value FROM joined
  UNION ALL SELECT run_id, model_name, churn, prediction, 'subscription_type', subscription_type
  FROM joined
  UNION ALL SELECT run_id, model_name, churn, prediction, 'contract_length', contract_length
  FROM joined)
SELECT run_id, model_name, attribute, value, COUNT(*) AS customers,
       AVG(churn) AS actual_ratio, AVG(prediction) AS predicted_ratio,
       AVG(CAST(churn = prediction AS INT)) AS accuracy,
       COALESCE(SUM(churn * prediction) / NULLIF(SUM(prediction), 0), 0.0) AS precision,
       COALESCE(SUM(churn * prediction) / NULLIF(SUM(churn), 0), 0.0) AS recall,
       COALESCE(2.0 * SUM(churn * prediction) / NULLIF(SUM(churn) + SUM(prediction), 0), 0.0)
         AS f1_score
FROM long GROUP BY run_id, model_name, attribute, value
"""

PAIRED_MODEL_COMPARISON_SQL = """
WITH s AS (SELECT run_id, model_name, customer_id, CAST(prediction = churn AS INTEGER) AS ok
           FROM holdout_scores WHERE churn IS NOT NULL),
p AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.model_name AS model_a,
             b.model_name AS model_b, COUNT(*) AS customers,
             COUNT_IF(a.ok > b.ok) AS a_only_right, COUNT_IF(a.ok < b.ok) AS b_only_right
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.run_id < b.run_id
      GROUP BY ALL),
d AS (SELECT *, (a_only_right - b_only_right) / customers AS accuracy_gap,
             CASE WHEN a_only_right + b_only_right = 0 THEN 0.0
                  ELSE (a_only_right - b_only_right) ** 2 / (a_only_right + b_only_right) END
               AS statistic FROM p)
SELECT *, statistic > 3.841 AS differs FROM d
"""
