"""Evaluation reports against SQL, and the ROC rules on small hand-made score sets."""

from __future__ import annotations

import random

import pytest

from churnlab.operators import evaluate
from churnlab.plans import evaluation
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.leaderboard, evaluation.LEADERBOARD_SQL),
    (evaluation.churn_verdict, evaluation.CHURN_VERDICT_SQL),
    (evaluation.holdout_evaluation_report, evaluation.HOLDOUT_EVALUATION_REPORT_SQL),
    (evaluation.monitoring_record, evaluation.MONITORING_RECORD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)


def test_tied_scores_auc(spark):
    df = spark.createDataFrame([("r", 0, 0.1), ("r", 1, 0.5), ("r", 0, 0.5), ("r", 1, 0.9)],
                               "run_id string, churn int, p_churn double")
    assert evaluate.roc_auc(df, ["run_id"]).collect()[0]["roc_auc"] == 0.875
    points = sorted(evaluate.roc_points(df, ["run_id"]).collect(), key=lambda r: r["point_index"])
    assert [(r["fpr"], r["tpr"]) for r in points] == [(0, 0), (0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert points[0]["threshold"] == 1.9


def test_one_class_gives_null_area_and_no_curve(spark):
    df = spark.createDataFrame([("r", 0, 0.1), ("r", 0, 0.4)],
                               "run_id string, churn int, p_churn double")
    assert evaluate.roc_auc(df, ["run_id"]).collect()[0]["roc_auc"] is None
    assert evaluate.roc_points(df, ["run_id"]).count() == 0


def test_auc_matches_pair_count_and_approximation(spark):
    rng = random.Random(3)
    rows = [("r", rng.randint(0, 1), round(rng.random(), 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "run_id string, churn int, p_churn double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    exact = evaluate.roc_auc(df, ["run_id"]).collect()[0]["roc_auc"]
    assert abs(exact - wins / (len(pos) * len(neg))) < 1e-12
    approx = evaluate.approx_roc_auc(df, ["run_id"]).collect()[0]["auc_approx"]
    assert abs(approx - exact) <= 0.005


def test_no_positives_metrics(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "churn int, prediction int")
    row = evaluate.with_metrics(evaluate.confusion_counts(df, [])).collect()[0]
    assert (row["accuracy"], row["precision"], row["recall"], row["f1_score"]) == (1, 0, 0, 0)
