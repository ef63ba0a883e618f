"""Calibrated scores against the definition of the least-squares rising fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import calibrate
from churnlab.plans.score_analysis import calibrated_scores
from tests.conftest import sf_dir


def rising_fit(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores and their fit: the largest of the least means of all runs around each."""
    at, place = np.unique(scores, return_inverse=True)
    rows, positive = np.bincount(place), np.bincount(place, labels)
    total, found = np.cumsum([0, *rows]), np.cumsum([0, *positive])
    n = len(at)
    mean = np.array([[(found[b + 1] - found[a]) / (total[b + 1] - total[a]) if b >= a else np.inf
                      for b in range(n)] for a in range(n)])
    return at, np.array([max(mean[a, i:].min() for a in range(i + 1)) for i in range(n)])


def test_small_example():
    steps = calibrate.pooled([(0.2, 0.2, 1, 1), (0.4, 0.4, 0, 1), (0.6, 0.6, 1, 1)])
    values = calibrate.fitted(steps, np.array([0.0, 0.2, 0.4, 0.5, 0.6, 1.0]))
    assert values.tolist() == [0.5, 0.5, 0.5, 0.75, 1.0, 1.0]


@pytest.mark.parametrize("scale,task_rows", [("sf0.001", 100), ("odd", 500_000)])
def test_report_is_the_rising_fit_of_other_folds(spark, data_root, monkeypatch, scale, task_rows):
    monkeypatch.setattr(calibrate, "TASK_ROWS", task_rows)
    root = sf_dir(data_root, scale)
    scores = spark.read.parquet(f"{root}/holdout_scores.parquet").toPandas()
    got = calibrated_scores(spark, root).toPandas()
    assert len(got) == len(scores) and list(got.columns) == [
        "run_id", "customer_id", "model_name", "fold", "p_churn", "p_calibrated"]
    for (run, fold), rows in list(got.groupby(["run_id", "fold"]))[:9]:
        known = scores[(scores.run_id == run) & (scores.customer_id % 3 != fold)
                       & scores.churn.notna()]
        want = np.interp(rows.p_churn, *rising_fit(known.p_churn.to_numpy(),
                                                   known.churn.to_numpy(float)))
        assert np.allclose(rows.p_calibrated, want, atol=1e-12)
        ordered = rows.sort_values("p_churn").p_calibrated.to_numpy()
        assert (np.diff(ordered) >= 0).all()


def test_gaps_shrink(spark, data_root):
    root = sf_dir(data_root, "sf0.1")
    labels = spark.read.parquet(f"{root}/holdout_scores.parquet").where("churn IS NOT NULL")
    both = calibrated_scores(spark, root).join(
        labels.select("run_id", "customer_id", "churn"), ["run_id", "customer_id"])

    def gap(score: str) -> float:
        bands = both.groupBy("run_id", F.floor(F.col(score) * 10).alias("band")).agg(
            F.count(F.lit(1)).alias("n"), F.abs(F.avg(score) - F.avg("churn")).alias("gap"))
        return bands.agg(F.sum(F.col("n") * F.col("gap")) / F.sum("n")).first()[0]

    assert gap("p_calibrated") < gap("p_churn")


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("a", 0.5)], "g string, s double")
    counts = spark.createDataFrame([], "g string, s double, pos bigint, neg bigint")
    assert calibrate.calibrate(df, counts, ["g"], "s", "p").first().p is None
