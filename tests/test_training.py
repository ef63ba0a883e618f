"""The training job on a few fast families, and the prefix rule the tuner relies on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from churnlab.models import boosting
from churnlab.models.boosting import (
    NO_FOLD, GradientBoostClassifier, NewtonBoostClassifier, StumpBoostClassifier,
)


def test_shorter_booster_is_a_prefix(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b), int(a + b + rng.integers(0, 3) > 6)) for a, b in
            zip(rng.integers(0, 8, 200), rng.integers(0, 3, 200))]
    df = spark.createDataFrame(rows, "a int, b int, churn int")
    short = StumpBoostClassifier(featureCols=["a", "b"], numRounds=3).fit(df).tree_list()
    long = StumpBoostClassifier(featureCols=["a", "b"], numRounds=6).fit(df).tree_list()
    assert long[:3] == short


def test_boosters_of_all_folds_match_single_fits(spark):
    rng = np.random.default_rng(4)
    rows = [(int(a), int(b), int(a + b + rng.integers(0, 4) > 7), n % 3) for n, (a, b) in
            enumerate(zip(rng.integers(0, 8, 300), rng.integers(0, 4, 300)))]
    df = spark.createDataFrame(rows, "a int, b int, churn int, fold int")
    for booster in (StumpBoostClassifier, GradientBoostClassifier, NewtonBoostClassifier):
        estimator = booster(featureCols=["a", "b"], numRounds=3)
        rate = estimator.getOrDefault(estimator.learningRate)
        together = estimator.fit_rates(df, [rate], [1, NO_FOLD])
        alone = [estimator.fit(df.where("fold <> 1")), estimator.fit(df)]
        for one, other in zip(together, alone):
            scores = [m.transform(df).select("p_churn").toPandas().p_churn for m in (one, other)]
            assert np.allclose(*scores)


def test_left_out_fold_moves_no_cut(spark):
    rng = np.random.default_rng(6)
    fold = np.arange(600) % 3
    values = rng.normal(size=600) + 50 * (fold == 1)  # the left-out fold lies elsewhere
    df = spark.createDataFrame([(float(v), int(rng.random() < 1 / (1 + np.exp(-v))), int(k))
                                for v, k in zip(values, fold)], "a double, churn int, fold int")
    booster = GradientBoostClassifier(featureCols=["a"], numRounds=2, maxBins=8)
    together = booster.fit_rates(df, [0.1], [1, NO_FOLD])[0]
    assert together.tree_list() == booster.fit(df.where("fold <> 1")).tree_list()


def test_sums_are_added_in_order(spark, monkeypatch):
    arrays = np.random.default_rng(1).normal(size=(40, 3)) * 10.0 ** np.arange(-20, 20)[:, None]
    parts = spark.sparkContext.parallelize(list(arrays), 40)
    size = 6
    want = sum(sum(arrays[n:n + size]) for n in range(0, 40, size))
    assert (boosting.ordered_sum(parts) == want).all()
    monkeypatch.setattr(boosting, "DIRECT_PARTITIONS", 40)
    assert (boosting.ordered_sum(parts) == sum(arrays)).all()
