"""Model reports: SQL where the answer is a formula, NumPy solutions, laws and quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from churnlab.functions.schema import ONEHOT_FEATURES
from churnlab.models.boosting import (
    Bins, GradientBoostClassifier, NewtonBoostClassifier, StumpBoostClassifier, few_values,
    ordered_sum, quantile_edges, training_blocks,
)
from churnlab.operators.evaluate import roc_auc
from churnlab.plans import models
from churnlab.plans.common import onehot_rows
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (models.gaussian_nb, models.GAUSSIAN_NB_SQL),
    (models.naive_bayes_predict, models.NAIVE_BAYES_PREDICT_SQL),
    (models.model_signature, models.MODEL_SIGNATURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql, rel=1e-7)


def _scaled_matrix(spark, root):
    pdf = onehot_rows(spark, root).toPandas()
    x = pdf[ONEHOT_FEATURES].to_numpy(dtype=float)
    std = x.std(axis=0)
    std[std == 0] = 1.0
    return (x - x.mean(axis=0)) / std, pdf["churn"].to_numpy(dtype=float)


def _newton_logistic(x, y, c):
    """Exact minimiser of 0.5||w||^2 + C * sum(weight * logloss) by Newton steps."""
    n = len(y)
    weight = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    a = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(a.shape[1])
    penalty = np.eye(a.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = penalty @ beta + c * a.T @ (weight * (p - y))
        hess = penalty + c * (a.T * (weight * p * (1 - p))) @ a
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_regression_matches_newton_solution(spark, data_root):
    root = sf_dir(data_root, "sf0.01")
    got = {r["feature"]: r["coefficient"] for r in models.logistic_regression(spark, root).collect()}
    x, y = _scaled_matrix(spark, root)
    beta = _newton_logistic(x, y, 1.0)
    want = dict(zip([*ONEHOT_FEATURES, "intercept"], beta))
    for name, value in want.items():
        assert got[name] == pytest.approx(value, abs=1e-4)


def test_logistic_grid_search_has_one_winner(spark, data_root):
    rows = models.logistic_grid_search(spark, sf_dir(data_root, "sf0.001")).collect()
    assert sorted(r["c"] for r in rows) == [0.1, 1.0, 10.0]
    assert sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["mean_f1"], -r["c"]))
    assert best["best"]


def test_saved_model_scores_identically(spark, data_root):
    rows = models.model_save_load(spark, sf_dir(data_root, "sf0.001")).collect()
    assert rows and all(r["p_before"] == r["p_after"] for r in rows)


@pytest.mark.parametrize("query,bar", [(models.random_forest, 0.80), (models.decision_tree, 0.78),
                                       (models.adaboost, 0.78),
                                       (models.gradient_boosting, 0.80),
                                       (models.second_order_boosting, 0.80)])
def test_quality_bar(spark, data_root, query, bar):
    root = sf_dir(data_root, "sf0.01")
    scored = query(spark, root)
    labels = models.test_rows(spark, root).select("row_id", "churn")
    assert labels.select("row_id").distinct().count() == labels.count()
    joined = scored.join(labels, on="row_id").withColumn("g", F.lit(1))
    assert roc_auc(joined, ["g"]).first()["roc_auc"] >= bar
    assert scored.count() == labels.count()


def _toy(spark):
    rng = np.random.default_rng(5)
    x1 = rng.integers(0, 10, 300)
    x2 = rng.integers(0, 2, 300)
    y = ((x1 + 3 * x2 + rng.normal(0, 2, 300)) > 6).astype(int)
    rows = [(int(a), int(b), int(c)) for a, b, c in zip(x1, x2, y)]
    return spark.createDataFrame(rows, "a int, b int, churn int"), x1, x2, y


def test_first_newton_tree_matches_numpy(spark):
    df, x1, x2, y = _toy(spark)
    model = NewtonBoostClassifier(featureCols=["a", "b"], numRounds=1, maxDepth=1,
                                  learningRate=0.1, positiveWeight=1.13).fit(df)
    w = np.where(y == 1, 1.13, 1.0)
    g, h = w * (0.5 - y), w * 0.25
    best = None
    for name, col in (("a", x1), ("b", x2)):
        for t in np.unique(col)[1:]:
            left = col < t
            gain = 0.5 * (g[left].sum() ** 2 / (h[left].sum() + 1) + g[~left].sum() ** 2
                          / (h[~left].sum() + 1) - g.sum() ** 2 / (h.sum() + 1))
            if best is None or gain > best[0] + 1e-12:
                best = (gain, name, t, -0.1 * g[left].sum() / (h[left].sum() + 1),
                        -0.1 * g[~left].sum() / (h[~left].sum() + 1))
    tree = model.tree_list()[0]
    (_, j, _, threshold), = tree["splits"]
    leaves = dict((n, v) for n, v in tree["leaves"])
    assert ["a", "b"][j] == best[1] and threshold == best[2]
    assert leaves[2] == pytest.approx(best[3]) and leaves[3] == pytest.approx(best[4])


def test_first_stump_matches_numpy(spark):
    df, x1, x2, y = _toy(spark)
    model = StumpBoostClassifier(featureCols=["a", "b"], numRounds=1).fit(df)
    best = None
    for name, col in (("a", x1), ("b", x2)):
        for t in np.unique(col)[1:]:
            left = col < t
            impurity = 0.0
            for side in (left, ~left):
                n, p = side.sum(), y[side].sum()
                impurity += n - (p ** 2 + (n - p) ** 2) / n
            if best is None or impurity < best[0] - 1e-12:
                share = y[left].mean()
                best = (impurity, name, t, 0.5 * np.log(share / (1 - share)))
    tree = model.tree_list()[0]
    (_, j, _, threshold), = tree["splits"]
    assert ["a", "b"][j] == best[1] and threshold == best[2]
    assert dict((n, v) for n, v in tree["leaves"])[2] == pytest.approx(best[3])
    scored = model.transform(df).collect()
    assert all(0.0 <= r["p_churn"] <= 1.0 for r in scored)


def test_fit_layout_follows_from_the_rows_alone(spark):
    from churnlab.plans.models import spread

    rows = spark.range(500).selectExpr("id % 90 AS a", "id * 7 AS b")
    one = spread(rows.repartition(3)).rdd.glom().collect()
    assert one == spread(rows.repartition(5)).rdd.glom().collect()


def test_rare_level_of_an_indicator_gets_a_cut(spark):
    from churnlab.models.boosting import quantile_edges

    rows = spark.range(2000).selectExpr("CAST(id % 100 = 0 AS INT) AS rare", "id AS many",
                                        "1 AS constant")
    rare, many, constant = quantile_edges(rows, ["rare", "many", "constant"], 64)
    assert rare == [1.0] and constant == [] and len(many) == 63


def test_first_regression_tree_matches_numpy(spark):
    df, x1, x2, y = _toy(spark)
    model = GradientBoostClassifier(featureCols=["a", "b"], numRounds=1, maxDepth=1).fit(df)
    share = y.mean()
    best = None
    for name, col in (("a", x1), ("b", x2)):
        for t in np.unique(col)[1:]:
            left = col < t
            error = sum(((y[side] - y[side].mean()) ** 2).sum() for side in (left, ~left))
            if best is None or error < best[0] - 1e-12:
                best = (error, name, t, 0.1 * (y[left] - share).mean() / (share * (1 - share)))
    tree = model.tree_list()[0]
    (_, j, _, threshold), = tree["splits"]
    assert ["a", "b"][j] == best[1] and threshold == best[2]
    assert dict(tree["leaves"])[2] == pytest.approx(best[3])
    assert sum(model.getOrDefault(model.importances)) == pytest.approx(1)


def test_rates_fitted_together_match_single_fits(spark):
    df, *_ = _toy(spark)
    booster = NewtonBoostClassifier(featureCols=["a", "b"], numRounds=22, maxDepth=2)
    for rate, model in zip((0.05, 0.3), booster.fit_rates(df, [0.05, 0.3])):
        alone = booster.copy({booster.learningRate: rate}).fit(df)
        assert model.tree_list() == alone.tree_list()


def test_driver_gets_one_sum_of_many_partitions(spark, monkeypatch):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1])
    parts = spark.sparkContext.parallelize(range(20), 20).map(lambda n: np.full((2, 100), float(n)))
    total = ordered_sum(parts)
    assert total.shape == (2, 100) and (total == 190).all()
    assert sum(piece.size for _, piece in collected[0]) == total.size


def test_few_values_are_all_listed(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("IF(id % 3 = 0, NULL, id % 8) AS few", "id AS many",
                                                 "CAST(NULL AS INT) AS none")
    found = few_values(rows, ["few", "many", "none"], 8)
    assert {n: sorted(values) for n, values in found.items()} == {0: [float(n) for n in range(8)]}
    assert quantile_edges(rows, ["few", "none"], 16) == [[float(n) for n in range(1, 8)], []]


def test_training_rows_hold_a_byte_for_each_bin(spark):
    rows = spark.range(300).selectExpr("CAST(id AS DOUBLE) AS a", "id % 2 AS b", "id % 2 AS churn")
    bins = [Bins([[float(n) for n in range(1, 256)], [1.0]])]
    blocks = training_blocks(rows, ["a", "b"], "churn", F.lit(0), bins).collect()
    assert sum(binned.nbytes for binned, *_ in blocks) == 300 * 2
    assert sorted(np.concatenate([binned[0, 0] for binned, *_ in blocks])) == [
        min(n, 255) for n in range(300)]


def test_logistic_search_fits_on_evenly_laid_out_rows(spark, data_root, monkeypatch):
    laid_out = []

    def scores(pipeline, maps, rows):
        laid_out.append(rows.rdd.getNumPartitions())
        return []

    monkeypatch.setattr(models, "cross_validate", scores)
    models.logistic_grid_search(spark, sf_dir(data_root, "sf0.001"))
    assert laid_out == [models.MIN_FIT_PARTITIONS]
