"""Profiling reports against SQL, and the quartile and whisker rules on hand-made columns."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlab.operators import profile, selection
from churnlab.operators.ordered import running_sums
from churnlab.plans import profiling
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.boxplot_stats, profiling.BOXPLOT_STATS_SQL),
    (profiling.iqr_outliers, profiling.IQR_OUTLIERS_SQL),
    (profiling.schema_info, profiling.SCHEMA_INFO_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.eda_profile_report, profiling.EDA_PROFILE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)


def test_quartiles_and_whiskers_of_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)],
                               "x double")
    box = profile.box_stats(df, ["x"]).collect()[0]
    assert (box["q1"], box["median"], box["q3"]) == (1.75, 2.5, 4.75)
    assert (box["lower_whisker"], box["upper_whisker"], box["outliers"]) == (1.0, 4.75, 1)
    desc = profile.describe(df, ["x"]).collect()[0]
    assert desc["count"] == 4 and desc["min"] == 1.0 and desc["max"] == 10.0


def test_running_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), rng.randint(0, 500), rng.randint(1, 5)) for _ in range(3000)]
    # One hot partition key holds most of the rows.
    rows += [("hot", k, 1) for k in range(5000)]
    df = spark.createDataFrame(rows, "g string, k long, w long")
    agg = df.groupBy("g", "k").sum("w").withColumnRenamed("sum(w)", "w")
    got = {(r["g"], r["k"]): r["w_before"]
           for r in running_sums(agg, ["g"], ["k"], ["w"]).collect()}
    totals: dict[tuple, int] = {}
    for g, k, w in rows:
        totals[(g, k)] = totals.get((g, k), 0) + w
    for (g, k), _ in totals.items():
        expect = sum(w for (g2, k2), w in totals.items() if g2 == g and k2 < k)
        assert got[(g, k)] == expect


@pytest.mark.parametrize("fetched", [3, 200])
def test_order_statistics_match_sorting(spark, monkeypatch, fetched):
    # Few values may be fetched and the sketch is coarse, so brackets are narrowed many times.
    monkeypatch.setattr(selection, "FETCHED", fetched)
    monkeypatch.setattr(selection, "CUTS", 7)
    rng, infinity = np.random.default_rng(4), float("inf")
    columns = {
        "wide": rng.normal(size=5000) * 10.0 ** rng.integers(-9, 9, 5000),
        "tied": rng.integers(0, 4, 5000).astype(float),
        "one": np.full(5000, 2.5),
        "endless": rng.choice([-infinity, 0.0, 1.0, infinity], 5000),
    }
    rows = [tuple(map(float, row)) for row in zip(*columns.values())]
    df = spark.createDataFrame([*rows, (None, float("nan"), None, None)], list(columns))
    ranks = [0, 1, 1249, 1250, 2499, 2500, 3749, 4998, 4999]
    got = selection.order_statistics(df, {c: (5000, ranks) for c in columns})
    for column, values in columns.items():
        assert [got[column, rank] for rank in ranks] == list(np.sort(values)[ranks])


def test_columns_without_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert tuple(profile.describe(df, ["x"]).first()) == ("x", 0, *[None] * 7)
    assert tuple(profile.box_stats(df, ["x"]).first()) == ("x", *[None] * 7, 0)
    assert profile.outlier_rows(df, ["x"]).count() == 0
