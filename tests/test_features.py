"""Feature reports against SQL, plus the scaling, weight and fold laws on small tables."""

from __future__ import annotations

import json

import pytest

from churnlab.operators import encode
from churnlab.plans import features
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (features.frequency_index, features.FREQUENCY_INDEX_SQL),
    (features.ordinal_index, features.ORDINAL_INDEX_SQL),
    (features.one_hot, features.ONE_HOT_SQL),
    (features.serving_encode, features.SERVING_ENCODE_SQL),
    (features.select_scoring_features, features.SELECT_SCORING_FEATURES_SQL),
    (features.scoring_payload, features.SCORING_PAYLOAD_SQL),
    (features.standard_scale, features.STANDARD_SCALE_SQL),
    (features.class_weights, features.CLASS_WEIGHTS_SQL),
    (features.folds, features.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)


def test_payload_reads_back(spark, data_root):
    rows = features.scoring_payload(spark, sf_dir(data_root, "sf0.001")).take(3)
    for r in rows:
        record = json.loads(r["payload"])["inputs"][0]
        assert list(record) == ["age", "tenure", "usage_frequency", "support_calls",
                                "payment_delay", "total_spend", "gender_index",
                                "last_interaction", "subscription_type_index",
                                "contract_length_index"]


def test_rare_levels_are_coded_like_frequent_ones(spark, monkeypatch):
    levels = [f"level{n % 40 if n % 3 else n % 7}" for n in range(2000)] + [None] * 5
    df = spark.createDataFrame([(n, v) for n, v in enumerate(levels)], "id int, g string")

    def coded():
        codes = encode.frequency_codes(df, "g")
        return sorted(codes.collect(), key=repr), sorted(
            encode.apply_frequency_codes(df, codes, "g").collect())

    everything = coded()
    monkeypatch.setattr(encode, "DIRECT_LEVELS", 5)
    assert coded() == everything
    codes, rows = everything
    assert sorted(code for *_, code in codes) == list(range(len(codes)))
    assert [r.g_index is None for r in rows] == [g is None for g in levels]
