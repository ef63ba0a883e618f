"""Calibration, best cut-offs and segment metrics against SQL."""

from __future__ import annotations

import pytest

from churnlab.plans import score_analysis
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (score_analysis.score_calibration, score_analysis.SCORE_CALIBRATION_SQL),
    (score_analysis.best_f1_threshold, score_analysis.BEST_F1_THRESHOLD_SQL),
    (score_analysis.paired_model_comparison, score_analysis.PAIRED_MODEL_COMPARISON_SQL),
    (score_analysis.holdout_segment_metrics, score_analysis.HOLDOUT_SEGMENT_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)
