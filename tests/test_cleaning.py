"""Cleaning reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from churnlab.operators.clean import clean
from churnlab.plans import cleaning
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (cleaning.retention_curve, cleaning.RETENTION_CURVE_SQL),
    (cleaning.churn_rate_by_contract, cleaning.CHURN_RATE_BY_CONTRACT_SQL),
    (cleaning.churn_rate_by_segment, cleaning.CHURN_RATE_BY_SEGMENT_SQL),
    (cleaning.drop_id, cleaning.RAW_WITHOUT_ID_SQL),
    (cleaning.drop_incomplete_rows, cleaning.COMPLETE_RAW_ROWS_SQL),
    (cleaning.drop_repeated_rows, cleaning.DISTINCT_RAW_ROWS_SQL),
    (cleaning.numeric_columns, cleaning.NUMERIC_COLUMNS_SQL),
    (cleaning.preview_head, cleaning.PREVIEW_HEAD_SQL),
    (cleaning.domain_violations, cleaning.DOMAIN_VIOLATIONS_SQL),
    (cleaning.normalize_columns, cleaning.NORMALIZE_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    root = sf_dir(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)


def test_flagship_counts_are_whole(spark, data_root):
    root = sf_dir(data_root, "sf0.01")
    rows = cleaning.churn_rate_by_contract(spark, root).collect()
    cleaned_rows = clean(spark.read.parquet(f"{root}/churn_train_raw.parquet")).count()
    assert sum(r["rows"] for r in rows) == cleaned_rows


def test_edge_case_csv_cleaning(spark, tmp_path):
    # Made-up rows: odd header spacing, a repeat that differs only by id, NULL, NaN, unknown levels.
    text = (
        "CustomerID, Age ,Gender,Subscription Type,Contract Length,Total  Spend,Churn\n"
        "1,30,Female,Basic,Monthly,100.5,1\n"
        "2,30,Female,Basic,Monthly,100.5,1\n"
        "3,41,Male,Premium,Annual,900,0\n"
        "4,,Male,Standard,Quarterly,250,0\n"
        "5,52,Male,basic,Weekly,300,1\n"
        "6,25,Female,Standard,Quarterly,NaN,0\n"
        "7,60,Female,Standard,Quarterly,410,1\n"
        ",,,,,,\n"
    )
    path = tmp_path / "raw.csv"
    path.write_text(text)
    raw = spark.read.csv(str(path), header=True, inferSchema=True)
    out = clean(raw, keep_row_id=True)
    assert "total__spend" in out.columns and "age" in out.columns
    rows = sorted(out.collect(), key=lambda r: r["age"])
    assert [r["age"] for r in rows] == [30, 41, 52, 60]
    assert rows[0]["row_id"] == 1


def test_name_collision_is_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a b` int")
    with pytest.raises(ValueError):
        clean(df)
