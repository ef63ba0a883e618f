"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.functions.names import normalize_column_names

CHURN_TRAIN_RAW = "churn_train_raw"
CHURN_TEST_RAW = "churn_test_raw"
SCORE_REQUESTS = "score_requests"
HOLDOUT_SCORES = "holdout_scores"
TRACKING_RUNS = "tracking_runs"
MONITORING_LOG = "monitoring_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw customer export with its header names normalised, nothing else changed."""
    return normalize_column_names(read_table(spark, root, name))
