"""The ETL job: raw train and test exports in, cleaned and encoded processed tables out.

Each dataset is processed on its own: names normalised, id dropped, incomplete rows and
exact repeats removed, gender coded by that dataset's own level frequencies, subscription
and contract given fixed codes.  Outputs replace whatever an earlier run left behind.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.codes import indicator_name, missing
from churnlab.functions.names import normalize_column_names
from churnlab.functions.schema import CATEGORY_LEVELS, ID_COLUMN, PROCESSED_COLUMNS
from churnlab.operators.clean import clean
from churnlab.operators.encode import encode_processed, one_hot
from churnlab.operators.segments import attach_totals
from churnlab.plans.common import PROCESSED_SPLITS_CTE, processed
from churnlab.session import scratch_path
from churnlab.sources.exports import read_export, write_csv_export
from churnlab.sources.sinks import overwrite_parquet
from churnlab.sources.tables import CHURN_TEST_RAW, CHURN_TRAIN_RAW, read_table, table_path


def process_export(raw: DataFrame) -> DataFrame:
    """One raw export to its processed table."""
    return encode_processed(clean(raw)).select(*PROCESSED_COLUMNS)


def run_etl(spark: SparkSession, inputs: Mapping[str, str], outputs: Mapping[str, str],
            fmt: str = "csv") -> None:
    """Process each named input export into its output folder, replacing earlier output."""
    for name, source in inputs.items():
        overwrite_parquet(process_export(read_export(spark, source, fmt)), outputs[name])


def clean_encode_datasets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the ETL job on both raw tables and read the processed tables back with ``split``."""
    base = out_dir or scratch_path(spark, "processed")
    inputs = {"train": table_path(root, CHURN_TRAIN_RAW), "test": table_path(root, CHURN_TEST_RAW)}
    outputs = {split: f"{base}/{split}" for split in inputs}
    run_etl(spark, inputs, outputs, fmt="parquet")
    parts = [spark.read.parquet(outputs[s]).select(F.lit(s).alias("split"), *PROCESSED_COLUMNS)
             for s in inputs]
    return parts[0].unionByName(parts[1])


def parquet_overwrite(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write processed test then processed train to one folder in replace mode; read it back."""
    path = out_dir or scratch_path(spark, "overwrite")
    for table in (CHURN_TEST_RAW, CHURN_TRAIN_RAW):
        overwrite_parquet(processed(spark, root, table, keep_row_id=False)
                          .select(*PROCESSED_COLUMNS), path)
    return spark.read.parquet(path)


def build_layers(raw: DataFrame, bronze: str, silver: str, gold: str) -> None:
    """One raw export as three tables, each built from the one before; earlier output goes.

    Bronze holds every raw row under normalised names, silver the cleaned and encoded rows,
    and gold the features and label that training reads.
    """
    spark = raw.sparkSession
    overwrite_parquet(normalize_column_names(raw), bronze)
    overwrite_parquet(process_export(spark.read.parquet(bronze)), silver)
    overwrite_parquet(one_hot(spark.read.parquet(silver)), gold)


def account_for_layers(spark: SparkSession, bronze: str, silver: str, gold: str) -> DataFrame:
    """One row: the rows of each layer, and why rows of the layer before are not in it."""
    rows, known = spark.read.parquet(bronze), spark.read.parquet(gold)
    incomplete = reduce(Column.__or__, [missing(c, t) for c, t in rows.dtypes if c != ID_COLUMN])
    unknown = reduce(Column.__or__, [
        reduce(Column.__add__, [F.col(indicator_name(c, level)) for level in levels]) == 0
        for c, levels in CATEGORY_LEVELS.items()])
    counts = rows.agg(F.count(F.lit(1)).alias("bronze_rows"),
                      F.count_if(incomplete).alias("missing_rows"))
    attributes = [c for c in rows.columns if c != ID_COLUMN]
    repeats = rows.where(~incomplete).groupBy(*attributes).agg((F.count(F.lit(1)) - 1).alias("n"))
    for totals in (repeats.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("repeated_rows")),
                   spark.read.parquet(silver).agg(F.count(F.lit(1)).alias("silver_rows")),
                   known.agg(F.count(F.lit(1)).alias("gold_rows"),
                             F.count_if(unknown).alias("unknown_level_rows"))):
        counts = attach_totals(counts, totals)
    return counts.select("bronze_rows", "missing_rows", "repeated_rows", "silver_rows",
                         "gold_rows", "unknown_level_rows")


def medallion_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build bronze, silver and gold tables of both raw exports and account for every row."""
    base = out_dir or scratch_path(spark, "layers")
    parts = []
    for split, table in (("train", CHURN_TRAIN_RAW), ("test", CHURN_TEST_RAW)):
        paths = [f"{base}/{layer}/{split}" for layer in ("bronze", "silver", "gold")]
        build_layers(read_table(spark, root, table), *paths)
        parts.append(account_for_layers(spark, *paths).select(F.lit(split).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


def csv_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw training table as CSV with a header, then ingest it as the ETL job does."""
    path = out_dir or scratch_path(spark, "csv")
    write_csv_export(read_table(spark, root, CHURN_TRAIN_RAW), path)
    return read_export(spark, path, fmt="csv")


_PROCESSED_COLUMNS_SQL = ", ".join(PROCESSED_COLUMNS)

CLEAN_ENCODE_DATASETS_SQL = PROCESSED_SPLITS_CTE + (
    "SELECT 'train' AS split, " + _PROCESSED_COLUMNS_SQL + " FROM processed_train\n"
    "UNION ALL\n"
    "SELECT 'test' AS split, " + _PROCESSED_COLUMNS_SQL + " FROM processed_test"
)

PARQUET_OVERWRITE_SQL = PROCESSED_SPLITS_CTE + (
    "SELECT " + _PROCESSED_COLUMNS_SQL + " FROM processed_train"
)

CSV_SCAN_SQL = "SELECT * FROM churn_train_raw"


def _layers_sql(split: str) -> str:
    known = " OR ".join(f"{column} NOT IN {tuple(levels)}"
                        for column, levels in CATEGORY_LEVELS.items())
    return f"""
SELECT '{split}' AS split, b.n AS bronze_rows, b.n - c.n AS missing_rows,
       c.n - s.n AS repeated_rows, s.n AS silver_rows, s.n AS gold_rows, s.unknown AS unknown_level_rows
FROM (SELECT COUNT(*) AS n FROM churn_{split}_raw) b,
     (SELECT COUNT(*) AS n FROM churn_{split}_raw
      WHERE NOT isnan(total_spend) AND COLUMNS(* EXCLUDE customerid) IS NOT NULL) c,
     (SELECT COUNT(*) AS n, COUNT_IF({known}) AS unknown FROM cleaned_{split}) s
"""


MEDALLION_TABLES_SQL = (PROCESSED_SPLITS_CTE + _layers_sql("train") + "UNION ALL"
                        + _layers_sql("test"))
