"""The processed customer table in instalments: each new export is added to what is stored.

The table keeps every cleaned row once, with two hashes of it, in partitions by hash.  A load
reads its own export and, of the partitions that the export touches, only the hashes; rows that
are new are appended and nothing is rewritten.  Gender codes depend on all stored rows, so they
are attached when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.schema import PROCESSED_COLUMNS
from churnlab.operators.clean import clean
from churnlab.operators.encode import encode_processed
from churnlab.sources.sinks import read_parquet_or_none

#: Partitions of a stored table; it can't change once the table exists.
BUCKETS = 32
KEYS = ["bucket", "hash", "check"]


def _hash(rows: DataFrame, seed: int) -> Column:
    # Adding zero makes a negative zero positive, as comparing rows does.
    values = [F.col(c) + 0.0 if t == "double" else F.col(c) for c, t in rows.dtypes]
    return F.xxhash64(F.lit(seed), *values)


def load_export(export: DataFrame, path: str, name: int) -> None:
    """Add the cleaned rows of ``export`` that the table at ``path`` lacks, marked with ``name``.

    Loading an export again adds nothing, also after a load that was broken off.
    """
    rows = clean(export)
    keyed = rows.withColumns({"hash": _hash(rows, 1), "check": _hash(rows, 2)}).withColumn(
        "bucket", F.pmod("hash", F.lit(BUCKETS)).cast("int"))
    stored = read_parquet_or_none(export.sparkSession, path)
    if stored is not None:
        touched = [row.bucket for row in keyed.select("bucket").distinct().collect()]
        seen = stored.where(F.col("bucket").isin(touched)).select(*KEYS)
        # Only the hashes that both have are carried over, so a small load moves little.
        known = seen.join(keyed.select(*KEYS), KEYS, "left_semi")
        keyed = keyed.join(known, KEYS, "left_anti")
    (keyed.withColumn("first_export", F.lit(name).cast("int")).hint("rebalance", "bucket")
     .write.mode("append").partitionBy("bucket").parquet(path))


def processed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows as the ETL job encodes them, with the export that first brought each."""
    return encode_processed(spark.read.parquet(path).drop(*KEYS)).select(
        *PROCESSED_COLUMNS, "first_export")
