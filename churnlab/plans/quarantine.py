"""Loading CSV exports under a declared schema, with unreadable records set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnlab.operators.ordered import materialized
from churnlab.sources.sinks import overwrite_parquet

TEXT = "record"
QUOTED = r'"(?:[^"\\]|\\.)*"'


def _reason(columns: int) -> Column:
    """Why a record is unreadable; separators inside quotes don't count."""
    fields = F.regexp_count(F.regexp_replace(TEXT, QUOTED, ""), F.lit(",")) + 1
    return F.when(fields != columns, "field_count").otherwise("bad_value")


def ingest_export(spark: SparkSession, source: str, schema: StructType, table: str,
                  quarantine: str, id_column: str) -> None:
    """Write the readable records of a CSV export to ``table`` and the others to ``quarantine``.

    A record is readable if it has one field for each column of ``schema`` and every field that
    isn't empty fits its type.  The others keep their full text, the reason and, where it can be
    read, their id.  Each run replaces both tables.
    """
    # The reader parses only the columns that a query needs, but a record may be broken in any
    # of them, so all are read once before the records are parted.
    read = materialized(spark.read.options(
        header=True, nanValue="NaN", columnNameOfCorruptRecord=TEXT).schema(
        StructType([*schema.fields, StructField(TEXT, StringType())])).csv(source))
    overwrite_parquet(read.where(F.col(TEXT).isNull()).drop(TEXT), table)
    overwrite_parquet(read.where(F.col(TEXT).isNotNull()).select(
        id_column, _reason(len(schema)).alias("reason"), TEXT), quarantine)


def every_record(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """All records of an ingested export; those in quarantine have a reason and only their id."""
    readable = spark.read.parquet(table)
    return readable.withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(quarantine).drop(TEXT), allowMissingColumns=True)
