"""Raw customer exports as files: CSV with a header line, or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.functions.names import normalize_column_names


def read_export(spark: SparkSession, path: str, fmt: str = "csv",
                schema: str | None = None) -> DataFrame:
    """Read one export with its header names normalised.

    CSV is read with a header and inferred types (or ``schema`` to skip the inference
    pass); empty fields are NULL, 'NaN' is NaN, text keeps its white space and case.
    """
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("nanValue", "NaN")
        reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
        df = reader.csv(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return normalize_column_names(df)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header: NULL as an empty field, text written verbatim."""
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("nullValue", "")
     .option("nanValue", "NaN")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
