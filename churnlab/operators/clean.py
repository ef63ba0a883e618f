"""Cleaning a raw export: drop the id, drop incomplete rows, collapse exact repeats.

All steps are plain DataFrame transformations, so Catalyst collapses the projections and
pushes the null filter down to the scan; the only shuffle is the de-duplicating aggregate,
which combines map-side first so a value combination held by a third of all rows is
reduced to one row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.names import normalize_column_names
from churnlab.functions.schema import ID_COLUMN


def drop_id_column(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Drop the optional id column; a no-op when it is absent."""
    return df.drop(id_column) if id_column in df.columns else df


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a NULL in any column or a NaN in any floating column."""
    return df.na.drop(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def clean(df: DataFrame, id_column: str = ID_COLUMN, keep_row_id: bool = False,
          row_id: str = "row_id") -> DataFrame:
    """Normalise names, drop the id, drop incomplete rows, then collapse exact repeats.

    With ``keep_row_id`` the smallest non-NULL id among the raw rows merged into a cleaned
    row is kept as ``row_id`` (first column), so later steps have a stable row identity.
    """
    df = normalize_column_names(df)
    attributes = [c for c in df.columns if c != id_column]
    if not keep_row_id:
        return drop_duplicate_rows(drop_null_rows(drop_id_column(df, id_column)))
    complete = df.na.drop(how="any", subset=attributes)
    if id_column in df.columns:
        first_id = F.min(id_column).cast("bigint")
    else:
        first_id = F.lit(None).cast("bigint")
    merged = complete.groupBy(*attributes).agg(first_id.alias(row_id))
    return merged.select(row_id, *attributes)
