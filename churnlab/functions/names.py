"""Column-name clean-up for raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Trim, lower-case, then turn every remaining space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalized_names(columns: list[str]) -> list[str]:
    """Normalised names in order; two columns that would share a name are an error."""
    result = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, result):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return result


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns in one projection."""
    new = normalized_names(df.columns)
    if new == df.columns:
        return df
    return df.toDF(*new)
