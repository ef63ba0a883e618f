"""Column expressions over document texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.session import scratch_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What separates space-delimited words: the space and the ASCII control white space.
SPACES = r"[\x20\x09-\x0D]+"
#: What separates alphanumeric words: every ASCII character but digits and small letters.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left as it is.

    ``lower`` also changes letters beyond ASCII, so it serves only texts without any.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def type_of(df: DataFrame, column: str) -> str:
    """The SQL type of a column, for the schema of an Arrow function that passes it on."""
    return df.schema[column].dataType.simpleString()


def window_hashes(found: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive words; empty where there are fewer words."""
    at = F.sequence(F.lit(0), F.greatest(F.size(found) - size, F.lit(0)))
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(size)]))
    return F.when(F.size(found) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read from there.

    Several later steps then read the same rows, also after an executor is lost, and the
    work behind them is done once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
