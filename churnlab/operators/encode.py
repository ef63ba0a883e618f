"""Encoding cleaned rows: frequency codes, fixed ordinal codes, named one-hot indicators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.codes import indicator, indicator_name, ordinal_code
from churnlab.functions.schema import (
    CATEGORY_LEVELS, CONTRACT_LEVELS, NUMERIC_ATTRIBUTES, SCORING_FEATURES,
    SUBSCRIPTION_LEVELS,
)
from churnlab.operators.ordered import running_sums


#: Levels that are coded by a constant of the plan; rows with rarer ones meet the code table.
DIRECT_LEVELS = 200


def frequency_codes(df: DataFrame, column: str, code_column: str | None = None) -> DataFrame:
    """Code table of a text column: (level, rows, code) with code 0.0 for the most frequent.

    Equal counts order by the level ascending (code-point order), as a fitted
    frequency-descending string indexer does.  The most frequent levels are found first; if there
    are more, all are numbered by running sums, so no task ranks every level.
    """
    code_column = code_column or f"{column}_index"
    levels = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc(column)]
    top = levels.orderBy(*order).limit(DIRECT_LEVELS + 1).collect()
    if len(top) <= DIRECT_LEVELS:
        return df.sparkSession.createDataFrame(
            [(level, rows, float(code)) for code, (level, rows) in enumerate(top)],
            f"{column} {dict(df.dtypes)[column]}, rows bigint, {code_column} double")
    numbered = running_sums(levels.withColumn("one", F.lit(1)), [], order, ["one"])
    return numbered.select(column, "rows", F.col("one_before").cast("double").alias(code_column))


def apply_frequency_codes(df: DataFrame, codes: DataFrame, column: str,
                          code_column: str | None = None) -> DataFrame:
    """Attach a fitted code table; a level missing from the table gets NULL.

    Frequent levels hold most rows, and these are coded where they are; only rows with other
    levels are joined with the table.
    """
    code_column = code_column or f"{column}_index"
    codes = codes.select(F.col(column).alias("__level"), code_column)
    frequent = codes.where(F.col(code_column) < DIRECT_LEVELS).collect()
    constants = [F.lit(v) for level, code in frequent if level is not None for v in (level, code)]
    known = F.create_map(*constants) if constants else F.lit(None).cast("map<string,double>")
    direct = df.withColumn(code_column, known[F.col(column)])
    if len(frequent) < DIRECT_LEVELS:
        return direct
    rare = F.coalesce(~F.array_contains(F.map_keys(known), F.col(column)), F.lit(False))
    return direct.where(~rare).unionByName(df.where(rare).join(
        codes, F.col(column) == F.col("__level"), "left").drop("__level"))


def add_ordinal_indexes(df: DataFrame,
                        levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Add ``<column>_index`` with fixed codes; anything but an exact level is NULL."""
    levels = levels or {"subscription_type": SUBSCRIPTION_LEVELS,
                        "contract_length": CONTRACT_LEVELS}
    return df.withColumns({f"{c}_index": ordinal_code(c, lv) for c, lv in levels.items()})


def encode_processed(cleaned: DataFrame, gender_codes: DataFrame | None = None) -> DataFrame:
    """Processed table of one dataset: gender frequency codes plus the two ordinal indexes.

    ``gender_codes`` defaults to codes fitted on ``cleaned`` itself, so each dataset is
    coded on its own; pass a fitted table to reuse another dataset's coding.
    """
    if gender_codes is None:
        gender_codes = frequency_codes(cleaned, "gender")
    columns = cleaned.columns
    coded = apply_frequency_codes(cleaned, gender_codes, "gender")
    coded = add_ordinal_indexes(coded)
    return coded.select(*columns, "gender_index", "subscription_type_index",
                        "contract_length_index")


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Fifteen-column training features: numeric attributes then one indicator per level.

    No level is dropped; an unknown or variant spelling gives 0 in all of its indicators.
    ``keep`` names extra leading columns (such as ``row_id``); the label follows last.
    """
    levels = levels or CATEGORY_LEVELS
    indicators = [indicator(c, lv).alias(indicator_name(c, lv))
                  for c, lvs in levels.items() for lv in lvs]
    return df.select(*keep, *NUMERIC_ATTRIBUTES, *indicators, "churn")


def serving_codes(df: DataFrame) -> DataFrame:
    """The serving form's fixed codes: gender 0 for exactly 'Male', 1 for any other text."""
    return df.withColumns({
        "gender_index": F.when(F.col("gender") == F.lit("Male"), F.lit(0))
                         .otherwise(F.lit(1)).cast("int"),
        "subscription_type_index": ordinal_code("subscription_type", SUBSCRIPTION_LEVELS),
        "contract_length_index": ordinal_code("contract_length", CONTRACT_LEVELS),
    })


def scoring_features(processed: DataFrame, keep: Sequence[str] = ("row_id",),
                     label: str | None = "churn") -> DataFrame:
    """Project onto the ordered ten scoring features, dropping rows that cannot be assembled."""
    assembled = processed.where(F.col("subscription_type_index").isNotNull()
                                & F.col("contract_length_index").isNotNull())
    tail = [label] if label else []
    return assembled.select(*keep, *SCORING_FEATURES, *tail)
