"""Inputs shared by many reports: the cleaned and processed customer splits.

The SQL constants state the same inputs in plain SQL over the raw tables; reports append
their own SELECT to them, and tests run those texts on DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.clean import clean
from churnlab.operators.encode import encode_processed, one_hot, scoring_features
from churnlab.sources.tables import CHURN_TEST_RAW, CHURN_TRAIN_RAW, read_raw


def cleaned(spark: SparkSession, root: str, table: str = CHURN_TRAIN_RAW,
            keep_row_id: bool = False) -> DataFrame:
    """A raw split with names normalised, id dropped, incomplete rows and repeats removed."""
    return clean(read_raw(spark, root, table), keep_row_id=keep_row_id)


def processed(spark: SparkSession, root: str, table: str = CHURN_TRAIN_RAW,
              keep_row_id: bool = True) -> DataFrame:
    """Cleaned split with gender frequency codes and the two ordinal indexes."""
    return encode_processed(cleaned(spark, root, table, keep_row_id=keep_row_id))


def onehot_rows(spark: SparkSession, root: str, table: str = CHURN_TRAIN_RAW) -> DataFrame:
    """Cleaned split as row_id, the fifteen training features and the label."""
    return one_hot(cleaned(spark, root, table, keep_row_id=True), keep=["row_id"])


def scoring_rows(spark: SparkSession, root: str, table: str = CHURN_TEST_RAW) -> DataFrame:
    """Processed split projected on the ten scoring features, unassemblable rows left out."""
    return scoring_features(processed(spark, root, table))


def _cleaned_sql(table: str) -> str:
    return f"""
SELECT MIN(customerid) AS row_id, age, gender, tenure, usage_frequency, support_calls,
       payment_delay, subscription_type, contract_length, total_spend, last_interaction, churn
FROM {table}
WHERE age IS NOT NULL AND gender IS NOT NULL AND tenure IS NOT NULL
  AND usage_frequency IS NOT NULL AND support_calls IS NOT NULL AND payment_delay IS NOT NULL
  AND subscription_type IS NOT NULL AND contract_length IS NOT NULL
  AND total_spend IS NOT NULL AND NOT isnan(total_spend)
  AND last_interaction IS NOT NULL AND churn IS NOT NULL
GROUP BY age, gender, tenure, usage_frequency, support_calls, payment_delay,
         subscription_type, contract_length, total_spend, last_interaction, churn
"""


def _processed_sql(cleaned_view: str) -> str:
    return f"""
SELECT c.*, g.gender_index,
       CAST(CASE subscription_type WHEN 'Basic' THEN 0 WHEN 'Standard' THEN 1
            WHEN 'Premium' THEN 2 END AS INTEGER) AS subscription_type_index,
       CAST(CASE contract_length WHEN 'Monthly' THEN 0 WHEN 'Quarterly' THEN 1
            WHEN 'Annual' THEN 2 END AS INTEGER) AS contract_length_index
FROM {cleaned_view} c
JOIN (SELECT gender,
             CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, gender) - 1 AS DOUBLE) AS gender_index
      FROM {cleaned_view} GROUP BY gender) g USING (gender)
"""


# Cleaned splits (row_id = smallest id merged into the row) and the processed splits.
CLEANED_TRAIN_SQL = _cleaned_sql(CHURN_TRAIN_RAW)
CLEANED_TEST_SQL = _cleaned_sql(CHURN_TEST_RAW)
PROCESSED_SPLITS_CTE = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + "),\n"
    "cleaned_test AS (" + CLEANED_TEST_SQL + "),\n"
    "processed_train AS (" + _processed_sql("cleaned_train") + "),\n"
    "processed_test AS (" + _processed_sql("cleaned_test") + ")\n"
)
ONEHOT_TRAIN_SQL = """
SELECT row_id, age, tenure, usage_frequency, support_calls, payment_delay, total_spend,
       last_interaction,
       CAST(gender = 'Female' AS INTEGER) AS gender_female,
       CAST(gender = 'Male' AS INTEGER) AS gender_male,
       CAST(subscription_type = 'Basic' AS INTEGER) AS subscription_type_basic,
       CAST(subscription_type = 'Standard' AS INTEGER) AS subscription_type_standard,
       CAST(subscription_type = 'Premium' AS INTEGER) AS subscription_type_premium,
       CAST(contract_length = 'Monthly' AS INTEGER) AS contract_length_monthly,
       CAST(contract_length = 'Quarterly' AS INTEGER) AS contract_length_quarterly,
       CAST(contract_length = 'Annual' AS INTEGER) AS contract_length_annual,
       churn
FROM cleaned_train
"""
