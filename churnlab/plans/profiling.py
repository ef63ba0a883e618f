"""Profiling reports over the raw training export, as a data scientist's first look.

The export is read with normalised names and nothing else changed: repeats, blank rows,
NULLs and out-of-domain values all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.schema import NUMERIC_ATTRIBUTES
from churnlab.operators import profile
from churnlab.sources.tables import CHURN_TRAIN_RAW, read_raw


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, CHURN_TRAIN_RAW)


def schema_info(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type and non-NULL count of every column (NaN counts as present)."""
    return profile.column_inventory(
        _raw(spark, root), {"non_null": lambda c, t: F.count(F.col(c))})


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column: NULL, or NaN in a floating column."""
    inventory = profile.column_inventory(_raw(spark, root), {"missing": profile.null_count})
    return inventory.select("column_name", "missing")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    raw = _raw(spark, root)
    return profile.describe(raw, profile.numeric_column_names(raw))


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of each numeric column: quartiles, fences, whiskers, outliers."""
    raw = _raw(spark, root)
    return profile.box_stats(raw, profile.numeric_column_names(raw))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of the seven attributes beyond their column's box-plot fences."""
    return profile.outlier_rows(_raw(spark, root), NUMERIC_ATTRIBUTES, ids=["customerid"])


def approx_boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles and fences of the seven attributes, for very large tables."""
    raw = _raw(spark, root)
    return profile.approx_quartiles(profile.long_values(raw, NUMERIC_ATTRIBUTES)).select(
        "column_name", "q1", "median", "q3", "lower_fence", "upper_fence")


def eda_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per column: type, present and missing counts, and numeric statistics."""
    raw = _raw(spark, root)
    inventory = profile.column_inventory(
        raw, {"non_null": profile.present_count, "nulls": profile.null_count})
    numeric = profile.numeric_column_names(raw)
    stats = profile.describe(raw, numeric).select(
        "column_name", "mean", "std", "min", F.col("p25").alias("q1"),
        F.col("p50").alias("median"), F.col("p75").alias("q3"), "max")
    boxes = profile.box_stats(raw, numeric).select(
        "column_name", "lower_whisker", "upper_whisker", "outliers")
    report = inventory.join(stats, on="column_name", how="left").join(
        boxes, on="column_name", how="left")
    return report.select(
        "position", "column_name", "data_type", "non_null", "nulls", "mean", "std", "min",
        "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers")


_NUMERIC_LONG_CTE = """
WITH wide AS (
  SELECT CAST(customerid AS DOUBLE) AS customerid, CAST(age AS DOUBLE) AS age,
         CAST(tenure AS DOUBLE) AS tenure, CAST(usage_frequency AS DOUBLE) AS usage_frequency,
         CAST(support_calls AS DOUBLE) AS support_calls,
         CAST(payment_delay AS DOUBLE) AS payment_delay, total_spend,
         CAST(last_interaction AS DOUBLE) AS last_interaction, CAST(churn AS DOUBLE) AS churn
  FROM churn_train_raw
), long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN (customerid, age, tenure,
       usage_frequency, support_calls, payment_delay, total_spend, last_interaction, churn))
), quartiles AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY column_name
), fenced AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM quartiles
)
"""

DESCRIBE_NUMERIC_SQL = _NUMERIC_LONG_CTE + """
SELECT l.column_name, COUNT(value) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, ANY_VALUE(q1) AS p25, ANY_VALUE(median) AS p50, ANY_VALUE(q3) AS p75,
       MAX(value) AS max
FROM long l LEFT JOIN quartiles q USING (column_name)
GROUP BY l.column_name
"""

BOXPLOT_STATS_SQL = _NUMERIC_LONG_CTE + """
SELECT f.column_name, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median, ANY_VALUE(q3) AS q3,
       ANY_VALUE(lower_fence) AS lower_fence, ANY_VALUE(upper_fence) AS upper_fence,
       LEAST(MIN(value) FILTER (WHERE value >= lower_fence), ANY_VALUE(q1)) AS lower_whisker,
       GREATEST(MAX(value) FILTER (WHERE value <= upper_fence), ANY_VALUE(q3)) AS upper_whisker,
       COUNT(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
FROM fenced f JOIN long l USING (column_name)
WHERE value IS NOT NULL
GROUP BY f.column_name
"""

IQR_OUTLIERS_SQL = """
WITH wide AS (
  SELECT customerid, CAST(age AS DOUBLE) AS age, CAST(tenure AS DOUBLE) AS tenure,
         CAST(usage_frequency AS DOUBLE) AS usage_frequency,
         CAST(support_calls AS DOUBLE) AS support_calls,
         CAST(payment_delay AS DOUBLE) AS payment_delay, total_spend,
         CAST(last_interaction AS DOUBLE) AS last_interaction
  FROM churn_train_raw
), long AS (
  SELECT customerid, column_name, value
  FROM (UNPIVOT wide ON age, tenure, usage_frequency, support_calls, payment_delay,
        total_spend, last_interaction INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)
), fenced AS (
  SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY column_name)
)
SELECT customerid, column_name, value, lower_fence, upper_fence
FROM long JOIN fenced USING (column_name)
WHERE value < lower_fence OR value > upper_fence
"""

SCHEMA_INFO_SQL = """
SELECT * FROM (VALUES
  (1, 'customerid', 'bigint', (SELECT COUNT(customerid) FROM churn_train_raw)),
  (2, 'age', 'int', (SELECT COUNT(age) FROM churn_train_raw)),
  (3, 'gender', 'string', (SELECT COUNT(gender) FROM churn_train_raw)),
  (4, 'tenure', 'int', (SELECT COUNT(tenure) FROM churn_train_raw)),
  (5, 'usage_frequency', 'int', (SELECT COUNT(usage_frequency) FROM churn_train_raw)),
  (6, 'support_calls', 'int', (SELECT COUNT(support_calls) FROM churn_train_raw)),
  (7, 'payment_delay', 'int', (SELECT COUNT(payment_delay) FROM churn_train_raw)),
  (8, 'subscription_type', 'string', (SELECT COUNT(subscription_type) FROM churn_train_raw)),
  (9, 'contract_length', 'string', (SELECT COUNT(contract_length) FROM churn_train_raw)),
  (10, 'total_spend', 'double', (SELECT COUNT(total_spend) FROM churn_train_raw)),
  (11, 'last_interaction', 'int', (SELECT COUNT(last_interaction) FROM churn_train_raw)),
  (12, 'churn', 'int', (SELECT COUNT(churn) FROM churn_train_raw))
) AS t(position, column_name, data_type, non_null)
"""

NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('customerid', (SELECT COUNT(*) - COUNT(customerid) FROM churn_train_raw)),
  ('age', (SELECT COUNT(*) - COUNT(age) FROM churn_train_raw)),
  ('gender', (SELECT COUNT(*) - COUNT(gender) FROM churn_train_raw)),
  ('tenure', (SELECT COUNT(*) - COUNT(tenure) FROM churn_train_raw)),
  ('usage_frequency', (SELECT COUNT(*) - COUNT(usage_frequency) FROM churn_train_raw)),
  ('support_calls', (SELECT COUNT(*) - COUNT(support_calls) FROM churn_train_raw)),
  ('payment_delay', (SELECT COUNT(*) - COUNT(payment_delay) FROM churn_train_raw)),
  ('subscription_type', (SELECT COUNT(*) - COUNT(subscription_type) FROM churn_train_raw)),
  ('contract_length', (SELECT COUNT(*) - COUNT(contract_length) FROM churn_train_raw)),
  ('total_spend', (SELECT COUNT(*) FILTER (WHERE total_spend IS NULL OR isnan(total_spend))
                   FROM churn_train_raw)),
  ('last_interaction', (SELECT COUNT(*) - COUNT(last_interaction) FROM churn_train_raw)),
  ('churn', (SELECT COUNT(*) - COUNT(churn) FROM churn_train_raw))
) AS t(column_name, missing)
"""

EDA_PROFILE_REPORT_SQL = _NUMERIC_LONG_CTE + """
, inventory AS (
  SELECT * FROM (VALUES (1, 'customerid', 'bigint'), (2, 'age', 'int'), (3, 'gender', 'string'),
    (4, 'tenure', 'int'), (5, 'usage_frequency', 'int'), (6, 'support_calls', 'int'),
    (7, 'payment_delay', 'int'), (8, 'subscription_type', 'string'),
    (9, 'contract_length', 'string'), (10, 'total_spend', 'double'),
    (11, 'last_interaction', 'int'), (12, 'churn', 'int'))
  AS t(position, column_name, data_type)
), texts AS (
  SELECT 'gender' AS column_name, COUNT(gender) AS non_null, COUNT(*) - COUNT(gender) AS nulls
  FROM churn_train_raw
  UNION ALL SELECT 'subscription_type', COUNT(subscription_type),
    COUNT(*) - COUNT(subscription_type) FROM churn_train_raw
  UNION ALL SELECT 'contract_length', COUNT(contract_length),
    COUNT(*) - COUNT(contract_length) FROM churn_train_raw
), numbers AS (
  SELECT column_name, COUNT(value) AS non_null, COUNT(*) - COUNT(value) AS nulls,
         AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min, MAX(value) AS max
  FROM long GROUP BY column_name
), boxes AS (
  SELECT f.column_name,
         LEAST(MIN(value) FILTER (WHERE value >= lower_fence), ANY_VALUE(q1)) AS lower_whisker,
         GREATEST(MAX(value) FILTER (WHERE value <= upper_fence), ANY_VALUE(q3)) AS upper_whisker,
         COUNT(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
  FROM fenced f JOIN long l USING (column_name)
  WHERE value IS NOT NULL
  GROUP BY f.column_name
)
SELECT i.position, i.column_name, i.data_type, COALESCE(n.non_null, t.non_null) AS non_null,
       COALESCE(n.nulls, t.nulls) AS nulls, n.mean, n.std, n.min, q.q1, q.median, q.q3, n.max,
       b.lower_whisker, b.upper_whisker, b.outliers
FROM inventory i
LEFT JOIN numbers n USING (column_name)
LEFT JOIN texts t USING (column_name)
LEFT JOIN quartiles q USING (column_name)
LEFT JOIN boxes b USING (column_name)
"""
