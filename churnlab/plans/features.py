"""Feature reports: category codes, one-hot rows, scoring records, scaling, weights, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.codes import ordinal_code
from churnlab.functions.schema import (
    CONTRACT_LEVELS, ONEHOT_FEATURES, SCORING_FEATURES,
    SUBSCRIPTION_LEVELS,
)
from churnlab.operators.encode import frequency_codes, serving_codes
from churnlab.operators.scaling import (
    balanced_weights, column_stats, scaled_long, stratified_folds,
)
from churnlab.plans.common import (
    CLEANED_TRAIN_SQL, ONEHOT_TRAIN_SQL, PROCESSED_SPLITS_CTE, cleaned,
    onehot_rows, scoring_rows,
)
from churnlab.sources.tables import CHURN_TEST_RAW, CHURN_TRAIN_RAW, read_raw


def frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Gender levels of the cleaned training rows coded by falling frequency."""
    return frequency_codes(cleaned(spark, root), "gender").select(
        "gender", "rows", "gender_index")


def ordinal_index(spark: SparkSession, root: str) -> DataFrame:
    """Fixed code of every distinct subscription and contract text; NULL if not a level."""
    raw = read_raw(spark, root, CHURN_TRAIN_RAW)
    long = raw.select(F.inline(F.array(
        F.struct(F.lit("subscription_type").alias("column_name"),
                 F.col("subscription_type").alias("value")),
        F.struct(F.lit("contract_length").alias("column_name"),
                 F.col("contract_length").alias("value")),
    ))).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    code = F.when(F.col("column_name") == "subscription_type",
                  ordinal_code("value", SUBSCRIPTION_LEVELS)).otherwise(
        ordinal_code("value", CONTRACT_LEVELS))
    return counts.withColumn("code", code.cast("int"))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned training rows as row_id, fifteen features (named indicators) and label."""
    return onehot_rows(spark, root)


def serving_encode(spark: SparkSession, root: str) -> DataFrame:
    """Complete raw test rows encoded with the serving form's fixed codes."""
    raw = read_raw(spark, root, CHURN_TEST_RAW).na.drop(how="any")
    return serving_codes(raw).select("customerid", *SCORING_FEATURES)


def select_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Processed test rows on the ordered ten scoring features, unassemblable rows left out."""
    return scoring_rows(spark, root)


def scoring_payload(spark: SparkSession, root: str) -> DataFrame:
    """One scoring request document per test row: {"inputs": [record]}."""
    rows = scoring_rows(spark, root)
    record = F.struct(*[F.col(f) for f in SCORING_FEATURES])
    return rows.select(
        "row_id", F.to_json(F.struct(F.array(record).alias("inputs"))).alias("payload"))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each training feature centred and divided by its population deviation, in long form."""
    rows = onehot_rows(spark, root)
    return scaled_long(rows, ONEHOT_FEATURES, column_stats(rows, ONEHOT_FEATURES))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the cleaned training label and the booster's fixed weight."""
    return balanced_weights(cleaned(spark, root))


def folds(spark: SparkSession, root: str) -> DataFrame:
    """Three unshuffled, class-stratified folds of the cleaned training rows."""
    rows = onehot_rows(spark, root)
    return stratified_folds(rows, tie_breakers=ONEHOT_FEATURES).select(
        "row_id", "churn", "fold")


FREQUENCY_INDEX_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + ")\n"
    'SELECT gender, COUNT(*) AS "rows",\n'
    "       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, gender) - 1 AS DOUBLE) AS gender_index\n"
    "FROM cleaned_train GROUP BY gender"
)

ORDINAL_INDEX_SQL = """
SELECT column_name, value, COUNT(*) AS "rows",
       CAST(CASE WHEN column_name = 'subscription_type' THEN
              CASE value WHEN 'Basic' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Premium' THEN 2 END
            ELSE
              CASE value WHEN 'Monthly' THEN 0 WHEN 'Quarterly' THEN 1 WHEN 'Annual' THEN 2 END
            END AS INTEGER) AS code
FROM (SELECT 'subscription_type' AS column_name, subscription_type AS value FROM churn_train_raw
      UNION ALL
      SELECT 'contract_length', contract_length FROM churn_train_raw)
WHERE value IS NOT NULL
GROUP BY column_name, value
"""

ONE_HOT_SQL = "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + ")\n" + ONEHOT_TRAIN_SQL

SERVING_ENCODE_SQL = """
SELECT customerid, age, tenure, usage_frequency, support_calls, payment_delay, total_spend,
       CASE WHEN gender = 'Male' THEN 0 ELSE 1 END AS gender_index, last_interaction,
       CAST(CASE subscription_type WHEN 'Basic' THEN 0 WHEN 'Standard' THEN 1
            WHEN 'Premium' THEN 2 END AS INTEGER) AS subscription_type_index,
       CAST(CASE contract_length WHEN 'Monthly' THEN 0 WHEN 'Quarterly' THEN 1
            WHEN 'Annual' THEN 2 END AS INTEGER) AS contract_length_index
FROM churn_test_raw
WHERE customerid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND tenure IS NOT NULL
  AND usage_frequency IS NOT NULL AND support_calls IS NOT NULL AND payment_delay IS NOT NULL
  AND subscription_type IS NOT NULL AND contract_length IS NOT NULL
  AND total_spend IS NOT NULL AND NOT isnan(total_spend)
  AND last_interaction IS NOT NULL AND churn IS NOT NULL
"""

SELECT_SCORING_FEATURES_SQL = PROCESSED_SPLITS_CTE + """
SELECT row_id, age, tenure, usage_frequency, support_calls, payment_delay, total_spend,
       gender_index, last_interaction, subscription_type_index, contract_length_index, churn
FROM processed_test
WHERE subscription_type_index IS NOT NULL AND contract_length_index IS NOT NULL
"""

SCORING_PAYLOAD_SQL = PROCESSED_SPLITS_CTE + """
SELECT row_id,
       CAST(json_object('inputs', json_array(json_object(
         'age', age, 'tenure', tenure, 'usage_frequency', usage_frequency,
         'support_calls', support_calls, 'payment_delay', payment_delay,
         'total_spend', total_spend, 'gender_index', gender_index,
         'last_interaction', last_interaction,
         'subscription_type_index', subscription_type_index,
         'contract_length_index', contract_length_index))) AS VARCHAR) AS payload
FROM processed_test
WHERE subscription_type_index IS NOT NULL AND contract_length_index IS NOT NULL
"""

STANDARD_SCALE_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + "),\n"
    "onehot AS (" + ONEHOT_TRAIN_SQL + "),\n"
    "long AS (SELECT row_id, feature, CAST(value AS DOUBLE) AS value FROM onehot\n"
    "  UNPIVOT (value FOR feature IN (" + ", ".join(ONEHOT_FEATURES) + "))),\n"
    "stats AS (SELECT feature, AVG(value) AS mean,\n"
    "  CASE WHEN STDDEV_POP(value) = 0 THEN 1.0 ELSE STDDEV_POP(value) END AS scale\n"
    "  FROM long GROUP BY feature)\n"
    "SELECT row_id, feature, value, mean, scale, (value - mean) / scale AS scaled\n"
    "FROM long JOIN stats USING (feature)"
)

CLASS_WEIGHTS_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + ")\n"
    'SELECT churn, COUNT(*) AS "rows",\n'
    "       SUM(COUNT(*)) OVER () / (GREATEST(COUNT(*) OVER (), 2) * COUNT(*)) AS balanced_weight,\n"
    "       CASE WHEN churn = 1 THEN 1.13 ELSE 1.0 END::DOUBLE AS booster_weight\n"
    "FROM cleaned_train GROUP BY churn"
)

STRATIFIED_FOLDS_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + "),\n"
    "onehot AS (" + ONEHOT_TRAIN_SQL + "),\n"
    "ranked AS (SELECT row_id, churn,\n"
    "  ROW_NUMBER() OVER (PARTITION BY churn ORDER BY row_id NULLS LAST, "
    + ", ".join(ONEHOT_FEATURES) + ") - 1 AS k,\n"
    "  COUNT(*) OVER (PARTITION BY churn) AS m\n"
    "  FROM onehot)\n"
    "SELECT row_id, churn,\n"
    "  CAST(CASE WHEN k < (m // 3) + LEAST(m % 3, 1) THEN 0\n"
    "            WHEN k < 2 * (m // 3) + LEAST(m % 3, 2) THEN 1 ELSE 2 END AS INTEGER) AS fold\n"
    "FROM ranked"
)
