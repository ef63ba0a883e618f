"""Reports over the raw and cleaned training export: the ETL steps one at a time.

Each function takes the session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlab.functions.names import normalized_names
from churnlab.operators.clean import drop_duplicate_rows, drop_id_column, drop_null_rows
from churnlab.operators.domain import violations
from churnlab.operators.segments import label_rate
from churnlab.plans.common import CLEANED_TRAIN_SQL, cleaned
from churnlab.sources.tables import CHURN_TRAIN_RAW, read_raw, read_table


def churn_rate_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per contract-length text of the cleaned training customers."""
    return label_rate(cleaned(spark, root), ["contract_length"])


def churn_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate and row share per (subscription type, contract length) segment."""
    return label_rate(cleaned(spark, root), ["subscription_type", "contract_length"],
                      with_share=True)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still subscribed after each tenure, per contract length.

    Customers who stayed count only as far as their tenure is known (the Kaplan-Meier estimate).
    The windows run over one row per tenure, not over customers.
    """
    tenures = cleaned(spark, root).groupBy("contract_length", "tenure").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churn") == 1).alias("churned"))
    length = Window.partitionBy("contract_length")
    counted = tenures.withColumn("at_risk", F.sum("rows").over(length.orderBy(F.desc("tenure"))))
    stayed = 1 - F.col("churned") / F.col("at_risk")
    return counted.select("contract_length", "tenure", "at_risk", "churned",
                          F.product(stayed).over(length.orderBy("tenure")).alias("still_subscribed"))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Original and normalised name of every raw column; fails on a name collision."""
    original = read_table(spark, root, CHURN_TRAIN_RAW).columns
    rows = [(i + 1, o, n) for i, (o, n) in enumerate(zip(original, normalized_names(original)))]
    return spark.createDataFrame(
        rows, "position int, original_name string, normalized_name string")


def drop_id(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows under normalised names without the customer id."""
    return drop_id_column(read_raw(spark, root, CHURN_TRAIN_RAW))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows (id dropped) with no NULL anywhere and no NaN spend."""
    return drop_null_rows(drop_id(spark, root))


def drop_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct combination of the eleven attributes and label (NULLs kept)."""
    return drop_duplicate_rows(drop_id(spark, root))


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row restricted to its numeric columns, id and label included."""
    raw = read_raw(spark, root, CHURN_TRAIN_RAW)
    keep = [f.name for f in raw.schema.fields if isinstance(f.dataType, NumericType)]
    return raw.select(*keep)


def preview_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` raw rows by id (NULL last), ties by the other columns; rank from 1."""
    raw = read_raw(spark, root, CHURN_TRAIN_RAW)
    order = [F.col(c).asc_nulls_last() for c in raw.columns]
    top = raw.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *raw.columns)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking at least one range or category rule, with the broken columns."""
    raw = read_raw(spark, root, CHURN_TRAIN_RAW)
    flagged = raw.select("customerid", violations(raw).alias("violations"))
    return flagged.where(F.size("violations") > 0)


CHURN_RATE_BY_CONTRACT_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + ")\n"
    'SELECT contract_length, COUNT(*) AS "rows", COUNT_IF(churn = 1) AS churned,\n'
    "       COUNT_IF(churn = 1) / COUNT(*) AS churn_rate\n"
    "FROM cleaned_train GROUP BY contract_length"
)

CHURN_RATE_BY_SEGMENT_SQL = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + ")\n"
    'SELECT subscription_type, contract_length, COUNT(*) AS "rows",\n'
    "       COUNT_IF(churn = 1) AS churned, COUNT_IF(churn = 1) / COUNT(*) AS churn_rate,\n"
    "       COUNT(*) / SUM(COUNT(*)) OVER () AS share\n"
    "FROM cleaned_train GROUP BY subscription_type, contract_length"
)

RAW_WITHOUT_ID_SQL = """
SELECT age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type,
       contract_length, total_spend, last_interaction, churn
FROM churn_train_raw
"""

COMPLETE_RAW_ROWS_SQL = RAW_WITHOUT_ID_SQL + """
WHERE age IS NOT NULL AND gender IS NOT NULL AND tenure IS NOT NULL
  AND usage_frequency IS NOT NULL AND support_calls IS NOT NULL AND payment_delay IS NOT NULL
  AND subscription_type IS NOT NULL AND contract_length IS NOT NULL
  AND total_spend IS NOT NULL AND NOT isnan(total_spend)
  AND last_interaction IS NOT NULL AND churn IS NOT NULL
"""

DISTINCT_RAW_ROWS_SQL = """
SELECT DISTINCT age, gender, tenure, usage_frequency, support_calls, payment_delay,
       subscription_type, contract_length, total_spend, last_interaction, churn
FROM churn_train_raw
"""

NUMERIC_COLUMNS_SQL = """
SELECT customerid, age, tenure, usage_frequency, support_calls, payment_delay, total_spend,
       last_interaction, churn
FROM churn_train_raw
"""

PREVIEW_HEAD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customerid NULLS LAST, age NULLS LAST,
         gender NULLS LAST, tenure NULLS LAST, usage_frequency NULLS LAST,
         support_calls NULLS LAST, payment_delay NULLS LAST, subscription_type NULLS LAST,
         contract_length NULLS LAST, total_spend NULLS LAST, last_interaction NULLS LAST,
         churn NULLS LAST) AS INTEGER) AS rank, *
FROM churn_train_raw
ORDER BY rank LIMIT 5
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT customerid, v AS violations FROM (
  SELECT customerid, list_filter([
    CASE WHEN age IS NULL OR age < 18 OR age > 90 THEN 'age' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('Male', 'Female') THEN 'gender' END,
    CASE WHEN tenure IS NULL OR tenure < 0 OR tenure > 72 THEN 'tenure' END,
    CASE WHEN usage_frequency IS NULL OR usage_frequency < 0 OR usage_frequency > 50
         THEN 'usage_frequency' END,
    CASE WHEN support_calls IS NULL OR support_calls < 0 OR support_calls > 20
         THEN 'support_calls' END,
    CASE WHEN payment_delay IS NULL OR payment_delay < 0 OR payment_delay > 30
         THEN 'payment_delay' END,
    CASE WHEN subscription_type IS NULL OR subscription_type NOT IN ('Basic', 'Standard', 'Premium')
         THEN 'subscription_type' END,
    CASE WHEN contract_length IS NULL OR contract_length NOT IN ('Monthly', 'Quarterly', 'Annual')
         THEN 'contract_length' END,
    CASE WHEN total_spend IS NULL OR isnan(total_spend) OR total_spend < 0 THEN 'total_spend' END,
    CASE WHEN last_interaction IS NULL OR last_interaction < 0 OR last_interaction > 365
         THEN 'last_interaction' END,
    CASE WHEN churn IS NULL OR churn NOT IN (0, 1) THEN 'churn' END
  ], lambda x: x IS NOT NULL) AS v
  FROM churn_train_raw
) WHERE len(v) > 0
"""

NORMALIZE_COLUMNS_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS original_name,
       replace(lower(trim(column_name)), ' ', '_') AS normalized_name
FROM duckdb_columns() WHERE table_name = 'churn_train_raw'
"""

RETENTION_CURVE_SQL = "WITH c AS (" + CLEANED_TRAIN_SQL + """),
t AS (SELECT contract_length, tenure, COUNT_IF(churn = 1) AS churned FROM c GROUP BY ALL),
r AS (SELECT t.*, (SELECT COUNT(*) FROM c WHERE c.contract_length = t.contract_length
                   AND c.tenure >= t.tenure) AS at_risk FROM t)
SELECT contract_length, tenure, at_risk, churned,
       (SELECT PRODUCT(1 - e.churned / e.at_risk) FROM r e
        WHERE e.contract_length = r.contract_length AND e.tenure <= r.tenure) AS still_subscribed
FROM r
"""
