"""Model reports: fitted coefficients and statistics, per-family test scores, tuning,
importances, and saving a scoring unit with its signature.

Training rows are the cleaned training split (one row per distinct customer record, with
row_id = smallest merged id); test rows are the cleaned test split encoded the same way.
Every pipeline is fitted on training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.schema import ONEHOT_FEATURES
from churnlab.models.catalogue import (
    SINGLE_MODEL_SETTINGS, configured_pipeline,
)
from churnlab.models.logistic import WeightedLogisticRegression
from churnlab.models.stages import (
    BalancedClassWeights, CategoryIndicators, ChurnProbability, PopulationScaler,
)
from churnlab.models.store import load_model, load_signature, save_model, score
from churnlab.operators.scaling import column_stats, scaled_long, stratified_folds
from churnlab.operators.ordered import materialized
from churnlab.operators.segments import attach_totals
from churnlab.operators.tuning import best_candidate, cross_validate, mean_scores
from churnlab.plans.common import (
    CLEANED_TEST_SQL, CLEANED_TRAIN_SQL, ONEHOT_TRAIN_SQL, cleaned, onehot_rows,
)
from churnlab.session import scratch_path
from churnlab.sources.tables import CHURN_TEST_RAW

TREE_FAMILIES = ["RandomForest", "GradientBoosting", "AdaBoost", "DecisionTree", "XGBoost"]
#: Partitions of a table that a model is fitted on: at least so many, of at most so many rows.
MIN_FIT_PARTITIONS = 8
FIT_PARTITION_ROWS = 200_000
LOGISTIC_GRID = [0.1, 1.0, 10.0]


def spread(df: DataFrame) -> DataFrame:
    """A training table laid out for an iterative fit, in a way that only its rows decide.

    Random forests draw their samples per partition, so partitions follow from a hash of the
    rows and from their number, not from the cores of the machine.  The result is
    checkpointed: a fit makes many passes and should not clean the raw table in each.
    """
    cleaned_rows = materialized(df)
    partitions = max(MIN_FIT_PARTITIONS, -(-cleaned_rows.count() // FIT_PARTITION_ROWS))
    return materialized(cleaned_rows.repartition(partitions, F.xxhash64(*df.columns))
                        .sortWithinPartitions(*df.columns))


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return spread(cleaned(spark, root, keep_row_id=True))


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, CHURN_TEST_RAW, keep_row_id=True)


def logistic_pipeline(c: float = 1.0) -> Pipeline:
    """Scaled fifteen features, balanced weights, L2 logistic regression with strength C."""
    return Pipeline(stages=[PopulationScaler(), BalancedClassWeights(),
                            WeightedLogisticRegression(C=c), ChurnProbability()])


def logistic_regression(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Coefficients (on scaled features) and intercept of the balanced logistic regression."""
    model = logistic_pipeline(c).fit(spread(onehot_rows(spark, root)))
    fitted = model.stages[2]
    rows = [(f, float(w)) for f, w in zip(ONEHOT_FEATURES, fitted.coefficients.toArray())]
    rows.append(("intercept", float(fitted.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def folded_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = onehot_rows(spark, root)
    return stratified_folds(rows, tie_breakers=ONEHOT_FEATURES)


def logistic_grid_search(spark: SparkSession, root: str,
                         grid: list[float] = LOGISTIC_GRID) -> DataFrame:
    """Mean three-fold F1 per C and the winner (the smaller C wins a tie)."""
    rows = spread(folded_rows(spark, root))
    pipeline = logistic_pipeline()
    lr = pipeline.getStages()[2]
    maps = [{lr.C: c} for c in grid]
    means = mean_scores(cross_validate(pipeline, maps, rows), len(grid))
    best = best_candidate(means)
    return spark.createDataFrame([(float(c), m, i == best) for i, (c, m) in
                                  enumerate(zip(grid, means))],
                                 "c double, mean_f1 double, best boolean")


def family_test_scores(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Fit one family with its report settings on training rows; score the test rows."""
    model = configured_pipeline(family, SINGLE_MODEL_SETTINGS[family]).fit(train_rows(spark, root))
    scored = model.transform(test_rows(spark, root))
    return scored.select("row_id", F.col("p_churn").cast("double").alias("p_churn"),
                         F.col("prediction").cast("int").alias("prediction"))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Balanced random forest (100 trees, depth 10, three features per split) test scores."""
    return family_test_scores(spark, root, "RandomForest")


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """First-order boosted trees (100 depth-3 trees, rate 0.1, log-loss) test scores."""
    return family_test_scores(spark, root, "GradientBoosting")


def adaboost(spark: SparkSession, root: str) -> DataFrame:
    """Real-valued boosted stumps (50 rounds) test scores."""
    return family_test_scores(spark, root, "AdaBoost")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """One balanced Gini tree of depth at most 5: test scores."""
    return family_test_scores(spark, root, "DecisionTree")


def second_order_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Second-order boosted trees (100 trees, depth 6, positive weight 1.13) test scores."""
    return family_test_scores(spark, root, "XGBoost")


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Class priors, per-class means and smoothed variances of the scaled training features."""
    rows = onehot_rows(spark, root)
    labelled = scaled_long(rows, ONEHOT_FEATURES, column_stats(rows, ONEHOT_FEATURES),
                           keep=["churn"])
    per_class = labelled.groupBy("churn", "feature").agg(
        F.count(F.lit(1)).alias("__rows"), F.avg("scaled").alias("mean"),
        F.var_pop("scaled").alias("__var"))
    overall = labelled.groupBy("feature").agg(F.var_pop("scaled").alias("__v")).agg(
        F.max("__v").alias("__max_var"))
    totals = rows.agg(F.count(F.lit(1)).alias("__n"))
    joined = attach_totals(attach_totals(per_class, overall), totals)
    return joined.select(
        "churn", "feature", (F.col("__rows") / F.col("__n")).alias("prior"), "mean",
        (F.col("__var") + F.lit(1e-9) * F.col("__max_var")).alias("variance"))


def naive_bayes_pipeline() -> Pipeline:
    return configured_pipeline("NaiveBayes", {})


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fitted on training rows: churn probability of each test row."""
    model = naive_bayes_pipeline().fit(train_rows(spark, root))
    scored = model.transform(test_rows(spark, root))
    return scored.select("row_id", "p_churn", "prediction", "churn")


def feature_importance(spark: SparkSession, root: str,
                       families: list[str] = TREE_FAMILIES) -> DataFrame:
    """Per-feature importance of each tree-based family; other families give no rows."""
    train = train_rows(spark, root).persist()
    rows = []
    for family in families:
        model = configured_pipeline(family, SINGLE_MODEL_SETTINGS[family]).fit(train)
        rows += [(family, f, float(v)) for f, v in zip(ONEHOT_FEATURES, importances_of(model))]
    train.unpersist()
    return spark.createDataFrame(rows, "model_name string, feature string, importance double")


def importances_of(model: PipelineModel) -> list[float]:
    """Importances of a fitted pipeline's classifier, or [] when it has none."""
    for stage in reversed(model.stages):
        if hasattr(stage, "featureImportances"):
            return list(stage.featureImportances.toArray())
        if stage.hasParam("importances") and stage.isDefined(stage.getParam("importances")):
            return list(stage.getOrDefault(stage.getParam("importances")))
    return []


def model_save_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the naive Bayes scoring unit, reload it in a new session, score with both."""
    target = path or scratch_path(spark, "model")
    train = train_rows(spark, root)
    model = naive_bayes_pipeline().fit(train)
    save_model(model, target, CategoryIndicators().transform(train))
    fresh = spark.newSession()
    loaded = load_model(target, fresh)
    signature = load_signature(fresh, target)
    before = model.transform(test_rows(spark, root)).select(
        *train.columns, F.col("p_churn").alias("p_before"))
    after = score(loaded, signature, before)
    return after.select("row_id", "p_before", F.col("p_churn").alias("p_after"))


def model_signature(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Input and output signature recorded with a model trained on the one-hot rows."""
    target = path or scratch_path(spark, "signature")
    train = train_rows(spark, root)
    model = naive_bayes_pipeline().fit(train)
    save_model(model, target, CategoryIndicators().transform(train))
    signature = load_signature(spark, target)
    rows = [("input", i + 1, c["name"], c["type"]) for i, c in enumerate(signature["inputs"])]
    rows += [("output", i + 1, c["name"], c["type"]) for i, c in enumerate(signature["outputs"])]
    return spark.createDataFrame(
        rows, "role string, position int, column_name string, data_type string")


_SCALED_TRAIN_CTE = (
    "WITH cleaned_train AS (" + CLEANED_TRAIN_SQL + "),\n"
    "onehot AS (" + ONEHOT_TRAIN_SQL + "),\n"
    "long AS (SELECT row_id, churn, feature, CAST(value AS DOUBLE) AS value FROM onehot\n"
    "  UNPIVOT (value FOR feature IN (" + ", ".join(ONEHOT_FEATURES) + "))),\n"
    "stats AS (SELECT feature, AVG(value) AS mean,\n"
    "  CASE WHEN STDDEV_POP(value) = 0 THEN 1.0 ELSE STDDEV_POP(value) END AS scale\n"
    "  FROM long GROUP BY feature),\n"
    "scaled AS (SELECT row_id, churn, feature, (value - s.mean) / s.scale AS x\n"
    "  FROM long JOIN stats s USING (feature)),\n"
    "eps AS (SELECT 1e-9 * MAX(v) AS e FROM (SELECT VAR_POP(x) AS v FROM scaled GROUP BY feature)),\n"
    "nb AS (SELECT churn, feature,\n"
    "  COUNT(*) / (SELECT COUNT(*) FROM onehot) AS prior, AVG(x) AS mean,\n"
    "  VAR_POP(x) + (SELECT e FROM eps) AS variance\n"
    "  FROM scaled GROUP BY churn, feature)\n"
)

GAUSSIAN_NB_SQL = _SCALED_TRAIN_CTE + "SELECT churn, feature, prior, mean, variance FROM nb"

NAIVE_BAYES_PREDICT_SQL = _SCALED_TRAIN_CTE + (
    ", cleaned_test AS (" + CLEANED_TEST_SQL + "),\n"
    "onehot_test AS (SELECT ROW_NUMBER() OVER () AS rk, * FROM ("
    + ONEHOT_TRAIN_SQL.replace("FROM cleaned_train", "FROM cleaned_test") + ")),\n"
    "long_test AS (SELECT rk, row_id, churn, feature, CAST(value AS DOUBLE) AS value\n"
    "  FROM onehot_test\n"
    "  UNPIVOT (value FOR feature IN (" + ", ".join(ONEHOT_FEATURES) + "))),\n"
    "scaled_test AS (SELECT rk, row_id, churn, feature, (value - s.mean) / s.scale AS x\n"
    "  FROM long_test JOIN stats s USING (feature)),\n"
    "ll AS (SELECT t.rk, t.row_id, t.churn, nb.churn AS c,\n"
    "  LN(ANY_VALUE(nb.prior)) - 0.5 * SUM(LN(2 * PI() * nb.variance)\n"
    "    + (t.x - nb.mean) * (t.x - nb.mean) / nb.variance) AS l\n"
    "  FROM scaled_test t JOIN nb USING (feature) GROUP BY t.rk, t.row_id, t.churn, nb.churn)\n"
    "SELECT row_id, 1.0 / (1.0 + EXP(MAX(l) FILTER (WHERE c = 0) - MAX(l) FILTER (WHERE c = 1)))\n"
    "  AS p_churn,\n"
    "  CAST(1.0 / (1.0 + EXP(MAX(l) FILTER (WHERE c = 0) - MAX(l) FILTER (WHERE c = 1))) > 0.5\n"
    "  AS INTEGER) AS prediction, ANY_VALUE(churn) AS churn\n"
    "FROM ll GROUP BY rk, row_id"
)

MODEL_SIGNATURE_SQL = """
SELECT 'input' AS role, CAST(position AS INTEGER) AS position, column_name, data_type
FROM (VALUES (1, 'age', 'int'), (2, 'tenure', 'int'), (3, 'usage_frequency', 'int'),
  (4, 'support_calls', 'int'), (5, 'payment_delay', 'int'), (6, 'total_spend', 'double'),
  (7, 'last_interaction', 'int'), (8, 'gender_female', 'int'), (9, 'gender_male', 'int'),
  (10, 'subscription_type_basic', 'int'), (11, 'subscription_type_standard', 'int'),
  (12, 'subscription_type_premium', 'int'), (13, 'contract_length_monthly', 'int'),
  (14, 'contract_length_quarterly', 'int'), (15, 'contract_length_annual', 'int'))
  AS t(position, column_name, data_type)
UNION ALL SELECT 'output', 1, 'prediction', 'int'
"""
