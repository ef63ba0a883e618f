"""The seven model families, their pipelines and their tuning grids.

Every pipeline starts from cleaned customer rows (seven numeric attributes and three
category texts) and ends with ``p_churn`` and an integer ``prediction``, so all families
are scored, saved and evaluated the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param

from churnlab.functions.schema import BOOSTER_POSITIVE_WEIGHT, ONEHOT_FEATURES
from churnlab.models.boosting import (
    GradientBoostClassifier, NewtonBoostClassifier, StumpBoostClassifier,
)
from churnlab.models.logistic import WeightedLogisticRegression
from churnlab.models.naive_bayes import GaussianNaiveBayes
from churnlab.models.stages import (
    BalancedClassWeights, CategoryIndicators, ChurnProbability, PopulationScaler,
)

FAMILIES = ["LogisticRegression", "RandomForest", "GradientBoosting", "AdaBoost",
            "DecisionTree", "XGBoost", "NaiveBayes"]

# MLlib trees accept at most depth 30; an unlimited depth maps to it.
UNLIMITED_DEPTH = 30

# Tuning grids per family, as (parameter name, values); the product is the candidate list.
GRIDS: dict[str, list[tuple[str, list]]] = {
    "LogisticRegression": [("C", [0.1, 1.0, 10.0])],
    "RandomForest": [("n_estimators", [100, 200]), ("max_depth", [5, 10])],
    "GradientBoosting": [("learning_rate", [0.05, 0.1]), ("n_estimators", [100, 200])],
    "AdaBoost": [("n_estimators", [50, 100])],
    "DecisionTree": [("max_depth", [5, 10, None])],
    "XGBoost": [("learning_rate", [0.05, 0.1]), ("n_estimators", [100, 200])],
    "NaiveBayes": [],
}

# Settings of the single models the per-family reports train.
SINGLE_MODEL_SETTINGS: dict[str, dict] = {
    "LogisticRegression": {"C": 1.0},
    "RandomForest": {"n_estimators": 100, "max_depth": 10},
    "GradientBoosting": {"learning_rate": 0.1, "n_estimators": 100},
    "AdaBoost": {"n_estimators": 50},
    "DecisionTree": {"max_depth": 5},
    "XGBoost": {"learning_rate": 0.1, "n_estimators": 100},
    "NaiveBayes": {},
}


def _assembler() -> VectorAssembler:
    # NULLs become NaN, since a filter on the score may be moved before incomplete rows are dropped.
    return VectorAssembler(inputCols=list(ONEHOT_FEATURES), outputCol="features",
                           handleInvalid="keep")


def classifier_stage(family: str, seed: int = 42):
    """The family's estimator with default settings (tuned params are set per candidate)."""
    if family == "LogisticRegression":
        return WeightedLogisticRegression()
    if family == "RandomForest":
        return RandomForestClassifier(featuresCol="features", labelCol="churn",
                                      weightCol="weight", featureSubsetStrategy="3",
                                      impurity="gini", bootstrap=True, maxBins=256, seed=seed)
    if family == "GradientBoosting":
        return GradientBoostClassifier()
    if family == "AdaBoost":
        return StumpBoostClassifier()
    if family == "DecisionTree":
        return DecisionTreeClassifier(featuresCol="features", labelCol="churn",
                                      weightCol="weight", impurity="gini", maxBins=256, seed=seed)
    if family == "XGBoost":
        return NewtonBoostClassifier(positiveWeight=BOOSTER_POSITIVE_WEIGHT)
    if family == "NaiveBayes":
        return GaussianNaiveBayes()
    raise ValueError(f"unknown model family {family!r}")


def family_pipeline(family: str, seed: int = 42) -> tuple[Pipeline, object]:
    """(pipeline, classifier stage) from cleaned rows to ``p_churn`` and ``prediction``."""
    clf = classifier_stage(family, seed)
    indicators = CategoryIndicators()
    if family == "LogisticRegression":
        stages = [indicators, PopulationScaler(), BalancedClassWeights(), clf, ChurnProbability()]
    elif family == "NaiveBayes":
        stages = [indicators, PopulationScaler(), clf]
    elif family in ("RandomForest", "DecisionTree"):
        stages = [indicators, _assembler(), BalancedClassWeights(), clf, ChurnProbability()]
    else:
        stages = [indicators, clf]
    return Pipeline(stages=stages), clf


def tuned_param(family: str, clf, name: str) -> tuple[Param, object]:
    """The estimator param behind a grid name, and a converter for its grid values."""
    identity = (lambda v: v)
    table = {
        ("LogisticRegression", "C"): ("C", float),
        ("RandomForest", "n_estimators"): ("numTrees", int),
        ("RandomForest", "max_depth"): ("maxDepth", lambda v: UNLIMITED_DEPTH if v is None else v),
        ("GradientBoosting", "learning_rate"): ("learningRate", float),
        ("GradientBoosting", "n_estimators"): ("numRounds", int),
        ("AdaBoost", "n_estimators"): ("numRounds", int),
        ("DecisionTree", "max_depth"): ("maxDepth", lambda v: UNLIMITED_DEPTH if v is None else v),
        ("XGBoost", "learning_rate"): ("learningRate", float),
        ("XGBoost", "n_estimators"): ("numRounds", int),
    }
    attr, convert = table.get((family, name), (name, identity))
    return clf.getParam(attr), convert


def _setting(text: str) -> int | float | None:
    if text == "None":
        return None
    return float(text) if set(text) & set(".en") else int(text)


def logged_settings(params: Mapping[str, str]) -> dict:
    """A tracked run's classifier settings, by the names that the tuning grids use."""
    return {name.removeprefix("classifier__"): _setting(value) for name, value in params.items()
            if name.startswith("classifier__")}


def configured_pipeline(family: str, settings: dict, seed: int = 42) -> Pipeline:
    """The family's pipeline with the given settings applied to its classifier."""
    pipeline, clf = family_pipeline(family, seed)
    for name, value in settings.items():
        param, convert = tuned_param(family, clf, name)
        clf.set(param, convert(value))
    return pipeline
