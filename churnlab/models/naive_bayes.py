"""Gaussian naive Bayes as a Spark ML estimator.

Fitting is one aggregate per class over the feature vector (count, mean and population
variance per feature) plus the overall variances for smoothing; scoring is a column
expression, so both scale with the table.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.models.stages import _param, _Persistable


class _NBParams(Params):
    featuresCol = _param("featuresCol", "feature vector column", TypeConverters.toString)
    labelCol = _param("labelCol", "0/1 label column", TypeConverters.toString)
    numFeatures = _param("numFeatures", "vector length", TypeConverters.toInt)
    varSmoothing = _param("varSmoothing", "share of the largest variance added to each",
                          TypeConverters.toFloat)


class GaussianNaiveBayes(Estimator, _NBParams, _Persistable):
    """Class priors, per-class feature means and smoothed per-class variances."""

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "churn",
                 numFeatures: int = 15, varSmoothing: float = 1e-9):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="churn", numFeatures=15,
                         varSmoothing=1e-9)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GaussianNaiveBayesModel":
        k = self.getOrDefault(self.numFeatures)
        label = self.getOrDefault(self.labelCol)
        x = vector_to_array(self.getOrDefault(self.featuresCol))
        per_class = dataset.groupBy(F.col(label).cast("int").alias("__c")).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.avg(x[j]).alias(f"m{j}") for j in range(k)],
            *[F.var_pop(x[j]).alias(f"v{j}") for j in range(k)]).collect()
        overall = dataset.agg(*[F.var_pop(x[j]) for j in range(k)]).first()
        epsilon = self.getOrDefault(self.varSmoothing) * max(float(v or 0.0) for v in overall)
        total = sum(r["__n"] for r in per_class)
        rows = sorted(per_class, key=lambda r: r["__c"])
        return GaussianNaiveBayesModel(
            featuresCol=self.getOrDefault(self.featuresCol), labelCol=label, numFeatures=k,
            classes=[float(r["__c"]) for r in rows],
            priors=[r["__n"] / total for r in rows],
            means=[float(r[f"m{j}"]) for r in rows for j in range(k)],
            variances=[float(r[f"v{j}"]) + epsilon for r in rows for j in range(k)])


class GaussianNaiveBayesModel(Model, _NBParams, _Persistable):
    classes = _param("classes", "label values present", TypeConverters.toListFloat)
    priors = _param("priors", "class shares", TypeConverters.toListFloat)
    means = _param("means", "class-major feature means", TypeConverters.toListFloat)
    variances = _param("variances", "class-major smoothed variances", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "churn",
                 numFeatures: int = 15, varSmoothing: float = 1e-9,
                 classes: list[float] | None = None, priors: list[float] | None = None,
                 means: list[float] | None = None, variances: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def table(self) -> list[tuple[int, int, float, float, float]]:
        """(class, feature index, prior, mean, variance) for every class and feature."""
        k = self.getOrDefault(self.numFeatures)
        classes, priors = self.getOrDefault(self.classes), self.getOrDefault(self.priors)
        means, variances = self.getOrDefault(self.means), self.getOrDefault(self.variances)
        return [(int(c), j, priors[i], means[i * k + j], variances[i * k + j])
                for i, c in enumerate(classes) for j in range(k)]

    def log_likelihood(self, x, class_position: int):
        k = self.getOrDefault(self.numFeatures)
        prior = self.getOrDefault(self.priors)[class_position]
        means = self.getOrDefault(self.means)[class_position * k:(class_position + 1) * k]
        variances = self.getOrDefault(self.variances)[class_position * k:(class_position + 1) * k]
        constant = math.log(prior) - 0.5 * sum(math.log(2 * math.pi * v) for v in variances)
        quadratic = None
        for j, (m, v) in enumerate(zip(means, variances)):
            term = (x[j] - F.lit(m)) * (x[j] - F.lit(m)) / F.lit(v)
            quadratic = term if quadratic is None else quadratic + term
        return F.lit(constant) - F.lit(0.5) * quadratic

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault(self.classes)
        x = vector_to_array(self.getOrDefault(self.featuresCol))
        if len(classes) == 1:
            p = F.lit(1.0 if classes[0] == 1.0 else 0.0)
        else:
            low = self.log_likelihood(x, classes.index(0.0))
            high = self.log_likelihood(x, classes.index(1.0))
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(low - high))
        scored = dataset.withColumn("p_churn", p)
        return scored.withColumn("prediction", (F.col("p_churn") > 0.5).cast("int"))
