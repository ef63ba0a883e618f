"""Class-weighted, L2-penalised logistic regression with the inverse-strength parameter C.

The objective 0.5*||w||^2 + C * sum(weight * log-loss) equals MLlib's
(1/sum(weight)) * sum(weight * log-loss) + regParam/2 * ||w||^2 when
regParam = 1 / (C * sum(weight)).  The weight sum depends on the training rows (each
cross-validation fold differs), so the wrapper measures it at fit time and keeps C as the
tuned parameter.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.models.stages import _param, _Persistable


class _LRParams(Params):
    C = _param("C", "inverse regularisation strength", TypeConverters.toFloat)
    featuresCol = _param("featuresCol", "feature vector column", TypeConverters.toString)
    labelCol = _param("labelCol", "label column", TypeConverters.toString)
    weightCol = _param("weightCol", "row weight column", TypeConverters.toString)
    maxIter = _param("maxIter", "optimiser iterations", TypeConverters.toInt)
    tol = _param("tol", "convergence tolerance", TypeConverters.toFloat)


class WeightedLogisticRegression(Estimator, _LRParams, _Persistable):
    """Fits MLlib's logistic regression with regParam derived from C and the weight sum."""

    @keyword_only
    def __init__(self, C: float = 1.0, featuresCol: str = "features", labelCol: str = "churn",
                 weightCol: str = "weight", maxIter: int = 1000, tol: float = 1e-10):
        super().__init__()
        self._setDefault(C=1.0, featuresCol="features", labelCol="churn", weightCol="weight",
                         maxIter=1000, tol=1e-10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        weight = self.getOrDefault(self.weightCol)
        total = dataset.agg(F.sum(weight)).first()[0] or 1.0
        lr = LogisticRegression(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=self.getOrDefault(self.labelCol), weightCol=weight,
            regParam=1.0 / (self.getOrDefault(self.C) * float(total)), elasticNetParam=0.0,
            standardization=False, fitIntercept=True,
            maxIter=self.getOrDefault(self.maxIter), tol=self.getOrDefault(self.tol))
        return lr.fit(dataset)
