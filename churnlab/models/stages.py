"""Spark ML stages for the churn models: indicators, scaling, class weights, outputs.

Every stage keeps its fitted state in plain params, so a whole pipeline saves with
``PipelineModel.write()`` and loads in a fresh session.  Transforms are column
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.codes import indicator, indicator_name
from churnlab.functions.schema import CATEGORY_LEVELS, ONEHOT_FEATURES


class _Persistable(DefaultParamsReadable, DefaultParamsWritable):
    """Stages whose whole state is in params."""


def _param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class CategoryIndicators(Transformer, _Persistable):
    """Adds one 0/1 column per category level, named ``<column>_<level lower-cased>``.

    Matching is exact; an unknown or variant spelling gives 0 in all of its indicators.
    """

    levels = _param("levels", "JSON object: column -> ordered list of levels",
                    TypeConverters.toString)

    @keyword_only
    def __init__(self, levels: str | None = None):
        super().__init__()
        self._setDefault(levels=json.dumps(CATEGORY_LEVELS))
        self._set(**self._input_kwargs)

    def level_map(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levels))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            indicator_name(c, lv): indicator(c, lv)
            for c, lvs in self.level_map().items() for lv in lvs
        })


class ServingDecoder(Transformer, _Persistable):
    """Turns the serving form's fixed codes back into category text for a trained pipeline.

    gender_index 0/1 -> Male/Female, subscription 0/1/2 -> Basic/Standard/Premium,
    contract 0/1/2 -> Monthly/Quarterly/Annual; any other code gives NULL text.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def decode(code_col: str, levels: Sequence[str]):
            expr = None
            for code, level in enumerate(levels):
                cond = F.col(code_col) == F.lit(code)
                expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
            return expr
        return dataset.withColumns({
            "gender": decode("gender_index", ["Male", "Female"]),
            "subscription_type": decode("subscription_type_index", CATEGORY_LEVELS["subscription_type"]),
            "contract_length": decode("contract_length_index", CATEGORY_LEVELS["contract_length"]),
        })


class _ScalerParams(Params):
    inputCols = _param("inputCols", "feature columns in vector order", TypeConverters.toListString)
    outputCol = _param("outputCol", "output vector column", TypeConverters.toString)


class PopulationScaler(Estimator, _ScalerParams, _Persistable):
    """Centres each feature and divides by its population deviation (1 for a constant column).

    Fitting is one aggregate of mean and population deviation per column.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(inputCols=list(ONEHOT_FEATURES), outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = dataset.agg(*aggs).first()
        means = [float(row[2 * i] or 0.0) for i in range(len(cols))]
        scales = [float(row[2 * i + 1]) if row[2 * i + 1] else 1.0 for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, outputCol=self.getOrDefault(self.outputCol),
                                     means=means, scales=scales)


class PopulationScalerModel(Model, _ScalerParams, _Persistable):
    means = _param("means", "per-feature mean", TypeConverters.toListFloat)
    scales = _param("scales", "per-feature scale", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "features",
                 means: list[float] | None = None, scales: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def scaled_columns(self):
        cols = self.getOrDefault(self.inputCols)
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) for c, m, s in
                zip(cols, means, scales)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # A filter on the score may be moved before the step that drops incomplete rows, so NULLs
        # must not fail here.
        known = [F.coalesce(c, F.lit(float("nan"))) for c in self.scaled_columns()]
        return dataset.withColumn(self.getOrDefault(self.outputCol),
                                  array_to_vector(F.array(*known)))


class _WeightParams(Params):
    labelCol = _param("labelCol", "label column", TypeConverters.toString)
    weightCol = _param("weightCol", "output weight column", TypeConverters.toString)


class BalancedClassWeights(Estimator, _WeightParams, _Persistable):
    """Weight n / (2 * rows of the class) per row; rows without a label get weight 1."""

    @keyword_only
    def __init__(self, labelCol: str = "churn", weightCol: str = "weight"):
        super().__init__()
        self._setDefault(labelCol="churn", weightCol="weight")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ClassWeightsModel":
        label = self.getOrDefault(self.labelCol)
        counts = {int(r[0]): int(r[1]) for r in
                  dataset.groupBy(label).agg(F.count(F.lit(1))).collect()}
        n = sum(counts.values())
        classes = max(len(counts), 2)
        weights = {str(k): n / (classes * v) for k, v in counts.items()}
        return ClassWeightsModel(labelCol=label, weightCol=self.getOrDefault(self.weightCol),
                                 classWeights=json.dumps(weights))


class ClassWeightsModel(Model, _WeightParams, _Persistable):
    classWeights = _param("classWeights", "JSON object: label -> weight", TypeConverters.toString)

    @keyword_only
    def __init__(self, labelCol: str = "churn", weightCol: str = "weight",
                 classWeights: str = "{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def weights(self) -> Mapping[int, float]:
        return {int(k): float(v) for k, v in json.loads(self.getOrDefault(self.classWeights)).items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.getOrDefault(self.labelCol)
        out = self.getOrDefault(self.weightCol)
        if label not in dataset.columns:
            return dataset.withColumn(out, F.lit(1.0))
        expr = F.lit(1.0)
        for k, w in self.weights().items():
            expr = F.when(F.col(label) == F.lit(k), F.lit(w)).otherwise(expr)
        return dataset.withColumn(out, expr)


class ChurnProbability(Transformer, _Persistable):
    """Adds ``p_churn`` (positive-class probability) and an integer ``prediction``.

    Reads MLlib's probability vector; a model without probabilities uses its prediction.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "probability" in dataset.columns:
            p = vector_to_array("probability")[1]
        else:
            p = F.col("prediction").cast("double")
        return dataset.withColumn("p_churn", p).withColumn(
            "prediction", F.col("prediction").cast("int"))
