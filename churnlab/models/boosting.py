"""Histogram-based boosted trees as Spark ML estimators.

Three boosters share one core:

* ``StumpBoostClassifier``: real-valued boosting of weighted Gini stumps (SAMME.R).
* ``GradientBoostClassifier``: first-order boosting of regression trees on log-loss.
* ``NewtonBoostClassifier``: second-order boosting of depth-limited trees on gradient and
  hessian sums, with an L2 leaf penalty and a minimum child hessian.

Features are cut once into bins.  The binned rows are kept as blocks of NumPy arrays together
with their running margins, which is why the core works on an RDD: it makes hundreds of passes,
and each must cost little more than reading the blocks.  A tree level is one pass that sums the
booster's statistics per (node, feature, bin).  Only these sums come back to the driver, which
chooses the best split of each node; their size doesn't depend on the number of rows.  Models
for several learning rates and left-out folds are fitted in the same passes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.schema import ONEHOT_FEATURES
from churnlab.models.stages import _param, _Persistable

EPS = float(np.finfo(float).eps)
#: Rows that a task of a pass works on, where the table has enough of them.
TASK_ROWS = 25_000
#: Partitions whose sums the driver adds up itself.  More are added up in tasks, each of which
#: does one piece of the sum, so that the driver gets a single sum however many there are.
DIRECT_PARTITIONS = 8
SUM_PIECES = 8
#: Trees after which margins are computed anew from the binned rows, so lineage stays short.
RENEWED_TREES = 20
#: Stands for "leave no fold out".
NO_FOLD = -1


def few_values(df: DataFrame, features: list[str], most: int) -> dict[int, list[float]]:
    """All values of each feature, by its number, that has at most ``most`` different ones.

    A task stops listing a feature's values once it has met more, so little is shuffled.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [pa.array([], pa.float64()) for _ in features]
        for batch in batches:
            for n, column in enumerate(batch.columns):
                if len(seen[n]) <= most:
                    seen[n] = pa.concat_arrays(
                        [seen[n], column.drop_null().unique()]).unique()[:most + 1]
        for n, values in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array([n] * len(values), pa.int32()), values], ["feature", "value"])

    found = df.select(*[F.col(f).cast("double") for f in features]).mapInArrow(
        listed, "feature int, value double").groupBy("feature").agg(
            F.collect_set("value").alias("values")).where(F.size("values") <= most)
    return {feature: values for feature, values in found.collect()}


def quantile_edges(df: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    """Sorted cut points per feature: between all its values if they are few, else quantiles.

    Quantiles alone would miss the rare level of an indicator, so a feature with fewer distinct
    values than bins is cut at each of them.
    """
    # The lowest value needs no cut: nothing lies below it.
    edges = {n: sorted({float(v) for v in values})[1:]
             for n, values in few_values(df, features, int(0.9 * max_bins)).items()}
    many = [n for n in range(len(features)) if n not in edges]
    if many:
        probabilities = [i / max_bins for i in range(1, max_bins)]
        quantiles = df.agg(*[F.percentile_approx(F.col(features[n]).cast("double"), probabilities,
                                                 100000) for n in many]).first()
        edges |= {n: sorted({float(v) for v in values or []})
                  for n, values in zip(many, quantiles)}
    return [edges[n] for n in range(len(features))]


class Tree:
    """A binary tree in arrays: node n has the children 2n and 2n + 1, and the root is 1.

    A row goes left where its value of ``feature`` is below ``limit``; a leaf has feature -1.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.feature = np.full(2 << depth, -1)
        self.limit = np.zeros(2 << depth)
        self.value = np.zeros(2 << depth)

    def leaves(self, columns: np.ndarray, levels: int | None = None) -> np.ndarray:
        """The node that each row ends in, or is in after so many levels.

        ``columns`` has a row for each feature, with the values of all rows of the table.
        """
        size = columns.shape[1]
        flat, number, node = columns.ravel(), np.arange(size), np.ones(size, np.int64)
        for _ in range(self.depth if levels is None else levels):
            feature = self.feature.take(node)
            below = 2 * node + ~(flat.take(feature * size + number) < self.limit.take(node))
            node = np.where(feature < 0, node, below)
        return node

    def values(self, columns: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(columns))


def scoring_tree(tree: dict) -> Tree:
    """A fitted tree, as the models save it, on the features' own values."""
    nodes = [int(n) for n, *_ in tree["leaves"]]
    found = Tree(max(nodes, default=1).bit_length() - 1)
    for n, feature, _, threshold in tree["splits"]:
        found.feature[int(n)], found.limit[int(n)] = feature, threshold
    for n, value in tree["leaves"]:
        found.value[int(n)] = value
    return found


@dataclass
class Forest:
    """Trees grown so far for one model: on bins, and as the models save them."""

    rate: float
    left_out: int
    start: float
    gains: np.ndarray
    #: Which of the binnings of the rows it is grown on.
    binning: int = 0
    shift: float = 0.0
    grown: list[Tree] = field(default_factory=list)
    saved: list[dict] = field(default_factory=list)


class Bins:
    """Where each feature's bins lie in one common row of cells."""

    def __init__(self, edges: list[list[float]]):
        self.edges = [np.array(e) for e in edges]
        self.starts = np.cumsum([0, *[len(e) + 1 for e in edges]])
        self.cells = int(self.starts[-1])
        self.feature = np.repeat(np.arange(len(edges)), np.diff(self.starts))
        #: Nothing lies right of a feature's last bin.
        self.can_cut = np.ones(self.cells, bool)
        self.can_cut[self.starts[1:] - 1] = False

    def of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The bin of each value within its feature, one row for each feature."""
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, columns)])

    def left_sums(self, sums: np.ndarray) -> np.ndarray:
        """Running sums over the bins of each feature (cells are on the second axis)."""
        return np.concatenate([np.cumsum(sums[:, a:b], axis=1) for a, b in zip(
            self.starts, self.starts[1:])], axis=1)


def training_blocks(rows: DataFrame, features: list[str], label: str, fold: Column,
                    binnings: Sequence[Bins]) -> RDD:
    """Blocks of (bins by binning and feature, labels, folds) of the rows that have a label.

    Every pass reads the blocks, so bins take no more bytes than their number needs.
    """
    small = np.min_scalar_type(max(len(e) for bins in binnings for e in bins.edges))
    slim = rows.where(F.col(label).isNotNull()).select(
        *[F.col(f).cast("double") for f in features], F.col(label).cast("double"),
        fold.cast("int"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, y, folds = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes()]) for part in (
                    np.stack([bins.of(columns) for bins in binnings]).astype(small), y, folds)],
                ["bins", "labels", "folds"])

    def unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = np.frombuffer(row[1], np.float64)
        return (np.frombuffer(row[0], small).reshape(len(binnings), -1, len(labels)), labels,
                np.frombuffer(row[2], np.int32))

    tasks = max(1, -(-slim.count() // TASK_ROWS))
    return slim.coalesce(tasks).mapInArrow(
        packed, "bins binary, labels binary, folds binary").rdd.map(unpacked)


def churned_shares(blocks: RDD, left_out: Sequence[int]) -> list[float]:
    """The share of churned rows outside each of the folds, away from none and all."""
    def counted(block: tuple) -> np.ndarray:
        _, y, folds = block
        return np.array([[y[folds != k].sum(), (folds != k).sum()] for k in left_out])

    return [min(max(churned / max(n, 1), EPS), 1 - EPS)
            for churned, n in blocks.map(counted).reduce(np.add)]


def ordered_sum(parts: RDD) -> np.ndarray:
    """The sum of the arrays in ``parts``, always added in the order of the partitions.

    The order decides how a sum is rounded, and with it which of two equal splits is taken.
    """
    if parts.getNumPartitions() > DIRECT_PARTITIONS:
        def cut(number: int, arrays: Iterator[np.ndarray]) -> Iterator[tuple]:
            return ((at, (number, piece)) for array in arrays
                    for at, piece in enumerate(np.array_split(array, SUM_PIECES, axis=-1)))

        def added(group: tuple) -> tuple[int, np.ndarray]:
            return group[0], sum(piece for _, piece in sorted(group[1], key=itemgetter(0)))

        pieces = parts.mapPartitionsWithIndex(cut).groupByKey(SUM_PIECES).map(added).collect()
        return np.concatenate([piece for _, piece in sorted(pieces, key=itemgetter(0))], axis=-1)
    return sum(parts.collect())


def level_sums(blocks: RDD, booster: _Booster, trees: list[Tree], open_nodes: list[list[int]],
               forests: list[Forest], binnings: list[Bins]) -> np.ndarray:
    """Statistics per (open node, cell) of the trees being grown, one after the other."""
    members, n_nodes = [], 0
    for number, (tree, nodes, forest) in enumerate(zip(trees, open_nodes, forests)):
        if nodes:
            place = np.full(len(tree.feature), -1)
            place[nodes] = np.arange(len(nodes))
            members.append((tree, max(nodes).bit_length() - 1, place,
                            slice(n_nodes, n_nodes + len(nodes)), forest.shift, forest.left_out,
                            forest.binning, binnings[forest.binning].starts, number))
        n_nodes += len(nodes)
    cells, statistics = max(bins.cells for bins in binnings), booster.statistics()

    def summed(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        for binned, y, folds, margins in part:
            for tree, levels, place, own, shift, left_out, binning, starts, number in members:
                at = place.take(tree.leaves(binned[binning], levels))
                kept = np.flatnonzero((at >= 0) & (folds != left_out))
                at, found = at[kept], binned[binning][:, kept]
                sums = statistics(y[kept], margins[number][kept], shift)
                if total is None:
                    total = np.zeros((len(sums), n_nodes, cells))
                # Only the sums of this tree's nodes are touched, one feature at a time.
                for feature, (first, end) in enumerate(pairwise(starts)):
                    index = at * (end - first) + found[feature]
                    for of_all, s in zip(total, sums):
                        of_all[own, first:end] += np.bincount(
                            index, s, (own.stop - own.start) * (end - first)).reshape(
                                -1, end - first)
        if total is not None:
            yield total.reshape(len(total), -1)

    total = ordered_sum(blocks.mapPartitions(summed))
    return np.moveaxis(total.reshape(len(total), n_nodes, cells), 0, 2)


class _BoostParams(Params):
    featureCols = _param("featureCols", "feature columns", TypeConverters.toListString)
    labelCol = _param("labelCol", "0/1 label column", TypeConverters.toString)
    numRounds = _param("numRounds", "boosting rounds (trees)", TypeConverters.toInt)
    maxBins = _param("maxBins", "bins per feature", TypeConverters.toInt)
    learningRate = _param("learningRate", "shrinkage per tree", TypeConverters.toFloat)
    maxDepth = _param("maxDepth", "maximum tree depth", TypeConverters.toInt)


class _Booster(Estimator, _BoostParams, _Persistable):
    """What the boosters share; each defines its statistics, gains and leaf values.

    Sums of statistics have them on the last axis.
    """

    #: A split must gain more than this.
    least_gain = 1e-12

    def statistics(self):
        """A function of (labels, margins, shift) that returns the arrays to sum."""
        raise NotImplementedError

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What a split into these sums gains; not finite where it isn't allowed."""
        raise NotImplementedError

    def leaf(self, sums: np.ndarray) -> float:
        raise NotImplementedError

    def shift(self, leaves: list[tuple[np.ndarray, float]]) -> float:
        """What a tree with these leaves adds to the shift of the statistics."""
        return 0.0

    def start(self, churned: float) -> float:
        """The margin before the first tree, given the share of churned rows."""
        return 0.0

    def model(self, forest: Forest) -> _BoostedModel:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> _BoostedModel:
        return self.fit_rates(dataset, [self.getOrDefault(self.learningRate)])[0]

    def fit_rates(self, dataset: DataFrame, rates: Sequence[float],
                  left_out: Sequence[int] = (NO_FOLD,)) -> list[_BoostedModel]:
        """Models for each fold left out and learning rate, grown in the same passes.

        They come fold by fold.  The column ``fold`` is read if ``left_out`` is given, and
        nothing of a model comes from the fold that it leaves out, nor do the places where
        features may be cut.
        """
        features = self.getOrDefault(self.featureCols)
        label = self.getOrDefault(self.labelCol)
        fold = F.lit(0) if set(left_out) == {NO_FOLD} else F.col("fold")
        bins = [Bins(quantile_edges(dataset.where(fold != k), features,
                                    self.getOrDefault(self.maxBins))) for k in left_out]
        rows = training_blocks(dataset, features, label, fold, bins).persist(
            StorageLevel.MEMORY_AND_DISK)
        forests = [Forest(rate, k, self.start(churned), np.zeros(len(features)), binning)
                   for binning, (k, churned) in enumerate(
                       zip(left_out, churned_shares(rows, left_out)))
                   for rate in rates]
        starts, binnings = [f.start for f in forests], [f.binning for f in forests]

        def with_margins(block: tuple) -> tuple:
            return *block, [np.full(len(block[1]), start) for start in starts]

        current = rows.map(with_margins).persist(StorageLevel.MEMORY_AND_DISK)
        spent: list[RDD] = []
        for number in range(1, self.getOrDefault(self.numRounds) + 1):
            self._grow(current, forests, bins)
            renewed = number % RENEWED_TREES == 0
            latest = [f.grown[:] if renewed else f.grown[-1:] for f in forests]

            def moved(block: tuple, latest=latest) -> tuple:
                binned, y, folds, margins = block
                return binned, y, folds, [m + sum(t.values(binned[n]) for t in trees)
                                          for m, trees, n in zip(margins, latest, binnings)]

            before = current
            current = (rows.map(with_margins) if renewed else before).map(moved).persist(
                StorageLevel.MEMORY_AND_DISK)
            spent.append(before)
            if len(spent) > 1:  # the pass that read it has filled the cache of the next one
                spent.pop(0).unpersist()
        for blocks in (*spent, current, rows):
            blocks.unpersist()
        return [self.model(forest) for forest in forests]

    def _grow(self, blocks: RDD, forests: list[Forest], binnings: list[Bins]) -> None:
        """Add a tree to every forest, level by level."""
        depth = self.getOrDefault(self.maxDepth)
        trees = [Tree(depth) for _ in forests]
        splits: list[list] = [[] for _ in forests]
        leaves: list[dict[int, np.ndarray]] = [{} for _ in forests]
        open_nodes = [[1] for _ in forests]
        for level in range(depth):
            if not any(open_nodes):
                break
            every = level_sums(blocks, self, trees, open_nodes, forests, binnings)
            for i, forest in enumerate(forests):
                bins, nodes, following = binnings[forest.binning], open_nodes[i], []
                left = bins.left_sums(every[:len(nodes), :bins.cells])
                every = every[len(nodes):]
                total = left[:, bins.starts[1] - 1]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = self.gain(left, total[:, None] - left)
                gains = np.where(bins.can_cut & np.isfinite(gains), gains, -np.inf)
                for at, node in enumerate(nodes):
                    cell = int(np.argmax(gains[at]))
                    if gains[at, cell] > self.least_gain:
                        feature = int(bins.feature[cell])
                        cut = cell - int(bins.starts[feature])
                        trees[i].feature[node], trees[i].limit[node] = feature, cut + 1
                        splits[i].append([node, feature, cut, float(bins.edges[feature][cut])])
                        forest.gains[feature] += gains[at, cell]
                        leaves[i][2 * node] = left[at, cell]
                        leaves[i][2 * node + 1] = total[at] - left[at, cell]
                        leaves[i].pop(node, None)
                        following += [2 * node, 2 * node + 1]
                    else:
                        leaves[i][node] = total[at]
                open_nodes[i] = following
        for forest, tree, split, ends in zip(forests, trees, splits, leaves):
            for node, found in ends.items():
                tree.value[node] = forest.rate * self.leaf(found)
            forest.shift += self.shift([(found, tree.value[n]) for n, found in ends.items()])
            forest.grown.append(tree)
            forest.saved.append({"splits": split,
                                 "leaves": [[n, float(tree.value[n])] for n in ends]})


class _BoostedModel(Model, _Persistable):
    """Shared scoring of a fitted tree sum: ``p_churn`` and ``prediction``."""

    featureCols = _BoostParams.featureCols
    trees = _param("trees", "JSON list of trees", TypeConverters.toString)
    importances = _param("importances", "per-feature importance", TypeConverters.toListFloat)

    def tree_list(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.trees))

    def log_odds(self) -> tuple[float, float]:
        """(a, b) so that the log-odds of churn are a + b * the sum of the trees."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [scoring_tree(t) for t in self.tree_list()]
        base, factor = self.log_odds()

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            rows = np.stack([c.to_numpy(float) for c in columns])
            total = sum((t.values(rows) for t in trees), np.zeros(rows.shape[1]))
            return pd.Series(sigmoid(base + factor * total))

        features = [F.col(f).cast("double") for f in self.getOrDefault(self.featureCols)]
        scored = dataset.withColumn("p_churn", probability(*features))
        return scored.withColumn("prediction", (F.col("p_churn") > 0.5).cast("int"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def shares(values: np.ndarray) -> list[float]:
    """The values divided by their sum; all zero if there is nothing to divide."""
    return [float(v) for v in values / (values.sum() or 1.0)]


class StumpBoostClassifier(_Booster):
    """Real AdaBoost (SAMME.R) over weighted Gini stumps, learning rate 1.

    Each round's stump leaf gives h = 0.5 * ln(p / (1 - p)) with p its weighted churn
    share clipped away from 0 and 1; row weights are exp(-y * sum of h) renormalised, with
    y = +1 for churn and -1 otherwise.  p_churn = sigmoid(2 * sum(h) / rounds).
    """

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None, labelCol: str = "churn",
                 numRounds: int = 50, maxBins: int = 256):
        super().__init__()
        self._setDefault(featureCols=list(ONEHOT_FEATURES), labelCol="churn", numRounds=50,
                         maxBins=256, learningRate=1.0, maxDepth=1)
        self._set(**self._input_kwargs)

    def statistics(self):
        def weights(y, margin, shift):
            weight = np.exp((1 - 2 * y) * margin - shift)
            return weight * y, weight * (1 - y)

        return weights

    def gain(self, left, right):
        def purity(sums):
            return (sums ** 2).sum(axis=-1) / sums.sum(axis=-1)

        return purity(left) + purity(right) - purity(left + right)

    def leaf(self, sums):
        share = min(max(sums[0] / sums.sum(), EPS), 1 - EPS)
        return 0.5 * math.log(share / (1 - share))

    def shift(self, leaves):
        return math.log(sum(s[0] * math.exp(-h) + s[1] * math.exp(h) for s, h in leaves))

    def model(self, forest):
        return StumpBoostModel(featureCols=self.getOrDefault(self.featureCols),
                               trees=json.dumps(forest.saved), importances=shares(forest.gains))


class StumpBoostModel(_BoostedModel):
    @keyword_only
    def __init__(self, featureCols: list[str] | None = None, trees: str = "[]",
                 importances: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def log_odds(self) -> tuple[float, float]:
        return 0.0, 2.0 / max(len(self.tree_list()), 1)


class GradientBoostClassifier(_Booster):
    """First-order boosted regression trees on log-loss.

    Each tree is fitted by squared error to the residuals y - p, starting from the log-odds of
    the labels; a leaf is rate * sum(y - p) / sum(p * (1 - p)).
    """

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None, labelCol: str = "churn",
                 numRounds: int = 100, maxBins: int = 256, learningRate: float = 0.1,
                 maxDepth: int = 3):
        super().__init__()
        self._setDefault(featureCols=list(ONEHOT_FEATURES), labelCol="churn", numRounds=100,
                         maxBins=256, learningRate=0.1, maxDepth=3)
        self._set(**self._input_kwargs)

    def start(self, churned):
        return math.log(churned / (1 - churned))

    def statistics(self):
        def residuals(y, margin, shift):
            p = sigmoid(margin)
            return y - p, p * (1 - p), np.ones(len(y))

        return residuals

    def gain(self, left, right):
        def fit(sums):
            return sums[..., 0] ** 2 / sums[..., 2]

        return fit(left) + fit(right) - fit(left + right)

    def leaf(self, sums):
        return sums[0] / sums[1] if sums[1] > EPS else 0.0

    def model(self, forest):
        return LogitBoostModel(featureCols=self.getOrDefault(self.featureCols), baseMargin=forest.start,
                               trees=json.dumps(forest.saved), importances=shares(forest.gains))


class NewtonBoostClassifier(_Booster):
    """Second-order boosted trees on log-loss (gradient and hessian sums per split).

    Per row g = w * (p - y) and h = w * p * (1 - p); a leaf is -rate * G / (H + lambda)
    and a split gains 0.5 * (GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda)) - gamma,
    allowed when both children carry at least ``minChildWeight`` hessian.
    """

    least_gain = 1e-6
    regLambda = _param("regLambda", "L2 penalty on leaf values", TypeConverters.toFloat)
    gamma = _param("gamma", "minimum split gain", TypeConverters.toFloat)
    minChildWeight = _param("minChildWeight", "minimum hessian per child", TypeConverters.toFloat)
    positiveWeight = _param("positiveWeight", "row weight of label 1", TypeConverters.toFloat)
    baseScore = _param("baseScore", "initial probability", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None, labelCol: str = "churn",
                 numRounds: int = 100, maxBins: int = 256, learningRate: float = 0.1,
                 maxDepth: int = 6, regLambda: float = 1.0, gamma: float = 0.0,
                 minChildWeight: float = 1.0, positiveWeight: float = 1.13,
                 baseScore: float = 0.5):
        super().__init__()
        self._setDefault(featureCols=list(ONEHOT_FEATURES), labelCol="churn", numRounds=100,
                         maxBins=256, learningRate=0.1, maxDepth=6, regLambda=1.0, gamma=0.0,
                         minChildWeight=1.0, positiveWeight=1.13, baseScore=0.5)
        self._set(**self._input_kwargs)

    def start(self, churned):
        base = self.getOrDefault(self.baseScore)
        return math.log(base / (1 - base))

    def statistics(self):
        positive = self.getOrDefault(self.positiveWeight)

        def gradients(y, margin, shift):
            p, weight = sigmoid(margin), np.where(y == 1, positive, 1.0)
            return weight * (p - y), weight * p * (1 - p)

        return gradients

    def gain(self, left, right):
        penalty = self.getOrDefault(self.regLambda)
        least = self.getOrDefault(self.minChildWeight)

        def fit(sums):
            return sums[..., 0] ** 2 / (sums[..., 1] + penalty)

        found = 0.5 * (fit(left) + fit(right) - fit(left + right)) - self.getOrDefault(self.gamma)
        return np.where((left[..., 1] >= least) & (right[..., 1] >= least), found, -np.inf)

    def leaf(self, sums):
        return -sums[0] / (sums[1] + self.getOrDefault(self.regLambda))

    def model(self, forest):
        return LogitBoostModel(featureCols=self.getOrDefault(self.featureCols), baseMargin=forest.start,
                               trees=json.dumps(forest.saved), importances=shares(forest.gains))


class LogitBoostModel(_BoostedModel):
    """Trees whose sum, added to the base margin, is the log-odds of churn."""

    baseMargin = _param("baseMargin", "initial log-odds", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None, trees: str = "[]",
                 importances: list[float] | None = None, baseMargin: float = 0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def log_odds(self) -> tuple[float, float]:
        return self.getOrDefault(self.baseMargin), 1.0
