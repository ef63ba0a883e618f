"""Isotonic calibration: the rising function of a score that fits a label best.

Scores are pooled into steps: neighbouring scores whose label share falls are merged until no
share is lower than the one before.  Pooling within ranges first and then across them gives the
same steps, so a group's scores are pooled by many tasks and only steps meet in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are calibrated together, about.
TASK_ROWS = 500_000

Step = tuple[float, float, int, int]


def pooled(steps: Iterable[Step]) -> list[Step]:
    """(lowest score, highest score, positives, rows) of the steps of the rising fit."""
    found: list[Step] = []
    for low, high, positive, rows in steps:
        while found and found[-1][2] * rows >= positive * found[-1][3]:
            low, _, more, others = found.pop()
            positive, rows = positive + more, rows + others
        found.append((low, high, positive, rows))
    return found


def fitted(steps: list[Step], scores: np.ndarray) -> np.ndarray:
    """The fit at ``scores``: straight between fitted scores, constant beyond them."""
    at = np.array([score for low, high, *_ in steps for score in (low, high)])
    share = np.array([positive / rows for *_, positive, rows in steps for _ in range(2)])
    after = np.searchsorted(at, scores).clip(max=len(at) - 1)
    # Rounding must not lift a value above the next fitted one.
    return np.minimum(np.interp(scores, at, share), share[after])


def score_steps(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Steps within ranges of scores, from a table with ``pos`` and ``neg`` per group and score."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = first.schema.types
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns))
                                   for b in chain([first], batches))
        for group, points in groupby(rows, lambda row: row[:-3]):
            found = pooled((at, at, pos, pos + neg) for *_, at, pos, neg in points)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([key] * len(found), kind) for key, kind in zip(group, kinds)],
                 *map(pa.array, zip(*found))],
                [*by, "low", "high", "positives", "rows"])

    types = dict(counts.dtypes)
    sorted_points = counts.repartitionByRange(*by, score).sortWithinPartitions(*by, score)
    return sorted_points.select(*by, F.col(score).cast("double"), "pos", "neg").mapInArrow(
        steps, ", ".join(f"{c} {types[c]}" for c in by)
        + ", low double, high double, positives bigint, rows bigint")


def calibrate(df: DataFrame, counts: DataFrame, by: Sequence[str], score: str,
              output: str) -> DataFrame:
    """``df`` with ``output``, the fit of its group at its score; NULL if nothing was fitted.

    ``counts`` has the labelled rows to learn from, as ``score_steps`` takes them.  A large group
    of ``df`` is dealt to many tasks, each of which gets the group's steps.
    """
    parts = ceil(df.count() / TASK_ROWS) or 1
    dealt = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int"))
    steps = score_steps(counts, by, score).withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def calibrated(rows: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="__part")
        fit = pooled(steps.sort_values("low")[["low", "high", "positives", "rows"]]
                     .itertuples(index=False, name=None))
        rows[output] = fitted(fit, rows[score].to_numpy(float)) if fit else None
        return rows

    keys = [*by, "__part"]
    schema = ", ".join(f"{c} {t}" for c, t in df.dtypes)
    return dealt.groupBy(*keys).cogroup(steps.groupBy(*keys)).applyInPandas(
        calibrated, f"{schema}, {output} double")
