"""Quality classifier learnt from trusted good documents and unlabelled ones.

Positive-unlabelled learning: a logistic model minimises the non-negative unbiased risk.  The
unlabelled documents count as bad ones, and the trusted good documents, weighted by the
estimated share of good text, take out what good text among them adds.  If that difference falls
below zero, which no true risk can, it is left out of the step.

The model sees only properties of the text.  Each Newton step is one aggregate over a small
table of these properties, so training covers all documents and only sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import type_of, written_once
from churnlab.sources.tables import read_table

STEPS = 20
CONVERGED = 1e-4
REGULARISATION = 1e-4
GOOD_FROM = 0.3
#: The prior where no labelled document tells it.
DEFAULT_PRIOR = 0.5
FOLDS, HELD_OUT_FOLD = 5, 0

UPPER = bytes(range(65, 91))
SYMBOLS = b"#*$%&<>=+~^@_{}[]\\/"
DIGITS = b"0123456789"
STOPS = b".,;:?'\"()-"


def text_properties(text: str) -> list[float]:
    """Numbers between about zero and a few that describe how a text is written."""
    data = text.encode()
    words = data.split()
    size, count = max(1, len(data)), max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(characters: bytes) -> float:
        return math.sqrt((len(data) - len(data.translate(None, characters))) / size)

    pairs = set(zip(words, words[1:]))
    return [
        1.0, share(UPPER), share(SYMBOLS), share(b"|"), share(b"!"), share(DIGITS), share(STOPS),
        len(set(words)) / count, len(pairs) / count,
        math.sqrt(sum(map(bytes.__eq__, words, words[1:])) / count),
        math.sqrt(1 - len(set(lines)) / max(1, len(lines))),
        min(4.0, len(data) / count / 8), math.log10(count) / 3,
        1.0 if len(words) < 10 else 0.0,
    ]


N_PROPERTIES = len(text_properties(""))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_properties(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), batch.column(3),
             pa.array(found, pa.list_(pa.float64()))], ["id", "training", "good", "x"])


def _sums(weights: np.ndarray):
    """Per task: counts, risk parts, gradients and curvature at these weights, by place."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = N_PROPERTIES
        total = np.zeros(4 + 3 * size + size * size)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            good = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            margin = x @ weights
            p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            as_bad = np.logaddexp(0, margin)
            curved = (x * (p * (1 - p))[:, None]).T @ x
            total += np.concatenate([
                [len(x), good.sum(), as_bad.sum(), as_bad[good].sum()],
                p @ x, p[good] @ x[good], x[good].sum(axis=0), curved.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    return summed


def fit(described: DataFrame, prior: float) -> np.ndarray:
    """Weights with the least non-negative unbiased risk on rows (good, x).

    Every row counts as unlabelled text; those with ``good`` are trusted positives as well.
    """
    size, weights = N_PROPERTIES, np.zeros(N_PROPERTIES)
    for _ in range(STEPS):
        rows = described.mapInArrow(_sums(weights), "place int, value double").groupBy(
            "place").agg(F.sum("value").alias("value")).collect()
        total = np.zeros(4 + 3 * size + size * size)
        for place, value in rows:
            total[place] = value
        n, n_good, bad_risk, good_as_bad = total[:4]
        if not n or not n_good:
            break
        all_slope, good_slope, good_sum = total[4:4 + 3 * size].reshape(3, size)
        curvature = total[4 + 3 * size:].reshape(size, size) / n
        slope = prior * (good_slope - good_sum) / n_good
        if bad_risk / n - prior * good_as_bad / n_good >= 0:
            slope = slope + all_slope / n - prior * good_slope / n_good
        step = np.linalg.solve(curvature + REGULARISATION * np.eye(size),
                               slope + REGULARISATION * weights)
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        weights = weights - step
        if np.abs(step).max() < CONVERGED:
            break
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, training, score) of every row of ``docs``, the score from 0 (bad) to 1 (good).

    ``labels`` has the id column and ``quality`` (1 for trusted good text).  Only rows where
    ``training`` is true are learnt from.  The share of good text is estimated from their
    labels.  NULL and empty texts get a score like any other; NULL ids have no label, and
    repeated rows are scored one by one.  Without trusted documents every score is one half.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("double")
                          .alias("quality")).groupBy("id").agg(F.max("quality").alias("quality"))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       training.alias("training"), F.lit(False).alias("good"))
    described = written_once(slim.mapInArrow(
        _described, f"id {type_of(slim, 'id')}, training boolean, good boolean, x array<double>"
    ).drop("good"), "described")
    labelled = described.where("training").join(marks, "id", "left")
    prior = labelled.agg(F.avg("quality")).first()[0]
    examples = written_once(labelled.select(
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), "x"), "examples")
    weights = fit(examples, DEFAULT_PRIOR if prior is None else prior)
    margin = sum((F.col("x")[n] * float(w) for n, w in enumerate(weights)), F.lit(0.0))
    return described.select(F.col("id").alias(id_col), "training",
                            (1 / (1 + F.exp(-margin))).alias("score"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one of five folds by id is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
                          == HELD_OUT_FOLD, F.lit(False))
    scored = score_quality(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
