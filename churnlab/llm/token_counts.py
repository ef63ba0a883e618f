"""Token counts per document, from pre-token frequencies and without token ids.

A first pass gathers the distinct pre-tokens of all documents, and the pieces of each are counted
once.  A second pass joins these counts to the pre-token frequencies of every document and sums
the products.  The most frequent pre-tokens make up nearly all of a text, so their counts are sent
to the tasks; only the rare ones are joined by a shuffle.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import type_of, written_once
from churnlab.llm.tokenizer import load_tokenizer
from churnlab.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 200_000
#: Most pre-tokens whose sizes are sent to every task, and the characters of the longest of them.
FREQUENT, LONGEST_SENT = 100_000, 64


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def _distinct_pieces(tokenizer: str):
    """An Arrow function from texts to pre-tokens and how often a part of a task meets them."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = load_tokenizer(tokenizer), Counter()

        def taken() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                ["piece", "frequency"])

        for batch in batches:
            for text in batch.column(0):
                found.update(known.pieces(text.as_py()))
                if len(found) >= GATHERED:
                    yield taken()
                    found.clear()
        yield taken()

    return gathered


def piece_sizes(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(piece, frequency, tokens) of every distinct pre-token in the one column of ``texts``."""
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(
                [known.count(piece.as_py()) for piece in batch.column(0)], pa.int64())],
                ["piece", "frequency", "tokens"])

    pieces = texts.na.drop().mapInArrow(_distinct_pieces(tokenizer), "piece string, "
                                        "frequency bigint")
    return pieces.groupBy("piece").agg(F.sum("frequency").alias("frequency")).mapInArrow(
        sized, "piece string, frequency bigint, tokens bigint")


def _joined(tokenizer: str, frequent: Broadcast):
    """An Arrow function from (id, text) to sizes, and the frequencies of rare pre-tokens."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes = load_tokenizer(tokenizer), frequent.value
        for batch in batches:
            lengths, tokens, rare = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                frequencies = Counter(known.pieces(text))
                lengths.append(len(text.encode()))
                tokens.append(sum(n * sizes.get(piece, 0) for piece, n in frequencies.items()))
                rare.append([(piece, n) for piece, n in frequencies.items() if piece not in sizes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(rare, pa.map_(pa.string(), pa.int64()))],
                ["id", "n_bytes", "n_tokens", "rare"])

    return counted


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    NULL and empty texts count zero.  Ids are passed on as they are, NULL and repeated ones
    too; other columns are not read.  The sizes of the ``frequent`` most frequent pre-tokens,
    of at most 64 characters each, are broadcast.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = written_once(piece_sizes(slim.select("text"), tokenizer), "pieces")
    most = pieces.where(F.length("piece") <= LONGEST_SENT).orderBy(
        F.desc("frequency"), "piece").limit(frequent).select("piece", "tokens").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(
        dict(zip(most["piece"].to_pylist(), most["tokens"].to_pylist())))
    counted = slim.mapInArrow(_joined(tokenizer, sent), f"id {type_of(slim, 'id')}, n_bytes bigint, "
                              "n_tokens bigint, rare map<string,bigint>")
    # Rows are numbered as they are written, so equal ids and texts stay apart.
    rows = written_once(counted.withColumn("row", F.monotonically_increasing_id()), "counted")
    others = rows.select("row", F.explode("rare").alias("piece", "times")).join(
        pieces.select("piece", "tokens"), "piece").groupBy("row").agg(
            F.sum(F.col("times") * F.col("tokens")).alias("others"))
    return rows.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes",
        (F.col("n_tokens") + F.coalesce("others", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than the context of 512 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
