"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: a task keeps a fixed number of open windows and puts each
piece into the window it fills best.  If none has room, the fullest window is finished and
the piece opens a new one.  Windows still open when a task ends are merged in a second,
much smaller pass.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from churnlab.llm.text import type_of
from churnlab.llm.token_counts import tokenizer_path
from churnlab.llm.tokenizer import load_tokenizer
from churnlab.session import scratch_path
from churnlab.sources.tables import read_table

SEQUENCE_LENGTH = 2048
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 1
#: Tasks whose open windows meet in one task of the second pass.
MERGED_TASKS = 64
#: Sequence ids are a task's number in the upper bits and a count in the lower ones; the
#: second pass numbers its tasks from here.
SECOND_PASS = 1 << 30
ID_BYTES = 4


class Windows:
    """A bounded set of open windows, ordered by free room."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.open: list[tuple[int, int, list]] = []

    def new(self, pieces: list) -> tuple[int, list]:
        self.next_id += 1
        return self.next_id - 1, pieces

    def place(self, piece: tuple, size: int) -> tuple[int, list] | None:
        """Put a piece where it leaves the least room; the window that this finished, if any."""
        at = bisect.bisect_left(self.open, (size,))
        if at < len(self.open):
            room, number, pieces = self.open.pop(at)
            finished = None
        else:
            finished = self.open.pop(0)[1:] if len(self.open) >= self.most else None
            room, (number, pieces) = self.length, self.new([])
        pieces.append(piece)
        if room == size:
            full = (number, pieces)
            if finished is None:
                return full
            # Only a piece as long as a window fills a new one, and those never come here.
        bisect.insort(self.open, (room - size, number, pieces))
        return finished


def _rows(schema: pa.Schema, sequences: list[tuple[int, list, bool]]) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in schema]
    for number, pieces, finished in sequences:
        offset = 0
        for key, start, ids, total in pieces:
            size = len(ids) // ID_BYTES
            for column, value in zip(columns, (key, start, size, ids, total, number, offset,
                                               finished)):
                column.append(value)
            offset += size
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("id", id_type), ("start", pa.int64()), ("length", pa.int64()),
                      ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                      ("sequence_id", pa.int64()), ("offset", pa.int64()),
                      ("finished", pa.bool_())])


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = SEQUENCE_LENGTH,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut and pack every document into sequences of at most ``length`` tokens.

    A document is its token ids and then ``end_id``; a NULL or empty text is ``end_id``
    alone.  Documents longer than a sequence fill whole sequences first, and what is left
    is packed with other documents.  Returns one row per piece: the id, ``start`` (ids of the
    document before the piece), ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Each row of ``docs`` is a
    document of its own, also where ids are NULL or repeated; other columns are not read.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {type_of(slim, 'id')}, start bigint, length bigint, token_ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint, finished boolean")
    block = length * ID_BYTES
    end = end_id.to_bytes(ID_BYTES, "little")

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(tokenizer)
        windows = Windows(length, open_windows, TaskContext.get().partitionId() << 32)
        out = None
        for batch in batches:
            out, done, held = _schema(batch.schema.field(0).type), [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.packed_ids(value.as_py() or "") + end
                total = len(ids) // ID_BYTES
                for at in range(0, len(ids), block):
                    part = ids[at:at + block]
                    piece = (key, at // ID_BYTES, part, total)
                    if len(part) == block:
                        finished = windows.new([piece])
                    else:
                        finished = windows.place(piece, len(part) // ID_BYTES)
                    if finished:
                        done.append((*finished, True))
                        held += block
                if held > 1 << 23:
                    yield _rows(out, done)
                    done, held = [], 0
            yield _rows(out, done)
        if out is not None:
            yield _rows(out, [(number, pieces, False) for _, number, pieces in windows.open])

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [row for batch in batches for row in zip(*(
            batch.column(n).to_pylist() for n in ("id", "start", "token_ids", "doc_tokens")))]
        if not left:
            return
        left.sort(key=lambda p: (-len(p[2]), str(p[0]), p[1], p[2]))
        windows = Windows(length, len(left), (SECOND_PASS + TaskContext.get().partitionId()) << 32)
        done = [(*full, True) for p in left
                if (full := windows.place(p, len(p[2]) // ID_BYTES))]
        done += [(number, pieces, True) for _, number, pieces in windows.open]
        out = _schema(id_type)
        for at in range(0, len(done), 1024):
            yield _rows(out, done[at:at + 1024])

    # Written once: both passes must see the same windows, also after a lost executor.
    path = scratch_path(spark, "packed")
    slim.mapInArrow(first_pass, schema).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(schema).parquet(path)
    still_open = packed.where(~F.col("finished"))
    left = still_open.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-left // (MERGED_TASKS * open_windows * length)))
    id_type = to_arrow_type(slim.schema["id"].dataType)
    merged = still_open.repartition(tasks, F.xxhash64("id", "start", "token_ids")).mapInArrow(
        second_pass, schema)
    result = packed.where("finished").unionByName(merged).drop("finished")
    return result.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
