"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint holds the majority of each bit over the hashes of a text's word shingles, so
similar texts differ in few bits.  For every distinct fingerprint a table keeps its Hamming
distances to fixed reference fingerprints, the pivots.  By the triangle inequality, two
fingerprints at most k bits apart differ by at most k in every entry of their tables, so
pairs with a larger difference are discarded and only the rest are compared bit by bit.

The pairs come from buckets.  Cut into six blocks, fingerprints at most three bits apart
agree on at least three whole blocks, so they meet in the bucket of some three blocks.  In a
bucket a search spreads from one member to the members near it and never returns to those it
has reached: a bucket full of near copies costs about one comparison for each, and yields a
star of links instead of all pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.text import type_of, written_once
from churnlab.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
SLICE = 1 << 16
#: Bits of the six blocks of a fingerprint.
BLOCKS = [11, 11, 11, 11, 10, 10]
#: Members from which a bucket is split before they are compared, and those of a small part.
SPLIT_FROM, SMALL_PART = 1000, 8
PIVOTS = [random.Random(n).getrandbits(64) for n in range(8)]
#: Rows that share a fingerprint are spread over so many tasks when they get their component.
SPREAD = 16


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero for one without words.

    A-Z are lower-cased and words are what ASCII white space separates.  A text of fewer words
    than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        part = words[at:at + SLICE + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                           for s in zip(*(part[k:] for k in range(size)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py() or "", shingle) for t in batch.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view("<i8"))], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(hashed, f"id {type_of(slim, 'id')}, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _distance_table(fingerprint: Column) -> Column:
    """The distances to the eight pivots, one byte each, in one 64-bit integer."""
    table = F.lit(0).cast("bigint")
    for n, pivot in enumerate(PIVOTS):
        distance = F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(pivot)))).cast("bigint")
        table = table.bitwiseOR(F.shiftleft(distance, 8 * n))
    return table


def _bucket_keys(fingerprint: Column) -> Column:
    """One key for each choice of three blocks."""
    masks, at = [], 0
    for bits in BLOCKS:
        masks.append(((1 << bits) - 1) << at)
        at += bits
    return F.array(*[F.xxhash64(F.lit(n), fingerprint.bitwiseAND(F.lit(_signed(a | b | c))))
                     for n, (a, b, c) in enumerate(combinations(masks, 3))])


def _split_links(prints: np.ndarray, tables: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """The links of a bucket; a large one is first split by the bits in which its members differ.

    These bits are dealt to as many blocks as whole fingerprints have, so members that are near
    each other again agree on some three of them.
    """
    if len(prints) <= SPLIT_FROM:
        yield from _bucket_links(prints, tables, most)
        return
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << n for n in range(64) if varying >> n & 1]
    for chosen in combinations([sum(bits[n::len(BLOCKS)]) for n in range(len(BLOCKS))], 3):
        keys = prints & np.uint64(sum(chosen))
        order = np.argsort(keys, kind="stable")
        parts = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        sizes = np.bincount(parts)
        small = sizes[parts] <= SMALL_PART
        for step in range(1, SMALL_PART):  # pairs of small parts, all parts at once
            pairs = small[step:] & (parts[step:] == parts[:-step])
            left, right = order[:-step][pairs], order[step:][pairs]
            near = np.abs(tables[left] - tables[right]).max(axis=1, initial=0) <= most
            left, right = left[near], right[near]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= most
            yield from zip(left[near], right[near])
        ends = np.cumsum(sizes)
        for at in np.flatnonzero(sizes > SMALL_PART):
            part = order[ends[at] - sizes[at]:ends[at]]
            for a, b in _bucket_links(prints[part], tables[part], most):
                yield part[a], part[b]


def _bucket_links(prints: np.ndarray, tables: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one bucket as their pairs within ``most`` bits do."""
    rest = np.arange(len(prints))
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            apart = np.abs(tables[rest] - tables[one]).max(axis=1)
            maybe = np.flatnonzero(apart <= most)
            near = maybe[np.bitwise_count(prints[rest[maybe]] ^ prints[one]) <= most]
            for found in rest[near]:
                yield root, found
            reached.extend(rest[near])
            rest = np.delete(rest, near)


def _links_in_buckets(most: int):
    """An Arrow function over rows sorted by bucket; a bucket may span several batches."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, "<i8")] * 3

        def found(columns: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
            links: list[tuple[int, int]] = []
            sizes = np.diff(starts)
            for at, size in zip(starts[:-1][sizes > 1], sizes[sizes > 1]):
                prints = columns[1][at:at + size].view("<u8")
                tables = np.ascontiguousarray(columns[2][at:at + size]).view(np.int8)
                links += [(columns[1][at + a], columns[1][at + b])
                          for a, b in _split_links(prints, tables.reshape(-1, 8), most)]
            ends = np.array(links, "<i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                              ["a", "b"])

        for batch in batches:
            held = [np.concatenate([old, new.to_numpy(zero_copy_only=False)])
                    for old, new in zip(held, batch.columns)]
            if not len(held[0]):
                continue
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][0] - 1))
            yield found(held, starts)
            held = [column[starts[-1]:] for column in held]
        yield found(held, np.array([0, len(held[0])]))

    return linked


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, most_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Rows whose fingerprints differ in at most ``most_bits`` bits (three at most) are linked,
    and ``component_id`` is the smallest id that links reach, the row's own included.  NULL and
    empty texts have fingerprint zero and link like others.  A row with a NULL id keeps its
    fingerprint, links others, and takes part in its component, which is NULL if no member has
    an id.  Repeated rows and ids are members like others; other columns are not read.
    """
    if most_bits > len(BLOCKS) - 3:
        raise ValueError(f"buckets find pairs up to {len(BLOCKS) - 3} bits apart")
    printed = written_once(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    rows = nodes.select(F.explode(_bucket_keys(F.col("fingerprint"))).alias("bucket"),
                        "fingerprint", _distance_table(F.col("fingerprint")).alias("distances"))
    links = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _links_in_buckets(most_bits), "a bigint, b bigint")
    roots = connected_components(links)
    member = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    named = member.join(least, "root").select(
        "fingerprint", "component_id",
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    return printed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(
        named, ["fingerprint", "salt"]).select(F.col("id").alias(id_col), "fingerprint",
                                               "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = SHINGLE_WORDS, most_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, that with the smallest id.

    A row is known by its id and its text, so groups keep a row each where ids are repeated.
    Rows with a NULL id stand for a group only if none of it has an id.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text_hash"))
    groups = written_once(near_duplicates(
        docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle,
        most_bits), "groups")
    surplus = groups.where("row <> component_id").select(F.col("row").alias("surplus")).distinct()
    kept = docs.withColumn("__row", row).join(surplus, F.col("__row") == F.col("surplus"),
                                              "left_anti")
    n, distinct = groups.agg(F.count("row"), F.count_distinct("row")).first()
    return (kept if n == distinct else kept.dropDuplicates(["__row"])).drop("__row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")
