"""Divergence between the sources of each language, by partitioning a cube of tasks.

Every source has a distribution over the terms of its language, and every ordered pair of
sources is compared over all terms.  The work is a cube: two axes hold blocks of sources, the
third holds blocks of terms.  A task owns one cell.  It receives the slices of two blocks of
sources for one block of terms, compares each pair over these terms, and returns partial sums,
which are added along the axis of terms.  A slice is copied once per block of sources, so a
cell's memory is bounded however many sources, terms or documents there are.

Shares are whole numbers: parts of a billion, rounded down, with one added.  All sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.text import written_once
from churnlab.sources.tables import read_table

#: A term must occur in so many documents of its language.
LEAST_DOCUMENTS = 3
#: Terms of each source that stand out are listed up to this rank.
TOP_TERMS = 200
UNIT = 1_000_000_000
#: Sources and terms on the edges of a cell, about.
SOURCE_BLOCK = 32
TERM_BLOCK = 8192
#: Entries that a task counts before it passes them on.
HELD_TERMS = 200_000

LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each (lang, source, term), summed over part of a task.

    Every lang and source also gets a row with an empty term, so that none is lost.
    """
    counts: defaultdict = defaultdict(Counter)
    documents: defaultdict = defaultdict(Counter)

    def passed_on() -> pa.RecordBatch:
        rows = [(lang, source, term.decode(), n, documents[lang, source][term])
                for (lang, source), terms in counts.items() for term, n in terms.items()]
        counts.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()] * 2)],
            ["lang", "source", "term", "count", "documents"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.encode().translate(LETTERS).split()
            found, key = set(terms), (lang, source)
            held -= len(counts[key])
            counts[key].update(terms)
            counts[key][b""] += 0
            held += len(counts[key])
            documents[key].update(found)
            if held > HELD_TERMS:
                yield passed_on()
                held = 0
    if counts:
        yield passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), in decimals that don't overflow."""
    parts = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", parts, F.greatest(total + terms, F.lit(1))
                                      .cast("decimal(20,0)"))


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of the ordered pairs of one cell.

    ``cell`` has a row without a term for each source, with its share of terms that it lacks and
    the number of terms in the block, and a row for each term that a source has.
    """
    heads, slices = cell[cell.term.isna()], cell[cell.term.notna()]
    at, terms = pd.factorize(slices.term)
    place = pd.Series(np.arange(len(heads)), heads.source.array)
    absent = heads.share.to_numpy("int64")
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[place[slices.source.array].to_numpy(), at] = slices.share.to_numpy("int64")
    others = heads.terms.to_numpy("int64") - len(terms)
    found = []
    for n, (q, lacking) in enumerate(zip(shares, absent)):
        value = ((shares - q) ** 2 // q).sum(axis=1) + (absent - lacking) ** 2 // lacking * others
        found.append(pd.DataFrame({"source": heads.source.array, "item": heads.source.array[n],
                                   "value": value, "met": heads.block.array != heads.block.array[n]}))
    pairs = pd.concat(found)
    crossing = cell.row.iat[0] != cell.column.iat[0]
    pairs = pairs[(pairs.source != pairs.item) & (pairs.met == crossing)]
    return pairs.assign(lang=cell.lang.iat[0])[["lang", "source", "item", "value"]]


def _pair_divergences(shares: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of sources of a language."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).alias("blocks"),
        F.greatest(F.ceil(F.max("terms") / TERM_BLOCK), F.lit(1)).alias("layers"))
    layer = F.pmod(F.xxhash64("term"), F.col("layers"))
    block = F.pmod(F.xxhash64("source"), F.col("blocks")).alias("block")
    in_layer = kept.select("lang", "term").join(sizes, "lang").groupBy(
        "lang", layer.alias("layer")).agg(F.count(F.lit(1)).alias("in_layer"))
    heads = groups.drop("terms").join(sizes, "lang").withColumn(
        "layer", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("layers") - 1))).join(
            in_layer, ["lang", "layer"], "left").select(
                "lang", "source", F.lit(None).cast("string").alias("term"),
                F.col("absent").alias("share"), F.coalesce("in_layer", F.lit(0)).alias("terms"),
                "layer", block, "blocks")
    slices = shares.join(sizes, "lang").select(
        "lang", "source", "term", "share", F.lit(0).cast("bigint").alias("terms"),
        layer.alias("layer"), block, "blocks")
    # A cell and its mirror image hold the same slices, so one task does both.
    copied = heads.unionAll(slices).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
            "lang", "source", "term", "share", "terms", "block", "layer",
            F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
    partial = copied.groupBy("lang", "layer", "row", "column").applyInPandas(
        _compare, "lang string, source string, item string, value bigint")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergences(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                       text_col: str = "text", top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ.

    Part ``pair`` has every other source of the language with the source's divergence from it.
    Part ``term`` has the terms that the source uses more than its language does, up to
    ``top_terms``.  Ranks count from 1 by falling value, then by item.  Terms are runs of letters,
    with A-Z lower-cased; those in fewer than three documents of a language are left out.

    NULL counts as an empty text, language or source.  A source without terms has equal shares.
    Repeated rows count as documents of their own, and other columns are not read.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in
                         [("lang", lang_col), ("source", source_col), ("text", text_col)]])
    counts = written_once(read.mapInArrow(
        _counted, "lang string, source string, term string, count bigint, documents bigint",
    ).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    kept = written_once(counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("count").alias("all"), F.sum("documents").alias("documents")).where(
            F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                     F.sum("all").alias("lang_total"))
    held = written_once(counts.where("term <> ''").drop("documents").join(kept, ["lang", "term"]),
                        "source-terms")
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("bigint")
    groups = written_once(
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0).withColumn(
            "absent", _share(zero, F.col("total"), F.col("terms"))), "source-totals")
    shares = written_once(held.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("terms"))
        .alias("share"), _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual")),
        "source-shares")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_divergences(shares.drop("usual"), groups.select(
        "lang", "source", "terms", "absent"), kept).withColumn("rank", F.row_number().over(ranked))
    terms = shares.where("share > usual").select(
        "lang", "source", F.col("term").alias("item"),
        _excess(F.col("share"), F.col("usual")).alias("value"),
    ).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionAll(
        terms.withColumn("part", F.lit("term")).select(*columns))


def document_source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of every language, and the terms that set them apart."""
    return source_divergences(read_table(spark, folder, "documents"))
