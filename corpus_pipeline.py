"""From raw documents to packed training sequences.

The stages run in order, and each works on what the one before it kept: junk goes first, then
near copies, then benchmark passages; personal data is replaced, and what is left is tokenised
and packed.  Each stage takes the session, the documents and the folder of tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.decontamination import without_contamination
from churnlab.llm.near_duplicates import without_near_duplicates
from churnlab.llm.packing import pack_documents
from churnlab.llm.pseudonyms import pseudonymise, session_key
from churnlab.llm.quality_rules import apply_quality_rules
from churnlab.llm.text import written_once
from churnlab.llm.token_counts import count_tokens, tokenizer_path
from churnlab.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, docs.columns).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that the benchmark table holds."""
    return _recounted(without_contamination(docs, read_table(spark, folder, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return _recounted(pseudonymise(docs, session_key(spark)).select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the packed training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def filtered(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents table and what each stage before packing leaves of it, written once."""
    docs = read_table(spark, folder, "documents")
    yield "documents", docs
    for name, stage in STAGES[:-1]:
        docs = written_once(stage(spark, docs, folder), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once."""
    *_, (_, docs) = filtered(spark, folder)
    return STAGES[-1][1](spark, docs, folder)


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each source and language after each stage: what each filter costs.

    ``step`` numbers the stages, 0 being the table as it is.
    """
    steps = list(filtered(spark, folder))
    # Counts carry step, source and language in the place of an id, so all stages are counted at
    # once and the sizes of frequent words are sent out a single time.
    grouped = reduce(DataFrame.unionAll, [
        docs.select(F.struct(F.lit(step).alias("step"), F.lit(name).alias("stage"), "source",
                             "lang").alias("group"), "text")
        for step, (name, docs) in enumerate(steps)])
    return count_tokens(grouped, tokenizer_path(), "group").groupBy("group").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").alias("tokens")).select(
            "group.*", "documents", "tokens")
