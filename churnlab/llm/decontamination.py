"""Benchmark decontamination: find and remove test passages in training documents.

Windows of consecutive normalised words of the test items form a hash set.  Each document's
windows are looked up in it, and every hit is verified against the item's own words before it
counts.  The set is broadcast while it is small; a larger one is joined by a shuffle on the
window hash.  The hits go to the documents in the same two ways.  Everything is a column expression or a join, with no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import (
    NOT_ALPHANUMERIC, let, lower_ascii, window_hashes, words, written_once,
)
from churnlab.sources.tables import read_table

WINDOW = 10
#: Most windows of test items that are broadcast: about 100 bytes each.
BROADCAST_WINDOWS = 500_000
#: Most bytes of hits that are broadcast, and what a hit takes beside its window's text.
BROADCAST_BYTES, HIT_BYTES = 32 << 20, 48
#: What separates words of the same kind in a text whose capitals are still there.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_SEPARATORS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return words(lower_ascii(text), NOT_ALPHANUMERIC)


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, size, hash, window) of every ten-word window of every item.

    An item of fewer words is one window; an item without words has none.
    """
    def windows(found: Column) -> Column:
        size = F.least(F.size(found), F.lit(WINDOW))
        return F.transform(F.sequence(F.lit(1), F.size(found) - size + 1),
                           lambda i: F.slice(found, i, size))

    found = items.select(F.col(id_col).cast("string").alias("item_id"),
                         normalised_words(F.col(text_col).cast("string")).alias("found"))
    each = found.where(F.size("found") > 0).select("item_id", F.explode(windows(F.col("found"))))
    return each.select("item_id", F.size("col").alias("size"),
                       F.array_join("col", " ").alias("window")).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, keep: Sequence[str],
                       id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The columns ``keep`` as a struct ``document`` and what each row shares with test items.

    ``n_words`` counts its words, ``hit_words`` lists the positions (from 0) of those inside
    an occurrence of an item's window, and ``item_ids`` the items with such windows, sorted as
    strings.  A NULL text has no words.  NULL and repeated ids are fine, since rows are told
    apart by id and text together; equal rows get equal findings.  Items with a NULL id count
    as hits but are not listed.
    """
    windows = written_once(item_windows(items, item_id_col, item_text_col), "windows")
    sizes = [row[0] for row in windows.select("size").distinct().collect()]
    wanted = windows.select("size", "window").distinct().select(
        "size", "window", _hash_of(F.split("window", " "), sizes).alias("hash"))
    if windows.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                       F.col(f"`{text_col}`").cast("string").alias("text"),
                       F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("key"))

    def placed(found: Column) -> Column:
        return F.concat(*[F.transform(window_hashes(found, size), lambda h, i: F.struct(
            h.alias("hash"), i.alias("at"))) for size in sizes]) if sizes else F.array(
            F.struct(F.lit(0).cast("bigint").alias("hash"), F.lit(0).alias("at")))

    found_windows = written_once(
        rows.select("key", F.inline(let(normalised_words(F.col("text")), placed))).join(
            wanted, "hash").select("key", "at", "size", "window").distinct(), "hits")
    hits = found_windows.groupBy("key").agg(
        F.collect_list(F.struct("at", "size", "window")).alias("hits"))
    size = found_windows.agg(F.sum(F.octet_length("window") + HIT_BYTES)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        hits = F.broadcast(hits)  # the texts then stay where they are

    def verified(found: Column) -> Column:
        return F.filter(F.coalesce(F.col("hits"), F.array().cast(hits.schema["hits"].dataType)),
                        lambda h: F.array_join(F.slice(found, h["at"] + 1, h["size"]), " ")
                        == h["window"])

    checked = written_once(rows.join(hits, "key", "left").select(
        "key", "document", F.inline(F.array(let(normalised_words(F.col("text")), lambda found: let(
            verified(found), lambda sure: F.struct(
                F.size(found).cast("bigint").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.transform(
                    sure, lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))))
                .alias("hit_words"),
                F.array_distinct(F.transform(sure, lambda h: h["window"])).alias("windows")))))),
    ), "checked")
    named = (checked.where(F.size("windows") > 0)
             .select("key", F.explode("windows").alias("window")).distinct()
             .join(windows.select("window", "item_id"), "window")
             .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return checked.join(named, "key", "left").select(
        "document", "n_words", "hit_words",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _hash_of(found: Column, sizes: list[int]) -> Column:
    """The hash that ``window_hashes`` gives a window of any of ``sizes`` words."""
    return F.coalesce(*[F.when(F.size(found) == size, window_hashes(found, size)[0])
                        for size in sizes], F.lit(None).cast("bigint"))


def without_hits(text: Column, hit_words: Column) -> Column:
    """``text`` without the words at the given positions and what follows each of them."""
    def kept(found: Column, between: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), hit_words)
        return F.concat(between[0], F.array_join(F.transform(
            left, lambda i: F.concat(F.get(found, i), F.get(between, i + 1))), ""))

    return let(F.array_remove(F.split(text, SEPARATORS), ""), lambda found: let(
        F.split(text, NOT_SEPARATORS), lambda between: kept(found, between)))


def without_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the passages of test items cut out of their texts.

    Texts without such passages stay as they are, and documents of which no word is left go.
    """
    found = find_contamination(docs, items, docs.columns, id_col, text_col)
    hit = F.size("hit_words")
    text = F.when(hit > 0, without_hits(F.col("document").getField(text_col), F.col("hit_words"))
                  ).otherwise(F.col("document").getField(text_col))
    return found.where((hit == 0) | (hit < F.col("n_words"))).select(*[
        (text if c == text_col else F.col("document").getField(c)).alias(c)
        for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark table."""
    found = find_contamination(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "document.doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
