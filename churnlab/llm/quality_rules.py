"""Quality rules: counts with fixed limits, then divergence from a language's usual text.

A document's histogram of character classes and its histogram of common words are compared
with those of each reference language by Jensen-Shannon distance.  Running text of a language
lies close to one of the references; symbol soup, shouting, tables and word lists do not.
Everything is a column expression, so the rules run inside the scan of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import let, window_hashes, words, written_once
from churnlab.sources.tables import read_table

#: The most common short words of each reference language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as with be by are this at from".split(),
    "de": "der die und den von das des mit zu sich ist im auf für ein dem nicht als eine einen".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur au avec".split(),
    "es": "de la que el en y los se del las un por con una su para no es al lo".split(),
}
LISTED_WORDS = 20

#: Character classes in the order in which they are taken out of a text; the rest is one more.
CHARACTER_CLASSES = {
    "small letters": "[a-z]+",
    "white space": r"[\x20\x09-\x0D]+",
    "letters beyond ASCII": r"[^\x00-\x7F]+",
    "capital letters": "[A-Z]+",
    "punctuation": r"""[.,;:!?'"()\-]+""",
    "digits": "[0-9]+",
}

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Shorter documents have too few words or characters for a histogram to mean anything.
MIN_WORDS_COMPARED = 30
MIN_CHARACTERS_COMPARED = 200
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return let(placed, lambda p: let(F.array_sort(F.array_compact(F.transform(
            p, lambda x, i: F.when(
                (x["hash"] == F.get(p, i - 1)["hash"]) | (x["hash"] == F.get(p, i + 1)["hash"]),
                x["at"])))), gaps))

    def gaps(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(
                F.lit(REPEAT_WINDOW),
                F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    return let(window_hashes(found, REPEAT_WINDOW), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def character_counts(text: Column) -> Column:
    """Characters of each class; each class is counted on what the earlier ones leave."""
    def taken(rest: Column, patterns: Sequence[str], counts: list[Column]) -> Column:
        if not patterns:
            return F.array(*counts, F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda less: taken(
            less, patterns[1:], [*counts, F.length(rest) - F.length(less)]))

    return taken(text, list(CHARACTER_CLASSES.values()), [])


def common_words(found: Column) -> Column:
    """The language whose common words occur most, and the counts of these and other words."""
    def counts(common: Column, listed: Sequence[str]) -> Column:
        return F.array(*[F.size(common) - F.size(F.array_remove(common, w)) for w in listed])

    def hits(common: Column, listed: Sequence[str]) -> Column:
        return F.size(F.filter(common, lambda w: w.isin(listed)))

    every = sorted({word for listed in COMMON_WORDS.values() for word in listed})
    return let(F.filter(found, lambda w: w.isin(every)), lambda common: let(
        F.array_max(F.array(*[F.struct(
            hits(common, listed).alias("hits"), F.lit(language).alias("language")) for language, listed in COMMON_WORDS.items()])),
        lambda best: let(
            F.coalesce(*[F.when(best["language"] == language, counts(common, listed))
                         for language, listed in COMMON_WORDS.items()]),
            lambda each: F.struct(best["language"].alias("language"), F.concat(
                each, F.array(F.size(found) - F.aggregate(each, F.lit(0), lambda a, n: a + n)))
                .alias("counts")))))


def text_measures(text: Column) -> Column:
    """All counts of one text as a struct; a NULL text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint")
        .alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("bigint")
        .alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint")
        .alias("n_dup_lines"),
        repeated_words(found).cast("bigint").alias("n_repeat_words"),
        character_counts(text).alias("characters"),
        common_words(found).alias("common")))


def js_distance(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) of a histogram from reference shares."""
    def part(share: Column, q: Column) -> Column:
        return (F.when(share > 0, share * F.log2(2 * share / (share + q))).otherwise(0.0)
                + F.when(q > 0, q * F.log2(2 * q / (share + q))).otherwise(0.0)) / 2

    total = F.aggregate(counts, F.lit(0), lambda a, n: a + n)
    divergence = let(total, lambda n: F.aggregate(
        F.zip_with(F.transform(counts, lambda c: c / F.greatest(n, F.lit(1))), usual, part),
        F.lit(0.0), lambda a, x: a + x))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of the character classes and common words in all text of each language.

    One row for each language of ``COMMON_WORDS`` comes to the driver.
    """
    def totals(column: str, bins: int) -> Column:
        return F.array(*[F.sum(F.col(column)[i].cast("bigint")) for i in range(bins)])

    rows = measured.groupBy("common.language").agg(
        totals("characters", len(CHARACTER_CLASSES) + 1),
        totals("common.counts", LISTED_WORDS + 1)).collect()
    return {row[0]: tuple([n / max(1, sum(row[i])) for n in row[i]] for i in (1, 2))
            for row in rows}


def with_distances(measured: DataFrame, references: dict) -> DataFrame:
    """Add the two distances from the reference of each row's language, and ``distant``.

    A short text's word histogram differs by chance alone, so its limit is wider.
    """
    def usual(which: int) -> Column:
        return F.coalesce(*[F.when(F.col("common.language") == language,
                                   F.array(*map(F.lit, shares[which])))
                            for language, shares in references.items()],
                          F.lit(None).cast("array<double>"))

    by_chance = LISTED_WORDS / (8 * log(2)) / F.greatest(F.col("n_words"), F.lit(1))
    return measured.withColumns({
        "character_distance": js_distance(F.col("characters"), usual(0)),
        "word_distance": js_distance(F.col("common.counts"), usual(1)),
    }).withColumn("distant", F.coalesce(F.col("comparable") & (
        ((F.col("n_characters") >= MIN_CHARACTERS_COMPARED)
         & (F.col("character_distance") > MAX_CHARACTER_DISTANCE))
        | ((F.col("n_words") >= MIN_WORDS_COMPARED)
           & (F.col("word_distance") > F.sqrt(MAX_WORD_DISTANCE ** 2 + by_chance)))), F.lit(False)))


def apply_quality_rules(docs: DataFrame, keep: Sequence[str], text_col: str = "text",
                        lang_col: str = "lang") -> DataFrame:
    """The columns ``keep`` as a struct ``document``, the counts, distances and verdict.

    ``base_failed`` marks texts of under ten words, NULL and empty ones too, and texts of
    which over a fifth repeats.  ``kept`` is false for them and for texts farther than the
    limits from the reference of the language whose common words they hold.  Texts too short
    to compare are spared, and so are those marked as a language that has no reference.
    References come from all documents that pass the base rules, and then again from those
    that the first references accept, so that junk doesn't count as usual text.  Every row is
    judged by itself: repeated rows, NULL ids and columns of any name come through unchanged
    in ``document``.
    """
    measures = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                           F.coalesce(F.col(lang_col).isin(list(COMMON_WORDS)), F.lit(True))
                           .alias("comparable"),
                           text_measures(F.col(text_col).cast("string")).alias("m"))
    measured = written_once(measures.select("document", "comparable", "m.*").withColumns({
        "n_characters": F.aggregate("characters", F.lit(0), lambda a, n: a + n),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))}), "measures")
    usable = measured.where("comparable AND NOT base_failed")
    first = language_references(usable)
    references = language_references(with_distances(usable, first).where("NOT distant")) or first
    return with_distances(measured, references).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("distant")).drop(
        "comparable", "n_characters", "characters", "common", "distant")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule counts and the verdict for every document."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "character_distance",
                         "word_distance")
