"""Mixing the sources of a corpus to target weights by pivotal dependent rounding.

Each source gets a target number of words, so each of its documents should be copied a
fractional number of times.  Pivotal rounding makes the fractions whole while it keeps a
source's words: two documents meet, and words move at random from one copy probability to the
other until one of them is whole.  The other meets the next document.

The meetings form a reduction tree.  Documents of one source and similar length are dealt into
small buckets; a bucket leaves one document that is still fractional, and these are dealt into
buckets again until a source keeps one for each length.  From the longest to the shortest, they
are rounded so that each makes up for the words that those before it took too many or too few.

Everything is an expression of DataFrames.  Only ids and lengths are shuffled, not texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import let, written_once
from churnlab.operators.ordered import running_sums
from churnlab.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most copies of one document.
SHARE = 1.5
MOST_COPIES = 2
#: Documents that meet in one bucket.
BUCKET = 64


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from ``sizes`` with the columns source and source_size.

    Sources in code-point order, NULL last, take the weights in turn and share ``share`` times
    all words by them.  No target exceeds ``most`` times its source's words; what is left over
    is shared among the others until none is above.  The driver sees two numbers per round.
    """
    placed = running_sums(
        sizes.withColumns({"one": F.lit(1), "last": F.col("source").isNull()}), [],
        ["last", "source"], ["one"])
    weighed = written_once(placed.select(
        "source", "source_size", (F.lit(most) * F.col("source_size")).alias("full"),
        F.element_at(F.array(*map(F.lit, weights)), (F.col("one_before") % len(weights) + 1)
                     .cast("int")).alias("weight")), "source-weights")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, last = 0.0, None
    while level != last:
        full = F.col("full") <= F.lit(level) * F.col("weight")
        spent, open_weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, F.col("full"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, (total - spent) / open_weight if open_weight else level
    return weighed.select("source", "source_size",
                          F.least(F.col("full").cast("double"), F.lit(level) * F.col("weight"))
                          .alias("target"))


def _chance(*of: Column) -> Column:
    """A number in (0, 1) that depends on ``of`` alone, so that reruns agree."""
    return (F.pmod(F.xxhash64(*of), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def _unit(unit: Column, fraction: Column) -> Column:
    return unit.withField("fraction", fraction)


def _meet(first: Column, second: Column) -> Column:
    """(settled, held): both units after words moved until the fraction of one is 0 or 1.

    The chance of either direction is in proportion to the room of the other, so each unit's
    expected fraction stays, and so does the sum of the words.
    """
    a, b = first["fraction"] * first["size"], second["fraction"] * second["size"]
    room_a, room_b = first["size"] - a, second["size"] - b
    up, down = F.least(room_a, b), F.least(a, room_b)
    whole, none = F.lit(1.0), F.lit(0.0)

    def moved(amounts: Column) -> Column:
        up, down = amounts["up"], amounts["down"]
        gains = _chance(first["id"], second["id"], first["size"]) * (up + down) < down
        pair = lambda settled, held: F.struct(settled.alias("settled"), held.alias("held"))
        return F.when(gains & (room_a <= b), pair(
            _unit(first, whole), _unit(second, (b - up) / second["size"]))
        ).when(gains, pair(
            _unit(second, none), _unit(first, (a + up) / first["size"]))
        ).when(a <= room_b, pair(
            _unit(first, none), _unit(second, (b + down) / second["size"]))
        ).otherwise(pair(
            _unit(second, whole), _unit(first, (a - down) / first["size"])))

    return let(F.struct(up.alias("up"), down.alias("down")), moved)


def _settle(units: DataFrame, level: int) -> DataFrame:
    """One level of the tree: ``units`` with ``open`` true for one unit of each bucket."""
    buckets = F.ceil(F.col("n") / BUCKET)
    dealt = units.select("source", "scale", buckets.alias("n"), F.struct(
        F.xxhash64("id", F.lit(level)).alias("order"), "id", "size", "rows", "copies", "fraction",
        "source_size", "target").alias("unit")).withColumn(
            "bucket", F.pmod(F.col("unit.order"), F.col("n")))
    met = dealt.groupBy("source", "scale", "n", "bucket").agg(
        F.array_sort(F.collect_list("unit")).alias("units"))
    start = F.struct(F.slice("units", 1, 0).alias("settled"), F.col("units")[0].alias("held"))
    after = F.aggregate(
        F.slice("units", 2, F.size("units")), start,
        lambda state, unit: let(_meet(state["held"], unit), lambda pair: F.struct(
            F.concat(state["settled"], F.array(pair["settled"])).alias("settled"),
            pair["held"].alias("held"))))
    return met.select("source", "scale", "n", after.alias("after")).select(
        "source", "scale", "n", F.explode(F.concat(
            F.transform("after.settled", lambda u: F.struct(F.lit(False).alias("open"),
                                                            u.alias("unit"))),
            F.array(F.struct(F.lit(True).alias("open"), F.col("after.held").alias("unit"))),
        )).alias("row")).select("source", "scale", "n", "row.open", "row.unit.*").drop("order")


def _round_rest(units: DataFrame) -> DataFrame:
    """The last units of each source rounded, one for each length, the longest first.

    A unit is copied if at least half of its words are owed by then.
    """
    fields = ["size", "id", "rows", "copies", "fraction", "source_size", "target"]
    last = units.groupBy("source").agg(F.sort_array(
        F.collect_list(F.struct(*fields)), asc=False).alias("units"))

    def decided(state: Column, unit: Column) -> Column:
        owed = state["owed"] + unit["fraction"] * unit["size"]
        copied = owed >= unit["size"] / 2
        return F.struct(
            F.when(copied, owed - unit["size"]).otherwise(owed).alias("owed"),
            F.concat(state["settled"], F.array(
                _unit(unit, copied.cast("double")))).alias("settled"))

    start = F.struct(F.lit(0.0).alias("owed"), F.slice("units", 1, 0).alias("settled"))
    return last.select("source", F.explode(
        F.aggregate("units", start, decided)["settled"]).alias("unit")).select(
            "source", "unit.*")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, copies and taken.

    ``size`` counts the words of the text (NULL and empty: 0) and ``taken`` is size * copies.
    A NULL source is a source of its own.  Rows that agree in id, source and size share their
    copies evenly.  Sources without words have target 0.  Other columns are not read.
    """
    units = written_once(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("bigint")
        .alias("size")).groupBy("source", "id", "size").agg(
            F.count(F.lit(1)).alias("rows")), "document-sizes")
    # Lengths within a factor of two share a scale.
    scale = F.length(F.bin("size"))
    scales = written_once(units.groupBy("source", scale.alias("scale")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("size") * F.col("rows")).alias("words")),
        "source-scales")
    targets = source_targets(scales.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most).withColumnRenamed("source", "of")
    known = scales.join(targets, scales["source"].eqNullSafe(targets["of"])).select(
        "of", F.col("scale").alias("at"), "n", "source_size", "target")
    expected = F.col("rows") * F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = units.withColumn("scale", scale).join(
        known, F.col("source").eqNullSafe(F.col("of")) & (F.col("scale") == F.col("at"))
    ).withColumn("copies", F.floor(expected)).withColumn(
        "fraction", F.when(F.col("size") > 0, expected - F.col("copies")).otherwise(0.0)
    ).drop("of", "at")
    whole = F.col("fraction") == 0
    settled, rest = [start.where(whole)], start.where(~whole)
    largest, level = scales.agg(F.max("n")).first()[0] or 0, 0
    while largest > 1:
        met = written_once(_settle(rest, level), "mix-level")
        settled.append(met.where(~F.col("open")))
        rest, largest, level = met.where("open"), ceil(largest / BUCKET), level + 1
    settled.append(_round_rest(rest))
    columns = ["id", "source", "size", "rows", "source_size", "target",
               (F.col("copies") + F.col("fraction").cast("bigint")).alias("copies")]
    every = reduce(DataFrame.unionAll, [part.select(*columns) for part in settled])
    # Equal rows share the copies of their unit, the first ones taking what doesn't divide.
    each = every.withColumn("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
    copies = F.floor(F.col("copies") / F.col("rows")) + (
        F.col("row") <= F.col("copies") % F.col("rows")).cast("bigint")
    return each.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                       "source_size", "target", copies.alias("copies"),
                       (F.col("size") * copies).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
