"""Language-model scores: context-tree weighting over bytes, and a smoothed word unigram.

A byte is predicted as eight binary decisions.  For each decision, Krichevsky-Trofimov estimates
given no, one and up to five preceding bytes are mixed with the weights that context-tree
weighting derives from the training counts.

One pass over the texts counts words and all byte contexts; these tables grow with the corpus.
Contexts that share their last two bytes are weighed together on one task, and the few that are
shorter on the Spark driver, so every context counts and the whole tree is never in one place.
A second pass scores every text.  Frequent words and bytes travel to the tasks with their
probabilities; the many rare ones are joined with theirs by a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import type_of, written_once
from churnlab.sources.tables import read_table

#: Marks the start and the end of a text; no UTF-8 text contains it.
EDGE = b"\xff"
#: Longest context in bytes.  With the next byte it fits a 64-bit integer.
DEPTH = 5
#: Contexts longer than this are weighed by the tasks, in so many groups by their last bytes.
SHORT, GROUPS = 1, 256
#: Byte events counted at a time, and distinct words held before they are handed on.
SLICE = 1 << 22
HELD_WORDS = 500_000
#: At most so many frequent words travel with the model: their counts are at least the number
#: of all tokens divided by this.
FREQUENT_WORDS = 500_000
#: The same for bytes with their contexts, which travel in a hash table of 2 ** SLOT_BITS places.
FREQUENT_EVENTS = 8_000_000
SLOT_BITS = 22
HASH_SEED = 42
FOLDS, HELD_OUT_FOLD = 7, 2


def slices(text: bytes) -> Iterator[np.ndarray]:
    """A text and its end in slices, each after the ``DEPTH`` bytes that come before it."""
    whole = np.frombuffer(EDGE * DEPTH + text + EDGE, np.uint8)
    for at in range(0, len(whole) - DEPTH, SLICE):
        yield whole[at:at + SLICE + DEPTH]


def byte_events(part: np.ndarray) -> np.ndarray:
    """Each byte of a slice together with its context, the older bytes in the higher places."""
    size = len(part) - DEPTH
    events = np.zeros(size, np.int64)
    for k in range(DEPTH + 1):
        events <<= 8
        events |= part[k:k + size]
    return events


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, event, n): counts of words, of ends of texts (no word, no event) and of events.

    Only training texts count.  The events of the others are there too, if need be with n = 0.
    """
    words: Counter[bytes] = Counter()
    ends, waiting, size = 0, {True: [], False: []}, 0

    def rows(found: list[bytes] | None, events: np.ndarray | None, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.nulls(len(n), pa.binary()) if found is None else pa.array(found, pa.binary()),
            pa.nulls(len(n), pa.int64()) if events is None else pa.array(events),
            pa.array(n, pa.int64())], ["word", "event", "n"])

    def counted() -> Iterator[pa.RecordBatch]:
        for training, parts in waiting.items():
            if parts:
                events, n = np.unique(np.concatenate(parts), return_counts=True)
                yield rows(None, events, n * training)
                parts.clear()

    for batch in batches:
        for value, training in zip(batch.column(0), batch.column(1).to_pylist()):
            text = (value.as_py() or "").encode().lower()
            if training:
                words.update(text.split())
                ends += 1
            for part in slices(text):
                waiting[bool(training)].append(byte_events(part))
                size += len(part) - DEPTH
                if size >= SLICE:
                    yield from counted()
                    size = 0
        if len(words) > HELD_WORDS:
            yield rows(list(words), None, list(words.values()))
            words.clear()
    yield from counted()
    yield rows(list(words), None, list(words.values()))
    yield rows(None, None, [ends])


_log_gamma = np.frompyfunc(math.lgamma, 1, 1)
#: Log-gamma of n + 0.5 and of n + 1 for small counts n, which most contexts have.
SMALL_LOG_GAMMA = {above: _log_gamma(np.arange(4096) + above).astype(float) for above in (0.5, 1)}


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    def log_gamma(n: np.ndarray, above: float) -> np.ndarray:
        small = SMALL_LOG_GAMMA[above]
        found, large = small[np.minimum(n, len(small) - 1).astype(np.int64)], n >= len(small)
        found[large] = _log_gamma(n[large] + above).astype(float)
        return found

    return (log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - math.log(math.pi)
            - log_gamma(zeros + ones, 1))


def weigh_contexts(events: np.ndarray, n: np.ndarray, lengths: range,
                   longer: tuple[np.ndarray, np.ndarray] | None = None
                   ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Context-tree weighting over contexts of these lengths, the longest first.

    A node is one of the 255 decisions after a context; its number is the context above the
    bits decided so far, which follow a one.  ``longer`` holds nodes and the log weighted
    probabilities of the longer contexts below them; without it the first length is the longest.

    Returns ``fixed`` and ``left`` with a column for each of the eight decisions of an event: its
    probability is fixed + left * p, where p is that by the longer contexts.  The third value is
    ``longer`` for the next shorter length.
    """
    bits = np.arange(8)
    fixed, left = np.zeros((len(events), 8)), np.ones((len(events), 8))
    for length in lengths:
        known, row = np.unique(events & (1 << 8 * length + 8) - 1, return_inverse=True)
        byte = known[:, None] & 255
        nodes, node = np.unique(known[:, None] >> 8 << 8 | 1 << bits | byte >> 8 - bits,
                                return_inverse=True)
        node, is_one = node.ravel(), (byte >> 7 - bits & 1).ravel()
        seen = np.repeat(np.bincount(row, n, len(known)), 8)
        total = np.bincount(node, seen, len(nodes))
        ones = np.bincount(node, seen * is_one, len(nodes))
        weighted, share = _log_kt(total - ones, ones), np.ones(len(nodes))
        if longer:
            # Half the estimate of the context itself, half that of the longer ones.
            own = weighted - math.log(2)
            below = np.bincount(np.searchsorted(nodes, longer[0]), longer[1], len(nodes))
            weighted = np.logaddexp(own, below - math.log(2))
            share = np.exp(own - weighted)
        count = np.where(is_one, ones[node], (total - ones)[node])
        chance = (share[node] * (count + 0.5) / (total[node] + 1)).reshape(-1, 8)
        rest = (1 - share[node]).reshape(-1, 8)[row]
        fixed, left = chance[row] + rest * fixed, rest * left
        longer = nodes & (1 << 8 * length) - 1, weighted
    return fixed, left, longer


def _weigh_long(group: pa.Table) -> pa.Table:
    """Probabilities of events by their long contexts, and sums for the nodes above these."""
    events, n = (group[name].to_numpy() for name in ("event", "n"))
    fixed, _, (nodes, weighted) = weigh_contexts(events, n, range(DEPTH, SHORT, -1))
    above, at = np.unique(nodes, return_inverse=True)
    return pa.concat_tables([
        pa.table({"event": events, "n": n, "chances": pa.ListArray.from_arrays(
            pa.array(np.arange(0, fixed.size + 1, 8), pa.int32()),
            pa.array(fixed.ravel(), pa.float32())),
            "node": pa.nulls(len(n), pa.int64()), "weighted": pa.nulls(len(n), pa.float64())}),
        pa.table({"event": pa.nulls(len(above), pa.int64()), "n": pa.nulls(len(above), pa.int64()),
                  "chances": pa.nulls(len(above), pa.list_(pa.float32())),
                  "node": above, "weighted": np.bincount(at, weighted, len(above))})])


def event_chances(events: DataFrame) -> DataFrame:
    """(event, n, log_chance): log10 probability of each byte after its context.

    ``events`` holds each event once, with its count ``n`` in the training texts.
    """
    low = (1 << 8 * SHORT + 8) - 1
    last_bytes = F.shiftright("event", 8).bitwiseAND(low)
    weighed = written_once(
        events.groupBy(F.pmod(F.xxhash64(last_bytes), F.lit(GROUPS))).applyInArrow(
            _weigh_long, "event bigint, n bigint, chances array<float>, node bigint, "
                         "weighted double"), "contexts")
    long = weighed.where("event IS NOT NULL").select("event", "n", "chances")
    short = (long.groupBy(F.col("event").bitwiseAND(low).alias("event"))
             .agg(F.sum("n").alias("n")).orderBy("event").toPandas())
    sums = (weighed.where("node IS NOT NULL").groupBy("node")
            .agg(F.sum("weighted").alias("weighted")).toPandas())
    known = short.event.to_numpy(np.int64)
    fixed, left, _ = weigh_contexts(known, short.n.to_numpy(np.int64), range(SHORT, -1, -1),
                                    (sums.node.to_numpy(np.int64), sums.weighted.to_numpy(float)))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(known, batch.column(0).to_numpy() & low)
            longer = batch.column(2).flatten().to_numpy().reshape(-1, 8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array(np.log10(fixed[at] + left[at] * longer).sum(axis=1))],
                ["event", "n", "log_chance"])

    return long.mapInArrow(finished, "event bigint, n bigint, log_chance double")


class FrequentEvents:
    """Log10 probabilities of frequent events in a hash table with one event a place."""

    def __init__(self, events: np.ndarray, n: np.ndarray, log_chances: np.ndarray):
        self.events = np.full(1 << SLOT_BITS, -1)
        self.log_chances = np.zeros(1 << SLOT_BITS, np.float32)
        # Of the events that share a place the most frequent one has it.
        order = np.argsort(-n, kind="stable")
        places, first = np.unique(self.place(events[order]), return_index=True)
        self.events[places] = events[order][first]
        self.log_chances[places] = log_chances[order][first]

    @staticmethod
    def place(events: np.ndarray) -> np.ndarray:
        return (events.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def score(self, text: bytes) -> tuple[float, np.ndarray]:
        """Log10 probability of the events of a text that are in the table, and the others."""
        total, others = 0.0, []
        for part in slices(text):
            events = byte_events(part)
            place = self.place(events)
            found = self.events[place] == events
            total += float(self.log_chances[place[found]].sum(dtype=np.float64))
            others.append(events[~found])
        return total, np.concatenate(others)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learnt from the rows where ``training`` is true.

    Texts are lower-cased (A-Z).  Tokens are the words between ASCII white space and one end;
    ``n_tokens`` counts them, ``n_known`` those met in training, and ``train_tokens`` all of
    the training rows.  ``base_score`` sums the log10 of the add-one smoothed token shares,
    ``score`` is the log10 probability by the context tree, and ``bits_per_byte`` the code
    length it means.  A NULL text counts as an empty one.  Without training rows every token is
    unknown and every bit as likely as not.  Repeated rows and ids are scored one by one.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       training.alias("training"))
    counts = written_once(slim.select("text", "training").mapInArrow(
        _count, "word binary, event bigint, n bigint").groupBy("word", "event").agg(
        F.sum("n").alias("n")), "counts")
    tokens = counts.where("event IS NULL AND n > 0")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = tokens.where(F.col("n") >= max(2, total / FREQUENT_WORDS)).toPandas()
    chances = event_chances(counts.where("event IS NOT NULL").select("event", "n"))
    n_events = counts.where("event IS NOT NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = chances.where(F.col("n") >= max(2, n_events / FREQUENT_EVENTS)).toPandas()
    known = {word and bytes(word): math.log10(n + 1) for word, n in zip(common.word, common.n)}
    ends = tokens.where("word IS NULL").select("n").first()
    end = math.log10(ends[0] + 1) if ends else 0.0
    model = spark.sparkContext.broadcast(
        (known, FrequentEvents(*(usual[c].to_numpy() for c in ("event", "n", "log_chance")))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, frequent = model.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for value in batch.column(1):
                text = (value.as_py() or "").encode().lower()
                words = text.split()
                found = list(map(shares.get, words))
                rare = [xxhash.xxh64_intdigest(w, HASH_SEED)
                        for w, share in zip(words, found) if share is None]
                score, others = frequent.score(text)
                number += 1
                for column, x in zip(columns, (
                        number, len(words) + 1, len(text), math.fsum(filter(None, found)),
                        score, np.array(rare, "<u8").view("<i8"), others)):
                    column.append(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[
                pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                    pa.list_(pa.int64()), pa.list_(pa.int64())))]],
                ["id", "row", "n_tokens", "n_bytes", "common", "usual", "rare", "others"])

    scores = written_once(slim.select("id", "text").mapInArrow(
        scored, f"id {type_of(slim, 'id')}, row bigint, n_tokens bigint, n_bytes bigint, "
                "common double, usual double, rare array<bigint>, others array<bigint>"), "scores")
    seldom = tokens.where(F.col("word").isNotNull() & (F.col("n") < max(2, total / FREQUENT_WORDS))
                          ).select(F.xxhash64("word").alias("rare_word"), "n")
    by_row = (scores.select("row", F.explode("rare").alias("rare_word")).join(seldom, "rare_word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("seldom"),
                                  F.count(F.lit(1)).alias("n_seldom")))
    unusual = (scores.select("row", F.explode("others").alias("event")).join(chances, "event")
               .groupBy("row").agg(F.sum("log_chance").alias("unusual")))
    share = math.log10(total + distinct + 1)
    score = F.col("usual") + F.coalesce("unusual", F.lit(0.0))
    return scores.join(by_row, "row", "left").join(unusual, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_tokens") - (0 if ends else 1) - F.size("rare")
         + F.coalesce("n_seldom", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.coalesce("seldom", F.lit(0.0)) + end - F.col("n_tokens") * share)
        .alias("base_score"), score.alias("score"),
        (-score / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of every document, learnt from six of seven folds by id."""
    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
                          == HELD_OUT_FOLD, F.lit(False))

    scored = score_texts(read_table(spark, folder, "documents"), ~held_out(F.col("doc_id")))
    return scored.withColumn("held_out", held_out(F.col("doc_id")))
