"""Cheapest repair of damaged conversations, by depth-first branch and bound.

A sound conversation alternates user and assistant turns, ends with the assistant and may open
with a system turn.  Each turn is kept, given another role or deleted, and empty turns are
inserted; every edit has a cost.  The search walks the edits of a conversation with an explicit
stack.  It drops a branch when its cost and the lower bound of the turns that follow can't beat
the best repair so far, or when the same turn was reached in the same state at no greater cost.
Edits are tried in alphabetical order, so among repairs of equal cost the first one found has
the alphabetically least list of edits.

Spark deals whole conversations to tasks and sorts their turns.  A task reads a conversation
twice: first a few bytes for each turn, from which it finds the edits, then the texts, which it
passes on one by one.  So a long conversation needs little memory, but it stays on one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.text import type_of

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States by the last role: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an edit gives in each state, and what may be kept in each.
WANTED = [USER, USER, ASSISTANT, USER]
KEPT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Rows and characters in a batch that a task passes on.
BATCH_ROWS, BATCH_CHARS = 10_000, 1 << 24


def _edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """(edit, next state, cost) of each way to deal with one turn, in alphabetical order."""
    yield "D", state, DELETE
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if initial in KEPT[state]:
            yield "K", KEPT[state][initial], extra
        yield "R", WANTED[state], extra + RELABEL


def _lower_bounds(turns: list[tuple[str, str | None]]) -> list[tuple[int, ...]]:
    """For each turn and state, what the turns from there on cost at least."""
    bounds = [(0, 2 * INSERT, INSERT, 0)]
    for initial, fault in reversed(turns):
        after = bounds[-1]
        least = [min(cost + after[to] for _, to, cost in _edits(state, initial, fault))
                 for state in range(4)]
        for _ in range(2):  # two inserted turns lead from any state to any that they can reach
            least = [min(own, INSERT + least[to]) for own, to in zip(least, WANTED)]
        bounds.append(tuple(least))
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns given as (first letter of the role, fault).

    The edits are one letter each: Delete, Insert, Keep or Relabel.
    """
    bounds = _lower_bounds(turns)
    best_cost, best = float("inf"), ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] >= best_cost or cost >= reached.get(
                (at, state), float("inf")):
            continue
        reached[at, state] = cost
        path[depth:] = edit
        if at == len(turns) and state in (START, ASSISTANT):
            best_cost, best = cost, "".join(path)
            continue
        branches = [(at, WANTED[state], cost + INSERT, len(path), "I")]
        if at < len(turns):
            branches += [(at + 1, to, cost + more, len(path), letter)
                         for letter, to, more in _edits(state, *turns[at])]
        stack.extend(sorted(branches, key=itemgetter(4), reverse=True))
    return best_cost, best


def _repaired(turns: Iterable[tuple], edits: str) -> Iterator[tuple]:
    """The rows of one conversation in order: (step, edit, turn, found role, role, text)."""
    rest, state = iter(turns), START
    for step, edit in enumerate(edits):
        if edit == "I":
            state = WANTED[state]
            yield step, edit, None, None, ROLES[state], ""
            continue
        turn, role, text = next(rest)
        if edit == "K":
            state = KEPT[state][role[:1]]
        elif edit == "R":
            state = WANTED[state]
        yield step, edit, turn, role, ROLES[state] if edit == "R" else role, text


def _faults(turns: Iterable[tuple]) -> Iterator[tuple[str, str | None]]:
    """Initial and first fault of each turn, given as (role, digest of the text, last letter)."""
    seen = set()
    for role, digest, last in turns:
        said = role, digest
        fault = ("blank" if not last else "duplicate" if said in seen
                 else None if last in ".!?" else "truncated")
        seen.add(said)
        yield role[:1], fault


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; the last column holds the texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _id_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the first column, and all batches."""
    batches = iter(batches)
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (
        first.schema.field(0).type, chain([first], batches))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit: id, step, edit, fault, turn, found_role, role and text.

    The turns of a conversation are read by turn number, NULL first, and by role and text where
    numbers repeat.  Rows with edit D are left out of the repaired conversation; the others are
    it, by ``step``.  ``fault`` is blank, duplicate (same role and text as an earlier turn),
    truncated (no closing mark at the end) or NULL.  NULL roles and texts count as empty: such
    roles are replaced and such texts are blank.  Rows with a NULL id form one conversation.
    Other columns are not read.

    Each partition of the result holds whole conversations, in order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    said = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.md5(text).alias("digest"),
        F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("last"), text.alias("text"))
    # Every turn comes twice: for the search without its text, then with it.
    twice = said.withColumn("pass", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn(
        "text", F.when(F.col("pass") == 2, F.col("text")))
    in_order = twice.repartition("id").sortWithinPartitions("id", "pass", "turn", "role", "digest")
    id_type = type_of(said, "id")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_ids, batches = _id_type(batches)
        schema = pa.schema([
            ("id", of_ids), ("step", pa.int64()), ("edit", pa.string()),
            ("fault", pa.string()), ("turn", pa.int64()), ("found_role", pa.string()),
            ("role", pa.string()), ("text", pa.string())])

        def edited() -> Iterator[tuple]:
            passes = groupby(_rows(batches), itemgetter(0, 6))
            for (conversation, _), rows in passes:
                found = list(_faults((role, digest, last) for _, _, role, digest, last, *_ in rows))
                faults = (fault for _, fault in found)
                _, texts = next(passes)
                for step, edit, *row in _repaired(
                        ((turn, role, text) for _, turn, role, _, _, text, _ in texts),
                        cheapest_edits(found)[1]):
                    yield (conversation, step, edit, None if edit == "I" else next(faults), *row)

        yield from _batches(edited(), schema)

    return in_order.select("id", "turn", "role", "digest", "last", "text", "pass").mapInArrow(
        repaired, f"id {id_type}, step bigint, edit string, fault string, turn bigint, "
                  "found_role string, role string, text string").withColumnRenamed("id", id_col)


LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def summarise_repairs(repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, edits and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring turns whose roles can't follow each other, and ``repaired_sha256`` is taken over
    the repaired turns as lines of role, colon and text.
    """
    costs = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_ids, batches = _id_type(batches)
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

        def found() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), itemgetter(0)):
                sums, audit, digest = dict.fromkeys(names, 0), [], hashlib.sha256()
                before, latest, lines = None, None, 0
                for _, _, edit, fault, turn, found_role, role, text in rows:
                    audit.append(edit)
                    sums["cost"] += costs[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
                    if fault:
                        sums[fault] += 1
                    if edit != "I":
                        sums["illegal"] += before is not None and (
                            before, found_role[:1]) not in LEGAL
                        before = found_role[:1]
                        if turn is not None:
                            sums["gaps"] += max(turn - latest - 1, 0) if latest is not None else 0
                            latest = turn
                    if edit != "D":
                        digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                        lines += 1
                yield conversation, *sums.values(), "".join(audit), digest.hexdigest()

        rows = found()
        while some := list(islice(rows, BATCH_ROWS)):
            columns = list(zip(*some))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], of_ids), *[pa.array(c, pa.int64()) for c in columns[1:7]],
                 *[pa.array(c, pa.string()) for c in columns[7:]]],
                ["id", *names, "audit", "repaired_sha256"])

    return repairs.mapInArrow(
        summed, f"id {type_of(repairs, id_col)}, gaps bigint, blank bigint, duplicate bigint, "
                "truncated bigint, illegal bigint, cost bigint, audit string, "
                "repaired_sha256 string").withColumnRenamed("id", id_col)
