"""Conversation repairs against a search of every list of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, product

from churnlab.llm.conversation_repair import (
    cheapest_edits, repair_conversations, summarise_repairs,
)

SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least (cost, edits) of all repairs with at most three inserted turns."""
    found = []

    def tried(at, cost, edits, roles, inserted):
        if at == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, edits))
        if inserted < 3:
            for role in "ua":
                tried(at, cost + 5, edits + "I", roles + role, inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            tried(at + 1, cost + 2, edits + "D", roles, inserted)
            if fault in (None, "truncated"):
                more = 5 * (fault == "truncated")
                tried(at + 1, cost + more, edits + "K", roles + (initial or "-"), inserted)
                for role in "ua":
                    tried(at + 1, cost + more + 1, edits + "R", roles + role, inserted)

    tried(0, 0, "", "", 0)
    return min(found)


def test_edits_are_the_cheapest():
    turns = list(product(["s", "u", "a", "x"], [None, "truncated", "blank"]))
    random.seed(3)
    cases = [[], *[[t] for t in turns], *[random.choices(turns, k=k) for k in (2, 3, 4) * 60]]
    cases += [[(r, None) for r in roles] for roles in ["uua", "uauau", "aua", "suua", "ssuau"]]
    for case in cases:
        assert cheapest_edits(case) == plain_edits(case)


# Made-up chat turns: (conversation, turn, role, text).
TURNS = [
    (1, 0, "user", "Is it open?"), (1, 1, "assistant", "Yes."), (1, 3, "user", "Thanks"),
    (2, None, "user", "a."), (2, 0, "user", "a."), (2, 0, None, None), (2, 5, "assistant", "b!\n"),
    (3, 7, "tool", ""), (None, 1, "assistant", "c."), (None, 0, "user", "?"),
    (4, 0, "assistant", "x " * 100_000 + "."), (5, 0, "", "d."), (5, 1, "assistant", "e."),
]


def test_repaired_rows_and_their_summary(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS],
                                  "conv_id int, turn int, role string, text string, step int")
    repairs = repair_conversations(turns)
    rows = sorted(repairs.collect(), key=lambda r: (str(r.conv_id), r.step))
    summaries = {r.conv_id: r for r in summarise_repairs(repairs).collect()}
    assert set(summaries) == {1, 2, 3, 4, 5, None}
    for conversation, found in groupby(rows, lambda r: r.conv_id):
        found, summary = list(found), summaries[conversation]
        kept = [r for r in found if r.edit != "D"]
        assert SOUND.fullmatch("".join(r.role[0] for r in kept))
        assert "".join(r.edit for r in found) == summary.audit
        assert summary.repaired_sha256 == hashlib.sha256(
            "\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest()
        read = sorted((t or "" for c, _, _, t in TURNS if c == conversation))
        assert sorted(r.text for r in found if r.edit != "I") == read
        faults = [(r.found_role[:1], r.fault) for r in found if r.edit != "I"]
        assert (summary.cost, summary.audit) == plain_edits(faults)
    assert [r.fault for r in rows if r.conv_id == 2] == [None, "blank", "duplicate", None]
    assert (summaries[1].gaps, summaries[1].truncated, summaries[1].audit) == (1, 1, "KKD")
    assert (summaries[2].gaps, summaries[2].illegal) == (4, 2)
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
