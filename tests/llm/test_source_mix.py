"""The source mix: targets in plain numbers, words near them, and reruns that agree."""

from __future__ import annotations

from collections import Counter

import pytest

from churnlab.llm.source_mix import mix_sources
from tests.conftest import sf_dir


def plain_targets(words: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {source: (5, 2, 1)[n % 3] for n, source in enumerate(order)}
    full: set = set()
    while True:
        left = 1.5 * sum(words.values()) - sum(2 * words[s] for s in full)
        rest = [s for s in order if s not in full]
        level = left / sum(weight[s] for s in rest) if rest else 0
        above = {s for s in rest if level * weight[s] > 2 * words[s]}
        if not above:
            return {s: 2.0 * words[s] if s in full else level * weight[s] for s in order}
        full |= above


def mixed(docs):
    return sorted(map(tuple, mix_sources(docs).collect()), key=repr)


def assert_mix(rows, share_off: float):
    words, taken, longest = Counter(), Counter(), Counter()
    for _, source, size, source_size, target, copies, used in rows:
        words[source] += size
        taken[source] += used
        longest[source] = max(longest[source], size)
        assert used == copies * size and 0 <= copies <= 2
    targets = plain_targets(words)
    for _, source, _, source_size, target, copies, _ in rows:
        assert source_size == words[source]
        assert target == pytest.approx(targets[source])
        # Whole copies on either side of the expected number, where there are words.
        assert abs(copies - target / max(source_size, 1)) < 1 or not source_size
    for source in words:
        off = abs(taken[source] - targets[source])
        assert off <= max(share_off * targets[source], longest[source] / 2)


@pytest.mark.parametrize("scale,share_off", [("odd", 0.05), ("sf0.1", 0.003)])
def test_sources_come_near_their_targets(spark, data_root, scale, share_off):
    docs = spark.read.parquet(f"{sf_dir(data_root, scale)}/documents.parquet")
    rows = mixed(docs)
    assert len(rows) == docs.count()
    assert_mix(rows, share_off)
    assert mixed(docs.repartition(13)) == rows


def test_odd_rows(spark):
    # One source holds most rows; ids repeat and lack; one text is very long.
    texts = [(n % 400, "hot", "w " * (n % 37 + 1)) for n in range(3000)]
    texts += [(None, None, "a b c"), (None, None, None), (7, "b", ""), (7, "b", ""),
              (8, "", "w " * 300_000), (9, "none", None)] + [(1, "copies", "x y z")] * 501
    docs = spark.createDataFrame([(*t, 5) for t in texts],
                                 "doc_id long, source string, text string, size int")
    rows = mixed(docs)
    assert len(rows) == len(texts)
    assert_mix(rows, 0.01)
    assert mixed(docs.limit(0)) == []
    assert mixed(docs.select("doc_id", "source", docs["text"].substr(1, 0).alias("text")))[0][-1] == 0
