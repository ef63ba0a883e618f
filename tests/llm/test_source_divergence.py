"""Source divergences against a plain version in whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from churnlab.llm import source_divergence
from churnlab.llm.source_divergence import source_divergences
from tests.conftest import sf_dir


def plain_divergences(docs: list[tuple]) -> list[tuple]:
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in found]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in seen[lang].items() if n >= 3]
        total = Counter()

        def shares(counts):
            size = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // size for term in kept}

        mine = {source: counts for (of, source), counts in groups.items() if of == lang}
        for counts in mine.values():
            total.update(counts)
        p, usual = {source: shares(counts) for source, counts in mine.items()}, shares(total)
        gap = lambda a, b: (a - b) ** 2 // b
        for source in mine:
            pairs = [(-sum(gap(p[source][t], p[other][t]) for t in kept), other.encode())
                     for other in mine if other != source]
            terms = [(-gap(p[source][t], usual[t]), t.encode()) for t in kept
                     if mine[source][t] and p[source][t] > usual[t]]
            for part, found in [("pair", sorted(pairs)), ("term", sorted(terms)[:200])]:
                rows += [(lang, source, part, item.decode(), -value, rank)
                         for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


ODD = [("en", "a", "One two two. three"), ("en", "b", "two ONE one1one"), ("en", None, None),
       ("en", "a", "one two ünï Ünï"), ("en", "c", "ünï ünï one"), ("en", "b", "ünï\x00two"),
       ("en", "b", "ünï\x00two"), (None, "a", "one"), (None, "", "x " * 50_000), ("de", "a", "")]


@pytest.mark.parametrize("edges", [(32, 8192), (2, 2)])
def test_equals_plain_version_on_odd_rows(spark, monkeypatch, edges):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", edges[0])
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", edges[1])
    docs = spark.createDataFrame([(*row, 1) for row in ODD],
                                 "lang string, source string, text string, term int")
    got = source_divergences(docs)
    assert sorted(map(tuple, got.collect())) == plain_divergences(ODD)
    assert source_divergences(docs.limit(0)).count() == 0


def test_equals_plain_version_on_documents(spark, data_root):
    docs = spark.read.parquet(f"{sf_dir(data_root, 'odd')}/documents.parquet").select(
        "lang", "source", "text")
    assert sorted(map(tuple, source_divergences(docs).collect())) == plain_divergences(
        [tuple(row) for row in docs.collect()])
