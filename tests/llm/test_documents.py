"""Document operators against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import language_model
from churnlab.llm.decontamination import find_contamination, without_contamination
from churnlab.llm.language_model import DEPTH, score_texts, weigh_contexts
from churnlab.llm.license_scan import TEMPLATES, LicenseIndex, scan_licenses
from churnlab.llm.near_duplicates import (
    PIVOTS, SPLIT_FROM, _bucket_links, _split_links, near_duplicates, simhash,
    without_near_duplicates,
)
from churnlab.llm.pseudonyms import Permutation, luhn_digit, pseudonymise, replace_values
from churnlab.llm.quality_model import score_quality
from churnlab.llm.quality_rules import apply_quality_rules
from churnlab.llm.url_filter import judge_urls, labelled_urls

SCHEMA = "doc_id long, text string, lang string, words string, key string"
PROSE = ("It was the end of the day and the children in the village of the valley came home with "
         "a basket of apples that was for the old man by the river, and he told them a story.")
WORDS = ["the", "of", "and", "river", "stone", "apple", "cloud", "night", "é", "x1"]


def made_up_texts() -> list[str | None]:
    """NULL, empty, blank, tiny, repeated, very long and ordinary texts, with some copies."""
    random = np.random.default_rng(5)
    ordinary = [" ".join(random.choice(WORDS, size)) for size in random.integers(1, 60, 40)]
    return [None, "", " \n\t ", "one", "one\none\ntwo\n\none", PROSE, PROSE, PROSE.upper(),
            PROSE + " Really.", "a b c d e f a b c d e f", "word " * 30_000, *ordinary]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en" if n % 2 else None, "w", "k") for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[6], (None, PROSE, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, no_docs):
    judged = apply_quality_rules(docs, docs.columns)
    rows = judged.collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                inside.update(range(i, i + 5))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        assert row.base_failed == failed
        assert not (failed and row.kept)
    assert {r.kept for r in rows if r.document.text == PROSE} == {True}
    assert apply_quality_rules(no_docs, ["doc_id"]).count() == 0


def test_every_group_keeps_a_row_where_ids_repeat(spark):
    a, b, c = "one two three four", "five six seven eight", "nine ten eleven twelve"
    for rows, want in [
        ([(5, a), (1, b), (5, b)], [(1, b), (5, a)]),
        ([(5, a), (5, b)], [(5, a), (5, b)]),
        ([(5, a), (5, a), (None, a), (None, b), (None, b), (None, c), (7, c)],
         [(5, a), (7, c), (None, b)]),
    ]:
        docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id int, text string, row int")
        kept = without_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_near_duplicates(docs, no_docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = list(range(len(rows)))
    prints = [r.fingerprint & (1 << 64) - 1 for r in rows]
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = groups[i], groups[j]
                groups = [new if g == old else g for g in groups]
    for group, row in zip(groups, rows):
        members = [r.doc_id for g, r in zip(groups, rows) if g == group and r.doc_id is not None]
        assert row.component_id == min(members)
    assert near_duplicates(no_docs).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    stay = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(stay) == sorted({r.component_id for r in rows})


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The river and the Stone of the night"
    shingles = [" ".join(text.lower().split()[i:i + 3]) for i in range(6)]
    hashes = [r[0] & (1 << 64) - 1 for r in spark.createDataFrame(
        [(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash(text) == want
    assert simhash(" \n") == 0


def test_large_buckets_are_split_without_losing_links():
    random = np.random.default_rng(1)
    shared, free = np.uint64(0xABC << 40), random.integers(0, 1 << 31, 1500, dtype=np.uint64)
    free[700:1400] = free[:700] ^ (np.uint64(1) << random.integers(0, 31, 700, dtype=np.uint64))
    free[600:630] = free[1] ^ np.arange(30, dtype=np.uint64)  # a part with many near members

    def components(prints, find):
        tables = np.stack([np.bitwise_count(prints ^ np.uint64(p)) for p in PIVOTS], 1)
        root = np.arange(len(prints))
        for a, b in find(prints, tables.astype(np.int8), 3):
            root[root == max(root[a], root[b])] = min(root[a], root[b])
        return root.tolist()

    prints = np.unique(free | shared)
    assert len(prints) > SPLIT_FROM
    assert components(prints, _split_links) == components(prints, _bucket_links)
    many = np.unique(random.integers(0, 1 << 31, 40_000, dtype=np.uint64) | shared)
    start = time.monotonic()
    components(many, _split_links)
    assert time.monotonic() - start < 10


def test_contamination(spark, docs, no_docs):
    items = spark.createDataFrame([
        (7, "told them a story"), (11, "in the village of the valley came home with a basket of"),
        (11, "in the village of the valley came home with a basket of"), (3, None), (4, "..."),
        (None, "by the river")], "item_id long, text string")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {}
    for item in items.collect():
        found = words(item.text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item.item_id)
    for row in find_contamination(docs, items, ["text"]).collect():
        found, hit, names = words(row.document.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= ids
        assert (row.n_words, row.hit_words) == (len(found), sorted(hit))
        assert row.item_ids == sorted(str(n) for n in names if n is not None)
    clean = without_contamination(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where(F.lower("text").contains("village of the")).count() == 0
    assert clean.where(F.col("text").startswith("It was the end of the day and the children ")
                       ).count() == 5
    assert find_contamination(no_docs, items, ["doc_id"]).count() == 0
    assert find_contamination(docs, items.limit(0), ["doc_id"]).where("n_words > 0").count() > 0


def test_pseudonyms_round_trip(spark, docs):
    # All personal data below is made up for the test.
    text = ("Mail Jo.Doe7@mail.example.com, card 4111 1111 1111 1111 or 4111111111111111, not "
            "4111111111111112; call +1 (437) 555-0689 from 10.20.30.40 on 2024-02-29 or 31.12.1999")
    hidden, kinds = replace_values(text, Permutation(b"key").hide)
    assert kinds == ["email", "card", "card", "phone", "ip", "date", "date"]
    assert "4111111111111112" in hidden and "555-0689" not in hidden
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", hidden)[:2]
    assert cards[0].replace(" ", "") == cards[1] and luhn_digit(cards[1][:-1]) == cards[1][-1]
    assert replace_values(hidden, Permutation(b"key").restore)[0] == text
    table = docs.unionByName(spark.createDataFrame([(900, text, None, None, None)], SCHEMA))
    once = pseudonymise(table, b"key").select("document.*")
    back = pseudonymise(once, b"key", restore=True).select("document.*")
    assert once.where(F.col("doc_id") == 900).first().text == hidden
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


@pytest.mark.parametrize("written,same", [
    ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"),
    ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"),
    ("+49 30 12345678", "+493012345678"), ("(202)555-0143", "+1 202-555-0143"),
    ("3782 822463 10005", "378282246310005"), ("+44 (0)20 7946 0958", "+44 020 79460958")])
def test_formats_of_one_value_keep_one_pseudonym(written, same):
    # All numbers are made up or published as examples.
    text = f"Use {written}, or {same}. Not GB83 WEST 1234 5698 7654 32 or 3782 822463 10006."
    hidden, kinds = replace_values(text, Permutation(b"key").hide)
    assert len(kinds) == 2 and written not in hidden and same not in hidden
    first, second = (re.sub(r"\W", "", part) for part in
                     hidden.removeprefix("Use ").split(". Not")[0].split(", or "))
    assert first.removeprefix("1") == second.removeprefix("1")
    assert hidden.endswith("Not GB83 WEST 1234 5698 7654 32 or 3782 822463 10006.")
    assert re.sub(r"\w", "0", hidden) == re.sub(r"\w", "0", text)
    assert replace_values(hidden, Permutation(b"key").restore)[0] == text


@pytest.mark.parametrize("size", [2, 3, 10, 257])
def test_permutations_move_every_value(size):
    turned = [Permutation(b"key").hide(n, size, "test") for n in range(size)]
    assert sorted(turned) == list(range(size))
    assert all(n != new for n, new in enumerate(turned))


def test_model_scores(docs, no_docs):
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    counts, rows = Counter(), docs.collect()
    for r in rows:
        if r.doc_id is None or r.doc_id % 3:
            counts.update([*(r.text or "").encode().lower().split(), "end"])
    total, share = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    want = []
    for r in rows:
        tokens = [*(r.text or "").encode().lower().split(), "end"]
        want.append((len(tokens), sum(counts[t] > 0 for t in tokens), total,
                     round(sum(np.log10((counts[t] + 1) / share) for t in tokens), 6)))
    scored = score_texts(docs, training).collect()
    assert sorted((s.n_tokens, s.n_known, s.train_tokens, round(s.base_score, 6))
                  for s in scored) == sorted(want)
    assert all(s.score < 0 for s in scored)
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(docs, F.lit(False)).agg(F.max("n_known")).first()[0] == 0


def byte_chance(texts: list[bytes], before: bytes, byte: int) -> float:
    """Context-tree weighting of one byte, computed from its definition."""
    def seen(context: bytes) -> list[int]:
        return [whole[at] for whole in (b"\xff" * DEPTH + t + b"\xff" for t in texts)
                for at in range(DEPTH, len(whole)) if whole[:at].endswith(context)]

    def weigh(context: bytes, bit: int, more: tuple[int, ...] = ()) -> float:
        """Log weighted probability of a decision's past, and of ``more`` after ``before``."""
        past = [b >> 7 - bit & 1 for b in seen(context) if b >> 8 - bit == byte >> 8 - bit]
        here = before.endswith(context)
        if not past and not (more and here):
            return 0.0
        own, counts = 0.0, [0.5, 0.5]
        for value in (*past, *(more if here else ())):
            own += np.log(counts[value] / sum(counts))
            counts[value] += 1
        if len(context) == DEPTH:
            return own
        longer = sum(weigh(bytes([older]) + context, bit, more) for older in letters)
        return np.logaddexp(own, longer) - np.log(2)

    letters = {*b"".join(texts), *before, 255}
    return np.exp(sum(weigh(b"", bit, (byte >> 7 - bit & 1,)) - weigh(b"", bit)
                      for bit in range(8)))


def test_byte_probabilities_add_up():
    counts = Counter()
    for text in (b"abab", b"abba" * 9):
        whole = b"\xff" * DEPTH + text + b"\xff"
        counts.update(int.from_bytes(whole[at - DEPTH:at + 1]) for at in range(DEPTH, len(whole)))
    contexts = {event >> 8 for event in counts} | {*map(int.from_bytes, (b"zabba", b"zzzzz"))}
    events = np.array([context << 8 | byte for context in sorted(contexts) for byte in range(256)])
    chances = weigh_contexts(events, np.array([counts[e] for e in events.tolist()]),
                             range(DEPTH, -1, -1))[0].prod(axis=1)
    assert np.allclose(chances.reshape(-1, 256).sum(axis=1), 1)
    # Every context counts, also one that was seen once or never.
    for before in (b"\xff\xff\xffab", b"aabba", b"zabba", b"zzzzz"):
        for byte in b"abz\xff":
            at = np.flatnonzero(events == int.from_bytes(before + bytes([byte])))[0]
            assert np.isclose(chances[at], byte_chance([b"abab", b"abba" * 9], before, byte))


@pytest.mark.parametrize("frequent", [1, 8_000_000])
def test_rare_contexts_count_in_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_EVENTS", frequent)
    learnt = ["abab", "abba" * 9]
    texts = [*learnt, "abba", "aabb", "zzzz", "", None]
    rows = [(n, text, "", "", "") for n, text in enumerate(texts)]
    scores = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < len(learnt)).collect()}
    assert scores[2] > scores[3] > scores[4]
    for n, text, *_ in rows:
        whole = b"\xff" * DEPTH + (text or "").encode() + b"\xff"
        assert np.isclose(scores[n], sum(
            np.log10(byte_chance([t.encode() for t in learnt], whole[at - DEPTH:at], whole[at]))
            for at in range(DEPTH, len(whole))), rtol=1e-5)


def test_licenses(docs, no_docs, spark):
    text = "Code. Licensed under the Apache Licence, Version 2.0. released under the MIT license!"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [(m.license, text[m.start:m.stop]) for m in row.licenses] == [
        ("Apache-2.0", "Licensed under the Apache Licence, Version 2.0"),
        ("MIT", "released under the MIT license")]
    assert row.licenses[0].coverage == 7 / 8
    assert scan_licenses(docs).where(F.size("licenses") > 0).count() == 0
    assert scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize("notice,name", [
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY 3.0.", None),
    ("Licensed under CC BY-NC-ND 4.0.", None), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", None),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 4.", None),
    *[(text, name) for name, texts in TEMPLATES.items() for text in texts],
])
def test_variants_of_licenses_are_told_apart(notice, name):
    found = LicenseIndex(TEMPLATES).scan(f"Some text before. {notice} And some after.")
    assert [m.license for m in found] == ([name] if name else [])


def test_repeated_parts_of_a_notice_take_little_time():
    part = " ".join(TEMPLATES["MIT"][1].split()[:12])
    began = time.process_time()
    assert LicenseIndex(TEMPLATES).scan(f"{part} " * 6_700) == []
    assert time.process_time() - began < 3


def test_quality_model_ranks_held_out_text(spark, docs, no_docs):
    random = np.random.default_rng(9)
    rows = []
    for n in range(600):
        words = random.choice(WORDS + PROSE.split(), 80)
        good = n % 5 > 0
        rows.append((n, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id % 2 = 0")
    scored = score_quality(table, labels, F.col("doc_id") % 3 != 0).where("NOT training")
    both = scored.join(table, "doc_id").groupBy("quality").agg(
        F.min("score").alias("least"), F.max("score").alias("most")).collect()
    by = {r.quality: r for r in both}
    assert by[1].least > by[0].most
    assert score_quality(docs, labels.limit(0), F.lit(True)).where("score = 0.5").count() \
        == docs.count()
    assert score_quality(no_docs, labels, F.lit(True)).count() == 0


def test_url_verdicts(spark):
    urls = ["http://A.example.NET/en/1", "http://a.example.net/de/1", "https://example.com/de/x?q",
            "http://x.org/fr/1#a", "http://notexample.com/de/", "casino", None, "http://",
            "http://win-casino.test/slots", "http://news.test/en/12"]
    pages = spark.createDataFrame([(n, u, "h") for n, u in enumerate(urls)],
                                  "page_id int, url string, host string")
    rows = {r.page.page_id: r for r in judge_urls(pages, labelled_urls(spark), pages.columns)
            .collect()}
    assert [(rows[n].rule, rows[n].verdict) for n in range(4)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"),
        ("org/fr/", "allow")]
    assert (rows[0].host, rows[0].path, rows[2].path) == ("a.example.net", "/en/1", "/de/x")
    assert {(rows[n].host, rows[n].path) for n in (5, 6, 7)} == {("", "")}
    assert rows[4].rule is None and rows[8].verdict == "block" and rows[9].verdict == "allow"
    assert judge_urls(pages.limit(0), labelled_urls(spark), ["page_id"]).count() == 0
