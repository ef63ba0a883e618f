"""License scan: which known license texts a document holds, how much of each, and where.

The templates are fingerprinted by winnowing: of every few consecutive word-gram hashes the
smallest is kept.  An inverted index from these fingerprints to template positions picks
candidates; a banded alignment of words then confirms a candidate and measures how much of the
template is there, allowing for changed, missing and added words.  Numbers and the words that tell
variants of a license apart must agree exactly, so an unknown version or variant has no name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import type_of
from churnlab.sources.tables import read_table

#: Words whose hashes a Python worker remembers; as many older ones are kept for a while.
REMEMBERED = 500_000
#: License notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    # The two-clause and the three-clause license open alike; only the longer one has the second
    # sentence.
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
}
#: Words that name another license where they are added to a notice or lack from it.
TELLING = {"affero", "lesser", "library", "nc", "nd", "sa", "noncommercial", "noderivatives",
           "noderivs", "sharealike"}
GRAM_WORDS = 3
#: Of so many consecutive grams one is kept, so any shared run of four words is noticed.
WINNOWED = 2
#: How far the alignment may drift from the diagonal on which a fingerprint matched.
BAND = 6
MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    stop: int


def _grams(words: np.ndarray) -> np.ndarray:
    """A hash of every three consecutive word hashes; one of all words if there are fewer."""
    size = min(GRAM_WORDS, len(words))
    grams = np.zeros(max(0, len(words) - size + 1) if size else 0, np.uint64)
    for k in range(size):
        grams = (grams ^ words[k:k + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    return grams


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the grams that are smallest among some ``WINNOWED`` consecutive ones."""
    if len(grams) < WINNOWED:
        return np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINNOWED)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: Sequence[str], words: Sequence[str], diagonal: int) -> tuple[int, int, int]:
    """Best local alignment near a diagonal: matched words, first word and end in ``words``.

    A match scores two; a changed, missing or added word costs one.
    """
    best, before = (0, 0, 0, 0), {}
    for i, wanted in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonal - BAND), min(len(words), i + diagonal + BAND + 1)):
            same = words[j] == wanted
            score, matched, start = before.get(j - 1, (0, 0, j))
            if score == 0:
                matched, start = 0, j
            options = [(score + (2 if same else -1), matched + same, start)]
            for other in (before.get(j), row.get(j - 1)):
                if other:
                    options.append((other[0] - 1, *other[1:]))
            top = max(options, key=lambda o: (o[0], o[1]))
            if top[0] > 0:
                row[j] = top
                if (top[0], top[1]) > best[:2]:
                    best = (*top, j + 1)
        before = row
    return best[1], best[2], best[3]


def telling(words: Sequence[str]) -> list[str]:
    """The numbers and the variants' names among ``words``, in order."""
    return [word for word in words if word in TELLING or word.isdigit()]


class Remembered(dict):
    """A dictionary that computes what it lacks and forgets what it has not met for long."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key: str):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class LicenseIndex:
    """Templates, and the inverted index from their fingerprints to their positions."""

    def __init__(self, templates: dict[str, list[str]]):
        self.texts = [(name, WORD.findall(text.lower())) for name, texts in templates.items()
                      for text in texts]
        self.hashes = Remembered(lambda word: xxhash.xxh64_intdigest(word))
        self.index = defaultdict(list)
        for number, (_, words) in enumerate(self.texts):
            # Every gram of a template is indexed: then each one kept of a document can match.
            for at, gram in enumerate(_grams(self._hashed(words)).tolist()):
                self.index[gram].append((number, at))
        self.indexed = np.array(sorted(self.index), np.uint64)
        self.grams = [np.unique(_grams(self._hashed(words))) for _, words in self.texts]

    def _hashed(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    def _hopeless(self, number: int, diagonal: int, grams: np.ndarray) -> bool:
        """Whether too few grams lie near a diagonal for enough words of a template to match.

        Each word that is changed, missing or added breaks at most ``GRAM_WORDS`` grams.
        """
        size = len(self.texts[number][1])
        least = size - GRAM_WORDS + 1 - GRAM_WORDS * int((1 - MIN_COVERAGE) * size + 1e-9)
        near = grams[max(0, diagonal - BAND):max(0, diagonal + size + BAND)]
        return least > 0 and np.isin(self.grams[number], near).sum() < min(
            least, len(self.grams[number]))

    def scan(self, text: str) -> list[Match]:
        """The licenses in a text with character spans, in order and without overlaps."""
        words = WORD.findall(text.lower())
        grams = _grams(self._hashed(words))
        if not len(grams) or not len(self.indexed):
            return []
        kept = winnow(grams)
        place = np.minimum(np.searchsorted(self.indexed, grams[kept]), len(self.indexed) - 1)
        hits = kept[self.indexed[place] == grams[kept]]
        candidates = sorted({(number, int(at) - there) for at in hits
                             for number, there in self.index[int(grams[at])]})
        found, reached = set(), {}
        for number, diagonal in candidates:
            if diagonal - reached.get(number, -BAND - 1) <= BAND // 2:
                continue  # within the band of the alignment before
            if self._hopeless(number, diagonal, grams):
                continue
            name, template = self.texts[number]
            matched, start, stop = align(template, words, diagonal)
            lacking = len(template) - matched
            around = words[max(0, start - lacking):stop + lacking]
            # What lacks at an end may be there in another form, such as another version.
            if matched >= MIN_COVERAGE * len(template) and telling(around) == telling(template):
                found.add((start, -stop, -matched / len(template), -matched, name))
                reached[number] = diagonal
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        if len(spans) != len(words):  # lower-casing added or removed a letter's mark
            spans = [m.span() for m in WORD.finditer(text.lower())]
        chosen: list[tuple] = []
        for one in sorted(found, key=lambda f: (f[3], f[2], f)):
            if all(one[0] >= -o[1] or -one[1] <= o[0] for o in chosen):
                chosen.append(one)
        return [Match(name, -coverage, spans[start][0], spans[-stop - 1][1])
                for start, stop, coverage, _, name in sorted(chosen)]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id and ``licenses``, an array of what was found.

    Each entry has ``license``, ``coverage`` (share of the notice's words that are there),
    ``start`` and ``stop`` (characters).  Of overlapping matches the one with most words
    counts.  NULL and empty texts have none; NULL and repeated ids are passed on, and other
    columns are not read.
    """
    known = TEMPLATES if templates is None else templates

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(known)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                   ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            found = [[m._asdict() for m in index.scan(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)],
                                             ["id", "licenses"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(scanned, f"id {type_of(slim, 'id')}, licenses array<struct<license: "
                           "string, coverage: double, start: bigint, stop: bigint>>"
                           ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document, with coverage and character spans."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.withColumn("n_licenses", F.size("licenses").cast("bigint"))
