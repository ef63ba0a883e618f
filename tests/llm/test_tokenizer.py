"""Token ids, counts and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnlab.llm.packing import Windows, pack_documents
from churnlab.llm.token_counts import count_tokens, tokenizer_path
from churnlab.llm.tokenizer import load_tokenizer

# Made-up texts: nothing, white space of all kinds, a special token's string, other scripts.
TEXTS = [None, "", " ", "It's  a\n\n test\t\x1c\x85\xa0 end ", "x<|endoftext|> y", "Größe été ñandú",
         "日本語のテキスト 123", "word " * 5000, "same text", "same text", "a" * 3000]


def library_ids(text: str) -> list[int]:
    return Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FF, exclude_categories=["Cs"]), max_size=60)
       | st.text("'strevmld \n\ta1é!", max_size=40))
def test_ids_and_counts_match_the_library(text):
    known = load_tokenizer(tokenizer_path())
    want = library.encode(text, add_special_tokens=False).ids
    assert memoryview(known.packed_ids(text)).cast("I").tolist() == want
    assert sum(known.count(piece) for piece in known.pieces(text)) == len(want)
    assert "".join(known.pieces(text)) == text


library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_very_long_white_space():
    known = load_tokenizer(tokenizer_path())
    for text in ("a" + "\n" * 2_000_000 + "b", " \t" * 600_000):
        want = library.encode(text, add_special_tokens=False).ids
        assert memoryview(known.packed_ids(text)).cast("I").tolist() == want


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_count_tokens(spark, frequent):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens string")
    found = count_tokens(docs.unionAll(docs), tokenizer_path(), frequent=frequent).collect()
    assert len(found) == 2 * len(TEXTS)
    rows = {r.doc_id: r for r in found}
    assert len(set(found)) == len(rows)
    for n, text in enumerate(TEXTS):
        assert rows[n].n_tokens == len(library_ids(text or ""))
        assert rows[n].n_bytes == len((text or "").encode())


@pytest.mark.parametrize("length", [64, 2048])
def test_packing_is_a_round_trip(spark, length):
    docs = spark.createDataFrame(
        [(n if n % 5 else None, t, 1) for n, t in enumerate(TEXTS * 6, 1)],
        "doc_id long, text string, offset int").repartition(3)
    pieces = pack_documents(docs, tokenizer_path(), length=length, open_windows=4).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = memoryview(bytes(p.token_ids)).cast("I").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id is not None:
            documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    for parts in sequences.values():
        reached = 0
        for offset, size in sorted(parts):
            assert offset == reached
            reached += size
        assert reached <= length
    for n, text in enumerate(TEXTS * 6, 1):
        if n % 5:
            found = [i for _, ids, _ in sorted(documents[n]) for i in ids]
            assert found == library_ids(text or "") + [1]
            assert {total for *_, total in documents[n]} == {len(found)}
    assert sum(p.length for p in pieces) == sum(len(library_ids(t or "")) + 1 for t in TEXTS * 6)


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_path()).count() == 0


def test_pieces_go_where_they_fit_best():
    windows = Windows(length=10, most=2, first_id=0)
    assert windows.place("a", 6) is None
    assert windows.place("b", 7) is None
    assert windows.place("c", 3) == (1, ["b", "c"])  # fills the second window
    assert windows.place("d", 8) is None
    assert windows.place("e", 9) == (2, ["d"])  # none fits: the fullest is finished
    assert sorted(pieces for _, _, pieces in windows.open) == [["a"], ["e"]]


def test_checksum_is_that_of_the_packed_ids(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = pack_documents(docs, tokenizer_path()).select(
        "token_ids", F.crc32("token_ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.token_ids))
