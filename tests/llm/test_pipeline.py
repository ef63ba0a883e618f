"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from churnlab.llm.token_counts import count_tokens
from churnlab.session import scratch_path
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_the_order(spark, data_root, scale):
    folder = sf_dir(data_root, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0 < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert ids == {r.doc_id for r in docs.select("doc_id").collect()}


PROSE = ("It was the end of the {0} and the children in the village of the {1} came home with a "
         "basket of {2} that was for the old man by the {3}, and he told them a story about the {0}. "
         "They had been to the {3} in the morning, where the {1} was at its best, and now it was "
         "time for them to have a rest from all that they had seen and done with the {2}.")
PASSAGE = "which of these nine towns lies furthest from the sea and highest above it"


def test_each_stage_does_its_work(spark, monkeypatch):
    # Made-up documents: good prose, a near copy, junk, a benchmark passage and an address.
    topics = [("day", "valley", "apples", "river"), ("night", "hills", "letters", "lake"),
              ("week", "meadow", "candles", "bridge"), ("feast", "harbour", "ribbons", "mill")]
    day, night, week, feast = (PROSE.format(*t) for t in topics)
    texts = {1: day, 2: night, 3: day, 4: "$$$ ### " * 40, 5: f"{week} {PASSAGE}. Then all of them slept.",
             6: f"{feast} Write to jane.roe@example.com for more of it."}
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame([(n, t, "en", "src", len(t)) for n, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    found = {name: {r.doc_id: r.text for r in docs.collect()}
             for name, docs in corpus_pipeline.filtered(spark, folder)}
    assert found["documents"] == texts
    good = {n: t for n, t in texts.items() if n != 4}
    assert found["quality rules"] == good
    single = {n: t for n, t in good.items() if n != 3}
    assert found["near duplicates"] == single
    clean = found["benchmark decontamination"]
    assert "furthest from the sea" not in clean[5] and week in clean[5] and "Then all of them slept." in clean[5]
    assert {n: t for n, t in clean.items() if n != 5} == {n: t for n, t in single.items() if n != 5}
    private = found["personal data"]
    assert "jane.roe@example.com" not in private[6] and private[6].startswith(feast)
    assert {n: t for n, t in private.items() if n != 6} == {n: t for n, t in clean.items() if n != 6}
    counted = []
    monkeypatch.setattr(corpus_pipeline, "count_tokens",
                        lambda *given: counted.append(given) or count_tokens(*given))
    budget = {r.step: (r.documents, r.tokens) for r in corpus_pipeline.token_budget(
        spark, folder).collect()}
    assert [budget[step][0] for step in range(5)] == [6, 5, 4, 4, 4]
    assert budget[3][1] < budget[2][1] < budget[1][1] < budget[0][1]
    assert len(counted) == 1  # so the sizes of frequent words are held and sent once
