"""The stages one after another, on a table and on a few odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from metricboard.llm.tables import read_table
from tests.llm.texts import SCHEMA, documents, sentence


def test_run(spark, location):
    out = corpus_pipeline.run(spark, location)
    assert out.where("n_tokens * 4 <> length(token_ids) or text is null").count() == 0
    docs = read_table(spark, location, "documents")
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").count() == 0


def test_every_stage_takes_odd_rows(spark, location):
    odd = documents(spark, [None, "", "word", "x " * 9, "one two three four five six seven eight nine ten."] * 2, ["s", None] * 5)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, location)
        assert kept.columns == odd.columns
        assert kept.count() >= 0
        assert stage(spark, spark.createDataFrame([], SCHEMA), location).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, odd, location).count() == 10


def test_copies_leave_no_fragments(spark, location):
    text = "Contact us\n\nThe river rose by two metres in a single night.\nAll rights reserved."
    left = corpus_pipeline.drop_repeated_lines(spark, documents(spark, [text, text, "Contact us\nNew"]), location)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(0, text), (2, "New")]


def test_near_copies_leave_no_fragments(spark, tmp_path):
    """A copy with some new lines shares too little with its original once the other lines are gone."""
    rng = random.Random(5)
    lines = [[sentence(rng, 12) for _ in range(40)] for _ in range(6)]
    copies = [[sentence(rng, 12) if k in (3, 20) else line for k, line in enumerate(text)] for text in lines[:3]]
    docs = documents(spark, ["\n".join(text) for text in lines + copies])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text.count("\n") for r in left.collect()} == {k: 39 if k < 6 else 1 for k in range(9)}
    kept = corpus_pipeline.drop_near_duplicates(spark, left, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(6))
    assert kept.columns == docs.columns


def test_texts_alike_without_repeated_lines_are_near_duplicates(spark, tmp_path):
    """One passage, broken into lines in two ways and surrounded by different lines of an earlier document."""
    rng = random.Random(6)
    shared, words = [sentence(rng, 12) for _ in range(40)], sentence(rng, 120).split()
    wrapped = lambda n: [" ".join(words[k : k + n]) for k in range(0, len(words), n)]
    docs = documents(spark, ["\n".join(text) for text in (shared, shared[:20] + wrapped(12), shared[20:] + wrapped(15))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text.count("\n") for r in left.collect()} == {0: 39, 1: 9, 2: 7}
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, left, str(tmp_path)).collect()) == [0, 1]
