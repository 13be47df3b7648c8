"""Languages of texts: the forward algorithm against all cuts, and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from metricboard.llm.language_id import (
    PART_CHARACTERS, LanguageModel, default_pieces_path, document_languages, fit_languages, identify_languages, parts)
from metricboard.llm.tables import read_table
from tests.llm.texts import SCHEMA


def all_cuts(text: str, probability: dict, odd: float) -> float:
    """Summed probability of every way to cut a text into pieces."""
    if not text:
        return 1.0
    first = lambda k: probability.get(text[:k], odd if k == 1 else 0.0)
    return sum(first(k) * all_cuts(text[k:], probability, odd) for k in range(1, len(text) + 1))


def test_word_scores_sum_all_cuts():
    pieces = ["▁", "a", "b", "ab", "▁a", "aba", "▁abab", "c", "bc"]
    table = np.random.default_rng(1).dirichlet(np.ones(len(pieces) + 1), 2).T
    model = LanguageModel(["x", "y"], np.array([0.5, 0.5]), pieces, table)
    words = ["a", "abab", "ababbcab", "zab", "cba", "b" * 60, "a"]
    got = model.word_scores(words, model.finder())
    for word, scores in zip(words, got, strict=True):
        for k, score in enumerate(scores):
            probability = dict(zip(pieces, table[1:, k], strict=True))
            if len(word) < PART_CHARACTERS:
                assert math.isclose(score, math.log(all_cuts("▁" + word, probability, table[0, k])), rel_tol=1e-9)
    assert "".join(parts("b" * 60)) == "▁" + "b" * 60
    assert model.word_scores([], model.finder()).shape == (0, 2)


def test_held_out_documents(spark, location):
    languages = read_table(spark, location, "documents").select("doc_id", "lang")
    found = document_languages(spark, location)
    assert found.count() == languages.count()
    told = found.join(languages, "doc_id").where("held_out and lang_pred <> 'und'")
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 < right[1] <= right[2] <= 1


def test_odd_rows(spark):
    """The sentences are made up for the test."""
    known = [("the cat sat on the mat and the dog ran", "en"), ("der Hund und die Katze sind auf der Wiese", "de")] * 5
    odd = [(None, "en"), ("", "de"), ("12 + 3 = ❤️", None), ("the dog", None), ("DIE KATZE " * 30_000, None), ("猫" * 3000, None), ("der " * 2, "de")]
    rows = [(k % 15 or None, text, lang, "s", 1) for k, (text, lang) in enumerate([*known, *odd])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit(1)).withColumn("lang_pred", F.lit(1))
    model = fit_languages(table, default_pieces_path())
    assert model.languages == ["de", "en"] and np.allclose(model.probability.sum(0), 1)
    got = identify_languages(table, model).collect()
    assert len(got) == len(rows)
    assert [r.lang_pred for r in got[:10]] == ["en", "de"] * 5
    assert [r.lang_pred for r in got[10:15]] == ["und", "und", "und", "en", "de"]
    assert got[15].lang_pred in ("de", "en") and got[16].lang_pred == "de"
    assert all(r.score == 0 if r.lang_pred == "und" else 0.5 <= r.score <= 1 for r in got)
    unlabelled = fit_languages(table.withColumn("lang", F.lit(None).cast("string")), default_pieces_path())
    assert {r.lang_pred for r in identify_languages(table, unlabelled).collect()} == {"und"}
    assert identify_languages(table.limit(0), model).count() == 0
