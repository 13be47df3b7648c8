"""Removal of repeated passages against a direct search with a dictionary."""

from __future__ import annotations

import random
import re

import pytest

from metricboard.llm.repeated_passages import remove_repeated_passages
from metricboard.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, SCHEMA, assert_equal, documents, sentence


def brute_force(rows: list[tuple], width: int) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    windows = lambda w: [tuple(w[k : k + width]) for k in range(len(w) - width + 1)]
    first: dict = {}
    for i in sorted(words):
        for w in windows(words[i]):
            first.setdefault(w, i)
    out = {}
    for i, own in words.items():
        keep = [True] * len(own)
        for k, w in enumerate(windows(own)):
            if first[w] < i:
                keep[k : k + width] = [False] * width
        out[i] = (len(own), keep.count(False), " ".join(w for w, k in zip(own, keep, strict=True) if k))
    return out


def results(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


@pytest.mark.parametrize("width", [3, 12])
def test_made_up_passages(spark, width):
    rng = random.Random(width)
    passages = [sentence(rng, n) for n in (width - 1, width, width + 1, 3 * width)]
    texts = ODD_TEXTS + ["a " * 60] * 2
    for _ in range(80):
        parts = [sentence(rng, rng.randrange(30)), rng.choice(passages), sentence(rng, 9, 6), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    rng.shuffle(texts)
    assert results(remove_repeated_passages(documents(spark, texts), width=width)) == brute_force(
        list(enumerate(texts)), width)


def test_documents_of_a_table(spark, location):
    docs = read_table(spark, location, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = brute_force(rows, 50)
    assert sum(r[1] for r in expected.values()) > 0
    assert_equal(results(remove_repeated_passages(docs)), expected)


def test_shared_and_missing_ids(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(2, text, 0), (2, text, 0), (2, "x " + text, 0), (5, text + " g", 0), (None, text, 0)],
                                 "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or 99, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, width=4).collect())
    assert got == [(2, 0, text), (2, 0, text), (2, 0, "x " + text), (5, 6, "g"), (99, 0, text)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
