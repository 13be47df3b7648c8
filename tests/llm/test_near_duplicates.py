"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from metricboard.llm.near_duplicates import near_duplicates
from metricboard.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, SCHEMA, assert_equal, documents, sentence


def shingles(text: str | None, width: int) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def brute_force(rows: list[tuple], width: int) -> dict:
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 80 * (len(x) + len(y) - both):
                    a_top, b_top = sorted((top(a), top(b)))
                    group[b_top] = a_top
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def results(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    base, chain = sentence(rng, 150), sentence(rng, 120)
    texts = ODD_TEXTS + [base, base.upper()] + [edited(rng, base, rng.randrange(1, 12)) for _ in range(150)]
    for _ in range(12):
        chain = edited(rng, chain, 2)
        texts.append(chain)
    texts += [sentence(rng, 60) for _ in range(20)] + ["Three short words", "three short words"]
    rng.shuffle(texts)
    for width in (4, 5):
        got = results(near_duplicates(documents(spark, texts), width=width))
        assert_equal(got, brute_force(list(enumerate(texts)), width))


def test_documents_of_a_table(spark, location):
    docs = read_table(spark, location, "documents")
    got = results(near_duplicates(docs, width=4))
    assert_equal(got, brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 4))


def test_repeated_ids_missing_ids_and_clashing_columns(spark):
    text = "one two three four five six"
    rows = [(3, text, "x"), (3, text, "x"), (2, text, "y"), (None, text, "z"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(near_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (2, 2, True), (3, 2, False), (3, 2, False), (9, 9, True), (None, None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
