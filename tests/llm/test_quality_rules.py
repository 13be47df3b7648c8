"""Quality counts and verdicts against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from metricboard.llm.quality_rules import RULES, apply_quality_rules, rejected
from metricboard.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, SCHEMA, assert_equal, documents, sentence


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen: dict = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def results(df) -> dict:
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in df.collect()}


def test_counts(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a b c d e", "a a a a a a", "a b c d e a b c d e", "x\nx\n \n \nx y\n", "é|ü <b> 😀 $"]
    texts += [sentence(rng, rng.randrange(3, 60), 3) for _ in range(60)] + [sentence(rng, 20_000, 40)]
    got = results(apply_quality_rules(documents(spark, texts)))
    assert_equal(got, {k: counts(t) for k, t in enumerate(texts)})
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_of_a_table(spark, location):
    docs = read_table(spark, location, "documents")
    got = apply_quality_rules(docs)
    assert_equal(results(got), {r.doc_id: counts(r.text) for r in docs.collect()})
    judged = got.where("not base_failed").join(read_table(spark, location, "labels"), "doc_id")
    assert judged.where("kept <> (quality = 1)").count() == 0


@pytest.mark.parametrize("order", [RULES, RULES[::-1]])
def test_verdict_does_not_depend_on_the_order(spark, order):
    clean = "An ordinary line of text, with a few words and (some) marks."
    texts = [clean, clean.upper(), clean.replace(" ", " | "), clean.replace(" ", "*** "), "word " * 12, None]
    got = documents(spark, texts).select("doc_id", rejected(list(order)).alias("out")).collect()
    assert [r.out for r in sorted(got)] == [False, True, True, True, True, False]
