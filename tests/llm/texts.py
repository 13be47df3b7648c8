"""Small rows and brute-force helpers for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Null, empty, blank and odd white space; one word; a repeated row.
ODD_TEXTS = [None, "", " \t\n ", "word", "a b c d", "\x0b x \x0c y \x1c z", "word"]


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """Documents numbered from 0 in the given order."""
    rows = [(k, t, "en", sources[k] if sources else "s", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def assert_equal(got: dict, expected: dict) -> None:
    """Compare large results without asking for a diff of all of them."""
    assert got.keys() == expected.keys()
    wrong = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not wrong, str(wrong[:3])[:2000]
