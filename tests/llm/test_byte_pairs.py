"""Encoding against the tiktoken library, and the round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from metricboard.llm.byte_pairs import PATTERN, decode_tokens, default_ranks_path, encode_texts, merge, read_ranks
from metricboard.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, SCHEMA, assert_equal, documents


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    ranks = read_ranks(default_ranks_path())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(df, encoding) -> None:
    rows = decode_tokens(encode_texts(df, default_ranks_path()), default_ranks_path()).collect()
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    assert_equal({r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows},
                 {k: encoding.encode_ordinary(t) for k, t in texts.items()})
    assert_equal({r.doc_id: (r.decoded, r.n_tokens) for r in rows},
                 {k: (t.encode(), len(encoding.encode_ordinary(t))) for k, t in texts.items()})
    assert sorted(encode_texts(df, default_ranks_path(), decoded=True).collect()) == sorted(rows)


def test_odd_texts(spark, encoding):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["I'll we're  \n\n x", "a" * 3000, "né́ ß　東京 😀😀", "<|endoftext|>", "\x1c\x1d \x85\xa0  x"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF)])) for _ in range(80)) for _ in range(200)]
    texts += ["".join(rng.choice("abt he") for _ in range(400)), "".join(rng.choice("ent") for _ in range(2000))]
    check(documents(spark, texts), encoding)
    assert encode_texts(spark.createDataFrame([], SCHEMA), default_ranks_path()).count() == 0


def test_documents_of_a_table(spark, location, encoding):
    check(read_table(spark, location, "documents"), encoding)


def test_lowest_rank_merges_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"abc": 5}
    assert merge(b"abc", ranks) == [5] and merge(b"abcab", ranks) == [5, 4] and merge(b"", {}) == []
