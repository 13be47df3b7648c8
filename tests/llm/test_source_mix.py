"""Targets against repeated resharing, and the promises of the mix."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metricboard.llm.source_mix import mix_sources, mixed_documents, permuted, source_targets
from metricboard.llm.tables import read_table
from tests.llm.texts import SCHEMA, documents


def reshared(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 2000, "c": 50, None: 70, "é": 9}, {"x": 5}, {"a": 0, "b": 3}, {"a": 1, "b": 1, "c": 1, "d": 900}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(reshared(sizes))


def test_permutations_of_any_size(spark):
    sizes = spark.range(1, 130).withColumnRenamed("id", "n").withColumn("k", F.explode(F.expr("sequence(0L, n - 1)")))
    places = sizes.withColumn("place", permuted(F.col("k"), F.col("n"), F.lit(3)))
    whole = places.groupBy("n").agg(F.sort_array(F.collect_list("place")).alias("all"))
    assert whole.where("all <> sequence(0L, n - 1)").count() == 0
    steps = {(b - a) % 129 for a, b in zip(*[[r.place for r in places.where("n = 129").orderBy("k").collect()][s:] for s in (0, 1)])}
    assert len(steps) > 40  # no constant step from one block to the next
    blocks = 20_000_000_000
    far = spark.range(blocks - 5000, blocks).select(permuted(F.col("id"), F.lit(blocks), F.lit(3)).alias("place"))
    low, high, distinct = far.agg(F.min("place"), F.max("place"), F.count_distinct("place")).first()
    assert 0 <= low < blocks // 100 and blocks - blocks // 100 < high < blocks and distinct == 5000


def test_block_uses_are_not_broadcast(spark, location):
    plan = mix_sources(read_table(spark, location, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1  # the targets, one row for each source


def check(rows: list, near: float) -> None:
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        assert r.taken == sum((s["last"] - s["first"] + 1) * len(s.shards) for s in r.slices or [])
        key = (r.source_size, r.target)
        taken[key] += r.taken
        sizes[key] += r.size
    assert all(abs(taken[k] - k[1]) <= max(near * k[1], 64) for k in taken)


def test_mix_of_a_table(spark, location):
    docs = read_table(spark, location, "documents")
    mixed = mix_sources(docs)
    rows = sorted(mixed.collect(), key=lambda r: r.doc_id)
    assert len(rows) == docs.count()
    check(rows, 0.01)
    again = sorted(mix_sources(docs.repartition(5)).collect(), key=lambda r: r.doc_id)
    assert again == rows


def test_odd_rows(spark):
    texts = ["a b " * 200, None, "", "one", "a b " * 200, "x " * 3000, "\x1c y"]
    rows = mix_sources(documents(spark, texts, ["s", "s", None, None, "s", "t", "u"]), block_words=8).collect()
    assert [r.size for r in sorted(rows)] == [400, 0, 0, 1, 400, 3000, 2]
    check(rows, 0.05)
    same = spark.createDataFrame([(1, "a b c", "s", 0)] * 3, "doc_id long, text string, source string, size int")
    assert sum(r.taken for r in mix_sources(same, block_words=1).collect()) == 9
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_cut_like_their_words(spark):
    """White space stays as it is, and columns may have any names."""
    texts = ["  a\tb\n" * 500 + "c", "d  e " * 40, "f", "g " * 64] * 3
    docs = documents(spark, texts, ["s", "t"] * 6).withColumns({c: F.col("doc_id") for c in ("slices", "row", "start", "copy", "mixed")})
    words = defaultdict(int)
    for r in mixed_documents(docs).collect():
        assert r.slices == r.row == r.start == r.copy == r.mixed == r.doc_id
        words[r.doc_id] += len(r.text.split())
        assert len(r.text) <= len(texts[r.doc_id])
    assert words == {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}


def test_documents_with_shared_and_missing_ids(spark):
    short, long = "a b c", " ".join(f"w{k}" for k in range(500))
    rows = [(1, short, "s", 0), (1, long, "s", 1), (None, long, "s", 2), (None, short, "s", 3), (None, short, None, 4),
            (2, long, "s", 5), (2, long, "s", 6), (3, None, "s", 7), (3, "s", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    words = defaultdict(int)
    for r in mixed_documents(docs).collect():
        assert r.text in rows[r.number][1] and (r.doc_id, r.source) == (rows[r.number][0], rows[r.number][2])
        words[r.number] += len(r.text.split())
    taken = sorted(r.taken for r in mix_sources(docs).collect() if r.taken)
    assert sorted(words.values()) == taken and {1, 2, 5, 6} <= words.keys()
    again = mixed_documents(docs.repartition(3))
    assert sorted(again.collect(), key=str) == sorted(mixed_documents(docs).collect(), key=str)
