"""Top-k search against full score lists."""

from __future__ import annotations

import math
import random

from metricboard.llm import vector_search
from metricboard.llm.tables import read_table
from metricboard.llm.vector_search import nearest_vectors, top_k
from tests.llm.texts import assert_equal


def brute_force(vectors: dict, queries: list, k: int = 5) -> dict:
    out = {}
    for q in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        out.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)})
    return out


def results(df) -> dict:
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in df.collect()}


def test_embeddings_of_a_table(spark, location):
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in read_table(spark, location, "embeddings").collect()}
    assert_equal(results(nearest_vectors(spark, location)), brute_force(rows, [i for i in rows if i % 50 == 0]))


def test_ties_odd_vectors_and_large_numbers(spark):
    rng = random.Random(2)
    schema = "vec_id long, embedding array<double>, score string"
    good = {i: [float(rng.randrange(-2, 3)) for _ in range(6)] for i in range(300)}
    good |= {300: [0.0] * 6, 301: [1.0], 302: [], 303: [float(2**60), 3.0, 1.0], 304: [-1.0, 2.0]}
    bad = [(400, None), (401, [1.0, None]), (402, [math.nan]), (403, [math.inf]), (None, [9.0])]
    rows = [(i, v, "x") for i, v in [*good.items(), *bad]]
    table = spark.createDataFrame(rows + rows[:20], schema)
    queries = [0, 1, 2, 300, 302, 304]
    got = results(top_k(table, table.where(f"vec_id in ({', '.join(map(str, queries + [402]))})")))
    assert_equal(got, brute_force(good, queries))
    few = spark.createDataFrame(rows[:3], schema)
    assert len(results(top_k(few, few))) == 6
    assert top_k(few.limit(0), few.limit(0)).count() == 0


def test_many_blocks_are_not_broadcast(spark, monkeypatch):
    """Blocks are repeated for each block of the other side, so no machine may hold all copies."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 8)
    monkeypatch.setattr(vector_search, "SLICE_QUERIES", 3, raising=False)
    rng = random.Random(4)
    vectors = {i: [float(rng.randrange(-9, 10)) for _ in range(5)] for i in range(200)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id % 5 = 0"))
    assert_equal(results(found), brute_force(vectors, [i for i in vectors if i % 5 == 0]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [query_block" in plan and "BroadcastHashJoin [query_block" not in plan
