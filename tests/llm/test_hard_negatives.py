"""Hard negatives against full score lists."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from metricboard.llm import hard_negatives as module
from metricboard.llm.hard_negatives import hard_negatives, hundredth_negatives
from metricboard.llm.tables import read_table


def brute_force(rows: dict, anchors: list) -> set:
    out = set()
    for a in anchors:
        vector, label = rows[a]
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(vector, v, strict=False)), i) for i, (v, _) in rows.items() if i != a)
        for s, p in [(s, i) for s, i in scores if rows[i][1] == label][:5]:
            near = [(n, i) for n, i in scores if rows[i][1] != label and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(near[:5], 1)}
    return out


def test_embeddings_of_a_table(spark, location):
    table = read_table(spark, location, "embeddings").withColumn("label", F.col("vec_id") % 3)
    rows = {r.vec_id: ([math.floor(256 * x) for x in r.embedding], r.label) for r in table.collect()}
    got = hundredth_negatives(table).collect()
    assert got and set(map(tuple, got)) == brute_force(rows, [i for i in rows if i % 100 == 0])


def test_ties_odd_rows_and_groups_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(module, "GROUP_NUMBERS", 60)  # several groups of anchors
    monkeypatch.setattr(module, "BLOCK_SCORES", 500)
    rng = random.Random(3)
    good = {i: ([float(rng.randrange(-1, 3)) for _ in range(4)], i % 3) for i in range(-20, 200)}
    good |= {300: ([0.0] * 4, 1), 301: ([2.0], 7), 302: ([], 2), 303: ([float(2**60), 3.0], 1), 304: ([float(2**60), 2.0], 2)}
    bad = [(400, None, 1), (401, [1.0, None], 1), (402, [math.nan], 1), (403, [-math.inf], 1), (404, [1.0], None), (None, [1.0], 1)]
    rows = [(i, v, k, "x") for i, v, k in [*((i, *row) for i, row in good.items()), *bad]]
    table = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert set(map(tuple, got)) == brute_force(good, [i for i in good if i % 10 == 0])
    assert len(got) == len(set(got))
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.col("id") == 301).count() == 0  # no other row of its label
