"""Connected components of graphs given as edges."""

from __future__ import annotations

import random

import pytest

from metricboard.operators import components


def _expected(edges):
    """The smallest node that each other node is joined to, by merging sets."""
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for one, other in edges:
        if one is not None and other is not None:
            low, high = sorted((root(one), root(other)))
            parent[high] = low
    return {node: root(node) for node in parent if root(node) != node}


@pytest.mark.parametrize("small_edges", [components.SMALL_EDGES, 0])
def test_components_are_the_same_in_one_partition_and_in_many(spark, monkeypatch, small_edges):
    monkeypatch.setattr(components, "SMALL_EDGES", small_edges)
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(140)]
    edges += [(node, node + 1) for node in range(500, 540)] + [(None, 3), (4, 4)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _expected(edges)


def test_passes_over_few_edges_write_no_shuffle_files(spark, monkeypatch):
    passes, keep = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda frame: passes.append(frame) or keep(frame))
    components.connected_components(spark.createDataFrame([(3, 2), (2, 1), (4, 3)], "a long, b long"), "a", "b")
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in passes[1:]]
    assert plans and not any("hashpartitioning" in plan for plan in plans)
