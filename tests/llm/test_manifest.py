"""Manifests against a tree that is built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metricboard.llm.manifest import build_manifest, manifest_digests
from tests.llm.texts import SCHEMA, documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Last digest, and for each leaf the digests to the left and right on each level."""
    nodes, under, paths = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k in range(len(run)):
                for member in under[start + k]:
                    paths[member].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append((digest(*run), sum(under[start : start + 8], [])))
        nodes, under = map(list, zip(*above, strict=True))
    return nodes[0], paths


def expected(rows: list) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([leaf(r) for r in groups[n]]) for n in names}
    root, top = tree([trees[n][0] for n in names])
    return {r.doc_id: (leaf(r), trees[n][0], root, path + top[k])
            for k, n in enumerate(names) for r, path in zip(groups[n], trees[n][1], strict=True)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, "b": 1}, {None: 1, "é": 70, "z": 600, "b": 64, "Z": 65},
                                   {f"l{k}": 1 + k % 3 for k in range(70)}])
def test_trees_of_many_shapes(spark, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append(((n * 37) % 5003 - 50, None if n % 9 == 0 else "é" * (n % 4), lang, None if n % 7 == 0 else f"s{n % 3}", n))
            n += 1
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in build_manifest(table).collect()}
    assert got == expected(table.collect())


def test_changed_and_missing_rows(spark):
    table = documents(spark, ["Aa", "b", None, "", "C"] * 4).withColumn("leaf", F.lit("x")).withColumn("path", F.lit(1))
    received = table.withColumn("text", F.lower("text")).where("doc_id <> 7")
    got = {r.doc_id: r for r in manifest_digests(table, received).collect()}
    rows = {r.doc_id: r for r in table.collect()}
    for k, (_, _, root, path) in expected(list(rows.values())).items():
        assert got[k].proof_sha256 == digest(*(left + right for left, right in path))
        assert got[k].verified == (k != 7 and k % 5 not in (0, 4))
        changed = leaf(rows[k].__class__(**{**rows[k].asDict(), "text": rows[k].text and rows[k].text.lower()}))
        for left, right in path:
            changed = digest(left, changed, right)
        assert got[k].folded_root == (None if k == 7 else changed)
        assert (changed == root) == (k % 5 not in (0, 4))


def test_repeated_and_missing_ids_and_empty_tables(spark):
    table = documents(spark, ["a", "b", "c"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    twice = table.unionByName(table)
    got = build_manifest(twice, twice).collect()
    assert len(got) == 6 and all(r.verified for r in got)
    assert build_manifest(table.limit(0), table).count() == 0
