"""Merkle manifest of a document table: one digest for all rows, and a proof for each.

Each row's digest is a leaf. In each group (a language), every eight consecutive
digests are hashed into one until a single digest, the group's subroot, remains. The
subroots are joined to the root in the same way. A row's proof holds, for each level,
the digests beside its own; with them, anyone can recompute the root from the row.

Proofs come from pointer jumping. At first, each run of eight knows the digests beside
it and the run above. Joining these rows with themselves doubles the distance that each
of them covers and appends the segment of the run it points to, so the number of
joins grows with the logarithm of the tree's height. Leaves take over their run's path
at the end, so the joins handle an eighth of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from metricboard.operators.joins import broadcast_if_small, has_at_most
from metricboard.operators.ranking import sequence_rank
from metricboard.session import materialize

#: Digests that are hashed into one.
RUN = 8
#: Columns of a document that its digest covers, in order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rows with a path, of at most a few kilobytes each, that every executor may get.
SMALL_PATHS = 10_000
#: Number of the tree that joins the subroots; the groups have trees from 0.
TOP = -1


def sha256(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: each column as its length in bytes, a colon and its text, or `-` if it is null."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return sha256(*parts)


def _runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """Join the (tree, place, digest, n) of one level into runs, with the digest of each.

    `n` is the number of nodes that the tree has on this level. A single node is
    its tree's last digest already and isn't hashed again.
    """
    member = F.struct("place", "digest", *carried)
    runs = nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("run"), "n").agg(F.sort_array(F.collect_list(member)).alias("members"))
    joined = F.sha2(F.array_join(F.col("members")["digest"], ""), 256)
    return materialize(runs.select(
        "tree", F.lit(level).alias("level"), "run", "n", "members",
        F.when(F.col("n") == 1, F.col("members")[0]["digest"]).otherwise(joined).alias("digest")))


def _above(runs: DataFrame) -> DataFrame:
    return runs.select("tree", F.col("run").alias("place"), "digest", F.ceil(F.col("n") / RUN).cast("long").alias("n"))


def _grow(first: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All runs above the `first` ones, level by level, and (tree, digest) of what remains."""
    levels, last, nodes = [], [], _above(first)
    while True:
        last.append(nodes.where("n = 1").select("tree", "digest"))
        nodes = nodes.where("n > 1")
        if not has_at_most(nodes, 0):
            levels.append(_runs(nodes, len(levels) + 1))
            nodes = _above(levels[-1])
        else:
            return levels, reduce(DataFrame.unionByName, last)


def _beside(members: str, at: str) -> str:
    """Digests to the left and to the right of a member, each as one text."""
    return (f"named_struct('left', array_join(slice({members}.digest, 1, int({at})), ''),"
            f" 'right', array_join(slice({members}.digest, int({at}) + 2, {RUN}), ''))")


def _steps(runs: DataFrame, below: Column) -> DataFrame:
    """(node, up, path): from each member of the runs to the run; `below` is the run that the member stands for."""
    members = runs.select("tree", "level", "run", "n", "members", F.posexplode("members.digest").alias("at", "digest"))
    return members.select(
        below.alias("node"), F.struct("tree", "level", "run").alias("up"),
        F.when(F.col("n") > 1, F.array(F.expr(_beside("members", "at")))).otherwise(F.expr("array()")).alias("path"))


def _jumped(steps: DataFrame) -> DataFrame:
    """Follow `up` to the root: (node, path) with the whole path of each node."""
    state = materialize(steps)
    while True:
        targets = state.where("up is not null").select(F.col("up").alias("node")).distinct()
        if has_at_most(targets, 0):
            return state.select("node", "path")
        further = materialize(state.join(broadcast_if_small(targets, SMALL_PATHS), "node", "left_semi").select(
            F.col("node").alias("target"), F.col("up").alias("next"), F.col("path").alias("rest")))
        # Where targets are too many to broadcast, each has a small part of the nodes below it.
        state = materialize(state.join(broadcast_if_small(further, SMALL_PATHS), F.col("up") == F.col("target"), "left").select(
            "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.expr("array()"))).alias("path")))


def folded(leaf: Column, path: Column) -> Column:
    """Root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(path, leaf, lambda digest, step: sha256(step["left"], digest, step["right"]))


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """Number rows that share an id by their digest."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("digest")))


def build_manifest(documents: DataFrame, received: DataFrame | None = None, id_col: str = "doc_id", group_col: str = "lang",
                   columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Digest and proof of every document, and the root of all.

    Returns one row for each document: `id_col`, `leaf`, `subroot` (of its group), `root`
    and `path`, an array of (left, right): the digests beside its way up as hexadecimal
    text, from the leaf's level to the root's. Leaves are in order of id, groups in order
    of name, null first. An empty table gives no rows.

    With `received`, a copy of the table that is to be checked, its rows are found by id.
    `received_root` is the root that the received row leads to, and `verified` tells
    whether it is the right one. A document that wasn't received has a null root and
    isn't verified. Rows that share an id, or have none, are told apart by the order
    of their digests, so if one of them was changed, others may fail as well.
    """
    leaves = documents.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), row_digest(columns).alias("digest"))
    if received is None:
        leaves = materialize(leaves.withColumn("received", F.lit(None).cast("string")))
    else:
        arrived = _numbered_copies(received.select(F.col(id_col).alias("id"), row_digest(columns).alias("digest"))).select(
            F.col("id").alias("other"), F.col("copy").alias("number"), F.col("digest").alias("received"))
        own = _numbered_copies(leaves)
        leaves = materialize(own.join(
            arrived, own["id"].eqNullSafe(arrived["other"]) & (F.col("copy") == F.col("number")), "left").select(
            "id", "grp", "digest", "received"))

    groups = sequence_rank(leaves.groupBy("grp").agg(F.count("*").alias("n")), [], [F.asc_nulls_first("grp")], "tree", kind="long")
    groups = materialize(groups.select(F.col("grp").alias("name"), (F.col("tree") - 1).alias("tree"), "n"))
    placed = leaves.join(broadcast_if_small(groups), F.col("grp").eqNullSafe(F.col("name"))).select(
        "tree", "n", "id", "digest", "received")
    placed = sequence_rank(placed, ["tree"], [F.asc_nulls_first("id"), F.asc("digest")], "place", kind="long")
    first = _runs(placed.withColumn("place", F.col("place") - 1), 0, "id", "received")
    levels, subroots = _grow(first)
    subroots = materialize(subroots)

    top_first = _runs(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                      F.lit(groups.count()).alias("n")), 0)
    top_levels, roots = _grow(top_first)
    root = roots.first()
    if root is None:
        root = {"digest": None}

    child = lambda level: F.struct("tree", (F.col("level") - level).alias("level"), (F.col("run") * RUN + F.col("at")).alias("run"))
    inner = [_steps(runs, child(1)) for runs in [*levels, *top_levels]]
    # The last run of a group's tree stands for its subroot, a member of the tree at the top.
    height = reduce(DataFrame.unionByName, [r.select("tree", "level", "run") for r in [first, *levels]]).groupBy("tree").agg(F.max("level").alias("level"))
    lasts = _steps(top_first, (F.col("run") * RUN + F.col("at")).alias("tree")).join(
        broadcast_if_small(height), F.col("node") == F.col("tree")).select(
        F.struct("tree", "level", F.lit(0).cast("long").alias("run")).alias("node"), "up", "path")
    end = reduce(DataFrame.unionByName, [r.select("tree", "level", "run") for r in [top_first, *top_levels]]).orderBy(
        F.desc("level")).limit(1).select(F.struct("tree", "level", "run").alias("node"))
    nowhere = end.select("node", F.lit(None).cast(lasts.schema["up"].dataType).alias("up"), F.expr("array()").cast(lasts.schema["path"].dataType).alias("path"))
    paths = _jumped(reduce(DataFrame.unionByName, [*inner, lasts, nowhere]))

    known = subroots.select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    whole = first.join(paths, F.struct("tree", "level", "run") == F.col("node")).join(
        broadcast_if_small(known), F.col("tree") == F.col("of"))
    own = F.when(F.col("n") > 1, F.array(F.expr(_beside("members", "at")))).otherwise(F.expr("array()"))
    rows = whole.select("n", "members", "subroot", "path", F.posexplode("members").alias("at", "member")).select(
        F.col("member.id").alias(id_col), F.col("member.digest").alias("leaf"), "subroot", F.lit(root["digest"]).alias("root"),
        F.concat(own, "path").alias("path"), "member.received")
    if received is None:
        return rows.drop("received")
    return rows.withColumn("received_root", folded(F.col("received"), F.col("path"))).withColumn(
        "verified", F.coalesce(F.col("received_root") == F.col("root"), F.lit(False))).drop("received")


def manifest_digests(documents: DataFrame, received: DataFrame) -> DataFrame:
    """The manifest with one digest for each proof, and what became of the received rows."""
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return build_manifest(documents, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        F.col("received_root").alias("folded_root"), "verified")
