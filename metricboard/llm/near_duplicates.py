"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingles yields its smallest and its largest value, so
a signature needs half as many hash evaluations as it has values. Bands of the
signature put similar documents into common buckets.

Linking everything in a bucket with everything else would grow with its square.
Instead:

1. Documents with equal shingle sets are folded into the one with the least id.
2. Each member of a bucket is compared with the bucket's least id; confirmed
   links give first groups.
3. Only members of one bucket that are still in different groups are compared
   with each other, block against block, on parity sketches. A sketch gives a
   lower bound of the symmetric difference, so it never hides a link. Pairs
   that pass are confirmed on their full sets, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table
from metricboard.llm.words import WordHashes, mixed, shingle_set
from metricboard.operators.components import connected_components
from metricboard.session import materialize

PERMUTATIONS = 64
#: Signature values in a band: a pair at similarity 0.8 shares none of the 32 bands once in 20 million.
BAND_ROWS = 4
#: Members of a bucket in one block of the pairwise comparison.
BLOCK_MEMBERS = 256
SKETCH_BITS = 1 << 16

_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 2**32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the shingles under each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), 2048):
        hashed = values[start : start + 2048, None] * _FACTORS + _SHIFTS
        low, high = np.minimum(low, hashed.min(0)), np.maximum(high, hashed.max(0))
    return np.concatenate([low, high]).astype(np.uint64)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; bands mix values of different permutations."""
    bands = signature.reshape(BAND_ROWS, -1)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
    for row in bands:
        keys = mixed(mixed(keys + row) + row)
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of a power of two of cells, as packed bits."""
    cells = 64
    while cells < 2 * len(shingles) and cells < SKETCH_BITS:
        cells *= 2
    counts = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (cells - 1), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch over fewer cells; `size` in bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _profiles(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().lower().split()
                shingles = shingle_set(hashes.of(words), width)
                sizes.append(len(shingles))
                if not len(shingles):
                    first.append(None), second.append(None), bands.append(None)
                    continue
                first.append(int(shingles.sum().view(np.int64)))
                second.append(int(mixed(shingles + np.uint64(1)).sum().view(np.int64)))
                bands.append(band_keys(min_max_signature(shingles)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])
    return profile


def _sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of((t.as_py() or "").encode().lower().split()), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "size", "sketch", "shingles"])
    return build


def _confirm(similarity: Fraction):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_l"), batch.column("set_r"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(shared * similarity.denominator >= similarity.numerator * (len(a) + len(b) - shared))
            yield batch.select(["l", "r"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _links(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (l, r) whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("l"), F.col("size").alias("n"), F.col("shingles").alias("set_l"))
    other = sets.select(F.col("id").alias("r"), F.col("size").alias("m"), F.col("shingles").alias("set_r"))
    near = (F.least("n", "m") * similarity.denominator >= F.greatest("n", "m") * similarity.numerator)
    joined = pairs.join(one, "l").join(other, "r").where(near).select("l", "r", "set_l", "set_r")
    return joined.mapInArrow(_confirm(similarity), joined.select("l", "r").schema)


def _compare_blocks(similarity: Fraction):
    """Pairs of different groups whose sketches leave a link possible, of two blocks a row."""
    lost, kept = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for row in range(batch.num_rows):
                sides = []
                for name in ("one", "other"):
                    members = batch.column(name)[row].values
                    ids, groups, sizes = (members.field(k).to_numpy() for k in ("id", "grp", "size"))
                    sides.append((ids, groups, sizes, members.field("sketch")))
                (ids, groups, sizes, sketches), (ids2, groups2, sizes2, sketches2) = sides
                by_length: dict[int, list[int]] = {}
                for k, sketch in enumerate(sketches2):
                    by_length.setdefault(len(sketch.as_buffer()), []).append(k)
                stacked = {n: (np.array(at), np.stack([np.frombuffer(sketches2[k].as_buffer(), np.uint8) for k in at]))
                           for n, at in by_length.items()}
                for k, sketch in enumerate(sketches):
                    own = np.frombuffer(sketch.as_buffer(), np.uint8)
                    for length, (at, table) in stacked.items():
                        size = min(length, len(own))
                        if length > size:
                            table = np.bitwise_xor.reduce(table.reshape(len(at), -1, size), axis=1)
                        differ = np.bitwise_count((table ^ folded(own, size)).view(np.uint64)).sum(1, dtype=np.int64)
                        near = at[(differ * kept <= lost * (sizes[k] + sizes2[at])) & (groups2[at] != groups[k])]
                        left.append(np.minimum(ids[k], ids2[near]))
                        right.append(np.maximum(ids[k], ids2[near]))
            join = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([join(left), join(right)], ["l", "r"])
    return compare


def _unresolved(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (l, r) of one bucket but different groups that may be links.

    The largest group of a bucket is only compared with the rest of the bucket.
    """
    labelled = members.join(groups, members["id"] == groups["node"], "left").select(
        "key", "id", F.coalesce("component", "id").alias("grp"))
    counted = labelled.groupBy("key", "grp").agg(F.count("*").alias("n"))
    buckets = counted.groupBy("key").agg(
        F.max(F.struct("n", "grp"))["grp"].alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all"),
    ).where("n_all > n_main")
    blocks_for = lambda n: F.ceil(n / F.lit(BLOCK_MEMBERS)).cast("long")
    open_ = (materialize(labelled.join(buckets, "key")
             .withColumn("rest", blocks_for(F.col("n_all") - F.col("n_main")))
             .withColumn("blocks", F.col("rest") + blocks_for(F.col("n_main")))
             .withColumn("spread", F.xxhash64("id"))
             .withColumn("block", F.when(F.col("grp") == F.col("main"),
                                         F.col("rest") + F.pmod("spread", F.col("blocks") - F.col("rest")))
                         .otherwise(F.pmod("spread", "rest")))
             .select("key", "id", "grp", "rest", "blocks", "block")))
    full = (open_.join(sets.select("id", "size", "sketch"), "id")
            .groupBy("key", "block", "rest", "blocks")
            .agg(F.collect_list(F.struct("id", "grp", "size", "sketch")).alias("members")))
    one = full.where("block < rest").select(
        "key", F.col("members").alias("one"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    joined = one.join(full.select("key", "block", F.col("members").alias("other")), ["key", "block"])
    return joined.select("one", "other").mapInArrow(_compare_blocks(similarity), "l long, r long").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles have at least this Jaccard similarity.

    Texts are compared with A-Z in lower case. A text of fewer than `width`
    words is one shingle. Returns one row for each input row: `id_col`,
    `n_shingles`, `component_id` (the least id that can be reached over links)
    and `kept` (true for that document). Null and empty texts are linked with
    nothing. Rows that share an id are one document. A row without an id gets
    no component and is kept. Other columns of the input aren't read. Ids are
    integers.
    """
    share = Fraction(str(similarity))
    source = limit_batches(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    profiles = materialize(source.mapInArrow(
        _profiles(width), "id long, n_shingles long, set_a long, set_b long, bands array<long>"))

    filled = profiles.where("id is not null and set_a is not null")
    leaders = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("leader"))
    led = filled.join(leaders, ["set_a", "set_b", "n_shingles"])
    copies = led.where("id > leader").select(F.col("id").alias("l"), F.col("leader").alias("r"))

    rows = led.where("id = leader").select("id", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = materialize(rows.join(shared.select("key", "hub"), "key").distinct())
    texts = source.join(members.select("id").distinct(), "id").select("id", "text")
    sets = materialize(texts.mapInArrow(_sets(width), "id long, size long, sketch binary, shingles binary"))

    stars = members.where("id > hub").select(F.col("hub").alias("l"), F.col("id").alias("r")).distinct()
    first = connected_components(_links(stars, sets, share).unionByName(copies), "l", "r")
    late = _links(_unresolved(members, first, sets, share), sets, share)
    group = lambda side: F.coalesce(F.col(f"{side}.component"), F.col(side[0]))
    merged = connected_components(
        late.join(first.alias("l1"), F.col("l") == F.col("l1.node"), "left")
        .join(first.alias("r1"), F.col("r") == F.col("r1.node"), "left")
        .select(group("l1").alias("l"), group("r1").alias("r")), "l", "r")

    final = (profiles.select("id", "n_shingles")
             .join(first.select(F.col("node").alias("id"), F.col("component").alias("early")), "id", "left")
             .withColumn("early", F.coalesce("early", "id"))
             .join(merged.select(F.col("node").alias("early"), "component"), "early", "left"))
    component = F.coalesce("component", "early")
    return final.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the documents on shingles of four words."""
    return near_duplicates(read_table(spark, location, "documents"), width=4)
