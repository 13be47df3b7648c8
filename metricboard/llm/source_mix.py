"""Mixing sources to target weights in fixed-length blocks of words.

The documents of a source form one long stream of words that is cut into
blocks. A source gets as many block uses as its target asks for. Each use falls
into a random output shard, so the number of blocks that a shard takes from the
sources follows a multinomial distribution while every source still meets its
target. The uses of a source are numbered through, and a pseudorandom
permutation of its block numbers, another one for each round through the source,
maps them to blocks. Documents then meet block uses by block number.

Everything is keyed by block or by a bounded bin of documents, so a source that
holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from metricboard.llm.tables import read_table
from metricboard.session import materialize

BLOCK_WORDS = 64
#: Block uses in an output shard.
SHARD_BLOCKS = 16_384
#: Documents whose word offsets are added up together.
BIN_DOCUMENTS = 2_000
MAX_EPOCHS = 3
#: Weights given to the sources in order, starting over after the last.
WEIGHTS = (5, 2, 1)
#: Rounds of the block permutation.
ROUNDS = 12

WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+)"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the words of all sources out again by weight.

    Takes (source, source_size), one row a source, and adds `target`. Sources
    are ordered by code point, null last. No target exceeds `max_epochs` times
    the source's size; what is above goes to the other sources by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1))
    everything = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    # A source is full once the level (words for a unit of weight) reaches full_at. With sources in the order
    # in which they get full, the level is right at the first source that it doesn't fill.
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("place", F.row_number().over(everything))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(all_rows)["level"])
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")))


def word_spans(documents: DataFrame) -> DataFrame:
    """Place each document of (id, source, size, version, check) in its source's stream of words: adds `start`.

    Documents are ordered by a hash, within bins that one task can hold.
    """
    bins = documents.count() // BIN_DOCUMENTS + 1
    spread = documents.withColumn("spread", F.xxhash64("id", "size")).withColumn("bin", F.pmod("spread", F.lit(bins)))
    inner = Window.partitionBy("source", "bin").orderBy("spread", "id", "size", "version", "check").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    offsets = spread.groupBy("source", "bin").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("bin").alias("at"), (F.sum("words").over(outer) - F.col("words")).alias("offset"))
    placed = spread.withColumn("inside", F.sum("size").over(inner) - F.col("size"))
    return placed.join(offsets, placed["source"].eqNullSafe(offsets["of"]) & (F.col("bin") == F.col("at"))).select(
        *documents.columns, (F.col("offset") + F.col("inside")).alias("start"))


def permuted(number: Column, blocks: Column, *key: Column) -> Column:
    """Place of `number` in a pseudorandom order of the numbers below `blocks`; each key gives another order.

    In each round, the numbers are paired up by a random sum modulo `blocks`, and the members of a pair
    change places or not, as a random bit of the pair decides. So any number of blocks is permuted.
    """
    def trade(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), blocks) - place, blocks)
        return F.when(F.xxhash64(F.greatest(place, partner), turn, *key) % 2 == 0, place).otherwise(partner)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, trade)


def block_uses(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """(source, shard, epoch, block): each use that the mix makes of a block."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    planned = (targets.where("target > 0").withColumn("blocks", blocks)
               .withColumn("uses", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
               .withColumn("shards", F.ceil(F.sum("uses").over(Window.partitionBy()) / SHARD_BLOCKS).cast("long"))
               .where("uses > 0"))
    chunks = planned.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (uses - 1) div {SHARD_BLOCKS})")))
    # Without a given number, these few rows would all become one task, which then makes all uses.
    chunks = chunks.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "chunk")
    uses = chunks.withColumn("use", F.explode(F.expr(
        f"sequence(chunk * {SHARD_BLOCKS}, least(uses, (chunk + 1) * {SHARD_BLOCKS}) - 1)")))
    draws = uses.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "source", "use"), F.col("shards")))
    epoch = F.expr("use div blocks")
    return draws.select("source", "shard", epoch.alias("epoch"), permuted(
        F.col("use") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), epoch).alias("block"))


def _row_hashes(id_col: str, text_col: str, source_col: str) -> tuple[Column, Column]:
    """Two hashes, never null, that together tell rows apart by id, text and source."""
    columns = (text_col, id_col, source_col)
    parts = (*map(F.isnull, columns), *columns)  # a hash passes over nulls
    return F.xxhash64(*parts).alias("version"), F.xxhash64(F.lit(1), *parts).alias("check")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Decide which words of each document the mix takes, and how often.

    Returns one row for each input row: `id_col`, `size` (words), `source_size`,
    `target` (words the mix should take from the source), `taken` (words taken
    from this document, repeats counted) and `slices`: an array of (first, last,
    shard), in words of the document from 0, one entry for each use of a block.
    Null and empty texts have size 0; a null source is a source of its own.
    The result only depends on the rows and the seed.
    """
    return _mixed_rows(documents, id_col, text_col, source_col, block_words, seed).drop("version", "check", "start")


def _mixed_rows(documents: DataFrame, id_col: str, text_col: str, source_col: str, block_words: int, seed: int) -> DataFrame:
    """The rows of `mix_sources` with the hashes of the rows that they stand for."""
    sized = materialize(documents.select(
        *_row_hashes(id_col, text_col, source_col),
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    spans = materialize(word_spans(sized))
    key = F.xxhash64("id", "size", "source", "start")
    pieces = spans.where("size > 0").select("source", key.alias("piece"), "start", "size", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    uses = block_uses(targets, block_words, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    # Both sides grow with the input, and Spark takes the uses for few rows, so it must not send them to every executor.
    met = pieces.join(uses.withColumnRenamed("source", "of").withColumnRenamed("block", "number").hint("merge"),
                      F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - 1
    taken = (met.select("piece", first.alias("first"), last.alias("last"), "shards")
             .groupBy("piece").agg(
                 F.sum((F.col("last") - F.col("first") + 1) * F.size("shards")).alias("taken"),
                 F.collect_list(F.struct("first", "last", "shards")).alias("slices")))
    wide = spans.withColumn("piece", key).join(taken, "piece", "left")
    by_source = F.broadcast(targets.withColumnRenamed("source", "of")) if targets.count() <= 100_000 else \
        targets.withColumnRenamed("source", "of")
    return wide.join(by_source, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.sort_array("slices").alias("slices"), "version", "check", "start")


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents as the mix takes them, with all their columns.

    A document comes once for each round in which the mix takes any of its
    words, with just those words and the white space behind them in `text_col`.
    Rows are told apart by id, text and source, so they may share an id or have
    none. Each of several equal rows has its own share.
    """
    equal = Window.partitionBy("version", "check")
    shares = _mixed_rows(documents, id_col, text_col, source_col, BLOCK_WORDS, 0).where("slices is not null").withColumn(
        "copy", F.row_number().over(equal.orderBy("start"))).select("version", "check", "copy", "start", "slices")
    version, check = _row_hashes(id_col, text_col, source_col)
    others = F.struct(F.lit(0), *(c for c in documents.columns if c not in (id_col, text_col, source_col))).cast("string")
    numbered = documents.select(F.struct(*documents.columns).alias("row"), version, check, F.xxhash64(others).alias("others")).withColumn(
        "copy", F.row_number().over(equal.orderBy("others")))
    mix = numbered.join(shares, ["version", "check", "copy"])
    # The text falls into the same blocks as its words do in the stream of the source; the first may be cut short.
    block = f"{_WORD_AND_SPACE}{{1,{BLOCK_WORDS}}}+"
    head = F.concat(F.lit(f"^[\\x20\\x09-\\x0D]*+{_WORD_AND_SPACE}{{1,"), (BLOCK_WORDS - F.col("start") % BLOCK_WORDS).cast("string"), F.lit("}+|" + block))
    blocks = F.regexp_extract_all(F.col("row")[text_col], head, F.lit(0))
    block_at = lambda word: F.call_function("div", word, F.lit(BLOCK_WORDS))
    number = lambda s: block_at(F.col("start") + s["first"]) - block_at(F.col("start"))
    chosen = lambda parts, turn: F.transform(
        F.filter("slices", lambda s: F.size(s["shards"]) > turn), lambda s: F.get(parts, number(s).cast("int")))
    # The blocks are the one member of an array so that they are only looked for once.
    texts = F.flatten(F.transform(F.array(blocks), lambda parts: F.transform(
        F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)), lambda turn: F.array_join(chosen(parts, turn), ""))))
    return mix.select("row", F.explode(texts).alias("mixed")).where("mixed <> ''").select(
        F.col("row").withField(text_col, F.col("mixed")).alias("row")).select("row.*")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that the mix of all documents takes from each of them."""
    return mix_sources(read_table(spark, location, "documents")).drop("slices")
