"""Removal of lines that an earlier line repeats, exactly or with a small change.

Two lines are near if one unit inserted, deleted or replaced turns one into the
other. The units of a line are its words. A line of few words, such as a short
notice or text written without spaces, has characters for units instead.

Near lines share a member of their deletion neighbourhoods (the line
with one unit left out), so hashes of these variants are joined on equality:

* equal variants with the unit left out at the same place differ by a replacement;
* a variant equal to a whole line differs from it by an insertion.

A line with a hundred units has a hundred variants. Most lines are near no other,
so lines first meet on hashes that leave out a whole section. Only lines that meet
there emit variants, and only for the words of that section; no pair is lost.

Hashes only choose the variants that are worth a look. Those that meet are spelled
out, and a line goes only if its units confirm the distance. In each group of equal
variants the earliest line stands for all, so no pairs are formed, and minima are
taken before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import SMALL_ROWS, read_table, small_side
from metricboard.operators.joins import has_at_most
from metricboard.session import materialize

#: A changed word is at most one of this many; lines of fewer words are compared by characters.
MIN_WORDS = 6
#: A changed character is at most one of this many. In less text, any change is a large one.
MIN_CHARACTERS = 20
SECTIONS = 3
#: Lines without tabs and the like, thus most, are split at a single character, which takes far less time than a pattern.
_WORDS = (r"array_remove(if(line rlike '[\\x09-\\x0D]', split(line, '[\\x20\\x09-\\x0D]+'), split(line, ' ')), '')")
#: The units of a line with `words`. A space marks characters, so that they never equal words.
_UNITS = f"if(size(words) < {MIN_WORDS}, transform(split(array_join(words, ' '), ''), c -> concat(c, ' ')), words)"
_COMPARABLE = f"n >= if(endswith(words[0], ' '), {MIN_CHARACTERS}, {MIN_WORDS})"
_PLACE = ("id", "version", "number")


def _section_keys() -> str:
    """Hashes of the words around each section: first at the line's own length, then with one word less.

    The length is that of the shorter line of a pair. A line takes part with its
    own, and as the longer one with one less.
    """
    keys = []
    for shorter in (0, 1):
        for k in range(SECTIONS):
            size, start, stop = f"(n - {shorter})", f"({k} * (n - {shorter}) div {SECTIONS})", f"({k + 1} * (n - {shorter}) div {SECTIONS})"
            keys.append(f"xxhash64({size}, {k}, slice(marks, 1, int({start})), slice(marks, int(n - ({size} - {stop}) + 1), int({size} - {stop})))")
    return f"array({', '.join(keys)})"


def _lines(source: DataFrame) -> DataFrame:
    # A condition on the words would split every line twice.
    return (source.select("id", "version", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .where(r"line rlike '[^\\x20\\x09-\\x0D]'").select(*_PLACE, F.expr(_WORDS).alias("words"))
            .withColumn("words", F.expr(_UNITS)).withColumn("n", F.size("words")))


def _near(source: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of lines that are near an earlier line; `firsts` has each distinct line once."""
    # Every distinct line is shuffled with each of its keys, so size and section go as one number.
    keys = firsts.select("place", "n", F.posexplode("keys").alias("at", "key")).select(
        "place", F.expr(f"int((n - at div {SECTIONS}) * {SECTIONS} + at % {SECTIONS})").alias("part"), "key")
    met = keys.groupBy("key").count().where("count > 1").select("key")
    sections = keys.join(met, "key").select(
        "place.*", F.expr(f"int(part div {SECTIONS})").alias("size"), F.expr(f"part % {SECTIONS}").alias("section"))
    by_document = materialize(sections.groupBy("id", "version").agg(
        F.collect_set(F.struct("number", "size", "section")).alias("sections")))
    chosen = small_side(source, by_document, ["id", "version"], "inner", "sections").withColumn(
        "lines", F.split("text", "\n")).select("id", "version", "lines", F.inline("sections")).select(
        F.struct(*_PLACE).alias("place"), "size", "section", F.expr("lines[number]").alias("line")).select(
        "place", "size", "section", F.expr(_WORDS).alias("words")).withColumn("words", F.expr(_UNITS))
    without = "slice(words, 1, int(p)), slice(words, int(p) + 2, size(words))"
    # The longer line of a pair has one more word in the section.
    variant = f"xxhash64(if(longer, -1L, p), concat({without}))"
    # In a run of equal words, it doesn't matter which the longer line leaves out.
    spots = "filter(sequence(start, stop), p -> not longer or p = start or words[int(p)] <> words[int(p) - 1])"
    variants = f"transform({spots}, p -> struct(longer, int(p) as spot, {variant} as variant))"
    whole = "array(struct(false as longer, -1 as spot, xxhash64(-1L, words) as variant))"
    # Both kinds come from one pass, as lines are read from their texts and split again for it.
    rows = materialize(chosen.withColumn("longer", F.expr("size(words) > size")).withColumn(
        "start", F.expr(f"section * size div {SECTIONS}")).withColumn(
        "stop", F.expr(f"(section + 1) * size div {SECTIONS} - if(longer, 0, 1)")).select(
        "place", F.inline(F.expr(f"concat({whole}, if(start <= stop, {variants}, array()))"))).distinct())
    shared = rows.groupBy("variant").count().where("count > 1").select("variant")
    return _confirmed(source, rows.join(shared, "variant").drop("variant"))


def _confirmed(source: DataFrame, met: DataFrame) -> DataFrame:
    """Places of lines with an earlier partner, by the words that are left once `spot` is left out.

    `met` has (place, longer, spot) of the variants whose hashes met; spot -1 is the whole line.
    """
    by_document = materialize(met.select("place.*", "longer", "spot").groupBy("id", "version").agg(
        F.collect_list(F.struct("number", "longer", "spot")).alias("spots")))
    found = small_side(source, by_document, ["id", "version"], "inner", "spots").withColumn(
        "lines", F.split("text", "\n")).select("id", "version", "lines", F.inline("spots")).select(
        F.struct(*_PLACE).alias("place"), "longer", "spot", F.expr("lines[number]").alias("line")).select(
        "place", "longer", "spot", F.expr(_WORDS).alias("words")).withColumn("words", F.expr(_UNITS))
    # Lines of one length differ at one spot; for lines of two lengths, it doesn't matter where the longer one has its word.
    rows = materialize(found.select(
        "place", "longer", F.expr("if(longer, -1, spot)").alias("spot"),
        F.expr("array_join(if(spot < 0, words, concat(slice(words, 1, spot), slice(words, spot + 2, size(words)))), ' ')").alias("left")))
    # Lines of one length meet on a place; lines of two lengths on the shorter line, which is never its own partner.
    earliest = rows.groupBy("spot", "left").agg(
        F.min(F.when(~F.col("longer"), F.col("place"))).alias("short"),
        F.min(F.when(F.col("longer"), F.col("place"))).alias("long"), F.count("*").alias("rows")).where("rows > 1")
    return rows.join(earliest, ["spot", "left"]).where("short < place or (not longer and long < place)").select("place.*").distinct()


def _with_versions(source: DataFrame) -> DataFrame:
    """Add `version`, which tells texts that share an id apart.

    It is part of every line's place, so it is 0 for all other texts: a hash takes more room
    in a shuffle than the rest of the place, and zeros take none.
    """
    shared = materialize(source.groupBy("id").count().where("count > 1").select("id"))
    if not has_at_most(shared, SMALL_ROWS):
        return source.withColumn("version", F.xxhash64("text"))
    marked = source.join(F.broadcast(shared.withColumn("shared", F.lit(True))), "id", "left")
    return marked.withColumn("version", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))).drop("shared")


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carried: tuple[str, ...] = ()) -> DataFrame:
    """Remove each line with an equal or near line before it.

    Lines are ordered by id, then by their place in the text, and compared as
    sequences of words, or of characters if they have fewer than `MIN_WORDS` words.
    Of those, lines below `MIN_CHARACTERS` are near no other and only go as equal
    ones; lines without words always stay.
    All are judged on the input, so a removed line still removes later ones.
    Returns one row for each input row: `id_col`, `n_lines`, `n_removed` and
    the text that is left in `text_col`. A null text stays null, with no lines.
    Rows with equal id and text are one document; a missing id counts as the
    least. Of other columns, only those in `carried` are read and returned.
    """
    source = _with_versions(documents.select(
        F.coalesce(F.col(id_col), F.lit(-(2**63))).alias("id"), F.col(id_col).alias("own_id"), F.col(text_col).alias("text"),
        F.struct(F.lit(0), *carried).alias("others")))
    marked = _lines(source).withColumn("marks", F.transform("words", lambda w: F.xxhash64(w)))
    lines = materialize(marked.select(
        F.struct(*_PLACE).alias("place"), "n", F.xxhash64("marks").alias("hash"), F.xxhash64(F.lit(1), "words").alias("check"),
        F.when(F.expr(_COMPARABLE), F.expr(_section_keys())).alias("keys")))
    firsts = lines.groupBy("hash", "check").agg(F.min("place").alias("first"))
    ranked = lines.join(firsts, ["hash", "check"])
    equal = ranked.where("first < place")
    near = materialize(_near(source, ranked.where("place = first and keys is not null")))
    # A near line removes all its copies, which are equal to it, with it: copies come later and go anyway.
    removed = materialize(equal.select("place.*").unionByName(near).groupBy("id", "version").agg(
        F.sort_array(F.collect_set("number")).alias("gone")))
    cut = small_side(source, removed, ["id", "version"], "left", "gone").withColumn("lines", F.split("text", "\n"))
    kept = ("flatten(transform(sequence(0, size(gone)), k -> slice(lines, if(k = 0, 1, gone[k - 1] + 2),"
            " if(k = size(gone), size(lines), gone[k]) - if(k = 0, 0, gone[k - 1] + 1))))")
    return cut.select(
        F.col("own_id").alias(id_col), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.expr(kept), "\n")).alias(text_col),
        *(F.col("others")[name].alias(name) for name in carried))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that earlier lines repeat."""
    return remove_repeated_lines(read_table(spark, location, "documents"))
