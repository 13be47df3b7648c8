"""Rule-based quality filter that asks the most profitable rule first.

Each rule is a Boolean column that is true for a text to reject. The rules are
tried on a sample: how long each takes and what share of rows it rejects. They
then run as one CASE expression, ordered by rejection per cost, so a rejected
row skips all later rules. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from metricboard.llm.tables import read_table

#: White space between words, as a character class.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows that count as repetition.
REPEAT_WINDOW = 5
#: Rows that costs and selectivities are estimated on. They affect speed only.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """Rejects a text when `condition`, an SQL expression over the text column `text`, is true."""

    name: str
    condition: str


RULES = (
    Rule("symbols", "10 * (length(text) - length(translate(text, '#*$%&|<>', ''))) > length(text)"),
    Rule("shouting", "10 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 4 * length(text)"),
    Rule("cells", "5 * regexp_count(text, '(?<= )[|](?= )') > regexp_count(text, ' ')"),
    Rule("stutter", r"10 * regexp_count(text, '(?<![^ ])([^ ]++) (?=\\1(?![^ ]))') > 3 * regexp_count(text, ' ') + 3"),
)


def cascade_order(documents: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by share of sampled texts rejected per second, best first."""
    sample = documents.select("text").limit(sample_rows).cache()
    total = max(sample.count(), 1)
    profit = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(F.expr(rule.condition)).count()
        profit[rule] = rejected / total / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -profit[rule])


def rejected(rules: list[Rule]) -> Column:
    """True if any rule rejects the text; later rules are skipped after a hit."""
    branches = " ".join(f"when {rule.condition} then true" for rule in rules)
    return F.expr(f"case {branches} else false end") if rules else F.lit(False)


def text_counts(documents: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of `text`; a null text counts as empty.

    `n_repeat_words` counts the words that lie in a five-word window found
    twice or more in the text. Window hashes are sorted with their positions,
    and only in texts that do repeat one, so long texts cost n log n.
    """
    text = F.coalesce("text", F.lit(""))
    last = REPEAT_WINDOW - 1
    window = ", ".join(f"words[i + {k}]" for k in range(REPEAT_WINDOW))
    return (
        documents.withColumn("words", F.expr(f"filter(split(coalesce(text, ''), '{SPACE}+'), w -> w != '')".replace("\\", "\\\\")))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE_CHARACTERS, "") != ""))
        .withColumn("windows", F.expr(
            f"if(size(words) > {last}, transform(sequence(0, size(words) - {last + 1}), i -> xxhash64({window})), array())"))
        .withColumn("repeats", F.expr("size(array_distinct(windows)) < size(windows)"))
        .withColumn("placed", F.expr(
            "if(repeats, sort_array(transform(windows, (h, i) -> struct(h, i))), cast(array() as array<struct<h:bigint,i:int>>))"))
        .withColumn("starts", F.expr(
            "sort_array(transform(filter(placed, (p, k) -> (k > 0 and placed[k - 1].h = p.h)"
            " or (k + 1 < size(placed) and placed[k + 1].h = p.h)), p -> p.i))"))
        # As a generator's output, the counts can't be copied into a filter further up and be computed again there.
        .select(*documents.columns, F.inline(F.array(F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(f"aggregate(transform(starts, (s, k) -> if(k = 0, {REPEAT_WINDOW},"
                   f" least({REPEAT_WINDOW}, s - starts[k - 1]))), 0L, (a, x) -> a + x)").alias("n_repeat_words"))))))


def apply_quality_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Count each text's words and repetition and decide whether it stays.

    Returns one row for each input row: `id_col`, the counts of `text_counts`,
    `base_failed` (fewer than ten words, or over a fifth of them repeated) and
    `kept` (false if that failed or a rule rejects the text). Null and empty
    texts fail. Equal rows get equal verdicts; other columns aren't read.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = cascade_order(source, rules, sample_rows)
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counted = text_counts(source).withColumn("base_failed", base)
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected(order))
    return counted.withColumn("kept", kept).drop("text").withColumnRenamed("id", id_col)


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_quality_rules(read_table(spark, location, "documents"))
