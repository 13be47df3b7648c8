"""Line removal against a comparison of all pairs of lines."""

from __future__ import annotations

import random
import re

from metricboard.llm.line_dedup import _confirmed, _lines, _with_versions, remove_repeated_lines
from metricboard.llm.tables import read_table
from tests.llm.texts import ODD_TEXTS, SCHEMA, assert_equal, documents, sentence


def near(a: list, b: list) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def units(line: str) -> tuple[list, int]:
    """What a line is compared by, and the least number of it that allows a change."""
    words = re.findall(r"[^\x20\x09-\x0D]+", line)
    return (words, 6) if len(words) >= 6 else ([(c,) for c in " ".join(words)], 20)


def brute_force(texts: dict) -> dict:
    earlier: list = []
    out = {}
    for i in sorted(texts):
        lines = [] if texts[i] is None else texts[i].split("\n")
        kept = []
        for line in lines:
            own, least = units(line)
            if not own or not any(own == u or min(len(own), len(u)) >= max(least, limit) and near(own, u) for u, limit in earlier):
                kept.append(line)
            earlier.append((own, least))
        out[i] = (len(lines), len(lines) - len(kept), None if texts[i] is None else "\n".join(kept))
    return out


def results(df) -> dict:
    return {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in df.collect()}


def changed(rng: random.Random, line: str) -> str:
    words = line.split(" ")
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        k = rng.randrange(len(words) + 1)
        words[k : k + rng.choice([0, 1, 1])] = rng.choice([[], ["new"], [f"v{rng.randrange(4)}"]])
    return " ".join(words)


def test_made_up_lines(spark):
    rng = random.Random(9)
    lines = [sentence(rng, rng.randrange(5, 16), 50) for _ in range(30)] + ["a a a a a a a", "a a a a a a", "", " x  y\t"]
    lines += ["".join(rng.choice("甲乙丙丁") for _ in range(rng.randrange(18, 30))) for _ in range(8)]
    lines += [line[:k] + line[k + 1 :] for line in lines[-8:] for k in (0, 9)] + ["a b c d e f", "abcdef"]
    texts = ODD_TEXTS + ["\n".join(changed(rng, rng.choice(lines)) for _ in range(rng.randrange(1, 8))) for _ in range(90)]
    rng.shuffle(texts)
    assert_equal(results(remove_repeated_lines(documents(spark, texts))), brute_force(dict(enumerate(texts))))


def test_rows_of_a_table(spark, location):
    docs = read_table(spark, location, "documents").where("length(text) < 1500")
    assert_equal(results(remove_repeated_lines(docs)), brute_force({r.doc_id: r.text for r in docs.collect()}))


def test_repeated_rows_and_missing_ids(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(3, line, 1), (3, line, 1), (4, line + " seven\nx", 1), (None, "zero " + line, 2)],
                                 "doc_id long, text string, number int")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect())
    assert got == [(0, "zero " + line), (3, ""), (3, ""), (4, "x")]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_texts_that_share_an_id_carry_a_hash(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, None)], "id long, text string")
    versions = {(r.id, r.text): r.version for r in _with_versions(docs).collect()}
    assert versions[1, "a"] == versions[3, None] == 0
    assert len({0, versions[2, "b"], versions[2, "c"]}) == 3


def test_short_lines_are_compared_by_characters(spark):
    texts = ["All rights reserved.\n\n東京都は日本の首都です。\nPage 1", "All rights  reserved.\n\nAll rights reserved?\nPage 2", "東京都は日本の首都です。",
             "吾輩は猫である。名前はまだ無い。どこで生れたか😀とんと見当がつかぬ。", "吾輩は猫である。名前はまだ無い。どこで生れたか🙂とんと見当がつかぬ。"]
    got = results(remove_repeated_lines(documents(spark, texts)))
    assert got == {0: (4, 0, texts[0]), 1: (4, 2, "\nPage 2"), 2: (1, 1, ""), 3: (1, 0, texts[3]), 4: (1, 1, "")}
    assert got == brute_force(dict(enumerate(texts)))


def test_words_decide_when_hashes_meet(spark):
    """Variants that are said to meet though their words differ, as in a collision of hashes."""
    texts = ["a b c d e f", "o p q r s t u", "o p q r s t v", "o p q r s t", "a b c d x e f"]
    source = documents(spark, texts).selectExpr("doc_id as id", "0L as version", "text")
    spots = [(0, False, 5), (1, False, 6), (2, False, 6), (3, False, -1), (2, True, 6), (4, True, 4), (0, False, -1), (4, True, 1)]
    met = spark.createDataFrame(spots, "id long, longer boolean, spot int").selectExpr(
        "struct(id, 0L as version, 0 as number) as place", "longer", "spot")
    assert sorted(r.id for r in _confirmed(source, met).collect()) == [2, 3, 4]


def test_each_line_is_split_into_words_once(spark):
    """Splitting is the costliest part of reading lines, so no condition may repeat it."""
    source = spark.createDataFrame([(1, 0, "one two\n \t\nthree\tfour")], "id long, version long, text string")
    lines = _lines(source)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count(r"split(line") == 2  # at a space, or by the pattern if the line has other separators
    assert [(r.number, "".join(r.words)) for r in lines.collect()] == [(0, "o n e   t w o "), (2, "t h r e e   f o u r ")]
