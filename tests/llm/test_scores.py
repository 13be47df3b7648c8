"""Quality and toxicity scores: held-out accuracy, fits on small samples and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricboard.llm.quality_ranking import features, fit_pairs, fit_quality, keep_preferred, quality_scores, score_quality
from metricboard.llm.tables import read_table
from metricboard.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tests.llm.texts import ODD_TEXTS, documents


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)])
def test_held_out_documents(spark, location, scores, label, least):
    found = scores(spark, location)
    assert found.count() == read_table(spark, location, "documents").count()
    assert found.where("score not between 0 and 1 or predicted <> int(score >= 0.3)").count() == 0
    told = found.where("held_out").join(read_table(spark, location, "labels").where(f"{label} is not null"), "doc_id")
    assert told.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_strengths_order_pairs_as_a_plain_fit_does():
    """Gradient ascent on the same likelihood, over all pairs, finds the same direction."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 3))
    labels = (rows @ [2.0, -1.0, 0.0] + rng.normal(size=300) > 0).astype(int)
    model = fit_pairs(rows, labels)
    difference = (rows[labels == 1][:, None] - rows[labels == 0][None]).reshape(-1, 3)
    plain = np.zeros(3)
    for _ in range(500):
        plain += difference.T @ (1 / (1 + np.exp(difference @ plain))) / len(difference)
    cosine = model.weights @ plain / np.linalg.norm(model.weights) / np.linalg.norm(plain)
    assert cosine > 0.999
    assert np.mean((model.score(rows) >= 0.3) == labels) > 0.85


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_odd_rows_and_one_label(spark, fit, score, label):
    docs = documents(spark, ODD_TEXTS + ["long word " * 20_000]).withColumns({"score": F.lit("x"), "id": F.lit(1), "predicted": F.lit(2)})
    for known in (["1"] * 8, ["1", "0"] * 4, ["null"] * 8):
        labels = docs.select("doc_id", F.expr(f"int(array({', '.join(known)})[int(doc_id)])").alias(label))
        rows = score(docs, fit(docs, labels)).collect()
        assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
        texts = {}  # equal texts score alike, and a null one like an empty one
        for r in rows:
            texts.setdefault((ODD_TEXTS + [" "])[r.doc_id] or "", set()).add(round(r.score, 12))
        assert all(len(s) == 1 for s in texts.values())
    assert score(docs.limit(0), fit(docs, labels)).count() == 0
    if label == "quality":
        assert keep_preferred(docs, fit(docs, labels)).columns == docs.columns
        assert len(features(None)) == len(features("a b"))
