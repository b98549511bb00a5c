"""Toxicity scores: exact neighbours, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
from carebook.llm.examples import held_out
from carebook.llm.nearest import BlockMaxIndex
from carebook.llm.toxicity import document_toxicity, with_toxicity
from pyspark.sql import functions as F


def test_nearest_match_brute_force():
    rng = np.random.default_rng(4)
    dense = rng.random((700, 40)) * (rng.random((700, 40)) < 0.1)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(rows, terms, dense[rows, terms], 40)
    unit = dense / np.maximum(np.sqrt((dense**2).sum(axis=1, keepdims=True)), 1e-12)
    for k in range(60):
        held = np.flatnonzero(dense[k])
        if len(held):
            found, cosine = index.nearest(held, dense[k, held], 10, skip=k)
            exact = np.delete(unit @ unit[k], k)
            assert np.allclose(cosine, np.sort(exact)[::-1][: len(cosine)]) and k not in found


def test_held_out_documents_are_told_apart(spark, small):
    scored = document_toxicity(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    right, n = scored.where("held_out").agg(F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.count(F.lit(1))).first()
    assert n > 50 and right / n >= 0.95


def test_odd_rows_and_missing_labels(spark):
    # Invented texts; "zorg" marks the toxic ones.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("one two three four five six".split(), k=30)) + (" zorg" if i % 4 == 0 else ""), 1) for i in range(200)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "ZORG!", 1), (None, None, None), (900, "", 1)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), i) for i, _, _ in rows] + [(None, 1, 1), (3, None, 1)], "doc_id long, toxic int, text int")
    got = with_toxicity(docs, labels)
    assert got.columns == ["doc_id", "text", "toxicity", "toxicity_evidence"]
    out = got.withColumn("held_out", held_out()).collect()
    assert len(out) == 204 and all((r.toxicity >= 0.5) == ("zorg" in (r.text or "").lower()) for r in out)
    assert all(e.label == 1 for r in out for e in r.toxicity_evidence)
    assert {r.toxicity for r in with_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert with_toxicity(docs.limit(0), labels).collect() == []
