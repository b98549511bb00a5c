"""Quality counts against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from carebook.llm.examples import held_out
from carebook.llm.quality import choose_threshold, document_quality, with_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    marked = set()
    for i in range(len(words) - 2):
        if grams[tuple(words[i:i + 3])] > 1:
            marked |= {i, i + 1, i + 2}
    lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines),
            len(marked), len(words) < 50 or 100 * len(marked) > 50 * len(words))


def test_counts_match_plain_python(spark, odd):
    texts = [None, "", " \n ", "a b a b a b a b", "x\nx\nx \n x\n\n\n", "é ß# y z " * 30, "w " * 20000, "one | two\r\none | two\r\n", "a\x0bb\x0cc\x1cd"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "y")] * 2, "doc_id long, text string, n_words string")
    docs = docs.unionByName(spark.read.parquet(f"{odd}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text", "'z' n_words"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = with_quality(docs, labels)
    assert got.columns[:2] == ["doc_id", "text"] and len(got.columns) == 10
    for r in got.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(r.text), r.text
        assert r.kept == (not r.base_failed)


def test_bad_documents_go_and_good_ones_stay(spark, small):
    """Judged on labels that the threshold was not chosen from."""
    labels = spark.read.parquet(f"{small}/labels.parquet").where(held_out())
    rows = document_quality(spark, small).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 50 and sum(good) >= 0.98 * len(good) and bad and sum(bad) <= 0.2 * len(bad)


def test_threshold_lies_between_good_and_bad():
    good, bad = np.arange(1000) / 1000, np.arange(-50, 3) / 1000 - 0.0005
    assert choose_threshold(good, bad, 0.002) == pytest.approx((0.002 + 0.0015) / 2)
    assert choose_threshold(good + 1, bad, 0) == pytest.approx((1 + 0.0015) / 2)
    assert choose_threshold(good, bad[:0]) == pytest.approx(good.mean() - 5 * good.std())
    assert choose_threshold(good[:0], bad) == -np.inf


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert with_quality(empty, empty).collect() == []
