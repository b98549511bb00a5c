"""The whole pipeline: each stage's promise on its own input, and odd tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as cp
from carebook.llm.near_duplicates import near_duplicate_groups
from carebook.llm.repeated_passages import without_repeated_passages
from carebook.session import stored


def test_stages_in_order(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = [docs]
    for name, stage in cp.STAGES:
        left.append(stored(stage(spark, left[-1], small), "test-stage"))
        assert name == "packing" or left[-1].columns == docs.columns
    ids = [Counter(r.doc_id for r in d.select("doc_id").collect()) for d in left]
    groups = near_duplicate_groups(left[1], 80).collect()
    assert set(ids[1]) <= set(ids[0]) and len(ids[1]) > 0.8 * len(ids[0])
    assert set(ids[2]) == {r.doc_id for r in groups if r.kept} and set(ids[2].values()) == {1}
    assert ids[3] == ids[2] and set(ids[4]) == set(ids[3]) and max(ids[4].values()) == 2 and set(ids[5]) == set(ids[4])
    kept = {r.doc_id: bytes(r.kept).decode() for r in without_repeated_passages(left[2], 51, 8, in_words=True).collect()}
    assert {r.doc_id: r.text for r in left[3].collect()} == kept
    assert all(r.n_chars == len(r.text) for r in left[3].collect())


def words(name, n):
    """Invented text of n different short words."""
    return " ".join(f"{name}{i}" for i in range(n))


def test_passages_of_over_50_words_go(spark, small):
    long, short = words("p", 51), words("q", 50)
    texts = [f"{words('a', 60)} {long} {words('b', 60)}", f"{words('c', 60)}\n{long}\n{words('d', 60)}", f"{words('e', 60)} {short} end", f"{words('f', 60)} {short} stop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in cp.drop_repeated_passages(spark, docs, small).collect()}
    assert got == {0: f"{words('a', 60)} {words('b', 60)}", 1: f"{words('c', 60)}\n{words('d', 60)}", 2: texts[2], 3: texts[3]}


def test_documents_alike_by_four_fifths_are_near_duplicates(spark, small):
    text = words("w", 100)
    edited = text.replace("w30 ", "x ").replace("w60 ", "y ")  # 86 of 106 shingles shared: 0.81
    docs = spark.createDataFrame([(1, text), (2, edited), (3, words("u", 100)), (4, words("u", 100).replace("u20 ", "x ").replace("u50 ", "y ").replace("u80 ", "z "))],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in cp.drop_near_duplicates(spark, docs, small).collect()) == [1, 3, 4]


def test_odd_rows_go_through_every_stage(spark, small):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text, None, "a", 5, 0.9, "x"), (1, text, None, "a", 5, 0.9, "x"), (None, None, None, None, None, None, None), (None, "no id", "en", "a", 5, 1.0, "y"),
            (2, "", "en", None, 0, 0.1, "z"), (3, "Y " * 40000, "en", "b", 1, 0.1, "z"), (4, text + " end", "en", "b", 1, 0.1, "z")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, kept string"
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for name, stage in cp.STAGES:
            docs = stored(stage(spark, docs, small), "test-stage")
            if name == "near duplicates":
                assert Counter(r.doc_id for r in docs.collect()) == (Counter({None: 2, 1: 1, 2: 1, 3: 1}) if data else Counter())
        assert (docs.count() > 0) == bool(data)


def test_columns_named_like_internal_ones_are_carried_along(spark, small):
    names = ["seen_id", "seen_kept", "cut_id", "cut_hash", "cut_text", "row_id", "mix_source", "mix_whole", "mix_end", "place", "row", "toxicity_evidence", "d", "c", "s", "own_1"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "a" if i % 3 else "b", 9, *[f"{n}{i}" for n in names]) for i in range(12)]
    rows += [(12, rows[0][1] + " end", *rows[0][2:]), rows[1]]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, n_chars int, {', '.join(f'{n} string' for n in names)}")
    for name, stage in cp.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), "test-stage")
        assert docs.columns == ["doc_id", "text", "source", "n_chars", *names]
    assert {tuple(r) for r in docs.collect()} == set(rows[:12])
    assert cp.STAGES[-1][1](spark, docs, small).count() >= 12
