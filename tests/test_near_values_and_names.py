"""Nearest values within a key and similar texts, against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carebook.functions.phones import country_code
from carebook.operators.joins import similar_texts
from carebook.operators.windows import nearest_values
from carebook.plans.shop_analysis import gender_name_suggestions


@pytest.mark.parametrize("share", [0.0, 0.1, 0.9])
def test_nearest_values_of_a_hot_key(spark, share):
    draw = random.Random(7)
    rows = [("hot" if i % 3 else draw.choice(["a", "b", None]), i, i * 10 if draw.random() < share else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(5)
    got = {r["at"]: (r.before, r.after) for r in nearest_values(df, "k", ["at"], F.col("v"), "before", "after").collect()}
    assert len(got) == len(rows)
    for k, at, _ in rows:
        others = [r for r in rows if k is not None and r[0] == k and r[2] is not None]
        assert got[at] == (max((r[2] for r in others if r[1] < at), default=None), min((r[2] for r in others if r[1] > at), default=None))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abđé ") for _ in range(draw.randint(0, 6))) for _ in range(160)]
    left, right = words[:80], words[80:] + [None]
    got = similar_texts(spark.createDataFrame([(w,) for w in left], "t string"), spark.createDataFrame([(w,) for w in right], "t string"), "t").collect()
    want = {(a, b, _edits(a, b)) for a in left for b in right[:-1] if _edits(a, b) <= 2}
    assert sorted(map(tuple, got)) == sorted(want)


def test_suggested_names(spark):
    # Names made up for the test; the second one is in decomposed form.
    unknown = [("TRẦN  An",), ("trần an",), ("Le Minh",), ("Nobody Near",), (None,)]
    known = [("trần an", "Male"), ("Trần Ân", "Female"), ("le binh", "Male"), ("Le Dinh", "Female"), ("le ninhh", "Male")]
    names = spark.createDataFrame(unknown, "booked_for string").withColumn("gender", F.lit(None).cast("string"))
    got = gender_name_suggestions(names, spark.createDataFrame(known, "name string, gender string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("TRẦN  An", "trần an", "Male", 0), ("trần an", "trần an", "Male", 0), ("Le Minh", "le binh", "Male", 1),
        ("Le Minh", "Le Dinh", "Female", 1), ("Nobody Near", None, None, None)], key=repr)


def test_country_codes(spark):
    # Numbers made up for the test.
    cases = {"0912 345 678": "84", "+84 912345678": "84", "0044 7911 123456": "44", "(+1) 202-555-0143": "1", "85291234567": "852", "+210123456789": None,
             "912345678": "84", "12345": None, "": None, "ring 0912345678 / +33123456789": "84", "01234567890123": "84", "+7.495.123.4567": "7"}
    df = spark.createDataFrame([(c,) for c in [*cases, None]], "phone string").withColumn("code", country_code("phone"))
    assert {r.phone: r.code for r in df.collect()} == cases | {None: None}
