"""Table helpers on a few made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carebook.functions import jsonf
from carebook.operators import aggregates, filters, joins, reshape, windows
from carebook.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_column_choice_and_types(spark):
    df = spark.createDataFrame([(1, "2024-02-30", "7", None), (None, "2024-02-03", "x", 2)], "order_id int, day string, n string, gap int")
    assert filters.columns_through(df, "day").columns == ["order_id", "day"]
    assert filters.drop_incomplete_columns(df).columns == ["day", "n"]
    got = filters.conform_types(df.drop("gap"), dates=["day"], integers=["n"])
    assert _rows(got) == [("", dt.date(2024, 2, 3), None), ("1", None, 7)]


def test_first_values_and_aligned_lists(spark):
    df = spark.createDataFrame([("a", 2, "y", "q"), ("a", 1, None, "p"), ("b", 1, None, None)], "k string, o int, x string, z string")
    assert _rows(aggregates.first_non_null(df, ["k"], "o", ["x", "z"])) == [("a", "y", "p"), ("b", None, None)]
    assert _rows(aggregates.collapse_multivalued(df, "k", ["x", "z"], "o")) == [("a", "|y", "p|q"), ("b", "", "")]


def test_lookups(spark):
    df = spark.createDataFrame([(1, "old"), (2, "old"), (3, "keep")], "k int, v string")
    lookup = spark.createDataFrame([(1, "later", 2), (1, "first", 1), (1, None, 0)], "k int, v string, o int")
    patched = joins.patch_from_lookup(df, lookup, "k", "v", F.col("v") == "old", "o")
    assert _rows(patched) == [(1, "first"), (2, None), (3, "keep")]
    ids = spark.createDataFrame([(2,), (2,), (None,)], "id int")
    assert _rows(joins.flag_members(df.select("k"), ids, "k", "hit")) == [(1, False), (2, True), (3, False)]
    counted = joins.count_related(df.select("k"), lookup.withColumnRenamed("k", "j"), "k", "j", {"n": F.col("o") > 0})
    assert _rows(counted) == [(1, 2), (2, 0), (3, 0)]


def test_months_since_the_first(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31),), (dt.datetime(2024, 2, 1),)], "t timestamp_ntz")
    assert [r.month_no for r in windows.with_month_ordinal(df, "t").orderBy("t").collect()] == [0, 2]


def test_json_text(spark):
    Tables(spark, "unused")
    df = spark.createDataFrame([(1, '[{"a": 1}, {"a": null}]'), (2, "[]"), (3, '[{"a": 1}] x'), (4, None)], "id int, j string")
    got = reshape.explode_json_outer(df, "j", "struct<a:int>", "e_").select("id", "e_pos", "e_a")
    assert _rows(got) == [(1, 0, 1), (1, 1, None), (2, None, None), (3, None, None), (4, None, None)]
    texts = ['{"a": 1, "a": 2}', '{"a": 1} xyz', '{"a": 1}]', '{"a": 1', "{'a': 1}", '[1, 2]']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    assert [r[0] for r in df.select(jsonf.text_field("j", "$.a", "int")).collect()] == [2, None, None, None, None, None]
    assert [r[0] for r in df.select(jsonf.parse("j").isNotNull()).collect()] == [True, False, False, False, False, True]
    sizes = spark.createDataFrame([("[1, 2]",), ('{"a": 1}',), (None,)], "j string").select(jsonf.json_size("j"))
    assert [r[0] for r in sizes.collect()] == [2, 1, None]


def test_slots_of_a_day(spark):
    texts = ['{"08:00": 2, "09:00": null}', '{"morning": {"08:00": 1, "09:30": 2}, "afternoon": {"14:00": 3}}', '[{"08:00": 4}]', "{}", '{"08:', None]
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    assert [r[0] for r in df.select(reshape.sum_json_values("j")).collect()] == [2.0, 6.0, 4.0, 0.0, None, None]
