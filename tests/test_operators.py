"""General operators against plain pandas on generated rows: one key always
holds a third or more of the rows, and results must not depend on the
partition count or the input order."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carebook.operators.aggregates import active_before_counts, active_lag_counts, exact_group_median
from carebook.operators.windows import dedupe, first_row_flag, ntile_global, sessionize, with_row_index
from carebook.plans.reports import meta_duplicate_audit

BASE = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 60 * 24 * 90), st.integers(-50, 50)), min_size=1, max_size=60)


def _frame(spark, rows, partitions):
    # Key 0 is the hot key: a copy of every row is added under it.
    data = [(i, k, BASE + dt.timedelta(minutes=m), v) for i, (k, m, v) in enumerate(rows)]
    hot = [(len(data) + i, 0, ts, v) for i, (_, _, ts, v) in enumerate(data)]
    pdf = pd.DataFrame(data + hot, columns=["id", "k", "ts", "v"])
    df = spark.createDataFrame(pdf.sample(frac=1.0, random_state=7)).repartition(partitions)
    return df, pdf


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows_strategy, partitions=st.sampled_from([1, 3, 7]))
def test_row_index_is_the_sorted_position(spark, rows, partitions):
    df, pdf = _frame(spark, rows, partitions)
    got = {r.id: r.row_index for r in with_row_index(df, ["v", "id"]).collect()}
    want = {i: pos for pos, i in enumerate(pdf.sort_values(["v", "id"])["id"])}
    assert got == want


@SETTINGS
@given(rows=rows_strategy, partitions=st.sampled_from([1, 4]))
def test_ntile_sizes_differ_by_at_most_one(spark, rows, partitions):
    df, pdf = _frame(spark, rows, partitions)
    got = {r.id: r.b for r in ntile_global(df, [F.col("v").desc(), F.col("id")], 5, "b").collect()}
    order = list(pdf.sort_values(["v", "id"], ascending=[False, True])["id"])
    n = len(order)
    q, r = divmod(n, 5)
    sizes = [q + 1 if i < r else q for i in range(5)]
    want, pos = {}, 0
    for b, size in enumerate(sizes):
        for i in order[pos:pos + size]:
            want[i] = b
        pos += size
    assert got == want


@SETTINGS
@given(rows=rows_strategy, partitions=st.sampled_from([1, 5]))
def test_sessions_split_on_gaps(spark, rows, partitions):
    df, pdf = _frame(spark, rows, partitions)
    gap = 7 * 86400
    got = {r.id: r.s for r in sessionize(df, "k", "ts", "id", gap, "s").collect()}
    want = {}
    for _, g in pdf.sort_values(["k", "ts", "id"]).groupby("k"):
        s, prev = 0, None
        for i, ts in zip(g["id"], g["ts"]):
            if prev is None or (ts - prev).total_seconds() > gap:
                s += 1
            want[i] = s
            prev = ts
    assert got == want


@SETTINGS
@given(rows=rows_strategy, partitions=st.sampled_from([1, 6]))
def test_exact_median_per_group(spark, rows, partitions):
    df, pdf = _frame(spark, rows, partitions)
    got = {r.k: r.m for r in exact_group_median(df, ["k"], "v", "id", "m").collect()}
    want = pdf.groupby("k")["v"].median().to_dict()
    assert got == pytest.approx(want)


@SETTINGS
@given(rows=rows_strategy, partitions=st.sampled_from([1, 3]))
def test_dedupe_and_first_row_flag(spark, rows, partitions):
    df, pdf = _frame(spark, rows, partitions)
    last = {r.k: r.id for r in dedupe(df, ["k"], ["ts", "id"], keep="last").collect()}
    ordered = pdf.sort_values(["ts", "id"])
    assert last == ordered.groupby("k")["id"].last().to_dict()
    keyed = df.withColumn("kk", F.when(F.col("k") != 5, F.col("k")))
    flags = {r.id: r.f for r in first_row_flag(keyed, F.col("kk"), ["ts", "id"], "f").collect()}
    firsts = set(ordered[ordered["k"] != 5].groupby("k")["id"].first())
    assert flags == {i: i in firsts for i in pdf["id"]}


def test_retention_counts_skip_missing_keys_and_months(spark):
    months = {"a": [1, 2, 4], "b": [2], "c": [1, 4], None: [1, 2]}
    pairs = [(k, dt.date(2024, m, 1)) for k, ms in months.items() for m in ms] + [("a", None), ("b", None), ("d", dt.date(2025, 1, 1)), ("d", dt.date(2024, 12, 1))]
    activity = spark.createDataFrame(pairs, "k string, month date")
    lagged = {r.month: (r.active, r.retained_1, r.retained_3) for r in active_lag_counts(activity, "k", "month", [1, 3]).collect()}
    assert lagged == {dt.date(2024, 1, 1): (3, 0, 0), dt.date(2024, 2, 1): (3, 1, 0), dt.date(2024, 4, 1): (2, 0, 2),
                      dt.date(2024, 12, 1): (1, 0, 0), dt.date(2025, 1, 1): (1, 1, 0), None: (2, 0, 0)}
    before = {r.month: r.returning_any for r in active_before_counts(activity, "k", "month").collect()}
    assert before == {dt.date(2024, 1, 1): 0, dt.date(2024, 2, 1): 1, dt.date(2024, 4, 1): 2, dt.date(2024, 12, 1): 0, dt.date(2025, 1, 1): 1, None: 0}


def test_duplicate_audit_with_missing_values_and_keys(spark):
    rows = [(1, 7, "sku", "a"), (2, 7, "sku", "a"), (3, 7, "sku", None), (4, 7, "SKU", "a"), (5, 8, "sku", None), (6, 8, "sku", None),
            (7, None, "sku", "a"), (8, None, "sku", "a"), (9, 9, None, "a"), (10, 9, None, "b"), (11, 9, "tax", "a"), (11, 9, "tax", "a")]
    post = spark.createDataFrame(rows, "meta_id long, post_id long, meta_key string, meta_value string")
    item = post.where("meta_id < 3").withColumnRenamed("post_id", "order_item_id")
    got = sorted((r.source, r.meta_id, r.entity_id, r.meta_key, r.copies, r.distinct_values) for r in meta_duplicate_audit(post, item).collect())
    assert got == [("item", 1, 7, "sku", 2, 1), ("item", 2, 7, "sku", 2, 1), *[("post", i, 7, "sku", 3, 2) for i in (1, 2, 3)],
                   *[("post", i, 8, "sku", 2, 1) for i in (5, 6)], *[("post", 11, 9, "tax", 2, 1)] * 2]
