"""Tables that grow or change part by part: appended batches, replaced months, landed order pages,
the ledger refreshed for late invoices, and customers kept by month."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile
from carebook.plans import activity
from carebook.sources import sinks
from carebook.sources.tables import Tables


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_a_batch_counts_once(spark):
    target = tempfile.mkdtemp(prefix="batches-") + "/table"
    assert sinks.read_rows(spark, target) == (None, 0)
    assert sinks.append_rows(_numbers(spark, 1, 2), target, 0)
    # Another run that had also seen the empty table comes too late.
    assert not sinks.append_rows(_numbers(spark, 1, 2), target, 0)
    # A run that stopped before its commit has left only rows that nobody reads.
    _numbers(spark, 9).write.parquet(f"{target}/rows/0000000001-stopped")
    rows, batches = sinks.read_rows(spark, target)
    assert (sorted(r.n for r in rows.collect()), batches) == ([1, 2], 1)
    assert sinks.append_rows(_numbers(spark, 3), target, batches)
    assert sorted(r.n for r in sinks.read_rows(spark, target)[0].collect()) == [1, 2, 3]


def test_only_the_replaced_parts_change(spark):
    target = tempfile.mkdtemp(prefix="parts-")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    sinks.publish_parts(rows, target, "t", "k")
    before = sinks.part_folders(spark, target, "t")
    new = sinks.publish_parts(spark.createDataFrame([("b", 5), ("d", 6)], "k string, v int"), target, "t", "k", replaced=["b", "c"])
    assert sorted(map(tuple, new.collect())) == [("a", 1), ("b", 5), ("d", 6)]
    after = sinks.part_folders(spark, target, "t")
    assert after["part=a"] == before["part=a"] and after["part=b"] != before["part=b"] and "part=c" not in after
    # A run that stopped before its list of parts was complete changes nothing.
    rows.write.parquet(f"{target}/t/v-99999999999999999999-stopped/rows/part=a")
    assert sinks.part_folders(spark, target, "t") == after


def test_new_months_are_added_to_stored_ones(spark):
    # Customers made up for the test; February 2024 has no line at all, April only one without a customer.
    lines = spark.createDataFrame([("ann", "2023-01-05"), ("bob", "2023-01-31"), ("ann", "2023-12-01"), ("cy", "2024-01-09"), ("ann", "2024-03-02"), (None, "2024-04-01")],
                                  "customer_id string, at string").selectExpr("customer_id", "cast(at as timestamp_ntz) create_date", "'Cares Actual' type_report")
    stored, whole = tempfile.mkdtemp(prefix="months-"), tempfile.mkdtemp(prefix="months-")
    activity.update_monthly_customers(lines.where("create_date < '2024-01-01'"), stored)
    # Lines of closed months are gone: they are not needed again.
    later = activity.rolling_active_customers(activity.update_monthly_customers(lines.where("create_date >= '2023-12-01'"), stored)).collect()
    got = {r.month.strftime("%y-%m"): tuple(r)[1:] for r in later}
    assert {m: got[m] for m in ("23-01", "23-02", "23-12", "24-01", "24-02", "24-03", "24-04")} == {
        "23-01": (2, 2, 2, 0), "23-02": (0, 2, 2, 0), "23-12": (1, 1, 2, 0), "24-01": (1, 2, 2, 1), "24-02": (0, 2, 2, 0), "24-03": (1, 2, 2, 0), "24-04": (0, 1, 2, 0)}
    assert len(got) == 16
    assert sorted(later) == sorted(activity.rolling_active_customers(activity.update_monthly_customers(lines, whole)).collect())
