"""Streams, publishing and scheduled runs: stream results equal the batch
answer in any batch split and across a restart; publishing replaces one
report only; a rerun of the follow-up queue appends nothing; snapshots and
the nightly refresh reproduce the sources and the single reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carebook import jobs
from carebook.functions import jsonf
from carebook.plans import booking
from carebook.sources import sinks
from carebook.sources.tables import Tables
from carebook.streaming import feeds

from conftest import assert_same_rows


def _split_table(spark, df, parts, folder, order_col):
    """Write ``df`` as ``parts`` files in reverse key order, so late keys arrive first."""
    rows = df.withColumn("__part", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for i in reversed(range(parts)):
        rows.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name,table,order_col", [
    ("order_feed", "order_documents", "date_modified"),
    ("appointment_status", "event_logs", "id"),
    ("invoice_daily_totals", "invoices", "created_at"),
    ("monthly_bookings", "appointments", "id"),
])
def test_stream_equals_batch_after_restart(spark, tiny, name, table, order_col):
    src = spark.read.parquet(f"{tiny}/{table}.parquet")
    scratch = tempfile.mkdtemp(prefix="stream-")
    first, second = scratch + "/in", scratch + "/late"
    half = src.where(F.pmod(F.xxhash64(order_col), F.lit(2)) == 0)
    rest = src.where(F.pmod(F.xxhash64(order_col), F.lit(2)) == 1)
    _split_table(spark, half, 3, first, order_col)
    location = (scratch + "/table", scratch + "/checkpoint")
    feeds.run_feed(spark, name, first, max_files=1, location=location)
    # Stop, then the rest of the rows land as new files and the query resumes.
    _split_table(spark, rest, 2, second, order_col)
    for path in spark.read.parquet(second).inputFiles():
        spark.read.parquet(path).write.mode("append").parquet(first)
    got = feeds.run_feed(spark, name, first, max_files=1, location=location)
    _, build, keys = feeds.FEEDS[name]
    want = build(src)
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()], name)


def test_publish_replaces_one_report(spark):
    target = tempfile.mkdtemp(prefix="publish-")
    sinks.publish(spark.range(3), target, "a")
    sinks.publish(spark.range(5), target, "b")
    sinks.publish(spark.range(7), target, "a")
    assert sinks.read_published(spark, target, "a").count() == 7
    assert sinks.read_published(spark, target, "b").count() == 5
    assert sinks.read_published(spark, target, "missing") is None
    assert spark.table("carebook.a").count() == 7 and spark.table("carebook.b").count() == 5


def test_failed_publish_keeps_the_report(spark):
    target = tempfile.mkdtemp(prefix="publish-")
    sinks.publish(spark.range(3), target, "kept")
    with pytest.raises(Exception, match="stopped half way"):
        sinks.publish(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way"))).alias("id")),
                      target, "kept")
    assert sinks.read_published(spark, target, "kept").count() == 3
    assert spark.table("carebook.kept").count() == 3


def test_raw_snapshot_counts_match_sources(spark, tiny):
    got = {r.table_name: r.row_count for r in jobs.raw_snapshot(spark, tiny).collect()}
    t = Tables(spark, tiny)
    assert got == {name: t[name].count() for name in got}
    assert len(got) == 12


def test_nightly_refresh_counts_match_single_reports(spark, tiny):
    got = {r.report: r.row_count for r in jobs.nightly_refresh(spark, tiny).collect()}
    for name, n in got.items():
        assert getattr(jobs, name)(spark, tiny).count() == n, name


def test_followup_job_keeps_one_queue(spark, tiny):
    first = sorted(r.order_id for r in jobs.followup_queue(spark, tiny).collect())
    assert first and sorted(r.order_id for r in jobs.followup_queue(spark, tiny).collect()) == first


def test_invoice_of_a_missing_appointment_has_its_row(spark):
    invoices = spark.sql("""SELECT 1L id, 99L appointment_id, CAST(5 AS decimal(18,2)) amount, TIMESTAMP_NTZ'2024-01-01' created_at, 'appointment' type,
        'success' status, 'momo' payment_method, CAST(NULL AS string) partner_transaction_id, CAST(NULL AS string) item_detail""")
    tables = SimpleNamespace(invoices=invoices, appointments=spark.createDataFrame([], "id long, clinic_id long"))
    r = booking.invoice_rollup(tables).first()
    assert (r.appointment_id, r.original_fee, r.cost_type, r.cost) == (99, 5, "percent", 90)


def test_text_after_a_json_value_is_malformed(spark):
    texts = ['{"a": 1}', ' [1, 2] ', "null", '{"a": 1} xyz', '{"a": 1}]', "1, 2", '{"a": ', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", jsonf.parse("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in sorted(rows)] == [True, True, True, False, False, False, False, False, False]


def test_request_leaves_the_list_when_its_answer_is_logged_late(spark):
    # Bookings and events made up for the test.
    scratch = tempfile.mkdtemp(prefix="requests-")
    noon = dt.datetime(2024, 5, 1, 12)

    def land(bookings, events):
        spark.createDataFrame([(i, 7, noon) for i in bookings], "id long, clinic_id long, created_at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{scratch}/a")
        spark.createDataFrame([(k, i, by, noon + dt.timedelta(hours=h), "appointments", "changed_status", '{"status": {"original": "request", "changes": "approve"}}')
                               for k, (i, by, h) in enumerate(events)],
                              "id long, data_id long, created_by long, updated_at timestamp_ntz, table_name string, sub_action string, data_changed string").coalesce(1).write.mode("append").parquet(f"{scratch}/e")

    def run():
        users = spark.createDataFrame([(1, "staff_cs"), (2, "patient")], "id long, type string")
        rows = feeds.run_unanswered_requests(spark, f"{scratch}/a", f"{scratch}/e", users, location=(f"{scratch}/table", f"{scratch}/checkpoint")).collect()
        return {r.appointment_id: r.answered_at for r in rows}
    # The answer to booking 4 is logged before the booking itself arrives; a patient's own change is no answer.
    land([1, 2, 3], [(1, 1, 24), (2, 1, 30), (3, 2, 1), (4, None, 2)])
    assert run() == {2: noon + dt.timedelta(hours=30), 3: None}
    land([4, 5], [(2, 1, 5), (3, 1, -1)])
    assert run() == {5: None}
