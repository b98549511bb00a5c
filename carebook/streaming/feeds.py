"""Incremental versions of the feeds, on Structured Streaming.

Each feed is a streaming aggregation in update mode.  Every micro-batch's
changed rows are appended to an upsert log partitioned by batch id
(``foreachBatch``); the current table is the newest row per key.  Offsets
and aggregation state live in the checkpoint, so a stopped query resumes
without loss, and a batch replayed after a failure rewrites the same rows
under the same batch id, which the read collapses.  No watermark is set:
late rows always update their own key (the keys - orders, appointments,
days, clinic-months - are the state, not the raw rows).

To keep reads bounded as the log grows, ``compact_upserts`` writes the
current table as a snapshot tagged with the last batch it covers; a read
takes the newest complete snapshot plus only the later batch partitions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carebook.functions import jsonf
from carebook.operators.aggregates import month_of
from carebook.operators.windows import dedupe
from carebook.plans.reports import booking_answers
from carebook.session import shared_dir


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream; a single-file table streams its
    folder filtered to that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_upserts(updates: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that appends each batch's updated rows to the upsert log under ``target``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("__batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("__batch").parquet(target + "/log"))

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _latest_snapshot(spark: SparkSession, target: str) -> tuple[str | None, int]:
    """Newest complete snapshot folder and the last batch it covers (-1 if none)."""
    fs, root = _fs(spark, target + "/snapshots")
    best, upto = None, -1
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("upto-") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                n = int(name.split("-")[1])
                if n > upto:
                    best, upto = st.getPath().toString(), n
    return best, upto


def read_upserts(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    """Current table of an upsert log: the row of the newest batch per key,
    from the newest snapshot and the batches after it; None before any
    batch has written rows."""
    snapshot, upto = _latest_snapshot(spark, target)
    fs, log_root = _fs(spark, target + "/log")
    parts = []
    if fs.exists(log_root):
        parts.append(spark.read.parquet(target + "/log").where(F.col("__batch") > upto))
    if snapshot is not None:
        parts.append(spark.read.parquet(snapshot))
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return dedupe(log, keys, ["__batch"], keep="last").drop("__batch")


def compact_upserts(spark: SparkSession, target: str, keys: list[str]) -> None:
    """Write the current table as a new snapshot covering every batch so far."""
    fs, log_root = _fs(spark, target + "/log")
    if not fs.exists(log_root):
        return
    last = spark.read.parquet(target + "/log").agg(F.max("__batch")).first()[0]
    if last is None or last <= _latest_snapshot(spark, target)[1]:
        return
    current = read_upserts(spark, target, keys)
    snap = current.withColumn("__batch", F.lit(last).cast("bigint"))
    snap.write.mode("overwrite").parquet(f"{target}/snapshots/upto-{last:020d}-{uuid.uuid4().hex[:8]}")


def stream_location(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Upsert-log and checkpoint folders of a feed, one pair per source path."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = f"{shared_dir(spark)}/streams/{name}-{tag}"
    return base + "/table", base + "/checkpoint"


# ---------------------------------------------------------------- the feeds

def order_state_updates(docs: DataFrame) -> DataFrame:
    """Per order id, the state of the document with the greatest date_modified.

    Only the columns of the state are kept between batches."""
    state = F.struct("date_modified", "status", "total", F.size("line_items").cast("int").alias("line_count"))
    return docs.groupBy("id").agg(F.max(state).alias("doc")).select(
        "id", "doc.status", "doc.date_modified", "doc.total", "doc.line_count")


def status_event_updates(events: DataFrame) -> DataFrame:
    """Per appointment, the highest-id status-change event."""
    ev = events.where((F.col("table_name") == "appointments") & F.col("sub_action").contains("changed_status"))
    last = ev.groupBy("data_id").agg(F.max(F.struct("id", "created_by", "updated_at", "data_changed")).alias("e"))
    v = jsonf.parse(F.col("e.data_changed"))
    return last.select(
        F.col("data_id").alias("appointment_id"), F.col("e.id").alias("event_id"),
        F.try_variant_get(v, "$.status.original", "string").alias("original"),
        F.try_variant_get(v, "$.status.changes", "string").alias("target"),
        F.col("e.created_by").alias("created_by"), F.col("e.updated_at").alias("updated_at"))


def daily_paid_updates(invoices: DataFrame) -> DataFrame:
    """Per calendar day, the count and amount of successful invoices."""
    paid = invoices.where(F.col("status") == "success")
    return paid.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"))


def monthly_booking_updates(appointments: DataFrame) -> DataFrame:
    """Per clinic and creation month, bookings and confirmed bookings."""
    return appointments.groupBy("clinic_id", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "approve").alias("confirmed"))


FEEDS = {
    "order_feed": ("order_documents", order_state_updates, ["id"]),
    "appointment_status": ("event_logs", status_event_updates, ["appointment_id"]),
    "invoice_daily_totals": ("invoices", daily_paid_updates, ["day"]),
    "monthly_bookings": ("appointments", monthly_booking_updates, ["clinic_id", "month"]),
}


def run_feed(spark: SparkSession, name: str, table_path: str, max_files: int | None = None,
             location: tuple[str, str] | None = None, compact: bool = True) -> DataFrame:
    """Process everything available for one feed, compact its log into a
    snapshot, then return its current table."""
    _, build, keys = FEEDS[name]
    schema = spark.read.parquet(table_path).schema
    target, checkpoint = location or stream_location(spark, name, table_path)
    query = run_upserts(build(stream_table(spark, table_path, schema, max_files)), target, checkpoint)
    query.awaitTermination()
    if compact:
        compact_upserts(spark, target, keys)
    current = read_upserts(spark, target, keys)
    if current is None:
        # Nothing has arrived yet: the feed's empty table.
        return build(spark.read.schema(schema).parquet(table_path).limit(0))
    return current


# -------------------------------------------------------- two streams in one

ANSWER_HOURS = 24


def request_updates(appointments: DataFrame, event_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Per appointment, its clinic, when it was requested and the earliest answer so far.

    Bookings and answers go into one state per appointment, so it does not
    matter which of them arrives first, or how late."""
    booked = appointments.select(F.col("id").alias("appointment_id"), F.struct("created_at", "clinic_id").alias("request"))
    answers = booking_answers(event_logs, users)
    both = booked.withColumn("answered_at", F.lit(None).cast("timestamp_ntz")).unionByName(
        answers.withColumn("request", F.lit(None).cast(booked.schema["request"].dataType)))
    return both.groupBy("appointment_id").agg(F.max("request").alias("r"), F.min("answered_at").alias("answered_at")).select(
        "appointment_id", "r.clinic_id", "r.created_at", "answered_at")


def run_unanswered_requests(spark: SparkSession, appointments: str, event_logs: str, users: DataFrame, max_files: int | None = None,
                            location: tuple[str, str] | None = None) -> DataFrame:
    """Process the bookings and audit events that have arrived, then return the requests without an answer within a day.

    A request leaves the list when a timely answer is logged, however late."""
    def stream(path: str) -> DataFrame:
        return stream_table(spark, path, spark.read.parquet(path).schema, max_files)
    target, checkpoint = location or stream_location(spark, "unanswered_requests", appointments)
    run_upserts(request_updates(stream(appointments), stream(event_logs), users), target, checkpoint).awaitTermination()
    compact_upserts(spark, target, ["appointment_id"])
    current = read_upserts(spark, target, ["appointment_id"])
    if current is None:
        current = request_updates(spark.read.parquet(appointments).limit(0), spark.read.parquet(event_logs).limit(0), users)
    in_time = F.col("answered_at") <= F.col("created_at") + F.make_dt_interval(hours=F.lit(ANSWER_HOURS))
    return current.where(F.col("created_at").isNotNull() & ~F.coalesce(in_time, F.lit(False))).select("appointment_id", "clinic_id", "created_at", "answered_at")
