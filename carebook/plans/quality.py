"""Data-quality checks: dangling foreign ids and invoice payload validation,
each with the offending rows kept for a quarantine table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.functions import jsonf
from carebook.operators.windows import nearest_values
from carebook.plans.booking import invoice_items
from carebook.sources.tables import Tables


def relations(t: Tables) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    """(name, child table, child id column, parent table, parent key) per checked relation."""
    return [
        ("invoices.appointment_id", t.invoices, "appointment_id", t.appointments, "id"),
        ("event_logs.data_id", t.event_logs.where(F.col("table_name") == "appointments"), "data_id", t.appointments, "id"),
        ("event_logs.created_by", t.event_logs, "created_by", t.users, "id"),
        ("appointments.patient_id", t.appointments, "patient_id", t.patients, "id"),
        ("appointments.clinic_id", t.appointments, "clinic_id", t.clinics, "id"),
        ("patients.user_id", t.patients, "user_id", t.users, "id"),
        ("order_items.order_id", t.wp_woocommerce_order_items, "order_id", t.wp_posts, "ID"),
        ("itemmeta.order_item_id", t.wp_woocommerce_order_itemmeta, "order_item_id", t.wp_woocommerce_order_items,
         "order_item_id"),
    ]


def dangling_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-null id that has no parent (an anti-join)."""
    keys = parent.select(F.col(pk).alias("__pk")).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["__pk"], "left_anti")


def dangling_references(t: Tables, dangling: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows with an id, those without a parent, and the
    distinct missing ids, counted from the rows of ``dangling_quarantine``."""
    parts = []
    for name, child, fk, _, _ in relations(t):
        none = F.lit(0).cast("bigint")
        parts.append(child.agg(F.count(fk).alias("rows"), none.alias("dangling"), none.alias("distinct_missing"))
                     .withColumn("relation", F.lit(name)))
        parts.append(dangling[name].agg(none.alias("rows"), F.count(F.lit(1)).alias("dangling"),
                                        F.count_distinct(fk).alias("distinct_missing")).withColumn("relation", F.lit(name)))
    counts = ["rows", "dangling", "distinct_missing"]
    return reduce(DataFrame.unionByName, parts).groupBy("relation").agg(*[F.sum(c).alias(c) for c in counts])


def dangling_quarantine(t: Tables) -> dict[str, DataFrame]:
    """The dangling child rows of each relation, by relation name."""
    return {name: dangling_rows(child, fk, parent, pk) for name, child, fk, parent, pk in relations(t)}


def invoice_detail_validation(invoices: DataFrame) -> DataFrame:
    """Verdict per invoice on its item_detail payload: missing (NULL or JSON
    null), malformed (not valid JSON), empty (valid, no items) or ok; for ok
    appointment invoices, whether the amount equals the items' subtotal."""
    items = invoice_items(invoices).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("subtotal").alias("__subtotal"),
        F.count_if(F.col("subtotal").isNull()).alias("__null_subtotals"))
    v = jsonf.parse(F.col("item_detail"))
    base = invoices.select(
        F.col("id").alias("invoice_id"), "type", "amount",
        F.when(F.col("item_detail").isNull() | F.is_variant_null(v), F.lit("missing"))
        .when(v.isNull(), F.lit("malformed")).otherwise(F.lit("parsed")).alias("__state"))
    x = base.join(items, "invoice_id", "left").withColumn("items", F.coalesce(F.col("items"), F.lit(0)))
    verdict = (F.when(F.col("__state") != "parsed", F.col("__state"))
               .when(F.col("items") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    matches = F.when((verdict == "ok") & (F.col("type") == "appointment"),
                     F.coalesce(F.col("amount") == F.col("__subtotal"), F.lit(False)))
    return x.select("invoice_id", verdict.alias("verdict"), F.col("items").cast("bigint").alias("items"),
                    matches.alias("amount_matches"))


def status_change_breaks(event_logs: DataFrame) -> DataFrame:
    """Status changes of appointments that do not start from the status the change before led to.

    An event logged again under a new id counts once, with its lowest id.
    Changes follow each other by time, then id."""
    log = event_logs.where((F.col("table_name") == "appointments") & F.col("sub_action").contains("changed_status"))
    once = log.groupBy(*[c for c in log.columns if c != "id"]).agg(F.min("id").alias("event_id"))
    change = F.col("change")
    changes = once.withColumn("change", jsonf.parse("data_changed")).select(
        "event_id", F.col("data_id").alias("appointment_id"), "updated_at", jsonf.field(change, "$.status.original").alias("original"),
        jsonf.field(change, "$.status.changes").alias("target")).where("original is not null and target is not null")
    near = nearest_values(changes, "appointment_id", ["updated_at", "event_id"], F.struct("event_id", "target"), before="previous")
    return near.where(F.col("previous.target") != F.col("original")).select(
        "event_id", "appointment_id", "updated_at", F.col("previous.event_id").alias("previous_event_id"),
        F.col("previous.target").alias("expected"), "original", "target")
