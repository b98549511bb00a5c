"""Operational and analytical reports built on the ledgers and source tables.

Each function takes DataFrames (ledgers, facts or source tables) and returns
a lazy DataFrame.  Grouped measures run as partial plus final aggregation;
ranking and medians use global range-partitioned sorts instead of a window
per group, so a clinic or customer holding a large share of rows does not
become one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions import jsonf
from carebook.functions.phones import country_code, phone_key
from carebook.functions.text import strip_ws
from carebook.operators.aggregates import exact_group_median, month_of
from carebook.operators.windows import dedupe, ntile_global, sessionize
from carebook.plans.booking import rollup_payment_label
from carebook.session import materialize

SUM = "decimal(38,2)"


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


# ------------------------------------------------------------------ bookings

def clinic_monthly_revenue(booking_ledger: DataFrame) -> DataFrame:
    """Bookings, patients and revenue per clinic and month from Actual lines;
    revenue counts each order's total once, item revenue sums the lines.

    Two grouped aggregates in sequence (per order, then per clinic and
    month), so the ledger is read once and no self-join is needed."""
    rows = booking_ledger.where(F.col("type_report").endswith("Actual")).withColumn("month", month_of("create_date"))
    per_order = rows.groupBy("clinic_id", "month", "order_id").agg(
        F.max("order_total").alias("order_total"), F.max("patient_id").alias("patient_id"),
        F.sum("item_subtotal").alias("items"))
    return per_order.groupBy("clinic_id", "month").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("patient_id").alias("patients"),
        _zero_sum("order_total").alias("revenue"), _zero_sum("items").alias("item_revenue"))


def request_status_monthly(status: DataFrame, appointments: DataFrame) -> DataFrame:
    """Appointments per month, clinic and request status, with the share of
    the month and clinic."""
    a = appointments.select(F.col("id").alias("appointment_id"), "clinic_id", month_of("created_at").alias("month"))
    counts = status.join(a, "appointment_id").groupBy("month", "clinic_id", "request_status").agg(
        F.count(F.lit(1)).alias("appointments"))
    w = Window.partitionBy("month", "clinic_id")
    return counts.withColumn("share", F.col("appointments") / F.sum("appointments").over(w))


def no_show_rates(appointments: DataFrame) -> DataFrame:
    """Shows, no-shows and pending visits per clinic and visit month among
    confirmed appointments."""
    a = appointments.where((F.col("status") == "approve") & F.col("start_time").isNotNull())
    g = a.groupBy("clinic_id", month_of("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("confirmed"), F.count_if(F.col("is_show") == "1").alias("shows"),
        F.count_if(F.col("is_show") == "0").alias("no_shows"))
    return g.select("clinic_id", "month", "confirmed", "shows", "no_shows",
                    (F.col("confirmed") - F.col("shows") - F.col("no_shows")).alias("pending"),
                    F.try_divide(F.col("no_shows").cast("double"), (F.col("shows") + F.col("no_shows")).cast("double"))
                    .alias("no_show_rate"))


def booking_lead_times(appointments: DataFrame) -> DataFrame:
    """Lead time from booking to visit per clinic and appointment type: count,
    mean, exact median, negatives and same-day share."""
    a = appointments.where(F.col("created_at").isNotNull() & F.col("start_time").isNotNull()).select(
        "id", "clinic_id", "type",
        (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("start_time")) / 3.6e9).alias("lead_hours"),
        (F.to_date("start_time") == F.to_date("created_at")).alias("same_day"))
    stats = a.groupBy("clinic_id", "type").agg(
        F.count(F.lit(1)).alias("appointments"), F.avg("lead_hours").alias("mean_hours"),
        F.count_if(F.col("lead_hours") < 0).alias("negative"),
        (F.count_if("same_day") / F.count(F.lit(1))).alias("same_day_share"))
    med = exact_group_median(a, ["clinic_id", "type"], "lead_hours", "id", "median_hours")
    keys = [stats["clinic_id"].eqNullSafe(med["clinic_id"]), stats["type"].eqNullSafe(med["type"])]
    return stats.join(med, keys, "left").select(
        stats["clinic_id"], stats["type"], "appointments", "mean_hours", "median_hours", "negative", "same_day_share")


def unconfirmed_appointments(facts: DataFrame) -> DataFrame:
    """Appointments still waiting for confirmation, one row each."""
    return facts.where(F.col("request_status") == "Unconfirmed").select(
        "appointment_id", "created_at", "patient_id", "patient_name", "clinic_id", "clinic_name", "schedule_date",
        "schedule_time", "type")


def teleconsultations(facts: DataFrame, users: DataFrame, clinic_id: int) -> DataFrame:
    """Telemedicine bookings of one clinic with the patient's phone, '+' removed."""
    u = users.select(F.col("id").alias("patient_user_id"), "phone_number")
    x = facts.where((F.col("clinic_id") == clinic_id) & (F.col("type") == "telemedicine")).join(u, "patient_user_id", "left")
    return x.select("appointment_id", "patient_id", "patient_name",
                    F.replace(F.col("phone_number"), F.lit("+"), F.lit("")).alias("phone"),
                    "schedule_date", "schedule_time", "request_status", "show_status")


def payment_method_mix(invoices: DataFrame) -> DataFrame:
    """Paid appointment invoices per month and payment label, with the label's
    share of the month."""
    inv = invoices.where(F.col("type").isin("appointment", "extra_apt") & (F.col("status") == "success"))
    g = inv.groupBy(month_of("created_at").alias("month"), rollup_payment_label(F.col("payment_method")).alias("label")).agg(
        F.count(F.lit(1)).alias("invoices"), _zero_sum("amount").alias("amount"))
    return g.withColumn("share", F.col("invoices") / F.sum("invoices").over(Window.partitionBy("month")))


def patient_visit_episodes(appointments: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's confirmed visits grouped into care episodes separated by
    gaps of more than ``gap_days``."""
    a = appointments.where((F.col("status") == "approve") & F.col("patient_id").isNotNull()
                           & F.col("start_time").isNotNull()).select("id", "patient_id", "start_time", "clinic_id")
    s = sessionize(a, "patient_id", "start_time", "id", gap_days * 86400, "episode")
    return s.groupBy("patient_id", "episode").agg(
        F.count(F.lit(1)).alias("visits"), F.min("start_time").alias("first_visit"),
        F.max("start_time").alias("last_visit"), F.count_distinct("clinic_id").alias("clinics"))


def paid_rejected_appointments(status: DataFrame, invoices: DataFrame) -> DataFrame:
    """Appointments not carried out (rejected, cancelled or no-show) that have
    successful non-cares invoices: refund candidates."""
    not_done = status.where(~F.col("request_status").isin("Confirmed", "Unconfirmed", "Auto rejected")
                            | F.coalesce(F.col("show_status") == "No Show", F.lit(False)))
    paid = invoices.where((F.col("status") == "success") & (F.col("type") != "cares-order")).groupBy("appointment_id").agg(
        _zero_sum("amount").alias("paid_amount"), F.count(F.lit(1)).alias("invoices"),
        F.max("created_at").alias("last_paid_at"))
    return not_done.join(paid, "appointment_id").select(
        "appointment_id", "request_status", "show_status", "paid_amount", "invoices", "last_paid_at")


def status_event_mismatch(appointments: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Appointments whose status differs from the target of their last
    status-change event, and whether the latest event by time is another one."""
    ev = event_logs.where((F.col("table_name") == "appointments") & F.col("sub_action").contains("changed_status"))
    last = ev.groupBy("data_id").agg(
        F.max(F.struct("id", "data_changed")).alias("by_id"),
        F.max(F.struct("updated_at", "id")).alias("by_time"))
    x = last.select(F.col("data_id").alias("appointment_id"), F.col("by_id.id").alias("event_id"),
                    F.try_variant_get(jsonf.parse(F.col("by_id.data_changed")), "$.status.changes", "string")
                    .alias("event_target"),
                    (F.col("by_time.id") != F.col("by_id.id")).alias("later_by_time"))
    a = appointments.select(F.col("id").alias("appointment_id"), "status")
    y = a.join(x, "appointment_id")
    return y.where(F.col("event_target").isNull() | (F.col("status") != F.col("event_target"))).select(
        "appointment_id", "status", "event_id", "event_target", "later_by_time")


def booking_answers(event_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Approvals and rejections of bookings by anyone but a patient: ``appointment_id, answered_at``."""
    target = jsonf.text_field("data_changed", "$.status.changes")
    answers = event_logs.where((F.col("table_name") == "appointments") & F.col("sub_action").contains("changed_status")
                               & target.isin("approve", "reject")).select("data_id", "created_by", "updated_at")
    patients = users.where(F.col("type").contains("patient")).select(F.col("id").alias("patient"))
    return answers.join(patients, F.col("created_by") == F.col("patient"), "left").where("patient is null").select(
        F.col("data_id").alias("appointment_id"), F.col("updated_at").alias("answered_at"))


def clinic_response_times(appointments: DataFrame, event_logs: DataFrame, users: DataFrame) -> DataFrame:
    """How fast each clinic answers the booking requests of a month.

    An answer is an approval or rejection by anyone but a patient; the
    earliest counts, and one dated before its booking took no time."""
    first = booking_answers(event_logs, users).groupBy(F.col("appointment_id").alias("id")).agg(F.min("answered_at").alias("answered_at"))
    waited = F.greatest(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("answered_at")), F.lit(0))
    a = materialize(appointments.join(first, "id", "left").select(
        "id", "clinic_id", month_of("created_at").alias("month"),
        F.when(F.col("answered_at").isNotNull(), waited).alias("waited")))
    counts = a.groupBy("clinic_id", "month").agg(
        F.count(F.lit(1)).alias("appointments"), F.count("waited").alias("answered"),
        (F.count_if(F.col("waited") <= 24 * 3600 * 1000000) / F.count(F.lit(1))).alias("within_24h"))
    median = exact_group_median(a.where("waited is not null"), ["clinic_id", "month"], "waited", "id", "median")
    return counts.join(median, ["clinic_id", "month"], "left").select(
        "clinic_id", "month", "appointments", "answered", (F.col("median") / 3.6e9).alias("median_hours"), "within_24h")


def approx_distinct_patients(appointments: DataFrame) -> DataFrame:
    """Distinct patients and appointments per clinic and month.

    The count is exact: patients are made distinct before the shuffle by
    clinic and month, which bounds what a popular clinic sends."""
    return appointments.groupBy("clinic_id", month_of("created_at").alias("month")) \
        .agg(F.count_distinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("appointments"))


def appointments_in_period(appointments: DataFrame, preset: str, as_of: dt.date,
                           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Appointments created within a named relative period (weeks start Monday)."""
    lo, hi = period_bounds(preset, as_of, start, end)
    d = F.to_date("created_at")
    a = appointments.select(F.col("id").alias("appointment_id"), "created_at")
    if preset == "all":
        return a
    cond = d >= F.lit(lo)
    if hi is not None:
        cond = cond & (d < F.lit(hi))
    return a.where(cond)


def period_bounds(preset: str, as_of: dt.date, start: dt.date | None = None,
                  end: dt.date | None = None) -> tuple[dt.date | None, dt.date | None]:
    """Inclusive lower and exclusive upper date of a relative preset."""
    def month_start(d: dt.date, back: int = 0) -> dt.date:
        y, m = d.year, d.month - back
        while m <= 0:
            y, m = y - 1, m + 12
        return dt.date(y, m, 1)

    week = as_of - dt.timedelta(days=as_of.weekday())
    presets = {
        "yesterday": (as_of - dt.timedelta(days=1), None),
        "last_3_days": (as_of - dt.timedelta(days=2), None),
        "this_week": (week, None),
        "last_week": (week - dt.timedelta(days=7), None),
        "this_month": (month_start(as_of), None),
        "last_month": (month_start(as_of, 1), None),
        "last_3_months": (month_start(as_of, 2), None),
        "last_6_months": (month_start(as_of, 5), None),
        "this_year": (dt.date(as_of.year, 1, 1), None),
        "last_year": (dt.date(as_of.year - 1, 1, 1), None),
        "yesterday_only": (as_of - dt.timedelta(days=1), as_of),
        "last_week_only": (week - dt.timedelta(days=7), week),
        "last_month_only": (month_start(as_of, 1), month_start(as_of)),
        "last_year_only": (dt.date(as_of.year - 1, 1, 1), dt.date(as_of.year, 1, 1)),
    }
    if preset == "custom":
        return start, end + dt.timedelta(days=1)
    if preset == "all":
        return None, None
    return presets[preset]


def order_status_counts(posts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Frequency of each shop order status and each appointment status."""
    shop = posts.where(F.col("post_type") == "shop_order").groupBy(F.col("post_status").alias("status")).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit("shop").alias("source"), "status", "row_count")
    book = appointments.groupBy("status").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("booking").alias("source"), "status", "row_count")
    return shop.unionByName(book)


def latest_orders_preview(posts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently created shop orders (a top-k: each task keeps n rows)."""
    return (posts.where(F.col("post_type") == "shop_order")
            .orderBy(F.col("post_date").desc(), F.col("ID").desc()).limit(n)
            .select(F.col("ID").alias("order_id"), "post_date", "post_status"))


# ---------------------------------------------------------------------- shop

def product_monthly_sales(shop_ledger: DataFrame) -> DataFrame:
    """Quantity, orders and line revenue per product and month on Cares Actual
    lines, each order item counted once."""
    rows = shop_ledger.where(F.col("type_report") == "Cares Actual")
    items = rows.groupBy("order_item_id").agg(
        F.first("product_id").alias("product_id"), F.first("order_id").alias("order_id"),
        F.first("create_date").alias("create_date"), F.first("item_quantity").alias("item_quantity"),
        F.first("item_subtotal").alias("item_subtotal"))
    return items.groupBy("product_id", month_of("create_date").alias("month")).agg(
        _zero_sum("item_quantity").alias("quantity"), F.count_distinct("order_id").alias("orders"),
        _zero_sum("item_subtotal").alias("line_revenue"))


def coupon_usage(shop_ledger: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per coupon code as stored: orders, customers, Actual orders and the
    discount granted on them, and whether the code is a known coupon."""
    rows = shop_ledger.where(F.col("coupon_code").isNotNull())
    actual = F.col("type_report") == "Cares Actual"
    g = rows.groupBy("coupon_code").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("billing_phone").alias("customers"),
        F.count_distinct(F.when(actual, F.col("order_id"))).alias("actual_orders"),
        F.coalesce(F.sum(F.when(actual, F.col("discount_total"))), F.lit(0)).cast(SUM).alias("discount"))
    known = coupons.select(F.col("coupon_code").alias("__code")).where(F.col("__code").isNotNull()).distinct()
    return g.join(known, g["coupon_code"] == known["__code"], "left").select(
        "coupon_code", "orders", "customers", "actual_orders", "discount", F.col("__code").isNotNull().alias("known"))


def refund_summary(orders: DataFrame) -> DataFrame:
    """Refund posts per month: count, refunded orders, amount and how many give a reason."""
    r = orders.where(F.col("post_type") == "shop_order_refund")
    return r.groupBy(month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"), F.count_distinct("post_parent").alias("orders_refunded"),
        F.coalesce(F.sum(F.coalesce(F.col("refund_amount").try_cast("decimal(18,2)"), F.lit(0))), F.lit(0))
        .cast(SUM).alias("refund_amount"),
        F.count_if(F.coalesce(strip_ws("refund_reason") != "", F.lit(False))).alias("with_reason"))


def approx_order_value_quantiles(shop_ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of Cares Actual order values
    per month (rank error at most 1/accuracy of the month's orders)."""
    rows = shop_ledger.where(F.col("type_report") == "Cares Actual")
    orders = rows.groupBy("order_id").agg(F.min(F.struct("order_item_id", "order_total", "create_date")).alias("f"))
    v = orders.select(month_of("f.create_date").alias("month"), F.col("f.order_total").alias("value"))
    q = v.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                               F.percentile_approx("value", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
    return q.select("month", "orders", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                          for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def top_products(product_sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products per month by quantity (ties: smaller id).

    Ranks the monthly aggregate, whose size is bounded by the product
    catalogue per month."""
    w = Window.partitionBy("month").orderBy(F.col("quantity").desc(), F.col("product_id").asc_nulls_last())
    return (product_sales.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("month", "rank", "product_id", "quantity"))


def unmapped_gender_names(shop_ledger: DataFrame, orders: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Distinct billing names (last + first) on Cares Actual orders that the
    gender lookup does not yet map to Male or Female."""
    rows = shop_ledger.where(F.col("type_report") == "Cares Actual").select(
        F.expr("cast(substring(order_id, 2) as bigint)").alias("oid"), "order_id").distinct()
    o = orders.select(F.col("order_id").alias("oid"), "billing_last_name", "billing_first_name")
    x = rows.join(o, "oid").select(
        "order_id", strip_ws(F.concat(F.col("billing_last_name"), F.lit(" "), F.col("billing_first_name"))).alias("booked_for"))
    x = x.where(F.col("booked_for").isNotNull())
    if lookup is not None:
        mapped = lookup.where(F.col("gender").isin("Male", "Female")).select("booked_for").distinct()
        x = x.join(mapped, "booked_for", "left_anti")
    return x.groupBy("booked_for").agg(F.count_distinct("order_id").alias("orders"))


def phone_key_quality(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Phone numbers per source and calling code ('none' without a key, 'null'
    for a NULL or blank phone), with distinct keys."""
    from carebook.functions.phones import calling_code, phone_key

    def part(df, col, source):
        p = F.col(col)
        code = (F.when(p.isNull() | (strip_ws(p) == ""), F.lit("null"))
                .otherwise(F.coalesce(calling_code(p), F.lit("none"))))
        return df.select(F.lit(source).alias("source"), code.alias("calling_code"), phone_key(p).alias("key"))
    x = part(users, "phone_number", "user").unionByName(part(orders, "billing_phone", "billing"))
    return x.groupBy("source", "calling_code").agg(F.count(F.lit(1)).alias("phones"),
                                                    F.count_distinct("key").alias("distinct_keys"))


# ----------------------------------------------------------------- customers

def _actual_customers(combined: DataFrame) -> DataFrame:
    return combined.where(F.col("type_report").contains("Actual") & F.col("customer_id").isNotNull())


def cohort_retention(combined: DataFrame) -> DataFrame:
    """Active customers by first-purchase month (cohort) and months since."""
    act = materialize(_actual_customers(combined).select("customer_id", month_of("create_date").alias("month")).distinct())
    cohorts = act.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    x = act.join(cohorts, "customer_id").withColumn("age_months", F.months_between("month", "cohort").cast("int"))
    g = x.groupBy("cohort", "age_months").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return g.join(sizes, "cohort").select("cohort", "age_months", "active", "cohort_size",
                                          (F.col("active") / F.col("cohort_size")).alias("rate"))


def customer_lifetime_value(combined: DataFrame) -> DataFrame:
    """Per customer and business: orders, revenue (each order once), first and
    last purchase and active months."""
    rows = materialize(_actual_customers(combined).select("customer_id", "source", "order_id", "order_total",
                                                          "create_date"))
    per_order = rows.groupBy("customer_id", "source", "order_id").agg(F.max("order_total").alias("order_total"))
    rev = per_order.groupBy("customer_id", "source").agg(F.count(F.lit(1)).alias("orders"),
                                                         _zero_sum("order_total").alias("revenue"))
    span = rows.groupBy("customer_id", "source").agg(
        F.min("create_date").alias("first_purchase"), F.max("create_date").alias("last_purchase"),
        F.count_distinct(month_of("create_date")).alias("active_months"))
    return rev.join(span, ["customer_id", "source"]).select(
        "customer_id", "source", "orders", "revenue", "first_purchase", "last_purchase", "active_months")


def rfm_segments(clv: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of shop customers: five
    equal-size groups by rank (ties broken by customer id)."""
    x = clv.where(F.col("source") == "Shop").select(
        "customer_id", F.datediff(F.lit(as_of), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "orders", "revenue")
    x = ntile_global(x, [F.col("recency_days").asc(), F.col("customer_id").asc()], 5, "__r")
    x = ntile_global(x, [F.col("orders").desc(), F.col("customer_id").asc()], 5, "__f")
    x = ntile_global(x, [F.col("revenue").desc(), F.col("customer_id").asc()], 5, "__m")
    return x.select("customer_id", "recency_days", "orders", "revenue",
                    (5 - F.col("__r")).alias("r_score"), (5 - F.col("__f")).alias("f_score"),
                    (5 - F.col("__m")).alias("m_score"),
                    F.concat((5 - F.col("__r")).cast("string"), (5 - F.col("__f")).cast("string"),
                             (5 - F.col("__m")).cast("string")).alias("segment"))


def meta_duplicate_audit(postmeta: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Every meta row whose (entity, key) repeats, with the number of copies
    and of distinct values (NULL counts as a value).

    Most pairs occur once, so the pairs are counted without their values first
    and only the rows of repeated ones are stored and compared by value.
    """
    def repeated(df, entity, source):
        pairs = df.groupBy(entity, "meta_key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        return df.join(pairs, [entity, "meta_key"]).select(
            F.lit(source).alias("source"), "meta_id", F.col(entity).alias("entity_id"), "meta_key", "meta_value", "copies")
    rows = materialize(repeated(postmeta, "post_id", "post").unionByName(repeated(itemmeta, "order_item_id", "item")))
    values = rows.groupBy("source", "entity_id", "meta_key").agg(
        (F.count_distinct("meta_value") + F.max(F.col("meta_value").isNull().cast("int"))).cast("bigint").alias("distinct_values"))
    return rows.join(values, ["source", "entity_id", "meta_key"]).select(
        "source", "meta_id", "entity_id", "meta_key", "meta_value", "copies", "distinct_values")


def first_by(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key, the first by ``order_by``."""
    return dedupe(df, keys, order_by, keep="first")


# ----------------------------------------------------------------- customers

def phone_countries(users: DataFrame, patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Users, their patients and those patients' appointments per country calling code."""
    code = users.select(F.col("id").alias("user_id"), country_code("phone_number").alias("calling_code"))
    booked = appointments.where("patient_id is not null").groupBy("patient_id").agg(F.count(F.lit(1)).alias("appointments"))
    per_user = patients.where("user_id is not null").select(F.col("id").alias("patient_id"), "user_id").join(booked, "patient_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("appointments").alias("appointments"))
    return code.join(per_user, "user_id", "left").groupBy("calling_code").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("patients"), F.lit(0)).alias("patients"), F.coalesce(F.sum("appointments"), F.lit(0)).alias("appointments"))


def customer_overview(lines: DataFrame, patients: DataFrame, users: DataFrame) -> DataFrame:
    """Bookings, shop orders and revenue of each customer across both businesses.

    ``lines`` are combined ledger lines.  Shop lines carry the customer's phone
    key; a booking takes that of the account its patient belongs to.  An
    order's total counts once, and a shop item once however many coupons it has."""
    actual = lines.where(F.col("type_report").contains("Actual"))
    shop = F.col("source") == "Shop"
    items = actual.groupBy("source", "order_id", "customer_id", F.when(shop, F.substring_index("line_key", ":", 1)).alias("item")).agg(
        F.min("create_date").alias("at"), F.max(F.when(shop, F.col("item_subtotal")).otherwise(F.col("order_total"))).alias("revenue"))
    orders = items.groupBy("source", "order_id", "customer_id").agg(F.min("at").alias("at"), F.sum("revenue").alias("revenue"))
    accounts = patients.where("user_id is not null").select(F.col("id").cast("string").alias("customer_id"), "user_id").join(
        users.select(F.col("id").alias("user_id"), phone_key("phone_number").alias("phone_key")), "user_id").select("customer_id", "phone_key")
    keyed = orders.where(~shop).join(accounts, "customer_id").select("source", "order_id", "at", "revenue", "phone_key").unionByName(
        orders.where(shop).select("source", "order_id", "at", "revenue", F.col("customer_id").alias("phone_key"))).where("phone_key is not null")

    def of(source: str, c) -> F.Column:
        return F.when(F.col("source") == source, c)
    first_booking, first_order = F.min(of("Booking", F.col("at"))), F.min(of("Shop", F.col("at")))
    return keyed.groupBy("phone_key").agg(
        F.count(of("Booking", F.lit(1))).alias("bookings"), F.count(of("Shop", F.lit(1))).alias("shop_orders"),
        _zero_sum(of("Booking", F.col("revenue"))).alias("booking_revenue"), _zero_sum(of("Shop", F.col("revenue"))).alias("shop_revenue"),
        first_booking.alias("first_booking"), first_order.alias("first_shop_order")).withColumn(
        "first_source", F.when(F.col("first_booking").isNull() | (F.col("first_shop_order") < F.col("first_booking")), F.lit("Shop")).otherwise(F.lit("Booking")))
