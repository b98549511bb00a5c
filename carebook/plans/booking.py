"""Booking side: appointment status, fact tables, invoice roll-up and the
line-level booking ledger.

All functions take a ``Tables`` set (or DataFrames) and return lazy
DataFrames; Spark plans the joins.  Small fixed dimensions (clinics,
clusters) are broadcast by Spark's own size check; appointment-sized tables
shuffle on their join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook import config as cfg
from carebook.functions import jsonf
from carebook.functions.text import contains_any, matches_any, recode, strip_ws
from carebook.operators.aggregates import ordered_join
from carebook.operators.joins import earliest_event, flag_members, latest_event
from carebook.operators.windows import first_row_flag
from carebook.sources.tables import Tables

ITEM_SCHEMA = "struct<id:string,name:string,price:string,quantity:string,service_type:string>"
EXTRA_SCHEMA = "struct<name:string,price:string>"


# --------------------------------------------------------------------- status

def last_status_events(event_logs: DataFrame) -> DataFrame:
    """Per appointment, the highest-id event whose sub_action contains
    ``changed_status``, with the status it changed from and to."""
    ev = latest_event(
        event_logs, "data_id", "id", ["created_by", "data_changed", "updated_at"],
        where=(F.col("table_name") == "appointments") & F.col("sub_action").contains("changed_status"))
    ev, v = ev.withColumn("__change", jsonf.parse("data_changed")), F.col("__change")
    return ev.select(
        F.col("data_id").alias("appointment_id"), F.col("id").alias("event_id"), "created_by", "updated_at",
        jsonf.field(v, "$.status.original").alias("original"),
        jsonf.field(v, "$.status.changes").alias("target"))


def request_status_expr(raw: Column, original: Column, has_event: Column, is_patient: Column,
                        auto_rejected: Column, event_logged: Column, memo: Column) -> Column:
    """Request status, first matching rule wins; a patient cancellation whose
    memo carries the auto-reject mark becomes Auto rejected."""
    reject = raw == "reject"
    from_pending = original.isin(cfg.WAITING_STATUSES)
    from_approved = original == "approve"
    status = (
        F.when(raw == "approve", F.lit(cfg.CONFIRMED))
        .when(raw.isin(cfg.WAITING_STATUSES), F.lit(cfg.UNCONFIRMED))
        .when(reject & auto_rejected, F.lit(cfg.AUTO_REJECTED))
        .when(reject & has_event & from_pending,
              F.when(is_patient, F.lit(cfg.PATIENT_CANCELLED_BEFORE)).otherwise(F.lit(cfg.DOCTOR_REJECTED)))
        .when(reject & has_event & from_approved,
              F.when(is_patient, F.lit(cfg.PATIENT_CANCELLED_AFTER)).otherwise(F.lit(cfg.DOCTOR_CANCELLED)))
        .when(reject & ~has_event & event_logged, F.lit(cfg.PATIENT_CANCELLED_BEFORE))
        .when(reject, F.lit(cfg.DOCTOR_REJECTED))
        .otherwise(raw)
    )
    auto = F.coalesce(memo.contains(cfg.AUTO_REJECT_MEMO_MARK), F.lit(False))
    return F.when(status.startswith("Patient cancelled") & auto, F.lit(cfg.AUTO_REJECTED)).otherwise(status)


def show_status_expr(raw: Column, is_show: Column) -> Column:
    """Blank unless confirmed; then Show, No Show or Pending by the is_show code."""
    return F.when(
        raw == "approve",
        F.when(is_show == "1", F.lit(cfg.SHOW_LABELS["1"]))
        .when(is_show == "0", F.lit(cfg.SHOW_LABELS["0"]))
        .otherwise(F.lit(cfg.SHOW_PENDING)))


def with_status(appointments: DataFrame, event_logs: DataFrame, users: DataFrame,
                auto_rejected: DataFrame | None = None, event_logged: DataFrame | None = None) -> DataFrame:
    """Appointments with request status, show status, acting user type and last event id.

    ``auto_rejected`` and ``event_logged`` are optional id sets (column ``id``)
    that refine rejected bookings; a missing set counts as empty.
    """
    events = last_status_events(event_logs)
    actors = users.select(F.col("id").alias("created_by"), F.col("type").alias("actor_type"))
    ev = events.join(actors, "created_by", "left")
    a = appointments.join(ev, appointments["id"] == ev["appointment_id"], "left").drop("appointment_id")
    a = flag_members(a, auto_rejected, "id", "__auto_rejected")
    a = flag_members(a, event_logged, "id", "__event_logged")
    is_patient = F.coalesce(F.col("actor_type").contains("patient"), F.lit(False))
    a = a.withColumn("request_status", request_status_expr(
        F.col("status"), F.col("original"), F.col("event_id").isNotNull(), is_patient,
        F.col("__auto_rejected"), F.col("__event_logged"), F.col("memo")))
    a = a.withColumn("show_status", show_status_expr(F.col("status"), F.col("is_show")))
    return a.withColumnRenamed("event_id", "last_event_id").drop(
        "__auto_rejected", "__event_logged", "original", "target", "created_by", "data_changed")


def appointment_status(t: Tables, auto_rejected: DataFrame | None = None,
                       event_logged: DataFrame | None = None) -> DataFrame:
    """One row per appointment: raw and request status, show status, the type
    of the user who made the last status change, and that event's id."""
    a = with_status(t.appointments.select("id", "status", "is_show", "memo"), t.event_logs, t.users,
                    auto_rejected, event_logged)
    return a.select(F.col("id").alias("appointment_id"), F.col("status").alias("raw_status"),
                    "request_status", "show_status", "actor_type", "last_event_id")


# ---------------------------------------------------------------------- facts

def real_bookings(appointments: DataFrame) -> Column:
    """False for test and demo bookings: a NULL or demo requester, or a symptom
    with a test marker (case ignored; a NULL symptom keeps the row)."""
    requester_ok = F.col("requester").isNotNull() & ~F.lower("requester").contains(cfg.TEST_REQUESTER_WORD)
    symptom_ok = ~F.coalesce(matches_any("symptom", cfg.TEST_SYMPTOM_PATTERNS), F.lit(False))
    return requester_ok & symptom_ok


def gender_label(code: Column) -> Column:
    expr = None
    for k, v in cfg.GENDER_CODES.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr


def clinic_clusters(t: Tables) -> DataFrame:
    """Distinct (clinic, cluster) memberships."""
    return t.cluster_clinic_relationship.select("clinic_id", "cluster_id").distinct()


FACT_COLUMNS = [
    "appointment_id", "patient_id", "patient_name", "gender", "birthday", "clinic_id", "clinic_name",
    "cluster_id", "doctor_id", "created_at", "schedule_date", "schedule_time", "type", "mode", "requester",
    "request_status", "show_status", "memo_first",
]


def _fact_base(t: Tables, extra_cols: list[str] = ()) -> DataFrame:
    """Fact rows before the final projection: real bookings with status,
    patient, clinic and cluster columns.  ``extra_cols`` names further
    appointment or patient columns to carry (for example ``address`` or
    ``mpp_finance``), so callers need no second join to the appointments."""
    appts = t.appointments.where(real_bookings(t.appointments))
    a = with_status(appts, t.event_logs, t.users)
    pats = t.patients.select(F.col("id").alias("patient_id"), F.col("display_name").alias("__pname"),
                             F.col("gender").alias("__gcode"), F.col("birthday"), F.col("address"))
    clinics = t.clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    a = (a.join(pats, "patient_id", "left").join(clinics, "clinic_id", "left")
         .join(clinic_clusters(t), "clinic_id", "left"))
    return a.select(
        F.col("id").alias("appointment_id"), "patient_id", strip_ws("__pname").alias("patient_name"),
        F.when(F.col("for_child").isNotNull(), F.lit(None).cast("string"))
        .otherwise(gender_label(F.col("__gcode"))).alias("gender"),
        "birthday", "clinic_id", "clinic_name", "cluster_id", "doctor_id", "created_at",
        F.to_date("start_time").alias("schedule_date"),
        F.date_format("start_time", "HH:mm:ss").alias("schedule_time"),
        "type", "mode", "requester", "request_status", "show_status",
        jsonf.first_memo("memo").alias("memo_first"), F.col("__pname").alias("display_name"), *extra_cols)


def appointment_facts(t: Tables) -> DataFrame:
    """Appointment fact table with status, patient, clinic, cluster and doctor
    attributes; test bookings removed.  A clinic in two clusters gives two rows."""
    return _fact_base(t).select(*FACT_COLUMNS)


def finance_columns(fin: Column, extra_info: Column) -> list[Column]:
    """Lab status label, nurse fee, B2B flag and platform, from the parsed finance details and the text of the extra ones."""
    lab = jsonf.field(fin, "$.lab_status")
    lab_label = None
    for code, label in cfg.LAB_STATUS_LABELS.items():
        lab_label = F.when(lab == code, F.lit(label)) if lab_label is None else lab_label.when(lab == code, F.lit(label))
    b2b = jsonf.field(fin, "$.b2b")
    return [
        lab_label.alias("lab_status"),
        jsonf.field(fin, "$.nurse_fee", "decimal(18,2)").alias("nurse_fee"),
        F.when(F.coalesce(b2b == "1", F.lit(False)), F.lit("Yes")).otherwise(F.lit("No")).alias("b2b"),
        jsonf.text_field(extra_info, "$.app_type").alias("platform"),
    ]


def appointment_finance_facts(t: Tables, wide: bool = False, extra_cols: list[str] = ()) -> DataFrame:
    """Appointment facts plus lab status, nurse fee, B2B flag, platform and address.

    With ``wide`` all fact columns are kept; otherwise only the keys and the
    finance columns.  ``extra_cols`` carries further appointment or patient
    columns."""
    carried = [c for c in extra_cols if c != "display_name"]
    base = _fact_base(t, ["address", "mpp_finance", "extra_info", *carried]).withColumn("__finance", jsonf.parse("mpp_finance"))
    fin = finance_columns(F.col("__finance"), F.col("extra_info"))
    head = FACT_COLUMNS if wide else ["appointment_id", "cluster_id"]
    return base.select(*head, *fin, "address", *extra_cols)


# -------------------------------------------------------------------- agents

def creation_events(event_logs: DataFrame) -> DataFrame:
    return event_logs.where((F.col("table_name") == "appointments") &
                            F.col("action").isin("created", "mpp_created"))


def agent_attribution(t: Tables) -> DataFrame:
    """One row per appointment creation event (repeats included) whose
    appointment exists, with the creating user and whether an agent booked it.
    Events of patients whose name or address looks like test data are dropped."""
    ev = creation_events(t.event_logs).select(
        F.col("id").alias("event_id"), F.col("data_id").alias("appointment_id"),
        F.col("created_by").alias("agent_id"), "action")
    appts = t.appointments.select(F.col("id").alias("appointment_id"), "patient_id", "created_at")
    pats = t.patients.select(F.col("id").alias("patient_id"), "display_name", "address")
    users = t.users.select(F.col("id").alias("agent_id"), F.col("type").alias("agent_type"))
    x = ev.join(appts, "appointment_id", "inner").join(pats, "patient_id", "left")
    x = x.where(~is_test_patient(F.col("display_name"), F.col("address"))).join(users, "agent_id", "left")
    return x.select("event_id", "appointment_id", "agent_id", "agent_type",
                    F.when(F.col("action") == "mpp_created", F.lit("Agent")).otherwise(F.lit("Patient")).alias("booked_by"),
                    "created_at")


def is_test_patient(display_name: Column, address: Column) -> Column:
    """True when the patient's name or address looks like test data."""
    name = F.coalesce(contains_any(display_name, cfg.TEST_PATIENT_WORDS), F.lit(False))
    addr = F.coalesce(contains_any(address, cfg.TEST_PATIENT_WORDS), F.lit(False))
    return name | addr


def first_creators(event_logs: DataFrame) -> DataFrame:
    """Creator of each appointment's lowest-id creation event (one grouped
    minimum, combined map-side)."""
    first = earliest_event(creation_events(event_logs), "data_id", "id", ["created_by"])
    return first.select(F.col("data_id").alias("appointment_id"), F.col("created_by").alias("agent_id"))


def booking_agents(t: Tables) -> DataFrame:
    """Agent of each appointment: the creator of its lowest-id creation event,
    among the events ``agent_attribution`` keeps."""
    ev = agent_attribution(t)
    first = earliest_event(ev, "appointment_id", "event_id", ["agent_id"])
    return first.select("appointment_id", "agent_id")


# ------------------------------------------------------------------ invoices

def invoice_items(invoices: DataFrame) -> DataFrame:
    """Service items parsed out of invoice ``item_detail`` JSON, one row per item.

    ``items.services`` as an array, else ``items.sale_services`` as an array,
    else ``items.services.extra`` as an object (item 0, quantity 1).  NULL,
    JSON null, malformed or non-JSON text and empty arrays give no rows.
    """
    invoices, v = invoices.withColumn("__detail", jsonf.parse("item_detail")), F.col("__detail")
    services = F.try_variant_get(v, "$.items.services", f"array<{ITEM_SCHEMA}>")
    sale = F.try_variant_get(v, "$.items.sale_services", f"array<{ITEM_SCHEMA}>")
    extra = F.try_variant_get(v, "$.items.services.extra", EXTRA_SCHEMA)
    extra_item = F.array(F.struct(F.lit("0").alias("id"), extra["name"].alias("name"), extra["price"].alias("price"),
                                  F.lit("1").alias("quantity"), F.lit(None).cast("string").alias("service_type")))
    items = (F.when(services.isNotNull(), services)
             .when(sale.isNotNull(), sale)
             .when(extra.isNotNull(), extra_item))
    x = invoices.select(F.col("id").alias("invoice_id"), "appointment_id", F.col("type").alias("invoice_type"),
                        F.col("status").alias("invoice_status"), "payment_method",
                        F.posexplode(items).alias("line_no", "it"))
    price = F.col("it.price").try_cast("decimal(18,2)")
    qty = F.col("it.quantity").try_cast("decimal(18,2)")
    return x.select(
        "invoice_id", F.col("line_no").cast("int"), "appointment_id",
        F.col("it.id").try_cast("decimal(38,0)").cast("bigint").alias("item_id"),
        F.col("it.name").alias("item_name"), price.alias("price"), qty.alias("quantity"),
        (price * qty).cast("decimal(18,2)").alias("subtotal"),
        F.col("it.service_type").alias("service_type"), "invoice_type", "invoice_status", "payment_method")


def rollup_payment_label(c: Column) -> Column:
    return recode(c, cfg.ROLLUP_PAYMENT_LABELS, if_null=cfg.ROLLUP_PAYMENT_NULL)


def ledger_payment_label(c: Column) -> Column:
    return recode(c, cfg.LEDGER_PAYMENT_LABELS, if_null=cfg.LEDGER_PAYMENT_NULL,
                  prefixes=cfg.LEDGER_PAYMENT_PREFIXES)


def invoice_rollup(t: Tables) -> DataFrame:
    """Per appointment with a non-cares invoice: original and extra fees,
    payment labels and statuses in invoice order, transaction ids, first
    payment date, service type and the cost model.

    One grouped aggregate over invoices; ordered string lists are per
    appointment, a naturally small group.
    """
    inv = t.invoices.where(F.col("type") != "cares-order").where(F.col("appointment_id").isNotNull())
    inv, v = inv.withColumn("__detail", jsonf.parse("item_detail")), F.col("__detail")
    services = F.coalesce(F.try_variant_get(v, "$.items.services", f"array<{ITEM_SCHEMA}>"),
                          F.try_variant_get(v, "$.items.sale_services", f"array<{ITEM_SCHEMA}>"))
    inv = inv.select(
        "id", "appointment_id", "amount", "created_at", "type", "status", "payment_method",
        "partner_transaction_id",
        F.try_element_at(services, F.lit(1))["service_type"].alias("first_service_type"),
        F.coalesce(F.exists(services, lambda s: F.coalesce(s["name"].contains(cfg.FIXED_COST_SERVICE_MARK), F.lit(False))),
                   F.lit(False)).alias("has_mark"))
    is_orig = F.col("type") == "appointment"
    is_extra = F.col("type") == "extra_apt"
    tx_first = (inv.where(F.col("partner_transaction_id").isNotNull())
                .groupBy("appointment_id", "partner_transaction_id").agg(F.min("id").alias("first_id"))
                .groupBy("appointment_id")
                .agg(ordered_join(F.col("partner_transaction_id"), F.col("first_id"), "|").alias("transaction_ids")))
    first_orig = F.min(F.when(is_orig, F.struct("id", "created_at", "first_service_type")))
    agg = inv.groupBy("appointment_id").agg(
        F.sum(F.when(is_orig, F.col("amount"))).cast("decimal(18,2)").alias("original_fee"),
        F.coalesce(F.sum(F.when(is_extra, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("extra_requested"),
        F.coalesce(F.sum(F.when(is_extra & (F.col("status") == "success"), F.col("amount"))), F.lit(0))
        .cast("decimal(18,2)").alias("extra_paid"),
        ordered_join(rollup_payment_label(F.col("payment_method")), F.col("id"), ",", cond=is_orig).alias("original_method"),
        ordered_join(F.col("status"), F.col("id"), ",", cond=is_orig).alias("original_status"),
        first_orig["created_at"].alias("original_payment_date"),
        first_orig["first_service_type"].alias("service_type"),
        F.max(F.when(is_orig, F.col("has_mark"))).alias("__mark"))
    appts = t.appointments.select(F.col("id").alias("appointment_id"), "clinic_id")
    out = agg.join(appts, "appointment_id", "left").join(tx_first, "appointment_id", "left")
    special = F.coalesce(F.col("clinic_id").isin(cfg.FIXED_COST_CLINICS), F.lit(False))
    fixed = special & (F.col("service_type") == cfg.FIXED_COST_SERVICE_TYPE) & F.coalesce(F.col("__mark"), F.lit(False))
    cost = (F.when(special & (F.col("service_type") == cfg.TELEMEDICINE), F.lit(0))
            .when(fixed, F.lit(None))
            .otherwise(F.lit(cfg.DEFAULT_COST_RATE))).cast("decimal(9,4)")
    return out.select(
        "appointment_id", "original_fee", "extra_requested", "extra_paid", "original_method", "original_status",
        "transaction_ids", "original_payment_date", "service_type",
        F.when(fixed, F.lit("fixed")).otherwise(F.lit("percent")).alias("cost_type"), cost.alias("cost"))


def invoice_fees(invoices: DataFrame) -> DataFrame:
    """Original fee (NULL without an appointment invoice) and requested extra
    fee (0 without one) per appointment id, in one grouped aggregate."""
    inv = invoices.where(F.col("appointment_id").isNotNull() & (F.col("type") != "cares-order"))
    return inv.groupBy("appointment_id").agg(
        F.sum(F.when(F.col("type") == "appointment", F.col("amount"))).cast("decimal(18,2)").alias("original_fee"),
        F.coalesce(F.sum(F.when(F.col("type") == "extra_apt", F.col("amount"))), F.lit(0))
        .cast("decimal(18,2)").alias("extra_requested"))


def travel_fee_expr(patient_address: Column) -> Column:
    """Home-visit fee from the patient address JSON; NULL when absent."""
    return jsonf.text_field(patient_address, "$.fee_home_visit").try_cast("decimal(18,2)")


def travel_fees(appointments: DataFrame) -> DataFrame:
    """Home-visit travel fee per appointment whose address JSON holds one."""
    fee = jsonf.text_field(F.col("patient_address"), "$.fee_home_visit")
    return (appointments.select(F.col("id").alias("appointment_id"), fee.alias("__fee"))
            .where(F.col("__fee").isNotNull())
            .select("appointment_id", F.col("__fee").try_cast("decimal(18,2)").alias("travel_fee")))


# -------------------------------------------------------------------- ledger

def booking_report_type(cluster: Column, clinic: Column, request_status: Column) -> Column:
    """Business line by cluster and clinic, suffixed Actual or Adjustment."""
    line = (F.when(~F.coalesce(cluster == cfg.CARE_CLUSTER, F.lit(False)), F.lit("Appointment"))
            .when(clinic == cfg.INTERNAL_CLINIC, F.lit("None"))
            .when(clinic.isin(cfg.CARE_CLINICS), F.lit("Cares")))
    actual = contains_any(request_status, cfg.ACTUAL_STATUS_MARKS, lower=False)
    suffix = F.when(F.coalesce(actual, F.lit(False)), F.lit(" Actual")).otherwise(F.lit(" Adjustment"))
    return F.concat(line, suffix)


LEDGER_COLUMNS = [
    "order_id", "line_no", "appointment_id", "patient_id", "clinic_id", "cluster_id", "create_date",
    "request_status", "type_report", "payment_method", "item_id", "item_name", "item_sku", "item_unit_price",
    "item_quantity", "item_subtotal", "order_total", "agent_id", "travel_fee",
]


def booking_ledger(t: Tables, keep_all: bool = False) -> DataFrame:
    """Line-level booking ledger: one row per invoice item of the appointment's
    appointment and extra invoices, or one row for an appointment without items.

    ``line_no`` numbers an appointment's items by (invoice id, item position);
    an appointment without items has a NULL line.  ``order_total`` is the
    order-level amount repeated on each line.  With ``keep_all`` the fact
    columns (doctor, patient name and so on) are kept for later joins.
    """
    facts = appointment_finance_facts(t, wide=True, extra_cols=["patient_address", "display_name"])
    fees = invoice_fees(t.invoices)
    items = invoice_items(t.invoices.where(F.col("type").isin("appointment", "extra_apt")
                                           & F.col("appointment_id").isNotNull()))
    items = items.select("appointment_id", "invoice_id", F.col("line_no").alias("__pos"), "item_id", "item_name",
                         "price", "quantity", "subtotal", "payment_method")
    # Items of one appointment are few (its invoices' services), so a window
    # per appointment is a small partition; NULL appointment ids are excluded.
    w = Window.partitionBy("appointment_id").orderBy("invoice_id", "__pos")
    items = items.withColumn("line_no", (F.row_number().over(w) - 1).cast("int"))
    x = (facts.join(fees, "appointment_id", "left")
         .join(first_creators(t.event_logs), "appointment_id", "left")
         .withColumn("agent_id", F.when(~is_test_patient(F.col("display_name"), F.col("address")), F.col("agent_id")))
         .withColumn("travel_fee", travel_fee_expr(F.col("patient_address")))
         .join(items, "appointment_id", "left"))
    total = (F.coalesce(F.col("original_fee"), F.lit(0)) + F.coalesce(F.col("extra_requested"), F.lit(0)))
    cols = [
        F.concat(F.lit("A"), F.col("appointment_id").cast("string")).alias("order_id"), "line_no", "appointment_id",
        "patient_id", "clinic_id", "cluster_id", F.col("created_at").alias("create_date"), "request_status",
        booking_report_type(F.col("cluster_id"), F.col("clinic_id"), F.col("request_status")).alias("type_report"),
        ledger_payment_label(F.col("payment_method")).alias("payment_method"), "item_id", "item_name",
        F.concat(F.col("clinic_id").cast("string"), F.lit("_"), F.col("item_id").cast("string")).alias("item_sku"),
        F.col("price").alias("item_unit_price"), F.col("quantity").alias("item_quantity"),
        F.col("subtotal").alias("item_subtotal"), total.cast("decimal(18,2)").alias("order_total"), "agent_id",
        "travel_fee",
    ]
    if keep_all:
        cols += ["doctor_id", "patient_name", "gender", "show_status"]
    return x.select(*cols)


# ------------------------------------------------------------------- exports

def fee_receiver(clinic_id: Column, reason: Column, clinic: int | None = None,
                 rules: list[tuple[str, str]] | None = None, default: str | None = None) -> Column:
    """Who receives a booking's fee on the accounting sheet: NULL, except for
    the configured clinic, where it is ``default`` unless a rule's pattern is
    found in the lower-cased reason (the later matching rule wins)."""
    clinic = cfg.FEE_RECEIVER_CLINIC if clinic is None else clinic
    rules = cfg.FEE_RECEIVER_RULES if rules is None else rules
    default = cfg.FEE_RECEIVER_DEFAULT if default is None else default
    if clinic is None:
        return F.lit(None).cast("string")
    out = F.lit(default)
    for pattern, receiver in rules:
        out = F.when(F.coalesce(F.lower(reason).rlike(pattern), F.lit(False)), F.lit(receiver)).otherwise(out)
    return F.when(clinic_id == clinic, out)



def accounting_export(t: Tables) -> DataFrame:
    """Per-appointment accounting sheet: fees, payment details and month-first
    text dates, newest appointment first.  ``fee_receiver`` is blank unless
    configured rules fill it."""
    facts = appointment_facts_by_appointment(t)
    roll = invoice_rollup(t)
    x = facts.join(roll, "appointment_id", "left")
    return x.select(
        "appointment_id", F.date_format("created_at", "MM/dd/yyyy").alias("create_date"),
        F.date_format("schedule_date", "MM/dd/yyyy").alias("schedule_date"), "clinic_id", "clinic_name",
        "patient_name", "request_status", "original_fee", "extra_requested", "extra_paid", "original_method",
        "transaction_ids", F.date_format("original_payment_date", "MM/dd/yyyy").alias("original_payment_date"),
        fee_receiver(F.col("clinic_id"), F.col("memo_first")).alias("fee_receiver"),
    ).orderBy(F.col("appointment_id").desc())


def appointment_facts_by_appointment(t: Tables) -> DataFrame:
    """Appointment facts, one row per appointment (cluster memberships collapse)."""
    appts = t.appointments.where(real_bookings(t.appointments))
    a = with_status(appts, t.event_logs, t.users)
    pats = t.patients.select(F.col("id").alias("patient_id"), F.col("display_name").alias("__pname"),
                             F.col("user_id").alias("patient_user_id"))
    clinics = t.clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    a = a.join(pats, "patient_id", "left").join(clinics, "clinic_id", "left")
    return a.select(
        F.col("id").alias("appointment_id"), "patient_id", "patient_user_id",
        strip_ws("__pname").alias("patient_name"), "clinic_id", "clinic_name", "doctor_id", "created_at",
        F.to_date("start_time").alias("schedule_date"), F.date_format("start_time", "HH:mm:ss").alias("schedule_time"),
        "type", "request_status", "show_status", jsonf.first_memo("memo").alias("memo_first"))


def new_booking_customers(t: Tables) -> DataFrame:
    """Each booking flagged with whether it is the patient's first (smallest id)."""
    facts = t.appointments.where(real_bookings(t.appointments)).select(F.col("id").alias("appointment_id"), "patient_id")
    return first_row_flag(facts, F.col("patient_id"), ["appointment_id"], "is_new_customer").select(
        "appointment_id", "patient_id", "is_new_customer")
