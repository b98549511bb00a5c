"""Entry points: one function per report, taking ``(spark, root)``.

``root`` is the folder holding one Parquet table per source name.  Jobs that
publish (ledgers, KPI tables, quarantines) write a new version under
``carebook.session.reports_dir(spark)`` and return the table read back; the
others return a lazy DataFrame.  Defaults for dated parameters are the
reporting date the caller would pass; call the plan functions directly for
other values.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook import config as cfg
from carebook.operators.windows import dedupe
from carebook.plans import activity, booking, catalogue, feed, identity, kpis, ledger, models, providers, quality, reports, shop, shop_analysis
from carebook.session import materialize, reports_dir, run_dir, shared_dir
from carebook.sources import sinks
from carebook.sources.tables import SOURCE_TABLES, Tables
from carebook.streaming import feeds

REPORT_DATE = dt.date(2026, 1, 1)
# The date window the booking report loads by default.
BOOKING_REPORT_PRESET = "last_3_days"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------------ booking

def appointment_status(spark: SparkSession, root: str) -> DataFrame:
    """Request status, show status and acting user type of every appointment."""
    return booking.appointment_status(_t(spark, root))


def appointment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Appointment fact table with patient, clinic, cluster and doctor attributes; test bookings removed."""
    return booking.appointment_facts(_t(spark, root))


def appointment_finance_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with lab status, nurse fee, B2B flag, platform and address from the JSON columns."""
    return booking.appointment_finance_facts(_t(spark, root))


def agent_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Creator of each appointment creation event and whether an agent booked it; test patients screened."""
    return booking.agent_attribution(_t(spark, root))


def invoice_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per appointment: fees, payment labels and statuses, transaction ids and the cost model."""
    return booking.invoice_rollup(_t(spark, root))


def invoice_items(spark: SparkSession, root: str) -> DataFrame:
    """Service items parsed out of invoice payloads, one row per item."""
    return booking.invoice_items(_t(spark, root).invoices)


def travel_fees(spark: SparkSession, root: str) -> DataFrame:
    """Home-visit travel fee of each appointment that has one."""
    return booking.travel_fees(_t(spark, root).appointments)


def booking_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """The booking ledger with the extra fact columns, published once for reuse."""
    return sinks.publish(booking.booking_ledger(_t(spark, root), keep_all=True), reports_dir(spark), "booking_ledger_lines")


def booking_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build the booking ledger and publish it, replacing the previous version."""
    lines = booking.booking_ledger(_t(spark, root))
    return sinks.publish(lines, reports_dir(spark), "booking_ledger")


def accounting_export(spark: SparkSession, root: str) -> DataFrame:
    """Accounting sheet, also exported as CSV with display labels, newest first."""
    sheet = materialize(booking.accounting_export(_t(spark, root)))
    sinks.export_csv(sheet, run_dir(spark, "accounting_export"), labels=ACCOUNTING_LABELS)
    return sheet


# Display labels of the accounting sheet's columns.
ACCOUNTING_LABELS = {
    "appointment_id": "Appointment ID", "create_date": "Create Date", "schedule_date": "Schedule Date",
    "clinic_id": "Clinic ID", "clinic_name": "Clinic Name", "patient_name": "Patient Name",
    "request_status": "Request Status", "original_fee": "Original Fee", "extra_requested": "Extra Fee Requested",
    "extra_paid": "Extra Fee Paid", "original_method": "Original Payment Method", "transaction_ids": "Transaction IDs",
    "original_payment_date": "Original Payment Date", "fee_receiver": "Fee Receiver",
}


def unconfirmed_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Bookings still waiting for confirmation, for staff follow-up.

    Their own status tells, so only they are read, and no events."""
    t = _t(spark, root)
    waiting = t.with_table("appointments", t.appointments.where(F.col("status").isin(cfg.WAITING_STATUSES)))
    return reports.unconfirmed_appointments(
        booking.appointment_facts_by_appointment(waiting.with_table("event_logs", t.event_logs.where("false"))))


def teleconsultations(spark: SparkSession, root: str) -> DataFrame:
    """Telemedicine bookings of the configured clinic with the patient's phone."""
    t = _t(spark, root)
    return reports.teleconsultations(booking.appointment_facts_by_appointment(t), t.users, cfg.TELECONSULT_CLINIC)


def new_booking_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each booking flagged with whether it is the patient's first."""
    return booking.new_booking_customers(_t(spark, root))


def request_status_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Appointments per month, clinic and request status with their share."""
    t = _t(spark, root)
    return reports.request_status_monthly(booking.appointment_status(t), t.appointments)


def no_show_rates(spark: SparkSession, root: str) -> DataFrame:
    """Shows, no-shows and pending visits per clinic and visit month."""
    return reports.no_show_rates(_t(spark, root).appointments)


def booking_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Booking-to-visit lead time per clinic and type: mean, exact median, same-day share."""
    return reports.booking_lead_times(_t(spark, root).appointments)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Paid appointment invoices and amounts per month and payment label."""
    return reports.payment_method_mix(_t(spark, root).invoices)


def patient_visit_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's confirmed visits grouped into episodes split by gaps over 30 days."""
    return reports.patient_visit_episodes(_t(spark, root).appointments)


def paid_rejected_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments not carried out whose invoices were paid: refund candidates."""
    t = _t(spark, root)
    return reports.paid_rejected_appointments(booking.appointment_status(t), t.invoices)


def status_event_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Appointments whose status disagrees with their last status-change event."""
    t = _t(spark, root)
    return reports.status_event_mismatch(t.appointments, t.event_logs)


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per clinic and month (exact for small counts)."""
    return reports.approx_distinct_patients(_t(spark, root).appointments)


def appointments_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Appointments created in the booking report's default window: the last
    three days up to the reporting date (presets in ``reports.period_bounds``)."""
    return reports.appointments_in_period(_t(spark, root).appointments, BOOKING_REPORT_PRESET, REPORT_DATE)


def clinic_response_times(spark: SparkSession, root: str) -> DataFrame:
    """How fast each clinic answers the booking requests of a month."""
    t = _t(spark, root)
    return reports.clinic_response_times(t.appointments, t.event_logs, t.users)


def clinic_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, patients and revenue per clinic and month from Actual ledger lines."""
    return reports.clinic_monthly_revenue(booking.booking_ledger(_t(spark, root)))


# --------------------------------------------------------------------- shop

def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Wide order header: order and refund posts with their pivoted order meta."""
    return shop.shop_orders(_t(spark, root))


def shop_products(spark: SparkSession, root: str) -> DataFrame:
    """Product table; conflicting (product, key) rows are published beside it."""
    t = _t(spark, root)
    sinks.publish(shop.product_meta_conflicts(t), reports_dir(spark), "product_meta_conflicts")
    return shop.shop_products(t)


def shop_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order line items with their order's shipping, coupon codes and nurse fee."""
    return shop.shop_order_items(_t(spark, root))


def shop_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Terms of published coupons: discount rate or fixed amount."""
    return shop.shop_coupons(_t(spark, root))


def shop_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the shop ledger, and the dropped internal orders beside it."""
    flagged = materialize(shop.flagged_ledger(_t(spark, root)))
    sinks.publish(flagged.where("internal").select(*shop.LEDGER_COLUMNS, *shop.INTERNAL_COLUMNS), reports_dir(spark),
                  "shop_internal_orders")
    return sinks.publish(flagged.where("not internal").select(*shop.LEDGER_COLUMNS), reports_dir(spark), "shop_ledger")


def shop_internal_orders(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines of internal and test orders, which the shop ledger drops,
    with the billing fields that flag them, for review."""
    return shop.internal_orders(_t(spark, root))


def product_meta_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every meta row of a (product, key) pair given more than once; the
    product table leaves such keys empty until the conflict is fixed."""
    return shop.product_meta_conflicts(_t(spark, root))


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, orders and line revenue per product and month on Cares Actual lines."""
    return reports.product_monthly_sales(shop.shop_ledger(_t(spark, root)))


def coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and discount granted per coupon code."""
    t = _t(spark, root)
    return reports.coupon_usage(shop.shop_ledger(t), shop.shop_coupons(t))


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refund count, refunded orders and amount per month."""
    return reports.refund_summary(shop.shop_orders(_t(spark, root)))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per month."""
    return reports.approx_order_value_quantiles(shop.shop_ledger(_t(spark, root)))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products per month by quantity."""
    return reports.top_products(reports.product_monthly_sales(shop.shop_ledger(_t(spark, root))))


def unmapped_gender_names(spark: SparkSession, root: str) -> DataFrame:
    """Billing names on Cares Actual orders still lacking a Male or Female gender."""
    t = _t(spark, root)
    return reports.unmapped_gender_names(shop.shop_ledger(t), shop.shop_orders(t))


def ledger_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender of the customer of every sold shop order, from patients of the same name."""
    t = _t(spark, root)
    lines = shop.shop_ledger(t, ["billing_last_name", "billing_first_name"])
    return shop_analysis.ledger_gender(lines, shop_analysis.known_genders(t.patients))


def shop_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sold shop orders and their value per month and payment label."""
    return shop_analysis.shop_payment_mix(shop.shop_ledger(_t(spark, root), ["payment_method"]))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that customers buy in the same order, with their lift."""
    return shop_analysis.products_bought_together(shop.shop_ledger(_t(spark, root)))


def gender_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For customer names missing from the gender list, the most similar names on it."""
    return shop_analysis.gender_name_suggestions(ledger_gender(spark, root), shop_analysis.known_genders(_t(spark, root).patients))


def delivery_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Delivery address of every shop order, filled from the customer's other orders."""
    return shop_analysis.delivery_addresses(shop.shop_orders(_t(spark, root)))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the last three months beside what was sold; those of the
    three months to come are published as ``product_demand_ahead``."""
    held_out, ahead = shop_analysis.demand_forecasts(product_monthly_sales(spark, root))
    sinks.publish(ahead, reports_dir(spark), "product_demand_ahead")
    return held_out


def meta_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every meta row whose entity and key repeat, for post and item meta."""
    t = _t(spark, root)
    return reports.meta_duplicate_audit(t.wp_postmeta, t.wp_woocommerce_order_itemmeta)


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each shop order status and each appointment status."""
    t = _t(spark, root)
    return reports.order_status_counts(t.wp_posts, t.appointments)


def latest_orders_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently created shop orders."""
    return reports.latest_orders_preview(_t(spark, root).wp_posts)


def phone_key_quality(spark: SparkSession, root: str) -> DataFrame:
    """Phone-number forms per source and calling code, with distinct keys."""
    t = _t(spark, root)
    return reports.phone_key_quality(t.users, shop.shop_orders(t))


# ----------------------------------------------------------------- combined

def _combined(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.combined_ledger(booking.booking_ledger(t, keep_all=True), shop.shop_ledger(t))


def _combined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Combined ledger lines without the new/repeat flags, which the segment
    and customer reports do not use (saves the flag's aggregate and join)."""
    t = _t(spark, root)
    return ledger.combined_lines(booking.booking_ledger(t, keep_all=True), shop.shop_ledger(t))


def combined_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the combined ledger."""
    return sinks.publish(_combined(spark, root), reports_dir(spark), "combined_ledger")


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly KPI table and its four-measure summary."""
    table = sinks.publish(kpis.monthly_kpis(combined_ledger(spark, root), checkpoint_input=False), reports_dir(spark),
                          "monthly_kpis")
    sinks.publish(kpis.monthly_kpi_summary(table), reports_dir(spark), "monthly_kpi_summary")
    return table


def monthly_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Four-measure monthly summary of the KPI table."""
    return kpis.monthly_kpi_summary(kpis.monthly_kpis(_combined(spark, root)))


def shop_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly shop customers, items and returning rates on Cares Actual lines."""
    return kpis.shop_kpis(_combined_lines(spark, root))


def booking_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly booking customers, bookings and returning rates on Appointment Actual lines."""
    return kpis.booking_kpis(_combined_lines(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers by first-purchase month and months since."""
    return reports.cohort_retention(_combined_lines(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, first and last purchase and active months per customer and business."""
    return reports.customer_lifetime_value(_combined_lines(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores of shop customers as of the reporting date."""
    lines = ledger.shop_lines(shop.shop_ledger(_t(spark, root)))
    return reports.rfm_segments(reports.customer_lifetime_value(lines), REPORT_DATE)


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer across bookings and shop, told apart by phone."""
    t = _t(spark, root)
    return reports.customer_overview(_combined_lines(spark, root), t.patients, t.users)


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers active within one, three and twelve months, and those who lapsed, for every month.

    The extract's customers are kept by month; a later run reads only the
    lines of the newest stored month and after it."""
    monthly = activity.update_monthly_customers(_combined_lines(spark, root), _own_folder(spark, root, "customers"))
    return activity.rolling_active_customers(monthly)


# -------------------------------------------------------------------- feed

def order_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each shop order from the landed order documents."""
    return feed.order_feed_latest(_t(spark, root).order_documents)


def flat_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the order feed and publish the flat-lines table."""
    return sinks.publish(feed.flat_order_lines(_t(spark, root).order_documents), reports_dir(spark), "flat_order_lines")


def new_shop_customers(spark: SparkSession, root: str) -> DataFrame:
    """Flat order lines flagged with whether each is the customer's first."""
    return feed.new_shop_customers(feed.flat_order_lines(_t(spark, root).order_documents))


def _own_folder(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a lasting table that belongs to the extract under ``root``."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def followup_queue(spark: SparkSession, root: str) -> DataFrame:
    """Customers in the reminder queue of the extract under ``root``, after the reminders now due are appended to it.

    Each extract has one lasting queue table; orders already queued are not
    queued again.  A customer queued more than once is shown with the latest order."""
    lines = feed.flat_order_lines(_t(spark, root).order_documents)
    queue = _own_folder(spark, root, "queues/followup")
    while True:
        queued, batches = sinks.read_rows(spark, queue)
        due = materialize(feed.followup_queue(lines, REPORT_DATE, queued))
        if queued is not None and due.isEmpty() or sinks.append_rows(due, queue, batches):
            return dedupe(sinks.read_rows(spark, queue)[0], ["customer_key"], ["order_date", "order_id"], keep="last")


def followup_queue_daily(spark: SparkSession, root: str, first_day: dt.date = dt.date(2025, 1, 1), last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The reminder queue filled day by day over a period, with the day on which each order was queued.

    The rows of all days are appended as one batch, so a run that stops leaves
    the queue as it was; orders already queued are not queued again."""
    lines = feed.flat_order_lines(_t(spark, root).order_documents)
    queue = _own_folder(spark, root, "queues/followup-daily")
    while True:
        queued, batches = sinks.read_rows(spark, queue)
        due = materialize(feed.followups_between(lines, first_day, last_day, queued))
        if queued is not None and due.isEmpty() or sinks.append_rows(due, queue, batches):
            return sinks.read_rows(spark, queue)[0]


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the status history of every shop order; the same documents give the same history."""
    return sinks.publish(feed.order_status_history(_t(spark, root).order_documents), reports_dir(spark), "order_status_history")


def order_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing or different in the shop database or the order feed."""
    return feed.order_source_reconciliation(_t(spark, root))


def order_shipping_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their shipping cost lines from the shop tables, keeping
    orders without any (the landed documents carry no shipping lines)."""
    t = _t(spark, root)
    return shop.order_shipping_lines(t)


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pharmacy products from the saved listing pages."""
    return catalogue.product_catalogue(spark.read.parquet(f"{root}/product_pages.parquet"))


def clinic_specialties(spark: SparkSession, root: str) -> DataFrame:
    """One primary specialty per clinic: the first listed, where a clinic has several."""
    listed = spark.read.parquet(f"{root}/clinic_specialty.parquet")
    first = listed.where("is_primary = 1").groupBy("clinic_id").agg(F.min(F.struct("id", "specialty_id")).alias("first")) \
        .select("clinic_id", "first.specialty_id", F.lit(1).alias("is_primary"))
    names = listed.groupBy(F.col("specialty_id").alias("id")).agg(F.max("name_vi").alias("name_vi"), F.max("name_en").alias("name_en"))
    return providers.clinic_specialties(_t(spark, root).clinics, first, names)


def appointments_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Appointment facts with the primary specialty of their clinic."""
    return providers.appointments_by_specialty(appointment_facts(spark, root), clinic_specialties(spark, root))


def _people(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Doctors, clinic staff and the links between them and their clinics."""
    people = spark.read.parquet(f"{root}/practitioners.parquet")
    return (people.where("kind = 'doctor'"), people.where("kind = 'admin'").withColumn("type", F.lit("secretary")),
            spark.read.parquet(f"{root}/practitioner_links.parquet"))


def practitioner_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clinic staff and owner doctors with the appointments they accepted and added."""
    t = _t(spark, root)
    doctors, admins, links = _people(spark, root)
    return providers.practitioner_activity(
        t.clinics, admins.select("id", "user_id", "display_name"),
        links.where("kind = 'admin_clinic'").select("admin_id", "clinic_id", "role"),
        doctors.select("id", "user_id", "display_name"),
        links.where("kind = 'doctor_clinic'").select("doctor_id", "clinic_id", "role"), t.users, t.event_logs)


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Census of active managers, secretaries, doctors and clinics."""
    t = _t(spark, root)
    doctors, admins, links = _people(spark, root)
    return providers.active_accounts(
        doctors, admins.select("id", "user_id", "display_name", "type"),
        links.where("kind = 'admin_clinic'").select("admin_id", "clinic_id", "status", "updated_at"),
        links.where("kind = 'admin_doctor'").select("admin_id", "doctor_id", "status", "updated_at"),
        t.clinics, t.users, links.where("kind = 'activation'").select("doctor_id", "clinic_id", "updated_at"))


def weekly_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Bookable slots per weekday and week of each doctor at each clinic."""
    t = _t(spark, root)
    doctors, _, links = _people(spark, root)
    return providers.weekly_capacity(
        doctors, links.where("kind = 'doctor_clinic'").select("doctor_id", "clinic_id", "role"), t.clinics, t.users,
        doctors.select(F.col("id").alias("doctor_id"), *cfg.SCHEDULE_DAYS), TEST_NAMES, TEST_NAMES)


def doctor_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """How much of each doctor's bookable time is booked per month."""
    return providers.doctor_utilisation(_people(spark, root)[0], _t(spark, root).appointments)


# Names of test and demo doctors and clinics, as LIKE patterns.
TEST_NAMES = ["%test%", "%demo%"]


# ----------------------------------------------------------------- quality

def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Dangling-id counts per relation; the dangling rows go to quarantine tables."""
    t = _t(spark, root)
    dangling = {name: sinks.publish(rows, reports_dir(spark) + "/quarantine", name.replace(".", "__"), named=False)
                for name, rows in quality.dangling_quarantine(t).items()}
    return quality.dangling_references(t, dangling)


def invoice_detail_validation(spark: SparkSession, root: str) -> DataFrame:
    """Payload verdicts; invoices not ok are published to a quarantine table."""
    t = _t(spark, root)
    verdicts = sinks.publish(quality.invoice_detail_validation(t.invoices), reports_dir(spark), "invoice_detail_validation")
    bad = t.invoices.join(verdicts.where(F.col("verdict") != "ok").select(F.col("invoice_id").alias("id"), "verdict"), "id")
    sinks.publish(bad, reports_dir(spark) + "/quarantine", "invoices", named=False)
    return verdicts


def status_change_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Status changes in the audit log that cannot follow from the change before."""
    return quality.status_change_breaks(_t(spark, root).event_logs)


def phone_countries(spark: SparkSession, root: str) -> DataFrame:
    """Users, patients and bookings per country calling code."""
    t = _t(spark, root)
    return reports.phone_countries(t.users, t.patients, t.appointments)


# --------------------------------------------------------------- identity

def customer_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Shop orders linked into customer identities by shared phone keys or e-mails."""
    return identity.customer_identity_graph(shop.shop_orders(_t(spark, root)))


def patient_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Patient records joined into persons by shared accounts or phone keys."""
    t = _t(spark, root)
    return identity.patient_identity_graph(t.patients, t.users)


# ----------------------------------------------------------------- models

def no_show_risk(spark: SparkSession, root: str) -> DataFrame:
    """Learned no-show probability of confirmed bookings created after the training cut-off."""
    t = _t(spark, root)
    return models.no_show_risk(t.appointments, t.patients)


def gender_from_name(spark: SparkSession, root: str) -> DataFrame:
    """Predicted gender per normalized name, to fill the hand-kept gender lookup."""
    return models.gender_from_name(_t(spark, root).patients)


# -------------------------------------------------------------- streaming

def order_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every shop order, maintained as a restartable stream."""
    return feeds.run_feed(spark, "order_feed", _t(spark, root).path("order_documents"))


def appointment_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each appointment's last status-change event, maintained as a stream."""
    return feeds.run_feed(spark, "appointment_status", _t(spark, root).path("event_logs"))


def invoice_daily_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid invoice totals, maintained as a stream; late invoices fold into their day."""
    return feeds.run_feed(spark, "invoice_daily_totals", _t(spark, root).path("invoices"))


def monthly_bookings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and confirmed bookings per clinic and month, maintained as a stream."""
    return feeds.run_feed(spark, "monthly_bookings", _t(spark, root).path("appointments"))


def unanswered_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Booking requests that no clinic answered within a day, maintained from two streams."""
    t = _t(spark, root)
    return feeds.run_unanswered_requests(spark, t.path("appointments"), t.path("event_logs"), t.users)


# ---------------------------------------------------------------- refresh

def raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stage whole copies of every source table and count them back."""
    from carebook.plans.refresh import raw_snapshot as stage

    return stage(_t(spark, root), run_dir(spark, "raw_snapshot"), SOURCE_TABLES)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish all ledgers and reports; one row per report with its row count."""
    from carebook.plans.refresh import nightly_refresh as refresh

    return refresh(_t(spark, root), reports_dir(spark))
