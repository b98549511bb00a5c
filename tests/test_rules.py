"""Business rules on small hand-built rows, odd rows included. All names,
phone numbers and e-mail addresses below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carebook.functions.phones import feed_customer_key, phone_key, calling_code
from carebook.plans import booking, shop
from carebook.plans.booking import ledger_payment_label, rollup_payment_label, booking_report_type
from carebook.sources.tables import Tables

TS = dt.datetime(2024, 5, 1, 9, 30)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


@pytest.mark.parametrize("raw,key,code", [
    ("0912 345 678", "(+84)912345678", "84"),
    ("+84 912.345.678", "(+84)912345678", "84"),
    ("84-912-345-678", "(+84)912345678", "84"),
    ("912345678", "(+84)912345678", "84"),
    ("(1) 415 555 0100 2", "(+1)41555501002", "1"),
    ("+44 20 7946 0958 1", "(+44)20794609581", "44"),
    ("không có", None, None),
    ("", None, None),
    (None, None, None),
    ("12345", None, None),
])
def test_phone_key(spark, raw, key, code):
    row = _one_col(spark, [raw]).select(phone_key("v").alias("k"), calling_code("v").alias("c")).first()
    assert (row.k, row.c) == (key, code)


def test_feed_customer_key(spark):
    addr = "first_name string, last_name string, company string, email string, phone string"
    rows = [
        (("An", "Le", None, "a@x.test", "0912345678"), None),               # billing phone, leading 0
        ((" An", "Le", None, None, "0912 345 678"), None),                  # spaces split the run: name
        (("An", "Le", None, None, "912345678"), None),                      # short: 84 prefixed
        (("An", "Le", None, None, None), ("B", "C", None, None, "447700900123")),  # shipping fallback, 44
        (("An", "Le", None, None, "55 12 345"), None),                      # no run: name fallback
        (("An", None, None, None, None), None),                             # name part missing: NULL
    ]
    df = spark.createDataFrame(rows, f"billing struct<{addr}>, shipping struct<{addr}>")
    got = [r.k for r in df.select(feed_customer_key("billing", "shipping", F.col("billing.last_name"),
                                                    F.col("billing.first_name")).alias("k")).collect()]
    assert got == ["(+84)912345678", "LE  AN", "(+84)912345678", "(+44)7700900123", "LE AN", None]


def test_payment_labels(spark):
    codes = ["momo", "zalopay_cc", "internet_banking", "onepayvn", "local_banking", "mpp_guaranteed", "cod", None]
    df = _one_col(spark, codes)
    got = df.select(rollup_payment_label(F.col("v")).alias("r"), ledger_payment_label(F.col("v")).alias("l")).collect()
    assert [r.r for r in got] == ["Momo", "Zalopay", "internet_banking", "onepayvn", "Bank transfer", "Bank transfer",
                                  "cod", "No info"]
    assert [r.l for r in got] == ["Momo", "Zalopay", "Zalopay", "Onepay", "Bank Transfer", "MPP", "cod", "At Clinic"]


def test_booking_report_type(spark):
    rows = [(None, 1, "Confirmed"), (299, 615, "Confirmed"), (299, 684, "Auto rejected"), (299, 760, "Unconfirmed"),
            (299, 9, "Confirmed"), (5, 684, "Doctor rejected")]
    df = spark.createDataFrame(rows, "cluster bigint, clinic bigint, st string")
    got = [r.t for r in df.select(booking_report_type(F.col("cluster"), F.col("clinic"), F.col("st")).alias("t")).collect()]
    assert got == ["Appointment Actual", "None Actual", "Cares Actual", "Cares Adjustment", None, "Appointment Adjustment"]


def _tables(spark, **frames):
    return Tables(spark, "/nonexistent", overrides=frames)


EVENT_SCHEMA = ("id bigint, data_id bigint, created_by bigint, updated_at timestamp_ntz, table_name string, "
                "action string, sub_action string, data_changed string")


def test_request_status_rules(spark):
    appts = spark.createDataFrame([
        (1, "approve", "1", None), (2, "approve", None, None), (3, "request", None, None),
        (4, "reject", None, None), (5, "reject", None, None), (6, "reject", None, None),
        (7, "reject", None, "x auto_rejected"), (8, "reject", None, None), (9, "done", "0", None),
        (10, "reject", None, "AUTO_REJECTED"),
    ], "id bigint, status string, is_show string, memo string")
    ev = lambda i, a, by, orig, ch: (i, a, by, TS, "appointments", "update", "changed_status",
                                     f'{{"status": {{"original": "{orig}", "changes": "{ch}"}}}}')
    events = spark.createDataFrame([
        ev(100, 4, 500, "request", "reject"),      # patient cancels before confirmation
        ev(101, 5, 501, "approve", "reject"),      # doctor cancels after confirmation
        ev(102, 6, 500, "approve", "reject"),      # patient cancels after confirmation
        ev(103, 7, 500, "on-hold", "reject"),      # patient cancel, memo marks auto reject
        ev(90, 8, 500, "request", "reject"),       # older event of appointment 8 ...
        (104, 8, 501, TS, "appointments", "update", "changed_status", "{'status': None}"),  # ... newest is malformed
        ev(105, 10, 500, "request", "reject"),     # mark in another case does not count
    ], EVENT_SCHEMA)
    users = spark.createDataFrame([(500, "patient_guest"), (501, "doctor")], "id bigint, type string")
    t = _tables(spark, appointments=appts, event_logs=events, users=users)
    got = {r.appointment_id: (r.request_status, r.show_status) for r in booking.appointment_status(t).collect()}
    assert got == {
        1: ("Confirmed", "Show"), 2: ("Confirmed", "Pending"), 3: ("Unconfirmed", None),
        4: ("Patient cancelled (before confirmed)", None), 5: ("Doctor cancelled", None),
        6: ("Patient cancelled (after confirmed)", None), 7: ("Auto rejected", None),
        8: ("Doctor rejected", None), 9: ("done", None), 10: ("Patient cancelled (before confirmed)", None),
    }


def test_invoice_item_shapes(spark):
    inv = spark.createDataFrame([
        (1, 10, '{"items": {"services": [{"id": 7, "name": "A", "price": "100.5", "quantity": 2, "service_type": "at_home"},'
                '{"id": "8", "name": "B", "price": 50, "quantity": "x"}]}}'),
        (2, 10, '{"items": {"sale_services": [{"id": 9, "name": "C", "price": 10, "quantity": 1}]}}'),
        (3, 11, '{"items": {"services": {"extra": {"name": "Fee", "price": 30000}}}}'),
        (4, 11, '{"items": {"services": []}}'),
        (5, 11, "null"), (6, 11, None), (7, 11, "{'items': None}"), (8, 11, '{"items": {"services": [{"id": 1'),
    ], "id bigint, appointment_id bigint, item_detail string").select(
        "*", F.lit("appointment").alias("type"), F.lit("success").alias("status"), F.lit(None).cast("string").alias("payment_method"))
    got = sorted((r.invoice_id, r.line_no, r.item_id, r.item_name, r.price, r.quantity, r.subtotal)
                 for r in booking.invoice_items(inv).collect())
    assert got == [
        (1, 0, 7, "A", Decimal("100.50"), Decimal("2.00"), Decimal("201.00")),
        (1, 1, 8, "B", Decimal("50.00"), None, None),
        (2, 0, 9, "C", Decimal("10.00"), Decimal("1.00"), Decimal("10.00")),
        (3, 0, 0, "Fee", Decimal("30000.00"), Decimal("1.00"), Decimal("30000.00")),
    ]


def test_coupon_code_resolution_and_distinct_codes(spark):
    posts = spark.createDataFrame([
        (1, 0, TS, TS, "shop_order", "wc-completed", "o", None),
        (700, 0, dt.datetime(2023, 1, 1), TS, "shop_coupon", "publish", "SALE", None),
        (701, 0, dt.datetime(2024, 1, 1), TS, "shop_coupon", "publish", "SALE", None),   # newest SALE wins
        (702, 0, dt.datetime(2025, 1, 1), TS, "shop_coupon", "draft", "SALE", None),     # not published
        (703, 0, dt.datetime(2024, 1, 1), TS, "shop_coupon", "publish", "sale", None),   # other case, other code
    ], "ID bigint, post_parent bigint, post_date timestamp_ntz, post_modified timestamp_ntz, post_type string, "
       "post_status string, post_title string, post_excerpt string")
    meta = spark.createDataFrame([
        (1, 1, "_billing_phone", "0912345678"), (2, 1, "_billing_first_name", "An"),
        (3, 700, "discount_type", "percent"), (4, 700, "coupon_amount", "50"),
        (5, 701, "discount_type", "percent"), (6, 701, "coupon_amount", "10"),
        (7, 702, "discount_type", "fixed_cart"), (8, 702, "coupon_amount", "99"),
        (9, 703, "discount_type", "fixed_cart"), (10, 703, "coupon_amount", "5"),
    ], "meta_id bigint, post_id bigint, meta_key string, meta_value string")
    items = spark.createDataFrame([
        (10, 1, "Test kit", "line_item"), (11, 1, "SALE", "coupon"), (12, 1, "SALE", "coupon"), (13, 1, "sale", "coupon"),
    ], "order_item_id bigint, order_id bigint, order_item_name string, order_item_type string")
    itemmeta = spark.createDataFrame([
        (1, 10, "_qty", "2"), (2, 10, "_line_subtotal", "100"), (3, 10, "_product_id", "5"),
    ], "meta_id bigint, order_item_id bigint, meta_key string, meta_value string")
    t = _tables(spark, wp_posts=posts, wp_postmeta=meta, wp_woocommerce_order_items=items,
                wp_woocommerce_order_itemmeta=itemmeta)
    got = {r.coupon_code: (r.discount_total, r.order_total, r.item_unit_price) for r in shop.shop_ledger(t).collect()}
    assert got == {"SALE": (Decimal("10.00"), Decimal("90.00"), Decimal("50.00")),
                   "sale": (Decimal("5.00"), Decimal("95.00"), Decimal("50.00"))}


def test_period_presets():
    from carebook.plans.reports import period_bounds
    d = dt.date
    as_of = d(2024, 5, 15)  # a Wednesday
    want = {
        "yesterday": (d(2024, 5, 14), None), "last_3_days": (d(2024, 5, 13), None),
        "this_week": (d(2024, 5, 13), None), "last_week": (d(2024, 5, 6), None),
        "this_month": (d(2024, 5, 1), None), "last_month": (d(2024, 4, 1), None),
        "last_3_months": (d(2024, 3, 1), None), "last_6_months": (d(2023, 12, 1), None),
        "this_year": (d(2024, 1, 1), None), "last_year": (d(2023, 1, 1), None),
        "yesterday_only": (d(2024, 5, 14), d(2024, 5, 15)), "last_week_only": (d(2024, 5, 6), d(2024, 5, 13)),
        "last_month_only": (d(2024, 4, 1), d(2024, 5, 1)), "last_year_only": (d(2023, 1, 1), d(2024, 1, 1)),
        "all": (None, None),
    }
    assert {p: period_bounds(p, as_of) for p in want} == want
    assert period_bounds("custom", as_of, d(2024, 2, 1), d(2024, 2, 29)) == (d(2024, 2, 1), d(2024, 3, 1))
