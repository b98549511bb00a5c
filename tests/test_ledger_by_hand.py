"""Combined ledger flags and monthly KPIs worked out by hand for a few made-up lines:
a first order with two lines, a missing customer, a clinic in two clusters and an empty month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carebook.plans import kpis, ledger

JAN, MARCH, APRIL = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 8), dt.datetime(2024, 4, 1)


def _combined(spark):
    actual = "Appointment Actual"
    booking = spark.createDataFrame([
        ("A1", 1, None, 7, JAN, actual, 20, 30, Decimal(100)),
        ("A1", 2, None, 7, JAN, actual, 20, 30, Decimal(100)),
        ("A2", 1, None, 7, MARCH, actual, 20, None, Decimal(60)),
        ("A3", 1, 1, None, JAN, actual, 21, 30, Decimal(40)),
        ("A3", 1, 2, None, JAN, actual, 21, 30, Decimal(40)),
        ("A4", 1, None, 7, APRIL, "Appointment Adjustment", 20, 30, Decimal(5)),
    ], "order_id string, line_no int, cluster_id bigint, patient_id bigint, create_date timestamp_ntz, type_report string, clinic_id bigint, "
       "doctor_id bigint, order_total decimal(18,2)").selectExpr(
        "*", "'visit' item_name", "cast(1 as decimal(18,2)) item_quantity", "order_total item_subtotal")
    shop = spark.createDataFrame([("W1", 11, None, "0912345678", MARCH, "Cares Actual", Decimal(50))],
                                 "order_id string, order_item_id bigint, coupon_code string, billing_phone string, create_date timestamp_ntz, "
                                 "type_report string, order_total decimal(18,2)").selectExpr(
        "*", "'test kit' item_name", "cast(1 as decimal(18,2)) item_quantity", "order_total item_subtotal")
    return ledger.combined_ledger(booking, shop)


def test_only_the_first_line_of_a_customer_is_new(spark):
    got = {(r.order_id, r.line_key): (r.customer_id, r.new_user, r.repeat_user) for r in _combined(spark).collect()}
    assert got == {
        ("A1", "1:"): ("7", 1, 0), ("A1", "2:"): ("7", 0, 1), ("A2", "1:"): ("7", 0, 1), ("A4", "1:"): ("7", 0, 1),
        ("A3", "1:1"): (None, 1, 0), ("A3", "1:2"): (None, 0, 1), ("W1", "11:"): ("(+84)912345678", 1, 0)}


def test_monthly_kpis(spark):
    names = ["paying_users", "orders", "active_doctors", "active_clinics", "repeat_users", "repeat_orders", "new_users", "revenue",
             "revenue_per_order", "m1_retention"]
    got = {r.month.month: tuple(r[n] for n in names) for r in kpis.monthly_kpis(_combined(spark)).collect()}
    assert got == {1: (1, 2, 1, 2, 0, 2, 1, 280, 140.0, 0.0), 2: (0, 0, 0, 0, 0, 0, 0, 0, None, 0.0),
                   3: (2, 2, 0, 1, 1, 1, 1, 110, 55.0, 0.0)}


def test_segment_kpis(spark):
    lines = _combined(spark)
    assert [(r.month.month, r.customers, r["items"]) for r in kpis.shop_kpis(lines).collect()] == [(3, 1, 1)]
    got = [(r.month.month, r.customers, r.bookings, r.returning_prev_month, r.returning_all_time)
           for r in kpis.booking_kpis(lines).orderBy("month").collect()]
    assert got == [(1, 1, 2, 0.0, 0.0), (2, 0, 0, None, None), (3, 1, 1, 0.0, 1.0)]
