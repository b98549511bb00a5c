"""Payment mix, genders, product pairs and demand forecasts on a few made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carebook.plans import shop_analysis

LINES = ("order_id string, order_item_id bigint, coupon_code string, create_date timestamp_ntz, type_report string, product_id bigint, "
         "item_subtotal decimal(18,2), payment_method string, billing_last_name string, billing_first_name string")


def _lines(spark):
    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 9)
    sold = "Cares Actual"
    return spark.createDataFrame([
        ("W1", 11, "A", may, sold, 1, Decimal(100), "cod", "Le", "An"),
        ("W1", 11, "B", may, sold, 1, Decimal(100), "cod", "Le", "An"),  # a second coupon
        ("W1", 12, "A", may, sold, 2, None, "cod", "Le", "An"),
        ("W2", 21, None, may, sold, 1, Decimal(50), None, "Le", None),
        ("W3", 31, None, june, sold, 2, Decimal(70), "onepayus", "Ho", "Binh"),
        ("W3", 32, None, june, sold, 1, Decimal(30), "onepayus", "Ho", "Binh"),
        ("W3", 33, None, june, sold, None, Decimal(1), "onepayus", "Ho", "Binh"),
        ("W4", 41, None, june, "Cares Adjustment", 2, Decimal(9), "cod", "Le", "An"),
    ], LINES)


def test_payment_mix_counts_items_once(spark):
    got = {(r.month.month, r.label): (r.orders, r.amount, r.share) for r in shop_analysis.shop_payment_mix(_lines(spark)).collect()}
    assert got == {(5, "COD"): (1, 100, 0.5), (5, ""): (1, 50, 0.5), (6, "OnePay"): (1, 101, 1.0)}


def test_gender_by_first_and_last_word(spark):
    patients = spark.createDataFrame([(3, 1, "Le An"), (2, 2, " Le  Thi An "), (1, 3, "Le An"), (4, 1, "Binh"), (5, 1, " "), (6, 2, None)],
                                     "id bigint, gender int, display_name string")
    known = shop_analysis.known_genders(patients)
    assert {tuple(r) for r in known.collect()} == {("Le An", "Female"), ("Binh Binh", "Male")}
    got = {tuple(r) for r in shop_analysis.ledger_gender(_lines(spark), known).collect()}
    assert got == {("W1", "Le An", "Female"), ("W2", None, None), ("W3", "Ho Binh", None)}


def test_products_bought_together(spark):
    assert [tuple(r) for r in shop_analysis.products_bought_together(_lines(spark)).collect()] == [(1, 2, 2, 3, 2, 1.0)]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "product_id bigint, month date, quantity decimal(38,2)")


def test_forecasts_use_earlier_months_only(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(18)]
    steady = [(1, m, Decimal(10 + i % 2)) for i, m in enumerate(months)]
    rows = steady + [(2, months[16], Decimal(5)), (None, months[3], Decimal(5))]
    held_out, ahead = shop_analysis.demand_forecasts(_sales(spark, rows))
    got = held_out.collect()
    assert sorted((r.product_id, r.month) for r in got) == [(1, m) for m in months[15:]]
    assert all(abs(float(r.quantity) - r.forecast) <= 1 for r in got)
    changed = [(p, m, q * 9 if m in months[15:] else q) for p, m, q in rows]
    again = shop_analysis.demand_forecasts(_sales(spark, changed))[0].collect()
    assert {r.month: r.forecast for r in again} == {r.month: r.forecast for r in got}
    assert sorted((r.product_id, r.month) for r in ahead.collect()) == [
        (p, dt.date(2024, m, 1)) for p in (1, 2) for m in (7, 8, 9)]


def test_forecasts_of_short_and_empty_histories(spark):
    held_out, ahead = shop_analysis.demand_forecasts(_sales(spark, [(1, dt.date(2024, 12, 1), Decimal(4))]))
    assert held_out.collect() == []
    assert [(r.month, r.forecast) for r in ahead.orderBy("month").collect()] == [(dt.date(2025, m, 1), 4.0) for m in (1, 2, 3)]
    assert [df.count() for df in shop_analysis.demand_forecasts(_sales(spark, []))] == [0, 0]
