"""Monthly KPIs over the combined ledger: users, orders, providers, repeat
and new users, revenue, averages and retention.

Every measure is a grouped aggregate on month (distinct counts run as a
(month, key) de-duplication first, so they are distributed); retention joins
distinct (customer, month) pairs with themselves shifted by k months.  The
calendar is dense from the first to the last month present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.operators.aggregates import active_before_counts, active_lag_counts, dense_months, month_of
from carebook.session import materialize

KPI_COLUMNS = [
    "month", "paying_users", "orders", "active_doctors", "active_clinics", "repeat_users", "repeat_orders",
    "new_users", "repeat_user_share", "new_user_share", "revenue", "revenue_per_user", "revenue_per_order",
    "orders_per_user", "m1_retention", "m3_retention",
]


def _ratio(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _activity(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull()).select("customer_id", "month").distinct()


def monthly_kpis(ledger: DataFrame, warmup: int = 3, lags: tuple[int, int] = (1, 3),
                 checkpoint_input: bool = True) -> DataFrame:
    """Sixteen monthly measures on ledger lines whose type_report contains 'Actual'.

    ``repeat_users`` counts each customer once, in the month of their latest
    line, by that line's repeat flag.  Rows must come from the combined
    ledger, whose flags are set over all lines of a customer.  Retention over k months is the share
    of this month's paying users also active exactly k months before; the
    first ``warmup`` months report 0.  The narrowed input feeds several
    branches, so it is checkpointed once unless ``checkpoint_input`` is False
    (for a ledger that is already a published table).
    """
    rows = ledger.where(F.col("type_report").contains("Actual")).select(
        month_of("create_date").alias("month"), "customer_id", "order_id", "doctor_id", "clinic_id", "repeat_user",
        "order_total")
    rows = materialize(rows) if checkpoint_input else rows
    base = rows.groupBy("month").agg(
        F.count_distinct("customer_id").alias("paying_users"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("doctor_id").alias("active_doctors"),
        F.count_distinct("clinic_id").alias("active_clinics"),
        F.count_distinct(F.when(F.col("repeat_user") == 1, F.col("order_id"))).alias("repeat_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("revenue"))
    # A customer's latest line is a repeat line unless it is their only line
    # here and also their first line overall, so the latest month, a count
    # and the flag of a single line decide it without ordering lines.
    per_customer = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("month").alias("month"), F.count(F.lit(1)).alias("__n"), F.max("repeat_user").alias("__r"))
    latest = per_customer.groupBy("month").agg(
        F.sum(F.when(F.col("__n") > 1, F.lit(1)).otherwise(F.col("__r"))).cast("bigint").alias("repeat_users"))
    ret = active_lag_counts(_activity(rows), "customer_id", "month", list(lags))
    monthly = base.join(latest, "month", "left").join(ret.drop("active"), "month", "left")
    zeros = {c: 0 for c in ["paying_users", "orders", "active_doctors", "active_clinics", "repeat_orders",
                            "repeat_users", f"retained_{lags[0]}", f"retained_{lags[1]}"]}
    zeros["revenue"] = 0
    dense = dense_months(materialize(monthly), "month", zeros)
    first = dense.agg(F.min("month").alias("__m0")).withColumn("__one", F.lit(1))
    dense = (dense.withColumn("__one", F.lit(1)).join(F.broadcast(first), "__one")
             .withColumn("__age", F.months_between("month", "__m0").cast("int")).drop("__one", "__m0"))
    dense = dense.withColumn("new_users", F.col("paying_users") - F.col("repeat_users"))
    warm = F.col("__age") < warmup
    return dense.select(
        "month", "paying_users", "orders", "active_doctors", "active_clinics", "repeat_users", "repeat_orders",
        "new_users", _ratio("repeat_users", "paying_users").alias("repeat_user_share"),
        _ratio("new_users", "paying_users").alias("new_user_share"), "revenue",
        _ratio("revenue", "paying_users").alias("revenue_per_user"),
        _ratio("revenue", "orders").alias("revenue_per_order"),
        _ratio("orders", "paying_users").alias("orders_per_user"),
        F.when(warm, F.lit(0.0)).otherwise(_ratio(f"retained_{lags[0]}", "paying_users")).alias("m1_retention"),
        F.when(warm, F.lit(0.0)).otherwise(_ratio(f"retained_{lags[1]}", "paying_users")).alias("m3_retention"))


def monthly_kpi_summary(kpis: DataFrame) -> DataFrame:
    """The four-measure summary published beside the KPI table."""
    return kpis.select("month", "paying_users", "orders", "revenue", "m1_retention")


def segment_kpis(ledger: DataFrame, report_type: str, measure: str, checkpoint_input: bool = True) -> DataFrame:
    """Monthly customers, a volume measure and returning rates for one report type.

    ``measure`` is ``items`` (sum of quantities) or ``bookings`` (distinct
    orders).  Returning rates: share of the month's customers active the month
    before, and in any earlier month.
    """
    rows = ledger.where(F.col("type_report") == report_type).select(
        month_of("create_date").alias("month"), "customer_id", "order_id", "item_quantity")
    rows = materialize(rows) if checkpoint_input else rows
    if measure == "items":
        vol = F.coalesce(F.sum("item_quantity"), F.lit(0)).cast("decimal(38,2)").alias("items")
    else:
        vol = F.count_distinct("order_id").alias("bookings")
    name = "items" if measure == "items" else "bookings"
    base = rows.groupBy("month").agg(F.count_distinct("customer_id").alias("customers"), vol)
    act = _activity(rows)
    prev = active_lag_counts(act, "customer_id", "month", [1]).drop("active")
    anyb = active_before_counts(act, "customer_id", "month")
    monthly = base.join(prev, "month", "left").join(anyb, "month", "left")
    dense = dense_months(materialize(monthly), "month", {"customers": 0, name: 0, "retained_1": 0, "returning_any": 0})
    return dense.select(
        "month", "customers", name, _ratio(name, "customers").alias(f"{name}_per_customer"),
        _ratio("retained_1", "customers").alias("returning_prev_month"),
        _ratio("returning_any", "customers").alias("returning_all_time"))


def shop_kpis(ledger: DataFrame, checkpoint_input: bool = True) -> DataFrame:
    """Monthly shop measures on 'Cares Actual' lines."""
    return segment_kpis(ledger, "Cares Actual", "items", checkpoint_input)


def booking_kpis(ledger: DataFrame, checkpoint_input: bool = True) -> DataFrame:
    """Monthly booking measures on 'Appointment Actual' lines."""
    return segment_kpis(ledger, "Appointment Actual", "bookings", checkpoint_input)
