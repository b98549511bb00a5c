"""The combined line-level ledger of both businesses, with customer ids and
new/repeat user flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.functions.phones import phone_key
from carebook.operators.sets import union_aligned
from carebook.operators.windows import first_row_flag
from carebook.session import materialize

COMBINED_COLUMNS = [
    "order_id", "line_key", "source", "customer_id", "create_date", "type_report", "clinic_id", "doctor_id",
    "item_name", "item_quantity", "item_subtotal", "order_total", "new_user", "repeat_user",
]

# Total order of ledger lines: time, order, line number, shop item, then the
# line key, which separates a booking line repeated for two clinic clusters.
LINE_ORDER = ["create_date", "order_id", "line_no", "order_item_id", "line_key"]


def booking_lines(booking: DataFrame) -> DataFrame:
    """Booking ledger lines in the combined layout (needs ``doctor_id``)."""
    key = F.concat_ws(":", F.coalesce(F.col("line_no").cast("string"), F.lit("")),
                      F.coalesce(F.col("cluster_id").cast("string"), F.lit("")))
    return booking.select(
        "order_id", key.alias("line_key"), F.lit("Booking").alias("source"),
        F.col("patient_id").cast("string").alias("customer_id"), "create_date", "type_report", "clinic_id",
        "doctor_id", "item_name", "item_quantity", "item_subtotal", "order_total", "line_no")


def shop_lines(shop: DataFrame) -> DataFrame:
    """Shop ledger lines in the combined layout; the customer is the billing phone key."""
    key = F.concat_ws(":", F.col("order_item_id").cast("string"), F.coalesce(F.col("coupon_code"), F.lit("")))
    return shop.select(
        "order_id", key.alias("line_key"), F.lit("Shop").alias("source"),
        phone_key(F.col("billing_phone")).alias("customer_id"), "create_date", "type_report", "item_name",
        "item_quantity", "item_subtotal", "order_total", "order_item_id")


def combined_lines(booking: DataFrame, shop: DataFrame) -> DataFrame:
    """Both ledgers' lines in the combined layout, without the new/repeat
    flags: the input of reports that only need customers, orders and amounts."""
    lines = union_aligned(booking_lines(booking), shop_lines(shop))
    return lines.select(*[c for c in COMBINED_COLUMNS if c not in ("new_user", "repeat_user")])


def combined_ledger(booking: DataFrame, shop: DataFrame) -> DataFrame:
    """Union of the two ledgers with per-line new/repeat flags.

    Lines are ordered by ``LINE_ORDER``.  Per customer (a NULL id is one
    customer per source) the first line has ``new_user`` 1 and every later
    line ``repeat_user`` 1, so a first order with two lines has one repeat
    line.  The flag is found with a grouped ``min`` and a join back, which
    tolerates a customer key that holds a large share of all lines.  The
    lines are written once for both.
    """
    lines = materialize(union_aligned(booking_lines(booking), shop_lines(shop)))
    group = F.coalesce(F.col("customer_id"), F.concat(F.lit("\u0000"), F.col("source")))
    flagged = first_row_flag(lines, group, LINE_ORDER, "__first")
    return flagged.select(
        *[c for c in COMBINED_COLUMNS if c not in ("new_user", "repeat_user")],
        F.col("__first").cast("int").alias("new_user"), (~F.col("__first")).cast("int").alias("repeat_user"))
