"""Who was active when: customers by month as bitmaps that can be merged.

Every customer has a number, and each month a set of bitmaps with one bit per
customer.  The union of months is the union of their bitmaps, so counts over any
span are exact without going back to ledger lines, and a new month costs only
its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.operators.aggregates import month_of, month_calendar
from carebook.operators.joins import new_rows
from carebook.operators.windows import with_row_index
from carebook.session import materialize
from carebook.sources import sinks

NUMBERS, BITMAPS = "customer_numbers", "monthly_customers"
BITMAP_TYPE = "month date, bucket bigint, customers binary"


def update_monthly_customers(lines: DataFrame, target: str) -> DataFrame:
    """Bring the monthly bitmaps under ``target`` up to date and return them: ``month, bucket, customers``.

    ``lines`` are combined ledger lines.  Months before the newest stored one
    are closed: their lines are not read again.  That month and later ones are
    built from all their lines.  A month whose lines name no customer is there
    with an empty bitmap.  If lines of a closed month changed, start with a
    new ``target``.
    """
    spark = lines.sparkSession
    stored = sorted(sinks.part_folders(spark, target, BITMAPS))
    if stored:
        lines = lines.where(F.col("create_date") >= F.lit(stored[-1].split("=")[1]).cast("timestamp_ntz"))
    active = materialize(lines.where(F.col("type_report").contains("Actual")).select("customer_id", month_of("create_date").alias("month")).distinct())
    while True:
        numbers, batches = sinks.read_rows(spark, f"{target}/{NUMBERS}")
        fresh = new_rows(active.where("customer_id is not null").select("customer_id").distinct(), numbers, ["customer_id"])
        known = 0 if numbers is None else numbers.agg(F.max("number")).first()[0] or 0
        numbered = with_row_index(fresh, ["customer_id"], "at").select("customer_id", (F.col("at") + known + 1).alias("number"))
        if numbers is not None and numbered.isEmpty() or sinks.append_rows(numbered, f"{target}/{NUMBERS}", batches):
            break
    numbers = sinks.read_rows(spark, f"{target}/{NUMBERS}")[0]
    # Lines without a customer join on their month, which is no customer's id.
    key = F.coalesce("customer_id", F.concat(F.lit("\u0000"), F.col("month").cast("string")))
    bits = active.withColumn("key", key).join(numbers.withColumnRenamed("customer_id", "key"), "key", "left").groupBy(
        "month", F.coalesce(F.bitmap_bucket_number("number"), F.lit(0)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))
    months = [r.month for r in active.select("month").distinct().collect()]
    sinks.publish_parts(bits, target, BITMAPS, "month", replaced=months)
    return sinks.read_parts(spark, target, BITMAPS, BITMAP_TYPE)


def rolling_active_customers(monthly: DataFrame) -> DataFrame:
    """Distinct customers of the one, three and twelve months that end with each month, and those who lapsed.

    ``monthly`` holds the bitmaps of :func:`update_monthly_customers`.  A
    customer lapses twelve months after the last month of activity."""
    ago = F.posexplode(F.sequence("month", F.add_months("month", 12), F.expr("interval 1 month"))).alias("ago", "until")
    spread = monthly.select("month", "bucket", "customers", ago)

    def count(until: int) -> F.Column:
        return F.bitmap_count(F.bitmap_or_agg(F.when(F.col("ago") <= until, F.col("customers")).otherwise(F.lit(b""))))
    per_bucket = spread.groupBy("until", "bucket").agg(count(0).alias("m1"), count(2).alias("m3"), count(11).alias("m12"), count(12).alias("m13"))
    counts = per_bucket.groupBy(F.col("until").alias("month")).agg(
        F.sum("m1").alias("active_1m"), F.sum("m3").alias("active_3m"), F.sum("m12").alias("active_12m"), F.sum(F.col("m13") - F.col("m12")).alias("lapsed"))
    zero = {c: 0 for c in ("active_1m", "active_3m", "active_12m", "lapsed")}
    return month_calendar(monthly).join(counts, "month", "left").fillna(zero)
