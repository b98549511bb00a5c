"""What shop orders tell beyond the ledger: how customers pay, who they are,
which products go together and how much of each will sell next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook import config as cfg
from carebook.functions.phones import phone_key
from carebook.functions.text import composed, recode, strip_ws
from carebook.operators.aggregates import month_of
from carebook.operators.joins import apply_mapping, new_rows, similar_texts
from carebook.operators.windows import nearest_values
from carebook.session import materialize

SUM = "decimal(38,2)"
ACTUAL = "Cares Actual"


def shop_payment_mix(lines: DataFrame) -> DataFrame:
    """Sold orders and their value per month and payment label, with the
    label's share of the month's orders.

    ``lines`` are shop ledger lines with the order's ``payment_method``.  An
    order item listed once per coupon counts once."""
    items = lines.where(F.col("type_report") == ACTUAL).groupBy("order_item_id").agg(
        F.min(F.struct("order_id", "create_date", "payment_method", "item_subtotal")).alias("i")).select("i.*")
    label = recode("payment_method", cfg.SHOP_PAYMENT_LABELS, cfg.SHOP_PAYMENT_NULL)
    g = items.groupBy(month_of("create_date").alias("month"), label.alias("label")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("item_subtotal"), F.lit(0)).cast(SUM).alias("amount"))
    return g.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("month")))


def known_genders(patients: DataFrame) -> DataFrame:
    """First and last word of each patient name with a known gender; the
    patient with the lowest id decides a repeated name."""
    words = F.split(strip_ws("display_name"), r"\s+")
    named = patients.where(F.col("gender").isin(1, 2) & (strip_ws("display_name") != "")).select(
        "id", F.concat(F.get(words, F.lit(0)), F.lit(" "), F.element_at(words, -1)).alias("name"),
        F.when(F.col("gender") == 1, F.lit("Male")).otherwise(F.lit("Female")).alias("gender"))
    return named.groupBy("name").agg(F.min_by("gender", "id").alias("gender"))


def ledger_gender(lines: DataFrame, genders: DataFrame) -> DataFrame:
    """Billing name and gender of every sold order; NULL where the name is
    missing or not in ``genders`` (name, gender).

    ``lines`` are shop ledger lines with the order's billing names.  Orders
    without a name join on their own id, which no name equals, so that they
    do not meet in one task."""
    name = strip_ws(F.concat("billing_last_name", F.lit(" "), "billing_first_name"))
    orders = lines.where(F.col("type_report") == ACTUAL).select("order_id", name.alias("booked_for")).distinct()
    key = F.coalesce("booked_for", F.concat(F.lit("\u0000"), "order_id"))
    return orders.join(genders, key == genders["name"], "left").select("order_id", "booked_for", "gender")


def gender_name_suggestions(ledger_names: DataFrame, genders: DataFrame) -> DataFrame:
    """For names without a gender, the most similar listed names, at most two letters away.

    ``ledger_names`` are the rows of :func:`ledger_gender`.  Names are compared
    in lower case, with single spaces and composed letters.  All listed names
    at the smallest distance are given; a name with none that near has one row
    without a suggestion.
    """
    def plain(name: str) -> Column:
        return strip_ws(F.regexp_replace(F.lower(composed(F.col(name))), r"\s+", " "))
    unknown = materialize(ledger_names.where("gender is null and booked_for is not null").select("booked_for").distinct().withColumn("plain", plain("booked_for")))
    known = materialize(genders.select(F.col("name").alias("known_name"), "gender", plain("name").alias("plain")))
    pairs = materialize(similar_texts(unknown, known, "plain"))
    nearest = pairs.groupBy("left").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["left", "distance"]).select("left", F.col("right").alias("plain"), "distance").join(known, "plain").drop("plain")
    return unknown.join(best.withColumnRenamed("left", "plain"), "plain", "left").select("booked_for", "known_name", "gender", "distance")


def delivery_addresses(orders: DataFrame) -> DataFrame:
    """Delivery address of every shop order, taken from the customer's nearest order that has one where it is missing.

    The nearest earlier order counts, else the nearest later one; a customer
    is a billing phone.  Address and city always come from the same order.
    """
    own = strip_ws("shipping_address_1") != ""
    placed = orders.where(F.col("post_type") == "shop_order").select(
        "order_id", "created_at", phone_key("billing_phone").alias("customer"), F.col("shipping_city").alias("own_city"),
        F.when(own, F.struct("order_id", F.col("shipping_address_1").alias("address"), F.col("shipping_city").alias("city"))).alias("own"))
    near = nearest_values(placed, "customer", ["created_at", "order_id"], F.col("own"), "earlier", "later")
    found = F.coalesce("own", "earlier", "later")
    return near.select("order_id", found["order_id"].alias("address_order_id"), found["address"].alias("address"),
                       F.when(found.isNotNull(), found["city"]).otherwise(F.col("own_city")).alias("city"))


def item_group_sales(lines: DataFrame, products: DataFrame, groups: DataFrame) -> DataFrame:
    """Sales per month and item group; NULL for items whose English name is not listed.

    ``groups`` is the hand-kept list (``item_name, item_group``).  An item goes
    by the English name of its product, else by its name on the order; an order
    item listed once per coupon counts once."""
    items = lines.where(F.col("type_report") == ACTUAL).groupBy("order_item_id").agg(
        F.min(F.struct("create_date", "product_id", "item_name", "item_quantity", "item_subtotal")).alias("i")).select("i.*")
    english = products.select("product_id", "name_en")
    named = items.join(english, "product_id", "left").withColumn("item_name", F.coalesce("name_en", "item_name"))
    return apply_mapping(named, groups, "item_name", "item_group").groupBy(month_of("create_date").alias("month"), "item_group").agg(
        F.count_distinct("item_name").alias("items"), F.coalesce(F.sum("item_quantity"), F.lit(0)).cast(SUM).alias("quantity"),
        F.coalesce(F.sum("item_subtotal"), F.lit(0)).cast(SUM).alias("revenue"))


def unlisted_items(lines: DataFrame, products: DataFrame, groups: DataFrame) -> DataFrame:
    """English names of sold items that have no group yet, for whoever keeps the list."""
    sold = lines.where(F.col("type_report") == ACTUAL).select("product_id", "item_name").distinct()
    named = sold.join(products.select("product_id", "name_en"), "product_id", "left").select(F.coalesce("name_en", "item_name").alias("item_name")).distinct()
    return new_rows(named.where("item_name is not null"), groups, ["item_name"])


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of both and the lift.

    Equal baskets are counted before they are taken apart into pairs, so the
    pairs grow with the kinds of basket, not with the orders."""
    sold = lines.where((F.col("type_report") == ACTUAL) & F.col("product_id").isNotNull())
    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    kinds = materialize(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    single = kinds.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("orders"))
    pairs = (kinds.where(F.size("products") > 1).select(F.explode("products").alias("product_a"), "products", "n")
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders")))
    everything = kinds.agg(F.sum("n").alias("baskets")).withColumn("one", F.lit(1))
    x = (pairs.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
         .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
         .withColumn("one", F.lit(1)).join(F.broadcast(everything), "one"))
    lift = F.col("orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return x.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


# ------------------------------------------------------------------- demand

HORIZON = 3
# Ways to guess a month from those before it: mean or median of the last months.
GUESSES = [("mean", 1), ("mean", 3), ("mean", 6), ("mean", 12), ("median", 3), ("median", 6), ("median", 12)]


def _guess(how: str, window: int, known: int) -> Column:
    """Quantity of a coming month by one way, from the first ``known`` months of ``series``."""
    n = min(window, known)
    last = F.slice("series", known - n + 1, n)
    if how == "mean":
        return F.aggregate(last, F.lit(0.0), lambda a, b: a + b) / n
    ordered = F.array_sort(last)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def _add_months(month: dt.date, n: int) -> dt.date:
    years, m = divmod(month.month - 1 + n, 12)
    return dt.date(month.year + years, m + 1, 1)


def demand_forecasts(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly quantity forecasts per product, from ``sales`` (product_id, month, quantity).

    Returns two tables: the last three months with what was sold and what the
    months before them would have forecast, and the forecasts of the three
    months after the data.  All products share one way to guess: the one
    with the smallest absolute error over up to nine months before the
    period that is forecast.  A month without sales counts 0; products never
    sold before the period have no forecast.
    """
    sales = materialize(sales.where(F.col("product_id").isNotNull()).select("product_id", "month", "quantity"))
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = span["first"] or dt.date(1970, 1, 1), span["last"] or dt.date(1970, 1, 1)
    total = (last.year - first.year) * 12 + last.month - first.month + 1
    calendar = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    sold = F.map_from_entries(F.collect_list(F.struct("month", F.col("quantity").cast("double").alias("q"))))
    series = sales.groupBy("product_id").agg(sold.alias("sold"), F.min("month").alias("since")).select(
        "product_id", "since", F.transform(calendar, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))).alias("series"))

    def best(known: int) -> tuple[str, int]:
        starts = [s for s in (known - HORIZON * k for k in (1, 2, 3)) if s > 0]
        if not starts:
            return "mean", HORIZON
        missed = [sum(F.abs(F.get("series", F.lit(s + i)) - _guess(how, w, s)) for s in starts for i in range(HORIZON))
                  for how, w in GUESSES]
        errors = series.agg(*[F.sum(m).alias(f"e{i}") for i, m in enumerate(missed)]).first()
        return GUESSES[min(range(len(GUESSES)), key=lambda i: errors[i] or 0.0)]

    def forecast(known: int, *more: Column) -> DataFrame:
        guess = _guess(*best(known), known) if known > 0 else F.lit(0.0)
        ahead = F.explode(F.array(*[F.struct(F.lit(_add_months(first, known + i)).alias("month"), F.lit(known + i).alias("at"))
                                    for i in range(HORIZON)])).alias("m")
        begun = series.where(F.col("since") < F.lit(_add_months(first, known)))
        return begun.select("product_id", "series", F.greatest(guess, F.lit(0.0)).alias("forecast"), ahead).select(
            "product_id", "m.month", *more, "forecast")

    held_out = forecast(total - HORIZON, F.get("series", F.col("m.at")).cast(SUM).alias("quantity"))
    return held_out, forecast(total)
