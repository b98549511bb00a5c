"""Shop side: wide order, product and coupon tables pivoted from the shop's
key/value store, order line items, and the line-level shop ledger.

Meta rows are filtered by key before each pivot, and each pivot is one
grouped aggregate (map-side combined), so a post that holds a large share of
all meta rows does not become one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook import config as cfg
from carebook.functions.dates import row_sum
from carebook.functions.text import contains_any, first_match_label
from carebook.operators.reshape import meta_conflicts, pivot_eav
from carebook.sources.tables import Tables

MONEY = "decimal(18,2)"


def _amount(c: Column) -> Column:
    """Text amount to decimal; unparseable gives NULL."""
    return c.try_cast(MONEY)


def _int_id(c: Column) -> Column:
    """Text id to bigint, accepting forms like '12' and '12.0'; '12.5' is no id."""
    return F.when(c.rlike(r"^\s*[0-9]+(\.0*)?\s*$"), c.try_cast("decimal(38,0)").try_cast("bigint"))


def _starts_any(c: Column, prefixes: list[str]) -> Column:
    cond = None
    for p in prefixes:
        term = c.startswith(p)
        cond = term if cond is None else cond | term
    return cond


# --------------------------------------------------------------------- orders

def order_meta_keep(key: Column) -> Column:
    """Order meta keys kept for the order header (case-sensitive)."""
    return _starts_any(key, cfg.ORDER_META_PREFIXES) | contains_any(key, cfg.ORDER_META_CONTAINS, lower=False)


def shop_orders(t: Tables) -> DataFrame:
    """Wide order header: post fields plus pivoted order meta, one row per
    order or refund post that has at least one kept meta row.  A repeated
    (post, key) keeps the row with the highest meta_id."""
    posts = t.wp_posts.where(F.col("post_type").contains("shop_order"))
    meta = t.wp_postmeta.where(order_meta_keep(F.col("meta_key")))
    wide = pivot_eav(meta, "post_id", cfg.ORDER_META_COLUMNS, on_duplicate="last")
    x = posts.join(wide, posts["ID"] == wide["post_id"], "inner")
    return x.select(
        F.col("ID").alias("order_id"), "post_type", "post_parent", F.col("post_date").alias("created_at"),
        F.col("post_modified").alias("updated_at"), F.col("post_status").alias("status"),
        F.col("post_excerpt").alias("customer_note"), *cfg.ORDER_META_COLUMNS.keys())


# ------------------------------------------------------------------- products

def product_meta(t: Tables) -> DataFrame:
    """Kept meta rows of product and variation posts."""
    key = F.col("meta_key")
    keep = contains_any(key, cfg.PRODUCT_META_WORDS, lower=False) & ~_starts_any(key, cfg.PRODUCT_META_EXCLUDE_PREFIXES)
    products = t.wp_posts.where(F.col("post_type").isin("product", "product_variation")).select(F.col("ID").alias("post_id"))
    return t.wp_postmeta.where(keep).join(products, "post_id", "left_semi")


def shop_products(t: Tables) -> DataFrame:
    """Product attributes, one row per product or variation post with a kept
    key; a key given more than once for a product is NULL (see
    ``product_meta_conflicts``)."""
    posts = t.wp_posts.where(F.col("post_type").isin("product", "product_variation"))
    wide = pivot_eav(product_meta(t), "post_id", cfg.PRODUCT_META_COLUMNS, on_duplicate="conflict")
    x = posts.join(wide, posts["ID"] == wide["post_id"], "inner")
    return x.select(F.col("ID").alias("product_id"), F.col("post_parent").alias("parent_id"), "post_type",
                    "post_status", F.col("post_title").alias("title"), *cfg.PRODUCT_META_COLUMNS.keys())


def product_meta_conflicts(t: Tables) -> DataFrame:
    """All meta rows of (product, key) pairs given more than once."""
    return meta_conflicts(product_meta(t), "post_id").select(
        F.col("post_id").alias("product_id"), "meta_key", "meta_id", "meta_value", "copies")


# ---------------------------------------------------------------- order items

def item_values(t: Tables, kinds: list[str], names: list[str]) -> DataFrame:
    """Order items of some kinds with the named values of their item meta
    (lowest meta_id wins a repeat); only the meta rows of those keys are read."""
    columns = {n: cfg.ITEM_META_COLUMNS[n] for n in names}
    meta = t.wp_woocommerce_order_itemmeta.where(F.col("meta_key").isin(*columns.values()))
    wide = pivot_eav(meta, "order_item_id", columns, on_duplicate="first")
    return t.wp_woocommerce_order_items.where(F.col("order_item_type").isin(*kinds)).join(wide, "order_item_id", "left")


def shop_order_items(t: Tables) -> DataFrame:
    """Line items with their order's shipping cost and tax, coupon codes and
    nurse fee.  An order with two different coupon codes doubles its lines; a
    code listed twice on one order counts once, so (line, code) is a key.

    Order-level values come from one grouped aggregate per order, then one
    join back to the lines.
    """
    typ = F.col("order_item_type")
    per_order = item_values(t, ["shipping", "fee", "coupon"], ["cost", "total_tax", "nurse_fee_amount"]).groupBy("order_id").agg(
        F.sum(F.when(typ == "shipping", _amount(F.col("cost")))).cast(MONEY).alias("shipping_cost"),
        F.sum(F.when(typ == "shipping", _amount(F.col("total_tax")))).cast(MONEY).alias("shipping_tax"),
        F.sum(F.when(typ == "fee", _amount(F.col("nurse_fee_amount")))).cast(MONEY).alias("nurse_fee"),
        F.collect_set(F.when(typ == "coupon", F.col("order_item_name"))).alias("__coupons"))
    lines = item_values(t, ["line_item"], ["product_id", "variation_id", "qty", "line_subtotal", "line_total", "total_tax"]).select(
        "order_id", "order_item_id", F.col("order_item_name").alias("item_name"),
        _int_id(F.col("product_id")).alias("product_id"), _int_id(F.col("variation_id")).alias("variation_id"),
        _amount(F.col("qty")).alias("qty"), _amount(F.col("line_subtotal")).alias("line_subtotal"),
        _amount(F.col("line_total")).alias("line_total"), _amount(F.col("total_tax")).alias("total_tax"))
    x = lines.join(per_order, "order_id", "left")
    coupons = F.when(F.size("__coupons") > 0, F.col("__coupons"))
    x = x.select("*", F.explode_outer(coupons).alias("coupon_code"))
    return x.select("order_id", "order_item_id", "coupon_code", "item_name", "product_id", "variation_id", "qty",
                    "line_subtotal", "line_total", "total_tax", "shipping_cost", "shipping_tax", "nurse_fee")


# -------------------------------------------------------------------- coupons

def shop_coupons(t: Tables) -> DataFrame:
    """Terms of published coupons keyed by code: discount rate for percent
    coupons, fixed amount for fixed-cart coupons.  A meta key given more than
    once for a coupon is dropped entirely."""
    return dated_coupons(t).drop("post_date")


def dated_coupons(t: Tables) -> DataFrame:
    """The terms of ``shop_coupons`` with the date of each coupon post."""
    posts = t.wp_posts.where((F.col("post_type") == "shop_coupon") & (F.col("post_status") == "publish"))
    meta = t.wp_postmeta.where(~_starts_any(F.col("meta_key"), cfg.COUPON_META_DROP_PREFIXES))
    meta = meta.where(F.col("meta_key").isin("discount_type", "coupon_amount"))
    wide = pivot_eav(meta, "post_id", {"discount_type": "discount_type", "coupon_amount": "coupon_amount"},
                     on_duplicate="discard")
    x = posts.join(wide, posts["ID"] == wide["post_id"], "left")
    amount = _amount(F.col("coupon_amount"))
    return x.select(
        F.col("ID").alias("coupon_id"), F.col("post_title").alias("coupon_code"), "discount_type",
        amount.alias("coupon_amount"),
        F.when(F.col("discount_type") == "percent", amount / 100).otherwise(F.lit(0)).cast("decimal(9,4)").alias("discount_rate"),
        F.when(F.col("discount_type") == "fixed_cart", amount).otherwise(F.lit(0)).cast(MONEY).alias("fixed_amount"), "post_date")


# --------------------------------------------------------------------- ledger

def internal_order(first_b: Column, last_b: Column, email_b: Column, company_b: Column,
                   first_s: Column, last_s: Column, company_s: Column) -> Column:
    """True for internal and test orders (NULL fields pass)."""
    def has(c: Column, words: list[str]) -> Column:
        return F.coalesce(contains_any(c, words, lower=True), F.lit(False))
    name_word = [cfg.INTERNAL_ORDER_NAME_WORD]
    return (has(first_b, name_word) | has(last_b, name_word) | has(first_s, name_word) | has(last_s, name_word)
            | has(email_b, name_word) | has(company_b, cfg.INTERNAL_ORDER_COMPANY_WORDS)
            | has(company_s, cfg.INTERNAL_ORDER_COMPANY_WORDS)
            | has(company_b, [cfg.INTERNAL_ORDER_BILLING_COMPANY_WORD]))


def shop_report_type(status: Column) -> Column:
    return first_match_label(status, cfg.SHOP_REPORT_TYPES)


def delivery_status(status: Column) -> Column:
    return first_match_label(status, cfg.DELIVERY_STATUSES)


def shop_sku(product_id: Column) -> Column:
    """SKU from the product id: the marked unit when the id contains the marker."""
    pid = product_id.cast("string")
    prefix = F.when(pid.contains(cfg.SKU_MARKER), F.lit(cfg.SKU_MARKED_PREFIX)).otherwise(F.lit(cfg.SKU_DEFAULT_PREFIX))
    return F.concat(prefix, F.lit("_"), pid)


def coupon_terms_by_code(t: Tables) -> DataFrame:
    """One set of coupon terms per code, as the shop resolves a typed code:
    the newest published coupon post with that exact title (latest post date,
    then highest id).  Several coupon posts can carry the same code."""
    picked = dated_coupons(t).where(F.col("coupon_code").isNotNull()).groupBy("coupon_code").agg(
        F.max(F.struct("post_date", "coupon_id", "discount_rate", "fixed_amount")).alias("__c"))
    return picked.select("coupon_code", F.col("__c.discount_rate").alias("discount_rate"),
                         F.col("__c.fixed_amount").alias("fixed_amount"))


def _ledger_input(t: Tables) -> DataFrame:
    items = shop_order_items(t)
    orders = shop_orders(t).where(F.col("post_type") == "shop_order")
    coupons = coupon_terms_by_code(t)
    x = items.join(orders, "order_id", "inner").join(coupons, "coupon_code", "left")
    flag = internal_order(F.col("billing_first_name"), F.col("billing_last_name"), F.col("billing_email"),
                          F.col("billing_company"), F.col("shipping_first_name"), F.col("shipping_last_name"),
                          F.col("shipping_company"))
    return x.withColumn("__internal", flag)


LEDGER_COLUMNS = [
    "order_id", "order_item_id", "coupon_code", "create_date", "order_status", "type_report", "delivery_status",
    "product_id", "item_name", "item_sku", "item_quantity", "item_unit_price", "item_subtotal", "shipping_total",
    "discount_total", "order_total", "billing_phone",
]


def _ledger_columns(x: DataFrame, extra: list[str] = ()) -> DataFrame:
    z = F.lit(0)
    shipping = row_sum(["shipping_cost", "shipping_tax"])
    discount = F.coalesce(F.col("discount_rate"), z) * F.coalesce(F.col("line_subtotal"), z) + F.coalesce(F.col("fixed_amount"), z)
    total = row_sum([shipping, "line_subtotal", "nurse_fee", "total_tax"]) - discount
    return x.select(
        F.concat(F.lit("W"), F.col("order_id").cast("string")).alias("order_id"), "order_item_id", "coupon_code",
        F.col("created_at").alias("create_date"), F.col("status").alias("order_status"),
        shop_report_type(F.col("status")).alias("type_report"), delivery_status(F.col("status")).alias("delivery_status"),
        "product_id", "item_name", shop_sku(F.col("product_id")).alias("item_sku"), F.col("qty").alias("item_quantity"),
        F.try_divide(F.col("line_subtotal"), F.col("qty")).cast(MONEY).alias("item_unit_price"),
        F.col("line_subtotal").alias("item_subtotal"), shipping.cast(MONEY).alias("shipping_total"),
        discount.cast(MONEY).alias("discount_total"), total.cast(MONEY).alias("order_total"), "billing_phone", *extra)


INTERNAL_COLUMNS = ["billing_first_name", "billing_last_name", "billing_email", "billing_company"]


def flagged_ledger(t: Tables) -> DataFrame:
    """Ledger lines of every order with an ``internal`` flag and the billing
    fields that explain it; ``shop_ledger`` and ``internal_orders`` are its
    two halves, so a job that publishes both builds the lines once."""
    return _ledger_columns(_ledger_input(t).withColumnRenamed("__internal", "internal"), INTERNAL_COLUMNS + ["internal"])


def shop_ledger(t: Tables, extra: list[str] = ()) -> DataFrame:
    """Line-level shop ledger with report type, delivery status, SKU, discount
    and totals; internal and test orders are removed (``internal_orders``
    lists them).  Order-level amounts repeat on every line of an order."""
    return _ledger_columns(_ledger_input(t).where(~F.col("__internal")), extra)


def internal_orders(t: Tables) -> DataFrame:
    """Ledger lines of the internal and test orders that the shop ledger drops."""
    return _ledger_columns(_ledger_input(t).where(F.col("__internal")), INTERNAL_COLUMNS)


def order_shipping_lines(t: Tables) -> DataFrame:
    """Shipping lines of each shop order (method, cost, tax), one row per line;
    an order without shipping lines keeps one row with NULL line fields."""
    orders = t.wp_posts.where(F.col("post_type") == "shop_order").select(
        F.col("ID").alias("order_id"), F.col("post_date").alias("created_at"), F.col("post_status").alias("status"))
    it = item_values(t, ["shipping"], ["method_id", "cost", "total_tax"]).select(
        "order_id", F.col("order_item_id").alias("shipping_item_id"), F.col("order_item_name").alias("shipping_name"),
        "method_id", _amount(F.col("cost")).alias("cost"), _amount(F.col("total_tax")).alias("total_tax"))
    return orders.join(it, "order_id", "left")
