"""Aggregations: conditional sums, ordered string aggregates, representatives,
monthly calendars, retention and exact group medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_join(value: Column, order: Column, sep: str, cond: Column | None = None,
                 distinct: bool = False) -> Column:
    """Values joined by ``sep`` in ``order``; NULL values skipped; NULL when none.

    With ``distinct``, each value appears once at the position of its first
    occurrence.
    """
    keep = value.isNotNull() if cond is None else (cond & value.isNotNull())
    items = F.collect_list(F.when(keep, F.struct(order.alias("o"), value.alias("v"))))
    ordered = F.transform(F.array_sort(items), lambda x: x["v"])
    if distinct:
        ordered = F.array_distinct(ordered)
    return F.when(F.size(ordered) > 0, F.array_join(ordered, sep))


def first_non_null(df: DataFrame, keys: list[str], order_by: str, cols: list[str]) -> DataFrame:
    """First non-NULL value of each column per key, by ``order_by``."""
    return df.groupBy(*keys).agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v"))))["v"].alias(c)
        for c in cols])


def collapse_multivalued(df: DataFrame, key: str, cols: list[str], order_by: str, sep: str = "|") -> DataFrame:
    """Pipe-join each column per key, positions aligned by ``order_by``."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in cols])))
    out = df.groupBy(key).agg(rows.alias("__r"))

    def text(c: str) -> Column:
        return F.array_join(F.transform("__r", lambda x: F.coalesce(x[c].cast("string"), F.lit(""))), sep)
    return out.select(key, *[text(c).alias(c) for c in cols])


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def month_calendar(monthly: DataFrame, month_col: str = "month") -> DataFrame:
    """Every month from the first to the last month present (a small table)."""
    bounds = monthly.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(month_col))


def dense_months(monthly: DataFrame, month_col: str = "month", zeros: dict | None = None) -> DataFrame:
    """Left-join a monthly table onto its dense calendar; listed columns get 0."""
    out = month_calendar(monthly, month_col).join(monthly, month_col, "left")
    for c, z in (zeros or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(z).cast(monthly.schema[c].dataType)))
    return out


def active_lag_counts(activity: DataFrame, key: str, month_col: str, lags: list[int]) -> DataFrame:
    """Per month: distinct active keys and, per lag k, those also active k months before.

    ``activity`` holds distinct (key, month) pairs, so a key's window has at
    most one row per month however many rows the key has elsewhere.  One pass
    over the pairs serves all lags.
    """
    month_no = F.year(month_col) * 12 + F.month(month_col)
    months = Window.partitionBy(key).orderBy(month_no)
    known = F.col(key).isNotNull() & F.col(month_col).isNotNull()
    before = {k: known & (F.count(F.lit(1)).over(months.rangeBetween(-k, -k)) > 0) for k in lags}
    flagged = activity.select(month_col, *[c.alias(f"retained_{k}") for k, c in before.items()])
    return flagged.groupBy(month_col).agg(
        F.count(F.lit(1)).alias("active"), *[F.count_if(f"retained_{k}").alias(f"retained_{k}") for k in lags])


def active_before_counts(activity: DataFrame, key: str, month_col: str) -> DataFrame:
    """Per month: active keys that were also active in any earlier month.

    A key is returning in month m unless m is its first month.  ``activity``
    holds distinct (key, month) pairs, as for ``active_lag_counts``.
    """
    first = F.min(month_col).over(Window.partitionBy(key))
    return (activity.where(F.col(key).isNotNull()).select(month_col, first.alias("__first")).groupBy(month_col)
            .agg(F.count_if(F.col(month_col) > F.col("__first")).alias("returning_any")))


def exact_group_median(df: DataFrame, keys: list[str], value: str, tie: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count), without gathering a group into one task.

    Rows are globally sorted by (keys, value, tie) and numbered
    (``with_row_index``); each group's first position and size come from a
    grouped aggregate, and the middle positions are fetched by an equi-join on
    the position.
    """
    from carebook.operators.windows import with_row_index

    indexed = with_row_index(df.select(*keys, value, tie), [*keys, value, tie], "__pos")
    groups = indexed.groupBy(*keys).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    mids = groups.select(*keys, (F.col("__start") + F.floor((F.col("__n") - 1) / 2)).alias("__lo"),
                         (F.col("__start") + F.floor(F.col("__n") / 2)).alias("__hi"))
    pos_vals = indexed.select("__pos", F.col(value).alias("__v"))
    lo = mids.join(pos_vals.withColumnRenamed("__pos", "__lo").withColumnRenamed("__v", "__vlo"), "__lo")
    both = lo.join(pos_vals.withColumnRenamed("__pos", "__hi").withColumnRenamed("__v", "__vhi"), "__hi")
    return both.select(*keys, ((F.col("__vlo").cast("double") + F.col("__vhi").cast("double")) / 2).alias(name))
