"""Projections, filters and rule-based columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions.text import col_of


def columns_through(df: DataFrame, last: str) -> DataFrame:
    """Keep columns up to and including ``last``."""
    cols = df.columns
    return df.select(*cols[: cols.index(last) + 1])


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds at least one NULL (one aggregation pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] == 0])


def classify(rules: list[tuple[Column, object]], default=None) -> Column:
    """Ordered conditions; the first match wins."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def override(base: Column, rules: list[tuple[Column, object]]) -> Column:
    """Successive masked assignments; the last matching rule wins."""
    return classify(list(reversed(rules)), base)


def conform_types(df: DataFrame, dates: list[str] = (), integers: list[str] = (),
                  id_marker: str = "id") -> DataFrame:
    """Id columns become text (NULL is ''), listed columns become dates
    (invalid is NULL) or integers."""
    out = df
    for c in df.columns:
        if id_marker in c.lower().split("_") and c not in integers:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("")))
    for c in dates:
        out = out.withColumn(c, F.to_date(F.col(c).try_cast("timestamp")))
    for c in integers:
        out = out.withColumn(c, F.col(c).try_cast("decimal(38,0)").try_cast("bigint"))
    return out
