"""Reshaping: key/value pivots, array explodes and struct flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions import jsonf


def pivot_eav(meta: DataFrame, entity: str, columns: dict[str, str], on_duplicate: str = "last",
              key: str = "meta_key", value: str = "meta_value", seq: str = "meta_id") -> DataFrame:
    """Long ``(entity, key, value)`` rows to one wide row per entity, no aggregation of values.

    ``columns`` maps output names to keys.  A repeated (entity, key) keeps the
    row with the highest ``seq`` (``last``), the lowest (``first``), or gives
    NULL (``conflict`` and ``discard``).  Entities with no row in ``meta``
    are absent.  One grouped aggregate with map-side combining: a hot entity
    costs one partial row per task.
    """
    aggs = []
    for out, k in columns.items():
        hit = F.col(key) == F.lit(k)
        cell = F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))
        if on_duplicate == "last":
            aggs.append(F.max(F.when(hit, cell))["v"].alias(out))
        elif on_duplicate == "first":
            aggs.append(F.min(F.when(hit, cell))["v"].alias(out))
        elif on_duplicate in ("conflict", "discard"):
            aggs.append(F.when(F.count_if(hit) == 1, F.max(F.when(hit, cell))["v"]).alias(out))
        else:
            raise ValueError(f"unknown duplicate policy {on_duplicate!r}")
    return meta.groupBy(entity).agg(*aggs)


def meta_conflicts(meta: DataFrame, entity: str, key: str = "meta_key") -> DataFrame:
    """All rows of (entity, key) pairs that occur more than once."""
    pairs = meta.groupBy(entity, key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return meta.join(pairs, [entity, key], "inner")


def explode_lines(df: DataFrame, col: str, prefix: str = "", position: str | None = None,
                  keep_empty: bool = False) -> DataFrame:
    """One row per array element with its fields prefixed; parents without
    elements vanish unless ``keep_empty``."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    others = [c for c in df.columns if c != col]
    exploded = df.select(*others, explode(col).alias("__pos", "__el"))
    fields = df.schema[col].dataType.elementType.fieldNames()
    cols = [F.col(c) for c in others] + [F.col("__el")[f].alias(prefix + f) for f in fields]
    if position:
        cols.append(F.col("__pos").alias(position))
    return exploded.select(*cols)


def flatten_struct(df: DataFrame, col: str, prefix: str, schema: str | None = None,
                   keep: bool = False) -> DataFrame:
    """A struct column (or its JSON text, given ``schema``) becomes prefixed columns."""
    src = F.from_json(F.col(col), schema) if schema else F.col(col)
    tmp = df.withColumn("__s", src)
    fields = tmp.schema["__s"].dataType.fieldNames()
    out = tmp.select(*[c for c in df.columns if keep or c != col],
                     *[F.col("__s")[f].alias(prefix + f) for f in fields])
    return out


def explode_json_outer(df: DataFrame, col: str, element_schema: str, prefix: str) -> DataFrame:
    """JSON array text to one row per element, keeping parents with none."""
    arr = F.try_variant_get(jsonf.parse(col), "$", f"array<{element_schema}>")
    tmp = df.select("*", F.posexplode_outer(arr).alias("__pos", "__el"))
    fields = tmp.schema["__el"].dataType.fieldNames()
    return tmp.select(*df.columns, F.col("__pos").alias(prefix + "pos"),
                      *[F.col("__el")[f].alias(prefix + f) for f in fields])


def sum_json_values(c: Column | str) -> Column:
    """Sum of the numeric leaf values of a JSON object (the first record if an
    array); one level of nested objects is flattened; NULL stays NULL."""
    text = F.col(c) if isinstance(c, str) else c
    v = jsonf.parse(text)
    obj = F.coalesce(F.try_variant_get(v, "$[0]", "map<string,string>"),
                     F.try_variant_get(v, "$", "map<string,string>"))
    nested = F.transform(F.map_values(obj), lambda x: F.coalesce(
        F.aggregate(F.map_values(F.try_variant_get(F.try_parse_json(x), "$", "map<string,double>")),
                    F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0))),
        x.try_cast("double")))
    return F.when(obj.isNotNull(), F.aggregate(nested, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0))))
