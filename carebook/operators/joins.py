"""Join patterns: lookups, membership flags, anti-joins, latest events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_members(df: DataFrame, ids: DataFrame | None, key: str, flag: str, id_col: str = "id") -> DataFrame:
    """Boolean column: is ``key`` in the id set?  A missing set is empty."""
    if ids is None:
        return df.withColumn(flag, F.lit(False))
    members = ids.select(F.col(id_col).alias("__member")).where(F.col("__member").isNotNull()).distinct()
    return (df.join(members, df[key] == members["__member"], "left")
            .withColumn(flag, F.col("__member").isNotNull()).drop("__member"))


def exclude_listed(df: DataFrame, exceptions: DataFrame | None, cols_by_type: dict[str, str]) -> DataFrame:
    """Drop rows whose id is in a comma-separated exception list of its type.

    ``exceptions`` has columns ``type`` and ``list_user``.  A NULL id also drops
    the row when its type has a list; a missing list excludes nothing.
    """
    if exceptions is None:
        return df
    ids = (exceptions.select("type", F.explode(F.split("list_user", ",")).alias("v"))
           .select("type", F.trim("v").try_cast("bigint").alias("v")).where(F.col("v").isNotNull()))
    out = df
    for typ, col in cols_by_type.items():
        listed = ids.where(F.col("type") == typ).select(F.col("v").alias("__x")).distinct()
        has_list = exceptions.where(F.col("type") == typ).limit(1).count() > 0
        if has_list:
            out = out.where(F.col(col).isNotNull())
            out = out.join(listed, out[col] == listed["__x"], "left_anti")
    return out


def latest_event(log: DataFrame, key: str, seq: str, cols: list[str], where: Column | None = None) -> DataFrame:
    """The whole event row with the highest ``seq`` per ``key``.

    A grouped ``max`` over a struct led by ``seq``: partial aggregation runs
    before the shuffle, so a hot key costs one row per map task.
    """
    src = log if where is None else log.where(where)
    picked = src.groupBy(key).agg(F.max(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("__e"))
    return picked.select(key, *[F.col("__e")[c].alias(c) for c in [seq] + cols])


def earliest_event(log: DataFrame, key: str, seq: str, cols: list[str], where: Column | None = None) -> DataFrame:
    """The whole event row with the lowest ``seq`` per ``key``."""
    src = log if where is None else log.where(where)
    picked = src.groupBy(key).agg(F.min(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("__e"))
    return picked.select(key, *[F.col("__e")[c].alias(c) for c in [seq] + cols])


def count_related(df: DataFrame, log: DataFrame, df_key: str, log_key: str,
                  conds: dict[str, Column]) -> DataFrame:
    """Correlated counts per key in one pass over the log; 0 when there is none."""
    counts = log.groupBy(F.col(log_key).alias("__k")).agg(
        *[F.count_if(c).alias(name) for name, c in conds.items()])
    out = df.join(counts, df[df_key] == counts["__k"], "left").drop("__k")
    for name in conds:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out


def new_rows(candidates: DataFrame, existing: DataFrame | None, on: list[str]) -> DataFrame:
    """Candidate rows whose key is not yet in ``existing``."""
    if existing is None:
        return candidates
    keys = existing.select(*on).distinct()
    return candidates.join(keys, on, "left_anti")


def patch_from_lookup(df: DataFrame, lookup: DataFrame, key: str, col: str, where: Column, order_by: str,
                      on_miss: str = "null") -> DataFrame:
    """Overwrite ``col`` from a lookup on rows matching ``where``; a repeated
    lookup key counts with its first value by ``order_by``.

    A lookup miss writes NULL (``on_miss='null'``) or keeps the value (``'keep'``).
    """
    lk = lookup.groupBy(key).agg(F.min_by(col, F.when(F.col(col).isNotNull(), F.col(order_by))).alias("__patch"))
    out = df.join(lk, key, "left")
    patched = F.col("__patch") if on_miss == "null" else F.coalesce(F.col("__patch"), F.col(col))
    return out.withColumn(col, F.when(where, patched).otherwise(F.col(col))).drop("__patch")


def apply_mapping(df: DataFrame, mapping: DataFrame, key: str, value: str) -> DataFrame:
    """Attach a hand-kept label by key.  Mapping rows with a blank key are
    dropped and a repeated key keeps its first value (smallest by value), so
    the lookup never multiplies rows."""
    m = (mapping.where(F.col(key).isNotNull() & (F.trim(F.col(key)) != ""))
         .groupBy(key).agg(F.min(value).alias(value)))
    return df.join(m, key, "left")


def _without_letters(text: Column, most: int) -> Column:
    """All strings left when up to ``most`` characters of a text are deleted."""
    shorter = F.array(text)
    for _ in range(most):
        shorter = F.array_distinct(F.concat(shorter, F.flatten(F.transform(shorter, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))))))
    return shorter


def similar_texts(left: DataFrame, right: DataFrame, text: str, most: int = 2) -> DataFrame:
    """Pairs of texts at most ``most`` edits apart: ``left, right, distance``.

    Two texts are that near only if deleting up to ``most`` characters from
    each can leave the same string.  So both sides are joined on these strings
    and just the pairs that share one are compared.  Texts repeated on a side
    count once; null texts have no pairs.  The index of a text grows with the
    square of its length for two edits, which suits names, not documents.
    """
    def index(side: DataFrame, name: str) -> DataFrame:
        one = side.select(F.col(text).alias(name)).where(F.col(name).isNotNull()).distinct()
        return one.select(name, F.explode(F.transform(_without_letters(F.col(name), most), lambda s: F.xxhash64(s))).alias("left_over")).distinct()
    pairs = index(left, "left").join(index(right, "right"), "left_over").select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") <= most)
