"""Ordered de-duplication, first-row flags and row positions.

Per-key "first/last row" operators use a grouped min/max over a struct of
the ordering columns and join the winner back, rather than a window
partitioned by the key: grouped aggregation combines map-side, so a key that
holds a third of all rows does not land whole in one task, and the join back
is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order_by: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)])


def dedupe(df: DataFrame, keys: list[str], order_by: list[str], keep: str = "first") -> DataFrame:
    """One whole row per key: the first (or last) by a total ``order_by``.

    NULL keys form their own group, as in a GROUP BY.
    """
    agg = F.min if keep == "first" else F.max
    body = F.struct(_order_struct(order_by).alias("__ord"), F.struct(*[F.col(c) for c in df.columns]).alias("__row"))
    picked = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(agg(body).alias("__w"))
    return picked.select("__w.__row.*")


def first_row_flag(df: DataFrame, key: Column, order_by: list[str], flag: str,
                   null_key_first: bool = False) -> DataFrame:
    """``flag`` is true on the first row of each key by a total ``order_by``.

    A NULL key gives false unless ``null_key_first`` treats NULL as one key.
    """
    firsts = (df.select(key.alias("__fk"), _order_struct(order_by).alias("__ord"))
              .groupBy("__fk").agg(F.min("__ord").alias("__firstord"))
              .withColumnRenamed("__fk", "__fk2"))
    if not null_key_first:
        firsts = firsts.where(F.col("__fk2").isNotNull())
    keyed = df.withColumn("__fk", key)
    cond = keyed["__fk"].eqNullSafe(firsts["__fk2"]) if null_key_first else (keyed["__fk"] == firsts["__fk2"])
    joined = keyed.join(firsts, cond, "left")
    out = joined.withColumn(flag, F.coalesce(_order_struct(order_by) == F.col("__firstord"), F.lit(False)))
    return out.drop("__fk", "__fk2", "__firstord")


def latest_per_key(df: DataFrame, key: str, order_desc: list[str], tie_asc: list[str]) -> DataFrame:
    """Row with the greatest ``order_desc`` per non-null key; numeric ``tie_asc``
    columns break ties, smallest first."""
    body = F.struct(F.struct(*[F.col(c) for c in order_desc]).alias("__o"),
                    F.struct(*[(-F.col(c)).alias(c) for c in tie_asc]).alias("__t"),
                    F.struct(*[F.col(c) for c in df.columns]).alias("__row"))
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(body).alias("__w"))
    return picked.select("__w.__row.*")


def with_row_index(df: DataFrame, order_by: list[Column | str], name: str = "row_index") -> DataFrame:
    """Zero-based position of each row in a total order, without a global window.

    A range-partitioned sort splits the data into ordered buckets (hot keys
    included); each row gets its position inside its bucket, and a small
    per-bucket count table (one row per partition) gives the bucket offsets.
    The sorted data is checkpointed so both passes see the same buckets.
    """
    spark = df.sparkSession
    from carebook.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order_by)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    return (sorted_df.join(F.broadcast(offsets), "__pid", "left")
            .withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + local)
            .drop("__pid", "__mid", "__off"))


def with_month_ordinal(df: DataFrame, ts: str, name: str = "month_no") -> DataFrame:
    """Months since the earliest month of the table."""
    m = F.year(ts) * 12 + F.month(ts)
    first = df.agg(F.min(m).alias("__m0")).withColumn("__one", F.lit(1))
    return (df.withColumn("__one", F.lit(1)).join(F.broadcast(first), "__one")
            .withColumn(name, m - F.col("__m0")).drop("__m0", "__one"))


def with_global_running_sum(sorted_df: DataFrame, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in the row order of a checkpointed, sorted frame
    (as produced inside ``with_row_index``), computed per range bucket plus a
    small table of bucket offsets; no window spans the whole table."""
    w = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    local = sorted_df.withColumn("__run", F.sum(value).over(w))
    totals = sorted_df.groupBy("__pid").agg(F.sum(value).alias("__tot"))
    offsets = totals.select("__pid", F.sum("__tot").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__roff"))
    return (local.join(F.broadcast(offsets), "__pid", "left")
            .withColumn(name, F.coalesce(F.col("__roff"), F.lit(0)) + F.col("__run")).drop("__run", "__roff"))


def sorted_buckets(df: DataFrame, order_by: list) -> DataFrame:
    """The frame range-sorted by ``order_by``, checkpointed, with its bucket id
    ``__pid`` and in-bucket order ``__mid``."""
    from carebook.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return (df.orderBy(*order_by).withColumn("__pid", F.spark_partition_id())
            .withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True))


def sessionize(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int, name: str = "session") -> DataFrame:
    """Number the sessions (1-based) of each key: a new session starts at a
    key's first row and wherever the time since the previous row of the key
    exceeds ``gap_seconds``.

    Works on a global sort rather than a window per key, so a key holding a
    large share of the rows is spread over many tasks: the previous row comes
    from an equi-join on position, and session numbers from a global running
    sum of session starts minus its value at the key's first row.
    """
    indexed = with_row_index(df, [key, ts, tie], "__pos")
    prev = indexed.select((F.col("__pos") + 1).alias("__pos"), F.col(key).alias("__pkey"), F.col(ts).alias("__pts"))
    x = indexed.join(prev, "__pos", "left")
    gap = F.timestamp_diff("MICROSECOND", F.col("__pts"), F.col(ts))
    start = (F.col("__pkey").isNull() | (F.col("__pkey") != F.col(key)) | (gap > gap_seconds * 1000000)).cast("long")
    x = x.withColumn("__start", start).drop("__pkey", "__pts")
    buckets = sorted_buckets(x, ["__pos"])
    summed = with_global_running_sum(buckets, "__start", "__cum")
    firsts = summed.groupBy(key).agg(F.min(F.struct("__pos", "__cum")).alias("__f"))
    out = summed.join(firsts, key).withColumn(name, (F.col("__cum") - F.col("__f.__cum") + 1).cast("int"))
    return out.drop("__pos", "__start", "__cum", "__f", "__pid", "__mid")


def ntile_global(df: DataFrame, order_by: list, n: int, name: str) -> DataFrame:
    """Split rows into ``n`` groups of sizes differing by at most one, by a
    total order (group 0 first, larger groups first, as SQL ``ntile``), without
    a window over the whole table."""
    indexed = with_row_index(df, order_by, "__pos")
    total = indexed.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    x = indexed.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    q = F.floor(F.col("__n") / n)
    r = F.col("__n") % n
    big = r * (q + 1)
    bucket = F.when(F.col("__pos") < big, F.floor(F.col("__pos") / (q + 1))).otherwise(
        r + F.floor((F.col("__pos") - big) / F.greatest(q, F.lit(1))))
    return x.withColumn(name, bucket.cast("int")).drop("__pos", "__n", "__one")


def nearest_values(df: DataFrame, key: str, order_by: list, value: Column, before: str | None = None, after: str | None = None) -> DataFrame:
    """Add the nearest non-null ``value`` of an earlier row of the same ``key``
    as ``before``, and that of a later row as ``after``.

    ``order_by`` is a total order within a key.  Rows without a key have no
    neighbours.  The table is sorted as a whole, so a key with a large share of
    the rows is spread over many tasks; what such a key carries from one sorted
    part into the next comes from a table with at most two rows per part.
    """
    valued = df.withColumn("__v", value)
    rows = sorted_buckets(valued.where(F.col(key).isNotNull()), [key, *order_by])
    wanted = [(name, sign) for name, sign in ((before, 1), (after, -1)) if name]

    def last(column: str, window, order: str, sign: int) -> Column:
        return F.last(column, ignorenulls=True).over(window.orderBy(F.col(order) * sign).rowsBetween(Window.unboundedPreceding, -1))
    spread = rows.groupBy(key).agg(F.min("__pid").alias("__lo"), F.max("__pid").alias("__hi")).where("__lo < __hi").select(key)
    known = F.when(F.col("__v").isNotNull(), F.col("__mid"))
    ends = rows.join(F.broadcast(spread), key).groupBy(key, "__pid").agg(F.max_by("__v", known).alias("__1"), F.min_by("__v", known).alias("__-1"))
    carried = ends.select(key, "__pid", *[last(f"__{sign}", Window.partitionBy(key), "__pid", sign).alias(f"__from_{name}") for name, sign in wanted])
    near = rows.select("*", *[last("__v", Window.partitionBy("__pid", key), "__mid", sign).alias(name) for name, sign in wanted])
    near = near.join(F.broadcast(carried), [key, "__pid"], "left").select(
        *df.columns, *[F.coalesce(F.col(name), F.col(f"__from_{name}")).alias(name) for name, _ in wanted])
    alone = valued.where(F.col(key).isNull()).select(*df.columns, *[F.when(F.lit(False), F.col("__v")).alias(name) for name, _ in wanted])
    return near.unionByName(alone)


def fill_within_group(df: DataFrame, key: str, col: str, order_by: list[Column]) -> DataFrame:
    """Blank to NULL, then forward fill and backward fill ``col`` within each
    ``key`` in ``order_by`` order; a NULL key gives NULL."""
    value = F.when((F.trim(F.col(col).cast("string")) != "") & F.col(key).isNotNull(), F.col(col))
    near = nearest_values(df.withColumn(col, value), key, order_by, F.col(col), "__before", "__after")
    return near.withColumn(col, F.coalesce(col, "__before", "__after")).drop("__before", "__after")
