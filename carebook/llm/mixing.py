"""Mixing of sources by temperature.

A source's weight is its share of all words raised to an exponent between 0
(all sources alike) and 1 (as they come).  Sections of the exponent are tried,
each pass narrowing them, until it is the flattest mixture that repeats no
source more often than allowed, or the one that reaches a given entropy.  The
budget is the smallest with which every document is used at least once.

A source is read in whole passes and one partial pass.  Its documents lie in
blocks in a pseudo-random order, and the partial pass ends with the document
that uses up the source's budget.  Sources are told apart by one row each, so
texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebook.session import stored

MAX_PASSES = 2.0
#: Documents of a source that one block of the partial pass holds.
BLOCK_DOCUMENTS = 20_000
_SECTIONS, _STEPS = 32, 5


def word_count(text: str = "text"):
    """Words of a text, those between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def choose_exponent(shares: DataFrame, max_passes: float, entropy: float | None = None) -> float:
    """Exponent for ``shares`` (column ``share``, all positive).

    The smallest whose rarest source is passed over at most ``max_passes``
    times while the largest is passed over once; if ``entropy`` (in nats) is
    given, the largest that reaches it, as far as the limit on passes allows.
    """
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        grid = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        sums = [F.struct(F.sum(F.pow("share", F.lit(a))).alias("s"), F.sum(F.pow("share", F.lit(a)) * F.log("share")).alias("l")) for a in grid]
        row = shares.agg(F.min("share").alias("least"), F.max("share").alias("most"), F.array(*sums).alias("sums")).first()
        if row["least"] is None or row["least"] == row["most"]:
            return 1.0
        allowed = [(row["most"] / row["least"]) ** (1 - a) <= max_passes for a in grid]
        if entropy is None:
            good = allowed.index(True) if True in allowed else _SECTIONS
        else:
            flat = [math.log(x["s"]) - a * x["l"] / x["s"] >= entropy for a, x in zip(grid, row["sums"], strict=True)]
            reached = max((k for k, f in enumerate(flat) if f), default=0)
            good = max(reached, allowed.index(True) if True in allowed else _SECTIONS)
            if reached == good:
                low, high = grid[good], grid[min(good + 1, _SECTIONS)]
                continue
        low, high = grid[max(good - 1, 0)], grid[good]
    return high if entropy is None else low


def mix_sources(docs: DataFrame, max_passes: float = MAX_PASSES, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as its source's weight asks for.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all columns are returned,
    and ``mix_pass`` (from 1), ``mix_place`` (order within a pass) and
    ``mix_weight`` (the source's target share) are added, replacing columns of
    those names.  Rows without a source are a source of their own.  Sources
    without a word are passed over once, as is everything if ``docs`` has none.
    """
    own = ["mix_pass", "mix_place", "mix_weight"]
    names = [c for c in docs.columns if c.lower() not in own]
    place = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(2**62 - 1)
    rows = stored(docs.select(F.col("source").cast("string").alias("source"), word_count().alias("words"), place.alias("place")), "mix-rows")
    sources = rows.groupBy("source").agg(F.sum("words").alias("words"), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    total = sources.agg(F.sum("words")).first()[0] or 0
    shares = stored(sources.where("words > 0").withColumn("share", F.col("words") / F.lit(float(max(total, 1)))), "mix-shares")
    exponent = choose_exponent(shares, max_passes, entropy)
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    passes = F.pow(F.lit(scale[1] or 1.0) / F.col("share"), F.lit(1 - exponent))
    weights = shares.select("source", "words", "blocks", (F.pow("share", F.lit(exponent)) / F.lit(scale[0] or 1.0)).alias("weight"),
                            F.floor(passes + 1e-9).alias("whole"), ((passes - F.floor(passes + 1e-9)) * F.col("words")).alias("budget"))

    block = F.floor(F.col("place") / F.lit(2.0**62) * F.col("blocks"))
    tied = weights.withColumnRenamed("source", "s").select("s", "blocks", "budget")
    blocks = rows.join(tied, F.col("source").eqNullSafe(F.col("s"))).withColumn("block", block)
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = blocks.groupBy("source", "block").agg(F.sum("words").alias("n"), F.first("budget").alias("budget")) \
        .withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))).where("before < budget and before + n >= budget") \
        .select(F.col("source").alias("t"), F.col("block").alias("b"), "before")
    inside = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.join(last, F.col("source").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b"))) \
        .withColumn("used", F.col("before") + F.coalesce(F.sum("words").over(inside), F.lit(0))).where("used < budget") \
        .groupBy("source").agg(F.max("place").alias("mix_end"))
    plan = weights.join(ends.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")), "left") \
        .select(F.col("source").alias("mix_source"), F.col("weight").alias("mix_weight"), F.col("whole").alias("mix_whole"), "mix_end")
    placed = docs.select(F.struct(*names).alias("row"), F.col("source").cast("string").alias("source"), place.alias("place"))
    copies = F.coalesce("mix_whole", F.lit(1)) + (F.col("place") <= F.coalesce("mix_end", F.lit(-1))).cast("bigint")
    return placed.join(stored(plan, "mix-plan"), F.col("source").eqNullSafe(F.col("mix_source")), "left") \
        .select("row.*", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("mix_pass"), F.col("place").alias("mix_place"),
                F.coalesce("mix_weight", F.lit(0.0)).alias("mix_weight"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the extract under ``root`` the mixture reads in which pass, with their words and their source's weight."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "source", word_count().alias("n_words"), "mix_pass", "mix_place", "mix_weight")
