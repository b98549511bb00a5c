"""Shards of near-equal bytes by range partitioning with sampled splitters.

Documents are ordered by a key whose upper half hashes the text and whose lower
half hashes the ``doc_id``, so equal texts lie together and yet a text that
holds a large share of all rows can be divided.  A sample that draws documents
in proportion to their size gives quantile boundaries; a range that still holds
too many rows is subdivided evenly.  Running byte counts over the ranges then
set each shard's ends to within one document.  Only ids, sizes and checksums
are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebook.session import stored

SHARDS = 24
#: Ranges per shard, sampled documents per range, and rows from which a range is subdivided.
RANGES_PER_SHARD, SAMPLES_PER_RANGE, RANGE_ROWS = 8, 100, 500_000


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    ``size`` is the UTF-8 length of the text plus 8; a null text is empty.
    Shards are numbered from 0 and differ in bytes by about one document;
    ``slot`` counts from 0 without gaps in each.  Null and repeated ids and
    repeated rows are placed like any other row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 32), 31) + F.xxhash64("doc_id").bitwiseAND(2**31 - 1)
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = rows.where((F.xxhash64("key", F.lit("draw")).bitwiseAND(2**31 - 1) / 2.0**31) < chance)
    cuts = drawn.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0] or []
    bounds = F.array(*(F.lit(c).cast("bigint") for c in sorted(set(cuts)))) if cuts else F.array(F.lit(0).cast("bigint"))
    ranged = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))

    extent = ranged.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.ceil(F.count(F.lit(1)) / RANGE_ROWS).alias("pieces"))
    placed = ranged.join(F.broadcast(extent), "range") \
        .withColumn("piece", F.floor((F.col("key") - F.col("low")) / (F.col("high") - F.col("low") + 1.0) * F.col("pieces")))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")) \
        .select("range", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    order = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size", "text_crc32")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    ordered = stored(placed.join(pieces, ["range", "piece"]).select(
        "doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order)).alias("rank")), "shard-order")
    first = ordered.groupBy("shard").agg(F.min("rank").alias("first"))
    return ordered.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document of the extract under ``root``; shards have near-equal bytes."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
