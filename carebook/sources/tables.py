"""Source readers: table sets, database queries, landed order pages, lookups
and HTML page folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.functions import jsonf

BOOKING_TABLES = [
    "appointments", "patients", "users", "event_logs", "invoices", "clinics",
    "cluster_clinic_relationship",
]
SHOP_TABLES = ["wp_posts", "wp_postmeta", "wp_woocommerce_order_items", "wp_woocommerce_order_itemmeta"]
FEED_TABLES = ["order_documents"]
SOURCE_TABLES = BOOKING_TABLES + SHOP_TABLES + FEED_TABLES


class Tables:
    """Lazily opened source tables under one root folder (one Parquet dataset per name).

    ``Tables(spark, root).appointments`` reads ``root/appointments.parquet``.
    Reads are lazy plans, so column pruning and filters reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        # A JSON object that repeats a key is valid; its last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.root}/{name}{suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with one table replaced."""
        out = Tables(self.spark, self.root, self.fmt, dict(self._cache))
        out._cache[name] = df
        return out


def read_tables(spark: SparkSession, root: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Full scans of a list of tables, by name."""
    t = Tables(spark, root, fmt)
    return {n: t[n] for n in names}


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """A database table read in parallel slices of an integer key column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a database query as a table."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


ORDER_ADDRESS = T.StructType([T.StructField(n, T.StringType()) for n in [
    "first_name", "last_name", "company", "address_1", "address_2", "city", "state",
    "postcode", "country", "email", "phone"]])
ORDER_LINE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("variation_id", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("subtotal", T.StringType()),
    T.StructField("total", T.StringType()), T.StructField("total_tax", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("price", T.DoubleType()),
])
ORDER_DOCUMENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("number", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("currency", T.StringType()),
    T.StructField("date_created", T.TimestampNTZType()), T.StructField("date_modified", T.TimestampNTZType()),
    T.StructField("total", T.StringType()), T.StructField("shipping_total", T.StringType()),
    T.StructField("payment_method", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("customer_note", T.StringType()),
    T.StructField("billing", ORDER_ADDRESS), T.StructField("shipping", ORDER_ADDRESS),
    T.StructField("line_items", T.ArrayType(ORDER_LINE)),
])


_ORDER_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
#: Endings of files that Spark's text reader unpacks.
_PACKED = ["gz", "bz2", "deflate", "lz4", "snappy", "zst"]


def landed_order_pages(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every landed page of order documents: ``file``, ``whole`` and ``orders``.

    With ``multiline`` a file is one page as returned by the shop's order API:
    a JSON array of documents (or a single document).  Without it each line
    is one, and Spark splits a file across tasks.  A page that was cut off or
    is no JSON is not ``whole`` and has no ``orders``.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    file = F.col("_metadata.file_path").alias("file")
    if multiline:
        # Small files open much faster as binary files, but only the text reader unpacks compressed ones.
        packed = reader.option("pathGlobFilter", f"*.{{{','.join(_PACKED)}}}").text(path, wholetext=True).select(file, "value")
        plain = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(file, F.col("content").cast("string").alias("value"))
        text = plain.where(~F.substring_index("file", ".", -1).isin(_PACKED)).union(packed)
    else:
        text = reader.text(path).select(file, "value")
    pages = text.where(F.trim("value") != "").select("file", "value", jsonf.parse("value").isNotNull().alias("whole"))
    return pages.select("file", "whole", F.when(F.col("whole"), F.from_json("value", T.ArrayType(ORDER_DOCUMENT), _ORDER_JSON)).alias("orders"))


def read_order_pages(spark: SparkSession, path: str, after=None, fmt: str = "json", multiline: bool = True) -> DataFrame:
    """The documents of all whole pages under ``path`` as one table.

    Damaged pages add no rows; :func:`landed_order_pages` lists them.  With
    ``after`` set, only documents modified strictly later are kept.
    """
    if fmt == "json":
        df = landed_order_pages(spark, path, multiline).select(F.explode("orders").alias("o")).select("o.*")
    else:
        df = spark.read.format(fmt).load(path)
    if after is not None:
        df = df.filter(F.col("date_modified") > F.lit(after).cast("timestamp_ntz"))
    return df


def read_lookup(spark: SparkSession, path: str, schema: T.StructType | str, key: list[str]) -> DataFrame:
    """A hand-kept table in CSV with a header; rows with a blank key are dropped."""
    df = spark.read.option("header", "true").schema(schema).csv(path)
    for k in key:
        df = df.filter(F.col(k).isNotNull() & (F.trim(F.col(k)) != ""))
    return df


def read_html_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per UTF-8 file in a folder: ``(page_id, html)``, page_id the file path."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("page_id"), F.col("value").alias("html")))
