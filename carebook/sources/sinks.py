"""Writing reports: replace one named report, append rows, export CSV, stage snapshots.

Every publish writes a new version folder and never removes earlier ones, so
a failed run leaves the previous report readable and a rerun produces the
same report.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _new_version(target: str, name: str) -> str:
    # Zero-padded wall-clock nanoseconds sort versions by publish time.
    return f"{target}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


DATABASE = "carebook"


def publish(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None, named: bool = True) -> DataFrame:
    """Replace the report ``name`` under ``target`` and leave sibling reports alone.

    Each publish writes a new version folder; readers take the newest version
    whose write completed (it holds ``_SUCCESS``).  A failed write therefore
    leaves the previous version current.  Unless ``named`` is False, the
    catalog view ``carebook.<name>`` then shows the new version, so that SQL
    and ``spark.table`` find the report by its name.  Returns the published
    table read back, which also cuts the lineage for later jobs.
    """
    spark = df.sparkSession
    version = _new_version(target, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    if named:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.`{name}` AS SELECT * FROM parquet.`{version}`")
    return spark.read.parquet(version)


def current_version(spark: SparkSession, target: str, name: str) -> str | None:
    """Folder of the newest complete version of a published report."""
    fs, root = _fs(spark, f"{target}/{name}")
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()), reverse=True)
    for n in names:
        if n.startswith("v-") and fs.exists(root.suffix("/" + n + "/_SUCCESS")):
            return f"{target}/{name}/{n}"
    return None


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """The current version of a published report, or None if there is none."""
    version = current_version(spark, target, name)
    return spark.read.parquet(version) if version else None


def append_rows(df: DataFrame, target: str, after: int = 0) -> bool:
    """Append rows to a table as one batch: all of them, once, or none.

    ``after`` is the number of batches the caller has seen (:func:`read_rows`).
    The rows are written to a folder of their own first and count from the
    moment the list of commits names it.  If the batch of that number was
    committed meanwhile, by a retry or another run, nothing is appended and
    the result is False; the caller reads the table again and decides anew.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    name = f"{after:010d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{target}/rows/{name}")
    fs, note = _fs(spark, f"{target}/rows/{name}.commit")
    out = fs.create(note)
    out.write(bytearray((name + "\n").encode()))
    out.close()
    _, commit = _fs(spark, f"{target}/commits/{after:010d}")
    fs.mkdirs(commit.getParent())
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
            fs.makeQualified(note), fs.makeQualified(commit), no_overwrite)
    except Py4JJavaError:
        if fs.exists(commit):
            return False
        raise
    return True


def read_rows(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The table that :func:`append_rows` fills, None before its first batch, and its number of batches."""
    fs, commits = _fs(spark, f"{target}/commits")
    if not fs.exists(commits):
        return None, 0
    names = [r[0] for r in spark.read.text(f"{target}/commits").collect()]
    return (spark.read.parquet(*[f"{target}/rows/{n}" for n in names]) if names else None), len(names)


PART = "part"


def publish_parts(df: DataFrame, target: str, name: str, column: str, replaced: list | None = None) -> DataFrame:
    """Replace some parts of the table ``name`` and leave the files of all others as they are.

    A part holds the rows with one value of ``column``, such as a month.
    ``df`` holds the new rows of the values in ``replaced`` (None: of the
    whole table).  They go to new folders, and readers switch to them when a
    complete list of the table's folders is written, so a run that fails
    leaves the table as it was.
    """
    spark = df.sparkSession
    version = _new_version(target, name)
    df.withColumn(PART, F.col(column).cast("string")).write.partitionBy(PART).parquet(f"{version}/rows")
    fs, rows = _fs(spark, f"{version}/rows")
    gone = {f"{PART}={value}" for value in replaced or []}
    kept = {} if replaced is None else {k: v for k, v in part_folders(spark, target, name).items() if k not in gone}
    new = {st.getPath().getName(): f"{version}/rows/{st.getPath().getName()}" for st in fs.listStatus(rows) if st.isDirectory()}
    spark.createDataFrame(sorted((kept | new).items()), "part string, folder string").coalesce(1).write.json(f"{version}/parts")
    return read_parts(spark, target, name, df.schema)


def part_folders(spark: SparkSession, target: str, name: str) -> dict[str, str]:
    """The folder of each part of a table that :func:`publish_parts` wrote."""
    fs, root = _fs(spark, f"{target}/{name}")
    versions = sorted((st.getPath().getName() for st in fs.listStatus(root)), reverse=True) if fs.exists(root) else []
    for v in versions:
        if fs.exists(root.suffix(f"/{v}/parts/_SUCCESS")):
            return {r.part: r.folder for r in spark.read.schema("part string, folder string").json(f"{target}/{name}/{v}/parts").collect()}
    return {}


def read_parts(spark: SparkSession, target: str, name: str, schema) -> DataFrame:
    """All parts of a table that :func:`publish_parts` wrote."""
    folders = sorted(part_folders(spark, target, name).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def export_csv(df: DataFrame, path: str, labels: dict[str, str] | None = None,
               escape: list[str] | None = None, order_by: list | None = None) -> None:
    """Spreadsheet-readable CSV with a header of display labels.

    ``escape`` columns get a leading apostrophe so a spreadsheet keeps them as
    literal text.  With ``order_by`` the file rows follow that order (a global
    range-partitioned sort; part files are written in partition order).
    """
    out = df
    for c in escape or []:
        out = out.withColumn(c, F.concat(F.lit("'"), F.col(c)))
    if order_by:
        out = out.orderBy(*order_by)
    labels = labels or {}
    out = out.select([F.col(c).alias(labels.get(c, c)) for c in out.columns])
    out.write.mode("errorifexists").option("header", "true").option("emptyValue", "").csv(path)


def snapshot(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Stage full copies of source tables under ``root`` and return them read back."""
    out = {}
    for name, df in tables.items():
        out[name] = publish(df, root, name, named=False)
    return out
