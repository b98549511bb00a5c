"""A hash tree over a dataset, so that any row can be proved to belong to it.

Rows are hashed into leaves.  Per source the leaves stand in order, and every 16
neighbours are hashed into a node of the next level, until one is left; the
sources' roots form one more tree, whose root stands for the whole dataset.

Neighbours are read with window functions: columns that lag and lead by 1 to 15
rows, masked by a node's slot in its run and by where the run ends, are its
siblings, and the first node of each run hashes the run into its parent.  A
window covers some thousand whole runs, so a source of any size is spread over
many tasks.  Proofs are put together from the root down: a node's proof is its
siblings followed by the proof of its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebook.operators.windows import sorted_buckets
from carebook.session import stored

FANOUT = 16
#: Runs that one window covers.
WINDOW_RUNS = 1_000
_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of strings written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length before it, so that fields can't run into each other; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _numbered(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in their tree and the number ``n`` of rows of it.

    Rows are sorted as a whole; each sorted part of a tree gets its offset from
    a small table of such parts, so a large tree is never numbered in one task."""
    ordered = sorted_buckets(rows, [*tree, *order])
    parts = ordered.groupBy(*tree, "__pid").agg(F.min("__mid").alias("first"), F.count(F.lit(1)).alias("rows"))
    of_tree = Window.partitionBy(*tree)
    before = of_tree.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(c).alias(f"{c}_") for c in tree], F.col("__pid").alias("pid_"), "first",
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"), F.sum("rows").over(of_tree).alias("n"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in tree], F.col("__pid") == F.col("pid_"))
    return ordered.join(parts, same).select(*rows.columns, (F.col("__mid") - F.col("first") + F.col("offset")).alias("pos"), "n")


def _neighbours(nodes: DataFrame, tree: list[str], fanout: int) -> DataFrame:
    """``nodes`` with the hashes ``before`` and ``after`` each one in its run, written one after the other."""
    slot = F.pmod("pos", F.lit(fanout))
    window = Window.partitionBy(*tree, F.floor(F.col("pos") / (fanout * WINDOW_RUNS))).orderBy("pos")
    before = [F.when(slot >= k, F.lag("hash", k).over(window)) for k in range(fanout - 1, 0, -1)]
    after = [F.when((slot + k < fanout) & (F.col("pos") + k < F.col("n")), F.lead("hash", k).over(window)) for k in range(1, fanout)]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _parents(nodes: DataFrame, tree: list[str], fanout: int) -> DataFrame:
    """The next level: one node per run, hashed by the first node of it.  A tree with one node left has none."""
    first = _neighbours(nodes.where("n > 1").select(*tree, "pos", "n", "hash"), tree, fanout).where(F.pmod("pos", F.lit(fanout)) == 0)
    return first.select(*tree, F.floor(F.col("pos") / fanout).alias("pos"), F.ceil(F.col("n") / fanout).alias("n"), digest(F.col("hash"), F.col("after")).alias("hash"))


def _levels(leaves: DataFrame, tree: list[str], fanout: int) -> list[DataFrame]:
    """The levels of all trees, leaves first."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1], tree, fanout), "hash-nodes"))
        most = -(-most // fanout)
    return levels


def _roots(levels: list[DataFrame], tree: list[str]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.unionByName, [level.where("n = 1").select(*tree, "hash") for level in levels])


def _with_paths(levels: list[DataFrame], tops: DataFrame, tree: list[str], fanout: int) -> DataFrame:
    """Leaves with ``path``, their siblings from level to level, followed by the path of their tree in ``tops``.

    ``tops`` has the tree's columns, ``path`` and columns for all leaves of a tree."""
    given = [c for c in tops.columns if c not in (*tree, "path")]

    def joined(rows: DataFrame, above: DataFrame, match: Column) -> DataFrame:
        renamed = above.select(*[F.col(c).alias(f"{c}_") for c in above.columns])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in tree], match)
        return rows.join(renamed, same)

    above = None
    for level in reversed(levels):
        own = [c for c in level.columns if c not in ("before", "after")]
        last = joined(level.where("n = 1"), tops, F.lit(True)).select(*own, *[F.col(f"{c}_").alias(c) for c in given], F.col("path_").alias("path"))
        if above is None:
            above = last
            continue
        step = F.array(F.struct("before", "after"))
        inner = joined(_neighbours(level.where("n > 1"), tree, fanout), above.select(*tree, "pos", "path", *given), F.floor(F.col("pos") / fanout) == F.col("pos_"))
        above = inner.select(*own, *[F.col(f"{c}_").alias(c) for c in given], F.concat(step, F.col("path_")).alias("path")).unionByName(last)
    return above


def hash_manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, which prove that a row belongs to the dataset.

    ``leaves`` has ``source``, ``doc_id`` and ``hash``, a hex digest per row.
    All columns are kept, but those named like the new ones are replaced.
    Leaves of a source are ordered by ``doc_id`` (null first), then ``hash``,
    so repeated rows and ids have a place too; rows without a source are a
    source of their own, the first.  ``path`` lists the siblings ``before``
    and ``after`` a node from level to level, up to ``root``; see
    :func:`fold`.  An empty table has an empty manifest.
    """
    leaves = leaves.drop("subroot", "root", "path")
    packed = stored(leaves.select("source", "doc_id", "hash", F.struct(*leaves.columns).alias("row")), "hash-leaves")
    rows = _numbered(packed, ["source"], ["doc_id", "hash"])
    levels = _levels(stored(rows, "hash-places"), ["source"], fanout)
    subroots = stored(_roots(levels, ["source"]).withColumn("all", F.lit(0)), "hash-subroots")
    top = _levels(_numbered(subroots, ["all"], ["source"]), ["all"], fanout)
    root = _roots(top, ["all"]).select("all", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = stored(_with_paths(top, root, ["all"], fanout).select("source", F.col("hash").alias("subroot"), "root", "path"), "hash-tops")
    return _with_paths(levels, tops, ["source"], fanout).select("row.*", "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All hashes of a path, written one after the other."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path; another one than the dataset's if the leaf was changed."""
    return F.aggregate(path, leaf, lambda node, p: digest(p["before"], node, p["after"]))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof that each document of the extract under ``root`` belongs to it.

    As a test of the proofs, the texts of a fifth of the documents are put into
    lower case before they are checked; those that this changes fail."""
    docs = spark.read.parquet(f"{root}/documents.parquet")

    def leaf(text: Column) -> Column:
        return digest(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hashed = docs.select("doc_id", "source", leaf(F.col("text")).alias("hash"), leaf(F.when(tampered, lower).otherwise(F.col("text"))).alias("shown"))
    proved = hash_manifest(hashed).withColumn("folded_root", fold(F.col("shown"), F.col("path")))
    return proved.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
