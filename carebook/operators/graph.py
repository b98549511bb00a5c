"""Connected components of a graph given as an edge table.

Components come from alternating two star rewrites of the edge table: every
node's larger neighbours move to its smallest neighbour, then every node and
its smaller neighbours do.  A chain of n nodes takes about log2(n) rounds, and
each round is grouped minima and joins, so a node that holds a large share of
all edges is combined before the shuffle and its join rows can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node `a`, its smallest neighbour or itself."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    large = both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a != b").distinct()
    small = large.join(_smallest(large), "a").select("a", "b", "least")
    return small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")) \
        .select("e.a", "e.b").where("a != b").distinct()


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    The first two columns of ``edges`` are node ids of one orderable type.
    Returns ``node, component``, where ``component`` is the smallest id of the
    component; nodes that are their own component's smallest id are left out,
    as are rows with a null.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    x, y = edges.columns[:2]
    current = edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"), F.col(x).isNull() | F.col(y).isNull()) \
        .toDF("a", "b", "open").where("not open and a != b").select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.toDF("node", "component")
        seen, current = state, _round(current).checkpoint()


def components_of_keys(members: DataFrame) -> DataFrame:
    """Components of nodes that share keys; as :func:`components_of_edges`.

    ``members`` has ``node`` and ``key``, one row per membership; a null key
    links nothing.  Nodes of a key are tied to its smallest node, never paired.
    """
    held = members.where("key is not null")
    return components_of_edges(held.join(held.groupBy("key").agg(F.min("node").alias("hub")), "key").select("node", "hub"))
