"""Identity resolution: connected components over shared keys.

Nodes (orders, patients) are linked through shared keys (phone keys, e-mail
addresses, user accounts).  Each key ties its nodes to its smallest node, so
a popular key costs one edge per node, and the components of those edges are
the identities (:mod:`carebook.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.functions.phones import phone_key
from carebook.functions.text import strip_ws
from carebook.operators.graph import components_of_keys


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node.

    ``nodes`` has ``node`` (bigint); ``edges`` has ``node`` and ``key``
    (string), one row per node-key membership.  Returns ``node, component``
    where ``component`` is the smallest node id of the component.
    """
    return nodes.distinct().join(components_of_keys(edges), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame, node_name: str, comp_name: str) -> DataFrame:
    """Each node with its component id and the component's size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        F.col("node").alias(node_name), F.col("component").alias(comp_name), "size")


def customer_identity_graph(orders: DataFrame) -> DataFrame:
    """Shop orders linked into customer identities by equal billing phone keys
    or equal trimmed, lower-cased billing e-mails."""
    o = orders.where(F.col("post_type") == "shop_order")
    nodes = o.select(F.col("order_id").alias("node"))
    email = F.lower(strip_ws("billing_email"))
    edges = o.select(F.col("order_id").alias("node"), F.concat(F.lit("p:"), phone_key(F.col("billing_phone"))).alias("key")) \
        .unionByName(o.select(F.col("order_id").alias("node"),
                              F.when(email != "", F.concat(F.lit("e:"), email)).alias("key")))
    return component_sizes(connected_components(nodes, edges), "order_id", "identity_id")


def patient_identity_graph(patients: DataFrame, users: DataFrame) -> DataFrame:
    """Patient records joined into persons by a shared user account or equal
    phone keys of their users."""
    u = users.select(F.col("id").alias("user_id"), phone_key(F.col("phone_number")).alias("pk"))
    p = patients.select(F.col("id").alias("node"), "user_id").join(u, "user_id", "left")
    edges = p.select("node", F.concat(F.lit("u:"), F.col("user_id").cast("string")).alias("key")) \
        .unionByName(p.select("node", F.concat(F.lit("p:"), F.col("pk")).alias("key")))
    return component_sizes(connected_components(p.select("node"), edges), "patient_id", "person_id")
