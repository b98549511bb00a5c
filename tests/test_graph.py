"""Connected components against a union-find, on chains, hubs and random graphs."""

from __future__ import annotations

import random

from carebook.operators.graph import components_of_edges, components_of_keys
from carebook.plans.identity import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    order = rng.sample(range(1000), 1000)
    edges = list(zip(order, order[1:]))
    edges += [(5000, 5001 + i) for i in range(300)] + [(9000 + rng.randrange(200), 9000 + rng.randrange(200)) for _ in range(150)]
    got = {r.node: r.component for r in components_of_edges(spark.createDataFrame(edges + [(7, 7)], "x long, y long")).collect()}
    assert got == {k: v for k, v in union_find(edges).items() if k != v}


def test_chain_of_shared_keys_is_one_identity(spark):
    rows = [(i, f"k{i}") for i in range(1000)] + [(i + 1, f"k{i}") for i in range(999)] + [(2000, None), (2001, None)]
    members = spark.createDataFrame(rows, "node long, key string")
    got = {r.node: r.component for r in connected_components(members.select("node"), members).collect()}
    assert got == {**{i: 0 for i in range(1000)}, 2000: 2000, 2001: 2001}
    assert components_of_keys(members.where("key is null")).count() == 0
