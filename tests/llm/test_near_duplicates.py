"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from carebook.llm import near_duplicates as nd
from carebook.llm.signatures import super_minhash


def shingle_set(text):
    words = [w.decode() for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed=1):
    """Invented texts: chains of edits of a few bases, exact copies, short and blank ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd efg hij klmn Opq ré ß".split()) + str(rng.randrange(400))
    rows = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([6, 40, 150, 400]))]
        for _ in range(rng.randrange(1, 14)):
            words = words[:]
            for _ in range(rng.randrange(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = word()
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", " \t"]).join(words)))
    texts = ["", None, " \n ", "one two", "One  two", "one two three four five", "one two", "x " * 20000]
    return rows + [(1000 + i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [2000, 3])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, cluster string, block int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs).collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("percent", [100, 85, 80, 60, 30, 10])
def test_bands_follow_the_threshold(percent):
    bands, slots = nd.band_shape(percent)
    assert (1 - (percent / 100) ** slots) ** bands <= 0.00005 and bands * slots <= 256


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f"), (None, None)]
    got = sorted(map(tuple, nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(2, 2, 2, True), (2, 2, 2, True), (5, 2, 2, False), (None, 2, None, True), (None, 0, None, True)], key=str)
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300)
    sets = [base, np.concatenate((base[30:], rng.integers(0, 2**63, 30))), base[:3]]
    rows = np.repeat(np.arange(3), [len(s) for s in sets])
    signature = super_minhash(np.concatenate(sets), rows, 4, 256)
    assert abs((signature[0] == signature[1]).mean() - 270 / 330) < 0.08
    assert (signature[2] >= 0).all() and (signature[3] == -1).all()
