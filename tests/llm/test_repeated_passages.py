"""Repeated passages against a dictionary of all strings of the given length."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from carebook.llm import repeated_passages as rp
from carebook.llm.anchors import multikey_order


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def corpus(length, seed=2):
    """Invented texts: shared passages of lengths around the limit, edited copies, periodic and blank texts."""
    rng = random.Random(seed)
    chunk = lambda n: "".join(rng.choice("abcdeé ß\n") for _ in range(n))
    shared = [chunk(n) for n in (length - 1, length, length + 1, 3 * length)]
    texts = [chunk(rng.randrange(300)) + "".join(rng.choice(shared) + chunk(rng.randrange(60)) for _ in range(rng.randrange(3))) for _ in range(60)]
    for _ in range(15):
        t = list(texts[rng.randrange(60)])
        if t:
            t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    return texts + [None, "", "ab" * length, "a" * (length + 1), "a" * length, texts[0], texts[5], "x" * 5]


@pytest.mark.parametrize("block", [20_000, 2])
def test_matches_all_strings(spark, monkeypatch, block):
    monkeypatch.setattr(rp, "BLOCK_RUNS", block)
    texts = corpus(50)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, first int, suffix string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in rp.without_repeated_passages(docs, 50, 16).collect()}
    assert got == dict(enumerate(brute(texts, 50)))


def brute_words(texts, length):
    split = [re.findall(rb"[^\t-\r ]+[\t-\r ]*", (t or "").encode()) for t in texts]
    plain = [[w.split()[0] for w in s] for s in split]
    seen = Counter(tuple(p[i:i + length]) for p in plain for i in range(len(p) - length + 1))
    out = []
    for t, s, p in zip(texts, split, plain):
        gone = {i + k for i in range(len(p) - length + 1) if seen[tuple(p[i:i + length])] > 1 for k in range(length)}
        lead = (t or "").encode()[:len((t or "").encode()) - sum(map(len, s))]
        out.append(lead + b"".join(w for i, w in enumerate(s) if i not in gone))
    return out


@pytest.mark.parametrize("block", [20_000, 2])
def test_matches_all_runs_of_words(spark, monkeypatch, block):
    monkeypatch.setattr(rp, "BLOCK_RUNS", block)
    texts = [t and t.replace("a", " ").replace("b", "\n ") for t in corpus(50)] + ["x " * 12, "y " * 13, " z" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: bytes(r.kept) for r in rp.without_repeated_passages(docs, 12, 3, in_words=True).collect()}
    assert got == dict(enumerate(brute_words(texts, 12)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "".join(chr(97 + i % 26) + str(i) for i in range(300))
    rows = [(1, text), (1, text), (None, text[:500] + "!"), (None, None), (1, "short")]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rp.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(1, len(text), len(text)), (1, len(text), len(text)), (0, 501, 500), (0, 0, 0), (1, 5, 0)])
    assert rp.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_multikey_order_sorts_by_all_keys():
    rng = np.random.default_rng(0)
    keys = [rng.integers(0, 5, 500), rng.integers(0, 5, 500), rng.integers(0, 50, 500)]
    order = multikey_order(keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys))
