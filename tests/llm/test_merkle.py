"""Hash trees against a plain recursive version."""

from __future__ import annotations

import hashlib
import tempfile
import zlib

import pytest
from carebook.llm import merkle
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(nodes, fanout):
    """Root, and per leaf the siblings (before, after) of each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // fanout * fanout:][:fanout]
            paths[leaf].append(("".join(run[:place % fanout]), "".join(run[place % fanout + 1:])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], paths


def plain_version(rows, fanout):
    """Sorted rows of (doc_id, leaf, subroot, root, path)."""
    trees = {}
    for source in sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r["doc_id"], leaf_of(r)) for r in rows if r["source"] == source), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[source] = own, *tree([x[1] for x in own], fanout)
    root, tops = tree([t[1] for t in trees.values()], fanout)
    return sorted(((i, leaf, subroot, root, path + top) for (own, subroot, paths), top in zip(trees.values(), tops, strict=True)
                   for (i, leaf), path in zip(own, paths, strict=True)), key=repr)


def docs(counts):
    """Invented documents: so many per source, some with nulls or a text without capitals."""
    rows, i = [], 0
    for source, count in counts.items():
        for k in range(count):
            i += 1
            rows.append({"doc_id": i * 37 % 5000, "text": None if k % 11 == 5 else f"{'Text' if k % 3 else 'text'} é {i}", "lang": None if k % 7 == 3 else "en",
                         "source": source, "n_chars": None if k % 5 == 2 else k})
    return rows


@pytest.mark.parametrize("counts,fanout", [({"big": 300, None: 17, "é": 16, "": 1, "Z": 33}, 16), ({f"s{i}": 1 + i % 3 for i in range(40)}, 3), ({"one": 1}, 16)])
def test_matches_plain_version(spark, monkeypatch, counts, fanout):
    monkeypatch.setattr(merkle, "WINDOW_RUNS", 2)
    rows = docs(counts)
    rows += rows[:2]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = table.select("doc_id", "source", merkle.digest(*[merkle.field(F.col(c)) for c in COLUMNS]).alias("hash"), F.lit("kept").alias("pos"), F.lit(1).alias("before"), F.lit("old").alias("path"))
    got = merkle.hash_manifest(leaves, fanout).withColumn("folded", merkle.fold(F.col("hash"), F.col("path"))).collect()
    assert sorted(((r.doc_id, r.hash, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got), key=repr) == plain_version(rows, fanout)
    assert all(r.folded == r.root and r.pos == "kept" for r in got)


def test_changed_documents_fail(spark):
    rows = docs({"a": 60, "b": 20})
    folder = tempfile.mkdtemp(prefix="manifest-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    by_id = {r["doc_id"]: r for r in rows}
    paths = {i: path for i, _, _, _, path in plain_version(rows, 16)}
    failed = set()
    for r in merkle.document_manifest(spark, folder).collect():
        assert r.proof_sha256 == h(*(a + b for a, b in paths[r.doc_id]))
        if not r.verified:
            failed.add(r.doc_id)
    assert failed == {i for i, r in by_id.items() if zlib.crc32(str(i).encode()) % 5 == 0 and (r["text"] or "").startswith("Text")}


def test_empty_table(spark):
    assert merkle.hash_manifest(spark.createDataFrame([], "doc_id long, source string, hash string")).collect() == []
