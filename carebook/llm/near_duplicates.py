"""Near-duplicate documents by SuperMinHash, banding and exact confirmation.

A document is the set of its distinct five-word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches the threshold, and a
group is everything reachable by links.

1. One pass over the texts gives every document a SuperMinHash signature, cut
   into bands.  Documents with equal sets are one class from here on.
2. Classes that share a band are candidates; each band value ties its classes
   to the smallest one, so a popular value costs one row per class.
3. The full shingle sets of each candidate cluster are compared with matrix
   products.  A cluster that is too large for one task is dealt into blocks,
   and every pair of blocks is a task of its own.  Tasks return a spanning
   forest of the links they find, never the links themselves.
4. The components of the forests and of the classes are the groups.

The number of bands follows from the threshold, so that a pair just at it shares
none with a probability of at most 0.00005; pairs of one cluster are compared
whether or not they share a band themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.signatures import super_minhash
from carebook.llm.text_batches import byte_table, key_groups, mix, shingles, slices, split_words
from carebook.operators.graph import components_of_edges
from carebook.session import materialize

SHINGLE_WORDS = 5
#: Chance of missing a pair at the threshold, slots of a band and of a signature at most.
MISSED, BAND_SLOTS, SIGNATURE_SLOTS = 0.00005, 6, 256
#: Documents and shingles of a candidate cluster that one block holds.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2000, 2_000_000
_COLUMNS = 1024
_LOWER = byte_table(lower=True)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of slots in each for a threshold: as many slots as a signature has room for."""
    similarity = min(max(percent, 1), 99) / 100
    for slots in range(BAND_SLOTS, 0, -1):
        count = math.ceil(math.log(MISSED) / math.log1p(-(similarity**slots)))
        if count * slots <= SIGNATURE_SLOTS:
            break
    return count, slots


def _signatures(count: int, slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                values, rows = shingles(split_words(texts, _LOWER), SHINGLE_WORDS)
                signature = super_minhash(values, rows, len(part), count * slots)
                bands = mix(np.arange(1, count + 1)).repeat(len(part)).reshape(count, -1).T
                for k in range(slots):
                    bands = mix(bands * np.uint64(31) + signature[:, k::slots].astype(np.uint64))
                sizes = np.bincount(rows, minlength=len(part))
                sums = [np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(s)), dtype=np.uint64)) for s in (1, 2)]
                ends = np.cumsum(sizes)
                digests = [(s[ends] - s[ends - sizes]).astype(np.int64) for s in sums]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * count, pa.int32()), pa.array(bands.astype(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *map(pa.array, digests), lists],
                                                 ["doc_id", "n_shingles", "digest_1", "digest_2", "bands"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each document's full set, as the bytes of its sorted 64-bit hashes."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            values, rows = shingles(split_words(texts, _LOWER), SHINGLE_WORDS)
            ends = np.cumsum(np.bincount(rows, minlength=len(part)))
            packed = pa.array([values[a:b].tobytes() for a, b in zip(np.concatenate(([0], ends[:-1])), ends, strict=True)], pa.binary())
            names = ["doc_id", "cluster", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(n)) for n in names), packed], [*names, "shingles"])


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with 100 * intersection >= percent * union."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    columns = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*map(np.unique, columns), assume_unique=True)
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    place = []
    for size, column in zip(sizes, columns, strict=True):
        at = np.searchsorted(common, column) if len(common) else np.zeros(len(column), dtype=np.int64)
        on = (common[np.minimum(at, len(common) - 1)] == column) if len(common) else np.zeros(len(column), dtype=bool)
        rows, at = np.repeat(np.arange(len(size)), size)[on], at[on]
        order = np.argsort(at, kind="stable")
        place.append((rows[order], at[order]))
    for start in range(0, len(common), _COLUMNS):
        dense = []
        for size, (rows, at) in zip(sizes, place, strict=True):
            a, b = np.searchsorted(at, [start, start + _COLUMNS])
            matrix = np.zeros((len(size), min(_COLUMNS, len(common) - start)), dtype=np.float32)
            matrix[rows[a:b], at[a:b] - start] = 1
            dense.append(matrix)
        shared += dense[0] @ dense[1].T
    return 100 * shared.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared.astype(np.int64))


def forest(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """One edge for each further node of every component of a two-sided link matrix."""
    edges, unseen_left, unseen_right = [], np.ones(len(left), dtype=bool), np.ones(len(right), dtype=bool)
    for start in range(len(left)):
        if not unseen_left[start]:
            continue
        unseen_left[start] = False
        front = np.array([start])
        while len(front):
            reached = np.flatnonzero(links[front].any(axis=0) & unseen_right)
            unseen_right[reached] = False
            front = np.flatnonzero(links[:, reached].any(axis=1) & unseen_left) if len(reached) else reached
            unseen_left[front] = False
            edges += [(left[start], x) for x in (*right[reached], *left[front])]
    return edges


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["cluster", "low", "high"]):
            ids, block = group["doc_id"].to_numpy(), group["block"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            sides = [np.flatnonzero(block == b) for b in (low, high)]
            if all(map(len, sides)):
                links = linked(*([sets[i] for i in side] for side in sides), percent)
                edges = [e for e in forest(links, ids[sides[0]], ids[sides[1]]) if e[0] != e[1]]
                yield pa.RecordBatch.from_arrays([pa.array([int(e[k]) for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group of every document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Words lie between ASCII white space, with A-Z lower-cased.  Documents
    whose sets have ``100 * intersection >= percent * union`` are linked;
    ``component_id`` is the smallest ``doc_id`` reachable and ``kept`` marks it.
    A null or blank text has an empty set and is linked with nothing.  Rows
    without a ``doc_id`` come back with a null component and are kept.  Rows
    that share a ``doc_id`` are one document: all of them carry its component.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(_signatures(*band_shape(percent)), "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>"))
    full = signed.where("doc_id is not null and n_shingles > 0")
    digest = ["n_shingles", "digest_1", "digest_2"]
    classes = full.groupBy(*digest).agg(F.min("doc_id").alias("head"))
    copies = full.join(classes, digest).where("doc_id != head").select("doc_id", "head")

    heads = full.join(classes.select("head").distinct(), F.col("doc_id") == F.col("head"), "left_semi")
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub != other")
    clusters = materialize(components_of_edges(banded.join(shared, "band").select("doc_id", "hub")))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")) \
        .union(clusters.select("component", "component").distinct())
    sized = members.join(heads.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(blocks, "cluster") \
        .select("doc_id", "cluster", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"), "blocks")

    sets = docs.join(dealt, "doc_id").mapInArrow(_sets, "doc_id long, cluster long, block long, blocks long, shingles binary")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("doc_id", "block", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles")
    edges = pairs.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high") \
        .mapInArrow(_confirm(percent), "a long, b long")

    groups = components_of_edges(edges.union(copies))
    return signed.join(groups, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document of the extract under ``root``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
