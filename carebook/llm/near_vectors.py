"""Near-duplicate embeddings by iterative quantisation and multi-index tables.

Vectors of each length are a set of their own.  A bounded sample gives their
mean direction, which is taken off before coding, and rotations are learned so
that the signs of the rotated vectors make balanced binary codes; vectors at a
small angle differ in few bits.  The codes are cut into substrings, one hash
table for each.  The number of bits in a substring grows with the logarithm of
the number of vectors, and there are as many tables as it takes for two vectors
at the threshold to share a bucket with near certainty.

Only ids and codes go into the tables.  Vectors that have another one of their
bucket within the Hamming radius of the threshold are candidates; for these
alone the original vectors are fetched and compared by their exact cosine.
Equal vectors are one from the start, and a bucket that is too large for one
task is dealt into blocks whose pairs are tasks of their own.  Links are
counted where two vectors first meet, and never leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.near_duplicates import forest
from carebook.llm.text_batches import key_groups
from carebook.operators.graph import components_of_edges
from carebook.session import materialize

COSINE = 0.95
SAMPLE_VECTORS, ROUNDS = 10_000, 30
#: Vectors per bucket aimed at, vectors per block, and the chance of missing a pair at the threshold.
BUCKET_VECTORS, BLOCK_VECTORS, MISSED = 64, 1000, 0.001
#: Least cosine that vectors at the threshold may have after the mean is taken off, and standard deviations that the Hamming radius allows for.
CENTRED_COSINE, RADIUS_DEVIATIONS = 0.8, 6
#: Bits of a bucket's number for its substring and for its table; the rest tells vector lengths apart.
_SUBSTRING_BITS, _TABLE_BITS = 30, 20


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Projections (dimensions x bits) whose signs are the code, in groups of as many bits as there are dimensions.

    Each group starts from its own random rotation of the principal axes and
    alternates between the codes and the rotation that fits them best.
    """
    dimensions, rng = sample.shape[1], np.random.default_rng(seed)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    turned, groups = sample @ axes, []
    for _ in range(-(-bits // dimensions)):
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(turned @ rotation >= 0, 1.0, -1.0).T @ turned)
            rotation = (left @ right).T
        groups.append(axes @ rotation)
    return np.concatenate(groups, axis=1)[:, :bits]


def table_shape(count: int, cosine: float) -> tuple[int, int]:
    """Number of tables and of bits in each for so many vectors."""
    same = 1 - math.acos(cosine) / math.pi
    width = max(2, min(30, round(math.log2(max(count, 1) / BUCKET_VECTORS + 1))))
    return math.ceil(math.log(MISSED) / math.log(1 - same**width)), width


def centred(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, float]:
    """What to take off unit vectors before coding, and the cosine that vectors at the threshold then have.

    It is the sample's mean, or as much of it as leaves vectors at the
    threshold close enough to be found by their codes.
    """
    mean = sample.mean(axis=0)
    for share in (1, 0.75, 0.5, 0.25):
        length = np.quantile(((sample - share * mean) ** 2).sum(axis=1), 0.05)
        if length > 0 and 1 - (1 - cosine) / length >= CENTRED_COSINE:
            return share * mean, 1 - (1 - cosine) / min(length, 1.0)
    return 0 * mean, cosine


class Coder(NamedTuple):
    """How vectors of one length are coded: signs of ``unit vector @ projection - offset``."""

    number: int
    projection: np.ndarray
    offset: np.ndarray
    tables: int
    width: int
    radius: float

    @classmethod
    def learn(cls, number: int, sample: np.ndarray, count: int, cosine: float) -> Coder:
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centre, close = centred(sample, cosine)
        tables, width = table_shape(count, close)
        projection, differ = learn_rotations(sample - centre, tables * width), math.acos(close) / math.pi
        radius = tables * width * differ + RADIUS_DEVIATIONS * math.sqrt(tables * width * differ * (1 - differ))
        return cls(number, projection, centre @ projection, tables, width, radius)

    def code(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of packed bits."""
        return np.packbits((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.projection >= self.offset, axis=1)

    def bits(self, codes: pa.Array) -> np.ndarray:
        packed = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), -1)
        return np.unpackbits(packed, axis=1, count=self.tables * self.width)

    def substrings(self, bits: np.ndarray) -> np.ndarray:
        """The part of each code that counts in each table, as numbers."""
        return (bits.reshape(len(bits), self.tables, self.width).astype(np.int64) << np.arange(self.width)).sum(axis=2)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _codes(coders: dict[int, Coder]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                codes = coders[int(length)].code(_vectors(part.column(4)))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array([c.tobytes() for c in codes], pa.binary())], ["length", "h1", "h2", "vec_id", "code"])

    return run


def _places(coders: dict[int, Coder]):
    """One row for each table that a vector is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            for length in np.unique(lengths):
                part, coder = batch.take(pa.array(np.flatnonzero(lengths == length))), coders[int(length)]
                table = np.arange(coder.tables) + (coder.number << _TABLE_BITS)
                buckets = coder.substrings(coder.bits(part.column(3))) + (table << _SUBSTRING_BITS)
                rows = pa.array(np.repeat(np.arange(len(part)), coder.tables))
                yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), *(part.column(k).take(rows) for k in (1, 2, 3))], ["bucket", "vec_id", "h1", "code"])

    return run


_TASK = ["bucket", "low", "high"]


def _tasks(batches: Iterator[pa.RecordBatch], coders: dict[int, Coder]) -> Iterator[tuple[pa.Table, Coder, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each pair of blocks: its rows, which of them are on either side, their bits, and which pairs meet here first."""
    by_number = {c.number: c for c in coders.values()}
    for group in key_groups(batches, _TASK):
        bucket, low, high = (group[n][0].as_py() for n in _TASK)
        coder, table = by_number[bucket >> (_SUBSTRING_BITS + _TABLE_BITS)], (bucket >> _SUBSTRING_BITS) % (1 << _TABLE_BITS)
        block = group["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if len(left) and len(right) and len(group) > 1:
            bits = coder.bits(group["code"].combine_chunks())
            parts = coder.substrings(bits)
            ids = group["vec_id"].to_numpy()
            first = ids[left][:, None] != ids[right][None, :]
            for k in range(table):
                first &= parts[left, k][:, None] != parts[right, k][None, :]
            yield group, coder, left, right, bits, first


def _screen(coders: dict[int, Coder]):
    """Rows with another one within the Hamming radius that they meet here first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, coder, left, right, bits, first in _tasks(batches, coders):
            signs = 2 * bits.astype(np.float32) - 1
            near = first & (signs[left] @ signs[right].T >= bits.shape[1] - 2 * coder.radius)
            held = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
            yield from group.take(pa.array(held)).to_batches()

    return run


def _link(coders: dict[int, Coder], cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, _, left, right, _, first in _tasks(batches, coders):
            vectors, ids, copies = _vectors(group["embedding"].combine_chunks()), group["vec_id"].to_numpy(), group["copies"].to_numpy()
            norm = np.linalg.norm(vectors, axis=1)
            links = first & (vectors[left] @ vectors[right].T >= cosine * norm[left][:, None] * norm[right][None, :])
            n = np.zeros(len(ids))
            n[left] += links @ copies[right]
            if group["low"][0] != group["high"][0]:
                n[right] += copies[left] @ links
            held = np.flatnonzero(n)
            edges = forest(links, ids[left], ids[right])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((ids[held], [e[1] for e in edges])).astype(np.int64)), pa.array(np.concatenate((n[held], np.zeros(len(edges)))).astype(np.int64)),
                 pa.array(np.concatenate((ids[held], [e[0] for e in edges])).astype(np.int64))], ["vec_id", "n", "other"])

    return run


def _learned(sound: DataFrame, cosine: float) -> dict[int, Coder]:
    """A coder for every vector length, each from a sample of its different vectors."""
    different = materialize(sound.groupBy("length", "h1").agg(F.min("vec_id").alias("vec_id")))
    counts = {r["length"]: r["count"] for r in different.groupBy("length").count().collect()}
    coders = {}
    for number, length in enumerate(sorted(counts)):
        chosen = different.where(F.col("length") == length).orderBy("h1").limit(SAMPLE_VECTORS)
        sample = sound.join(F.broadcast(chosen), ["length", "h1", "vec_id"]).dropDuplicates(["h1"]).orderBy("h1").select("embedding").collect()
        coders[length] = Coder.learn(number, np.array([r[0] for r in sample], dtype=float), counts[length], cosine)
    return coders


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and group of every vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers);
    other columns are ignored.  Vectors with a cosine of at least ``cosine``
    are linked; ``component_id`` is the smallest id reachable and ``kept``
    marks it.  Linked with nothing are vectors that are null, empty, zero or
    hold a null or non-finite number, and rows without an id, whose component is
    null and which are kept.  Vectors of different lengths are never linked.
    Rows that share an id and a vector count as copies of each other.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = ["length", "h1", "h2"]
    sound = rows.where(usable).select(F.size("embedding").alias("length"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"), "vec_id", "embedding")
    coders = _learned(sound, cosine)

    classes = materialize(sound.mapInArrow(_codes(coders), "length int, h1 long, h2 long, vec_id long, code binary")
                          .groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("code").alias("code")))
    places = classes.select("length", "vec_id", "h1", "code").mapInArrow(_places(coders), "bucket long, vec_id long, h1 long, code binary")
    large = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > BLOCK_VECTORS) \
        .select("bucket", F.ceil(F.col("held") / BLOCK_VECTORS).alias("blocks"))
    dealt = places.join(materialize(large), "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("bigint"))) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))) \
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))) \
        .select("bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "vec_id", "h1", "code")
    near = dealt.repartition(*_TASK).sortWithinPartitions(*_TASK).mapInArrow(_screen(coders), dealt.schema)
    originals = sound.select("vec_id", "h1", "embedding").dropDuplicates(["vec_id", "h1"])
    compared = near.join(classes.select("vec_id", "h1", "copies"), ["vec_id", "h1"]).join(originals, ["vec_id", "h1"])
    found = materialize(compared.repartition(*_TASK).sortWithinPartitions(*_TASK).mapInArrow(_link(coders, cosine), "vec_id long, n long, other long"))

    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components_of_edges(found.where("vec_id != other").select("vec_id", "other"))
    heads = classes.select(*same, F.col("vec_id").alias("head"), "copies").join(links.withColumnRenamed("vec_id", "head"), "head", "left") \
        .join(groups, F.col("head") == F.col("node"), "left") \
        .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "head").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return sound.select(*same, "vec_id").join(heads, same).select("vec_id", "n_links", "component_id").union(alone) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding of the extract under ``root``."""
    return near_vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
