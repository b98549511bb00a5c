"""Packing of tokenised documents into training sequences by first-fit decreasing.

Each document's tokens, closed by an end token, are cut into pieces of at most
one sequence: full ones and a remainder.  Pieces are dealt into groups at
random, and each group packs its own, longest first, each into the first
sequence with room.  A tournament tree over the sequences' free room finds that
sequence in a logarithmic number of steps.  A group holds some thousands of
documents, so at most a few of its sequences end up partly filled.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.text_batches import key_groups, slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_DOCUMENTS = 5_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How a text is split before byte pairs are merged; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a file of base64 tokens and their ids; special-token strings are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class FreeRoom:
    """Tournament tree over sequences: each node holds the most free room below it."""

    def __init__(self, leaves: int, room: int):
        self.size = 1 << max(0, leaves - 1).bit_length()
        self.most = [room] * (2 * self.size)

    def place(self, length: int) -> int:
        """Puts a piece into the first sequence with enough room and returns that sequence."""
        most, node = self.most, 1
        while node < self.size:
            node *= 2
            if most[node] < length:
                node += 1
        leaf = node - self.size
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return leaf


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each piece and its offset there."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    full = lengths == room
    sequence[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    rest = rest[np.argsort(-lengths[rest], kind="stable")]
    tree, used = FreeRoom(len(rest), room), [0] * len(rest)
    for piece, length in zip(rest.tolist(), lengths[rest].tolist(), strict=True):
        at = tree.place(length)
        sequence[piece], offset[piece] = full.sum() + at, used[at]
        used[at] += length
    return sequence, offset


def _pieces(path: str, room: int, end: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(path).encode_ordinary
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rows, start, length, total, check, kept = [], [], [], [], [], []
                for row, text in enumerate(texts.to_pylist()):
                    ids = np.array([*encode(text), end], dtype="<u4")
                    for a in range(0, len(ids), room):
                        piece = ids[a : a + room].tobytes()
                        for column, value in ((rows, row), (start, a), (length, len(piece) // 4), (total, len(ids)), (check, zlib.crc32(piece))):
                            column.append(value)
                        kept.append(piece if keep_ids else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, check, total)), pa.array(kept, pa.binary())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return run


def _pack(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["group"]):
            sequence, offset = first_fit_decreasing(group["length"].to_numpy(), room)
            packed = group.append_column("sequence_id", pa.array(sequence + (group["group"][0].as_py() << 32))).append_column("offset", pa.array(offset))
            yield from packed.drop_columns(["group"]).to_batches()

    return run


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   keep_ids: bool = True, seed: int = 0) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``sequence_tokens``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    ``vocabulary`` is the path of a token file that every executor can read.
    Returns one row per piece: ``doc_id, start`` (tokens of the document before
    it)``, length, ids_crc32, doc_tokens, ids`` (little-endian 32-bit ids, null
    if ``keep_ids`` is false)``, sequence_id, offset`` (tokens of the sequence
    before it).  A null or empty text is its end token alone.  Every row is
    packed, whether its id is null or repeated.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups = max(1, -(-docs.select("doc_id").count() // GROUP_DOCUMENTS))
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return docs.mapInArrow(_pieces(vocabulary, sequence_tokens, end_token, keep_ids), columns) \
        .withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"), F.lit(groups))) \
        .repartition("group").sortWithinPartitions("group") \
        .mapInArrow(_pack(sequence_tokens), f"{columns}, sequence_id long, offset long")


def default_vocabulary() -> str:
    """The token file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document of the extract under ``root`` lie in the training sequences."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_vocabulary(), keep_ids=False).drop("ids")
