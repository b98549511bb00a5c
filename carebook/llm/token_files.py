"""Token ids of a corpus in binary files that a training job can map into memory.

Documents lie in ascending order of ``doc_id`` over the files, in the order of
their names.  A file holds, in little-endian byte order:

- a head of 64 bytes: the mark ``CBTOKENS``, then as 64-bit integers the range
  and the number of the file in it, the width of an id in bytes, the number of
  ids, of documents and of documents without a ``doc_id`` (which come first),
  and the smallest ``doc_id``;
- the ids of all its documents, one after the other, 2 or 4 bytes each;
- where each document ends among them, as an Elias-Fano sequence;
- the ``doc_id`` of each, less the smallest, as another;
- a line feed.

Spark writes and reads the files, so that any storage it knows can hold them, and
a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carebook.llm.elias_fano import EliasFano
from carebook.llm.text_batches import byte_table, from_bytes, slices, split_words, text_bytes
from carebook.session import run_dir, stored

VOCABULARY = "word_bpe_49k.json"
END_TOKEN = 2
#: Ids after which a file is closed.  A longer document is never divided.
FILE_TOKENS = 8_000_000
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 300_000
#: Bytes of text that are encoded at once.
SLICE_BYTES = 4 << 20
MARK, _HEAD = b"CBTOKENS", struct.Struct("<8s7q")
_LOWER = byte_table(lower=True)
#: 1 for ASCII letters and digits, 2 for ASCII symbols but the apostrophe.
_KIND = np.array([1 if chr(b).isalnum() else 2 if 32 < b < 127 and b != 39 else 0 for b in range(128)] + [0] * 128, dtype=np.uint8)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """Tokenizer from its file; special-token strings in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def set_apart(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space between ASCII letters or digits and the ASCII symbols beside them."""
    data, ends = text_bytes(texts)
    data = _LOWER[data]
    kind = _KIND[data]
    cuts = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
    return from_bytes(np.insert(data, cuts, 32), ends + np.searchsorted(cuts, ends))


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met.

    The vocabulary knows no capitals, drops white space, and joins nothing
    across it, nor a letter or digit with a symbol other than an apostrophe.
    So the parts of a text between these always have the same ids.
    """

    def __init__(self, path: str, end_token: int):
        self.tokenizer, self.known = load_tokenizer(path), {}
        self.end = np.array([end_token], dtype="<u4").tobytes()

    def pieces(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [w for w in words if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end token, and where each text ends among them."""
        words = split_words(set_apart(texts))
        pieces = [*self.pieces(words.distinct.to_pylist()), self.end]
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        begin = np.cumsum(sizes) - sizes
        last = np.cumsum(words.per_row()).astype(np.int64)
        # The end token follows a text's last word as if it were a word of its own.
        order = np.insert(words.codes, last, len(pieces) - 1)
        length = sizes[order]
        ends = np.cumsum(length)
        ids = np.frombuffer(b"".join(pieces), dtype="<u4")[np.repeat(begin[order] - ends + length, length) + np.arange(ends[-1])]
        return ids, ends[last + np.arange(len(last))]


@lru_cache(maxsize=1)
def word_encoder(path: str, end_token: int) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(path, end_token)


def file_bytes(part: int, number: int, ids: list[np.ndarray], sizes: list[np.ndarray], doc_ids: list[pa.Array]) -> bytes:
    """One file without its closing line feed, from parts with their ids, the documents' numbers of ids, and their ``doc_id``."""
    ends, names = np.cumsum(np.concatenate(sizes)), pa.concat_arrays(doc_ids)
    known = names.drop_null().to_numpy()
    least = int(known.min(initial=2**63 - 1)) if len(known) else 0
    head = _HEAD.pack(MARK, part, number, ids[0].itemsize, int(ends[-1]), len(ends), names.null_count, least)
    return b"".join([head, *ids, EliasFano.encode(ends).to_bytes(), EliasFano.encode(known.view(np.uint64) - np.uint64(least % 2**64)).to_bytes()])


class TokenFile:
    """One file of token ids: ``ids``, the documents' ``ends`` and their ids."""

    def __init__(self, data: bytes):
        mark, self.part, self.number, width, tokens, self.documents, self.unnamed, self.least = _HEAD.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a file of token ids")
        self.ids = np.frombuffer(data, dtype=f"<u{width}", count=tokens, offset=_HEAD.size)
        self.ends, at = EliasFano.from_bytes(data, _HEAD.size + tokens * width)
        self.names, _ = EliasFano.from_bytes(data, at)

    def span(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given documents begin and end among the ids."""
        begin = np.where(index > 0, self.ends.select(np.maximum(index - 1, 0)), 0).astype(np.int64)
        return begin, self.ends.select(index).astype(np.int64)

    def doc_ids(self) -> pa.Array:
        values = (self.names.select(np.arange(self.names.count)) + np.uint64(self.least % 2**64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(values, pa.int64())])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_token: int = END_TOKEN, file_tokens: int = FILE_TOKENS) -> None:
    """Writes the token ids of all documents into a new folder of token files.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    ``vocabulary`` is the path of a tokenizer file that every executor can
    read; its tokens must not reach across white space.  A null or empty text
    is its end token alone.  Rows without a ``doc_id`` come first; rows that
    share one, or have none, are ordered by a hash of their text, and equal
    rows are written as often as they occur.
    """
    width = 2 if max(load_tokenizer(vocabulary).get_vocab_size(), end_token + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, tokens = word_encoder(vocabulary, end_token), TaskContext.get().partitionId(), 0, 0
        ids, sizes, doc_ids = [], [], []
        for batch in batches:
            for rows, texts in slices(batch, "text", min(SLICE_BYTES, 4 * file_tokens)):
                found, ends = encoder.encode(texts)
                ids.append(found.astype(f"<u{width}"))
                sizes.append(np.diff(ends, prepend=0))
                doc_ids.append(rows.column(0))
                tokens += len(found)
                if tokens >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([file_bytes(part, number, ids, sizes, doc_ids)], pa.binary())], ["content"])
                    ids, sizes, doc_ids, tokens, number = [], [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([file_bytes(part, number, ids, sizes, doc_ids)], pa.binary())], ["content"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "content binary")
    # The text writer puts down the bytes of a string as they are, and a line feed after it.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents in a folder of token files.

    One row each: ``doc_id, part, number`` (of its file)``, file_start`` (ids
    before it in the file)``, n_tokens, ids_crc32`` and ``ids`` (little-endian
    32-bit integers, null if ``keep_ids`` is false).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                names = file.doc_ids()
                for low in range(0, file.documents, 10_000):
                    index = np.arange(low, min(low + 10_000, file.documents))
                    begin, end = file.span(index)
                    wide = memoryview(file.ids[begin[0] : end[-1]].astype("<u4").tobytes())
                    texts = [wide[4 * a : 4 * b] for a, b in zip(begin - begin[0], end - begin[0], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(low, len(index)), pa.array(np.full(len(index), file.part)), pa.array(np.full(len(index), file.number)), pa.array(begin),
                         pa.array(end - begin), pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                         pa.array([bytes(t) for t in texts], pa.binary()) if keep_ids else pa.nulls(len(index), pa.binary())],
                        ["doc_id", "part", "number", "file_start", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(run, "doc_id long, part long, number long, file_start long, n_tokens long, ids_crc32 long, ids binary")


def with_start(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`read_token_files` with ``start``, the ids of all documents before each.

    Only one row per file is ordered as a whole."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("tokens")) \
        .select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(files, ["part", "number"]).withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents of the extract under ``root`` as token files and returns where each lies in them."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = stored(read_token_files(spark, path, keep_ids=False).drop("ids"), "token-rows")
    return with_start(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
