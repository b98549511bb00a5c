"""Words of whole texts as integer codes, one bounded slice of an Arrow batch at a time.

Operators that read every word run inside `mapInArrow`. The helpers here cut a
batch into slices of a few megabytes, split texts into words with Arrow's own
kernels and give each distinct word of a slice a code, so the operators work on
integer arrays: exact like string comparison, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Rows that Spark hands to Python at once.  Texts average some kilobytes, and each task holds a few such batches outside the JVM's heap.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Makes the session hand texts to Python in small batches, unless it is set to smaller ones."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def widened(df: DataFrame, added: str) -> StructType:
    """The schema of `df` with further columns, given as `name type, ...`."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def byte_table(lower: bool = False, spaces: bytes = b"") -> np.ndarray:
    """Byte-to-byte table that lower-cases A-Z and turns the given ASCII bytes into spaces."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(spaces)] = 32
    return table


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with null as empty text and 64-bit offsets."""
    column = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins and ends in it."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Text column over bytes and offsets."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def slices(batch: pa.RecordBatch, name: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive parts of a batch with at most `size` bytes of text, or one row, each with its text column."""
    if not batch.num_rows:
        return
    texts = text_column(batch, name)
    ends = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, side="right")) - 1)
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a slice in text order: their codes, the row each is in, and the distinct words by code."""

    codes: np.ndarray
    rows: np.ndarray
    distinct: pa.Array
    n_rows: int

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Number of words (or sum of a value per word) in each row."""
        return np.bincount(self.rows, weights=weights, minlength=self.n_rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per distinct word that is the same in every slice and task."""
        return pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Words between ASCII white space (bytes 9-13 and 32), after mapping bytes by `table` if given."""
    if table is not None:
        data, offsets = text_bytes(texts)
        texts = from_bytes(table[data], offsets)
    return coded(pc.ascii_split_whitespace(texts))


def coded(lists: pa.Array) -> Words:
    """Codes for the non-empty strings in a column of lists."""
    flat = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    full = pc.greater(pc.binary_length(flat), 0)
    rows = rows[full.to_numpy(zero_copy_only=False)]
    encoded = pc.dictionary_encode(flat.filter(full))
    return Words(encoded.indices.to_numpy().astype(np.int64), rows, encoded.dictionary, len(lists))


def windows(codes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """An exact number for each run of n codes within a row, and the run's first position."""
    count = len(codes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = np.flatnonzero(rows[:count] == rows[n - 1 :])
    base = int(codes.max()) + 1
    numbers, bound = codes[inside], base
    for k in range(1, n):
        if bound > (2**62) // base:
            numbers = np.unique(numbers, return_inverse=True)[1]
            bound = int(numbers.max(initial=0)) + 1
        numbers = numbers * base + codes[inside + k]
        bound *= base
    return numbers, inside


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each row as 64-bit hashes, ordered by row, and their rows.

    A row with fewer than n words has its whole word sequence as its one
    shingle; a row without words has none.
    """
    hashes, counts = words.hashes()[words.codes], words.per_row()
    short = np.flatnonzero((counts > 0) & (counts < n))
    starts = np.concatenate(([0], np.cumsum(counts)))[:-1].astype(np.int64)
    inside = np.flatnonzero(words.rows[: max(0, len(hashes) - n + 1)] == words.rows[n - 1 :])
    first = np.concatenate((inside, starts[short]))
    length = np.concatenate((np.full(len(inside), n), counts[short])).astype(np.int64)
    values = mix(length)
    for k in range(n):
        on = length > k
        values[on] = mix(values[on] * np.uint64(31) + hashes[first[on] + k])
    rows = words.rows[first]
    bits = np.uint64(max(1, words.n_rows).bit_length())
    order = np.argsort((rows.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 1) -> Iterator[pa.Table]:
    """Tables of whole key groups, each of at least `least` rows where there are more, from a partition sorted by its keys."""
    held: list[pa.Table] = []
    rows, held_key = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        cuts = 1 + np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0))
        if held and tuple(c[0] for c in columns) != held_key:
            cuts = np.concatenate(([0], cuts))
        start = 0
        for cut in cuts:
            if rows + cut - start >= least:
                held.append(pa.Table.from_batches([batch.slice(start, cut - start)]))
                yield pa.concat_tables(held).combine_chunks()
                held, rows, start = [], 0, cut
        if start < batch.num_rows:
            held.append(pa.Table.from_batches([batch.slice(start)]))
            rows += batch.num_rows - start
        held_key = tuple(c[-1] for c in columns)
    if held:
        yield pa.concat_tables(held).combine_chunks()
