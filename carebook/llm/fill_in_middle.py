"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two line ends drawn from its ``doc_id``.  Prefix, middle and
suffix are then written in another order, each behind its own marker.  All texts
of a batch are moved at once: a difference array holds the step in displacement
at every cut, its running sum is how far each byte moves, and one scatter puts
the bytes in their places.  Restoring finds the markers, computes the same places
and gathers the bytes from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.llm.text_batches import from_bytes, slices, text_bytes

SEED = 7
#: Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Percentage of documents that are rearranged, and of those the share whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 100, 50
PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"


def draws(seed: int, ids: list) -> np.ndarray:
    """Four 32-bit numbers per id, from a hash of the seed and the id; a null id counts as ''."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)


def find(data: np.ndarray, ends: np.ndarray, marker: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where a marker begins in the bytes of all texts, and the row of each place."""
    count = max(0, len(data) - len(marker) + 1)
    at = np.flatnonzero(data[:count] == marker[0])
    for k in range(1, len(marker)):
        at = at[data[at + k] == marker[k]]
    rows = np.searchsorted(ends, at, side="right") - 1
    inside = at + len(marker) <= ends[rows + 1]
    return at[inside], rows[inside]


def places(ends: np.ndarray, first: np.ndarray, second: np.ndarray, moved: np.ndarray, suffix_first: np.ndarray,
           sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every byte of the texts stands after they are rearranged.

    ``first`` and ``second`` are the cuts, ``sizes`` the lengths of the three
    markers.  Returns each byte's place, the ends of the rearranged texts, and
    per row the places of its three markers.
    """
    start, end = ends[:-1], ends[1:]
    prefix, suffix = first - start, end - second
    new_ends = ends + np.concatenate(([0], np.cumsum(moved * sum(sizes))))
    base = new_ends[:-1]
    prefix_at = np.where(moved, base + np.where(suffix_first, sizes[1] + suffix + sizes[0], sizes[0]), base)
    suffix_at = np.where(moved, base + np.where(suffix_first, sizes[1], sizes[0] + prefix + sizes[1]), base)
    middle_at = np.where(moved, base + prefix + suffix + sum(sizes), base)
    # The displacement changes where a part begins and goes back to 0 where its text ends.
    step = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
    by_prefix, by_middle, by_suffix = prefix_at - start, middle_at - first, suffix_at - second
    for at, change in ((start, by_prefix), (first, np.where(moved, by_middle - by_prefix, 0)),
                       (second, np.where(moved, by_suffix - by_middle, 0)), (end, -np.where(moved, by_suffix, by_prefix))):
        np.add.at(step, at, change)
    place = np.cumsum(step, out=step)[:-1]
    place += np.arange(len(place))
    return place, new_ends, np.stack([prefix_at - sizes[0], suffix_at - sizes[1], middle_at - sizes[2]])


def rearrange(texts: pa.Array, drawn: np.ndarray, markers: tuple[bytes, ...], rearranged: int, suffix_first: int) -> list[pa.Array]:
    """Lines, form, characters of prefix and middle, and rearranged text of each row."""
    data, ends = text_bytes(texts)
    start, end = ends[:-1], ends[1:]
    breaks = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(breaks, start, side="right")
    closed = np.searchsorted(breaks, end, side="right") - before
    lines = closed + ((end > start) & (np.append(data, 10)[end - 1] != 10))
    moved = (lines > 0) & (drawn[:, 2] % 100 < rearranged)
    for marker in markers:
        moved[find(data, ends, marker)[1]] = False
    chosen = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1)
    breaks = np.append(breaks, 0)
    first, second = (np.where(c == 0, start, np.where(c == lines, end, breaks[np.minimum(before + c - 1, len(breaks) - 1)])) for c in chosen.T)
    turned = drawn[:, 3] % 100 < suffix_first
    place, new_ends, marks = places(ends, first, second, moved, turned, [len(m) for m in markers])
    out = np.empty(int(new_ends[-1]), dtype=np.uint8)
    out[place] = data
    for marker, at in zip(markers, marks, strict=True):
        for k, byte in enumerate(marker):
            out[at[moved] + k] = byte
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    form = np.where(moved, np.where(turned, SUFFIX_FIRST_FORM, PREFIX_FIRST_FORM), PLAIN)
    return [pa.array(lines), pa.array(form.tolist(), pa.string()), pa.array(chars[first] - chars[start], mask=~moved),
            pa.array(chars[second] - chars[first], mask=~moved), from_bytes(out, new_ends).cast(pa.string())]


def restore(texts: pa.Array, forms: list, markers: tuple[bytes, ...]) -> pa.Array:
    """The texts as they were before they were rearranged."""
    data, new_ends = text_bytes(texts)
    form = np.array(forms, dtype=object)
    moved, turned = np.isin(form, [PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM]), form == SUFFIX_FIRST_FORM
    marks = []
    for marker in markers:
        at, rows = find(data, new_ends, marker)
        first = np.zeros(len(forms), dtype=np.int64)
        first[rows[::-1]] = at[::-1]
        marks.append(first)
    size = [len(m) for m in markers]
    ends = new_ends - np.concatenate(([0], np.cumsum(moved * sum(size))))
    prefix = np.where(turned, marks[2], marks[1]) - marks[0] - size[0]
    suffix = np.where(turned, marks[0], marks[2]) - marks[1] - size[1]
    first = np.where(moved, ends[:-1] + prefix, ends[:-1])
    second = np.where(moved, ends[1:] - suffix, ends[1:])
    return from_bytes(data[places(ends, first, second, moved, turned, size)[0]], ends).cast(pa.string())


def _markers(markers: tuple[str, ...]) -> tuple[bytes, ...]:
    coded = tuple(m.encode() for m in markers)
    if len(set(coded)) != 3 or not all(coded) or any(a[:1] in b[1:] for a in coded for b in coded):
        raise ValueError("three different markers are needed, whose first characters stand nowhere else in them")
    return coded


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with each text rearranged for filling in its middle.

    ``docs`` has ``doc_id`` and ``text``; all columns are kept, and these are
    added, replacing columns of those names: ``fim_lines`` (lines of the text),
    ``fim_form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first;
    ``plain``: as it was), ``fim_prefix`` and ``fim_middle`` (their characters,
    null if plain) and ``fim_text``.

    Texts that hold a marker stay plain, so that all others can be restored;
    so do empty texts, and null ones, which become empty.  Rows that share a
    ``doc_id``, or have none, share their draws, but each is cut by its own
    lines.  A long text takes about 30 times its size in memory.
    """
    coded = _markers(markers)
    docs = docs.drop("fim_lines", "fim_form", "fim_prefix", "fim_middle", "fim_text")
    added = T.StructType().add("fim_lines", "long").add("fim_form", "string").add("fim_prefix", "long").add("fim_middle", "long").add("fim_text", "string")
    docs = docs.withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.schema.get_field_index("doc_id")
            for part, texts in slices(batch, "text"):
                new = rearrange(texts, draws(seed, part.column(ids).to_pylist()), coded, rearranged, suffix_first)
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added.names])

    return docs.mapInArrow(run, T.StructType(docs.schema.fields + added.fields))


def restore_texts(rearranged: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``rearranged`` with ``restored_text``, rebuilt from ``fim_text`` and ``fim_form`` alone; null becomes empty."""
    coded = _markers(markers)
    rearranged = rearranged.drop("restored_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = batch.schema.get_field_index("fim_form")
            for part, texts in slices(batch, "fim_text"):
                yield pa.RecordBatch.from_arrays([*part.columns, restore(texts, part.column(form).to_pylist(), coded)], [*part.schema.names, "restored_text"])

    return rearranged.mapInArrow(run, T.StructType(rearranged.schema.fields + [T.StructField("restored_text", T.StringType())]))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document of the extract under ``root`` is rearranged, with checksums of the new and of the restored text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = restore_texts(fill_in_middle(docs).drop("text"))

    def digest(name: str):
        return F.sha2(F.col(name).cast("binary"), 256)
    return both.select("doc_id", F.col("fim_lines").alias("n"), F.col("fim_form").alias("form"), F.col("fim_prefix").alias("prefix_chars"),
                       F.col("fim_middle").alias("middle_chars"), digest("fim_text").alias("output_sha256"), digest("restored_text").alias("restored_sha256"))
