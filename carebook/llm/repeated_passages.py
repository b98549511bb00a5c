"""Removal of passages that stand more than once in a corpus, by a suffix array over buckets.

A byte goes when a string of `length` bytes that covers it also starts anywhere
else, in the same text or another.  Strings are judged on the input.

1. One pass finds each text's anchor suffixes (:mod:`carebook.llm.anchors`).
   Every string of `length` bytes has one anchor, and equal strings have it at
   the same place.  Neighbouring strings with one anchor form a run.
2. A run whose anchor suffix begins like no other is unique.  A run that occurs
   whole elsewhere is repeated.  Only the other runs, at the borders of copied
   passages, need their suffixes compared.
3. Those runs, with their bytes, are dealt out by the leading bytes of their
   anchor suffix: splitters from a sample cut the order of suffixes into ranges.
   Each range sorts its suffixes by multikey quicksort, and equal neighbours
   are repeated.  A beginning with very many runs is spread over several
   blocks, whose distinct suffixes are then compared across the blocks.
4. Each text drops the bytes of its repeated strings.

Long strings are compared by a 64-bit hash of all their bytes besides that of
their leading bytes.

Passages can be measured in words instead.  Each word then stands as a code of
six bytes, the same wherever it occurs, and the steps above run on the codes;
only strings that start with a whole word count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.anchors import anchor_runs, digest, grams, multikey_order
from carebook.llm.text_batches import from_bytes, key_groups, mix, slices, split_words, text_bytes
from carebook.session import stored

LENGTH = 400
#: Leading bytes by which anchor suffixes are matched.
LEAD = 64
#: Bytes of a word's code.
WORD_BYTES = 6
#: Runs with one beginning that a block holds, and sampled suffixes per range.
BLOCK_RUNS, SAMPLES_PER_RANGE = 5_000, 100
_IDS = ["row_id", "row_hash"]


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).astype(np.int64))


def symbols(texts: pa.Array, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """What passages are looked for in, and where each text begins and ends in it: bytes, or words as codes of `unit` bytes."""
    if unit == 1:
        return text_bytes(texts)
    words = split_words(texts)
    codes = mix(words.hashes()).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :unit]
    return codes[words.codes].ravel(), np.append(0, np.cumsum(words.per_row())).astype(np.int64) * unit


def word_starts(text: np.ndarray) -> np.ndarray:
    """The byte at which each word of a text begins, and the text's end."""
    space = (text == 32) | ((text >= 9) & (text <= 13))
    return np.append(np.flatnonzero(~space & np.append(True, space[:-1])) if len(text) else space.astype(np.int64), len(text))


def _find_runs(length: int, lead: int, unit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids = [part.column(part.schema.get_field_index(n)) for n in _IDS]
                for text, first, last, anchor, key, inner in anchor_runs(*symbols(texts, unit), length, lead):
                    yield pa.RecordBatch.from_arrays(
                        [*(i.take(pa.array(text)) for i in ids), *map(_int64, (key, inner, first, last, anchor))],
                        [*_IDS, "suffix", "inner", "first", "last", "anchor"])

    return run


def covered(starts: np.ndarray, stops: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal spans of bytes under the strings of `length` bytes that start in [start, stop]."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order] + length) if len(order) else stops
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else order
    return starts[new], ends[np.append(new[1:], len(starts)) - 1] if len(starts) else ends


def _cut(length: int, unit: int, keep_text: bool):
    """Removes the repeated strings of each row; rows with undecided runs come back whole, to be cut later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                data, ends = text_bytes(texts)
                runs = part.column(part.schema.get_field_index("repeated")).to_pylist()
                waits = part.column(part.schema.get_field_index("undecided")).is_valid().to_numpy(zero_copy_only=False)
                out = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
                for k, row in enumerate(runs):
                    text = data[ends[k] : ends[k + 1]]
                    if waits[k]:
                        values = (len(text), None, None, None, text.tobytes())
                    else:
                        pairs = np.array([(r["first"], r["last"]) for r in row or ()], dtype=np.int64).reshape(-1, 2)
                        first, last = -(-pairs[:, 0] // unit), pairs[:, 1] // unit
                        starts, stops = covered(first[first <= last], last[first <= last], length // unit)
                        if unit > 1 and len(starts):
                            places = word_starts(text)
                            starts, stops = places[starts], places[stops]
                        gone = np.zeros(len(text) + 1, dtype=np.int8)
                        gone[starts], gone[stops] = 1, -1
                        kept = text[np.cumsum(gone[:-1]) == 0].tobytes() if len(starts) else text.tobytes()
                        values = (len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept if keep_text else None)
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                names = ["doc_id", *_IDS, "repeated", "undecided"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(n)) for n in names),
                     *(pa.array(v, kind) for v, kind in zip(out.values(), kinds, strict=True))], [*names, *out])

    return run


def _emit(length: int, unit: int, splitters: list[int]):
    """The undecided runs of each text with their bytes and the range their anchor suffix falls in."""
    bounds = np.array(splitters, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                text = row.column(row.schema.get_field_index("kept"))[0].as_py()
                if unit > 1:
                    text = symbols(from_bytes(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])), unit)[0].tobytes()
                runs = row.column(row.schema.get_field_index("undecided")).flatten()
                first, last, suffix = (runs.field(n).to_numpy() for n in ("first", "last", "suffix"))
                ids = [row.column(row.schema.get_field_index(n)).take(pa.array(np.zeros(len(runs), dtype=np.int64))) for n in _IDS]
                strings = pa.array([text[a : b + length] for a, b in zip(first, last, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*ids, *(runs.field(n) for n in ("suffix", "blocks", "first", "last", "anchor")),
                     _int64(np.searchsorted(bounds, suffix, side="right")), strings],
                    [*_IDS, "suffix", "blocks", "first", "last", "anchor", "range", "strings"])

    return run


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["suffix", "block"], least=2000):
            first, last, anchor, suffix, blocks = (group[n].to_numpy() for n in ("first", "last", "anchor", "suffix", "blocks"))
            data, ends = text_bytes(group["strings"].combine_chunks().cast(pa.large_binary()))
            count = last - first + 1
            owner = np.repeat(np.arange(len(first)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            place = (anchor - first)[owner] - step
            whole = digest(grams(data), ends[:-1][owner] + step, length, seed=2) + place.astype(np.uint64)
            order = multikey_order([suffix[owner], whole])
            same = (whole[order][1:] == whole[order][:-1]) & (suffix[owner][order][1:] == suffix[owner][order][:-1])
            repeated = np.zeros(len(owner), dtype=bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
            start = (repeated & (np.append(True, owner[1:] != owner[:-1]) | (edge[:-1] == 1)))
            stop = (repeated & (np.append(owner[1:] != owner[:-1], True) | (edge[1:] == -1)))
            a, b = np.flatnonzero(start), np.flatnonzero(stop)
            open_ = np.flatnonzero((blocks[owner] > 1) & ~np.isin(np.arange(len(owner)), order[1:][same]))
            rows = np.concatenate((a, open_))
            starts = (first[owner] + step)[rows]
            stops = np.concatenate(((first[owner] + step)[b], (first[owner] + step)[open_]))
            across = np.arange(len(rows)) >= len(a)
            ids = [group[n].combine_chunks().take(pa.array(owner[rows])) for n in _IDS]
            yield pa.RecordBatch.from_arrays(
                [*ids, _int64(starts), _int64(stops), pa.array(suffix[owner][rows], mask=~across), pa.array(whole[rows].astype(np.int64), mask=~across)],
                [*_IDS, "first", "last", "suffix", "whole"])

    return run


def _listed(rows: DataFrame, name: str, fields: list[str], where: Column | None = None) -> Column:
    item = F.struct(*fields)
    return F.collect_list(item if where is None else F.when(where, item)).alias(name)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, lead: int = LEAD, keep_text: bool = True, in_words: bool = False) -> DataFrame:
    """Documents without the strings of ``length`` bytes that also start elsewhere.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, row_id, row_hash, n_bytes,
    n_removed, n_spans, kept_sha256, kept``; ``kept`` holds the remaining UTF-8
    bytes, or null if ``keep_text`` is false.  A null text counts as empty.
    Rows may share a ``doc_id`` or have none: they are told apart by their
    texts, and equal rows are copies of each other, so both lose their long
    passages.  ``row_id`` and ``row_hash`` identify a row for joins.

    With ``in_words``, ``length`` and ``lead`` count words between ASCII white
    space.  The white space may differ; a removed passage takes along what
    follows it up to the next word.
    """
    least, unit = (2 * length - 1, WORD_BYTES) if in_words else (length, 1)
    length, lead = length * unit, lead * unit
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("row_id"), F.hash("text").alias("row_hash"), "text")
    ids = "row_id long, row_hash int"
    found = docs.where(F.octet_length("text") >= least).select(*_IDS, "text")
    runs = stored(found.mapInArrow(_find_runs(length, lead, unit), f"{ids}, suffix long, inner long, first long, last long, anchor long"), "runs")

    strings = runs.groupBy("suffix", "inner").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_IDS, "first")).alias("sample"))
    kinds = strings.groupBy("suffix").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    mixed = strings.join(kinds, "suffix", "left") \
        .select("suffix", "inner", "copies", "sample", F.ceil(F.col("kinds") / BLOCK_RUNS).alias("blocks")).where("copies > 1 or blocks is not null")
    judged = runs.join(mixed, ["suffix", "inner"]).withColumn(
        "compare", F.col("blocks").isNotNull() & ((F.col("copies") == 1) | (F.col("sample") == F.struct(*_IDS, "first"))))
    per_row = stored(judged.groupBy(*_IDS).agg(
        _listed(judged, "repeated", ["first", "last"], F.col("copies") > 1),
        _listed(judged, "undecided", ["first", "last", "anchor", "suffix", "blocks"], F.col("compare"))), "row-runs") \
        .withColumn("undecided", F.when(F.size("undecided") > 0, F.col("undecided")))

    lists = "repeated array<struct<first:long,last:long>>, undecided array<struct<first:long,last:long,anchor:long,suffix:long,blocks:long>>"
    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = stored(docs.join(per_row.distinct(), _IDS, "left").mapInArrow(_cut(length, unit, keep_text), f"doc_id long, {ids}, {lists}, {result}"), "cut")
    waiting = cut.where("undecided is not null")

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [k / ranges for k in range(1, ranges)]
    suffixes = per_row.select(F.explode("undecided.suffix").alias("suffix"))
    splitters = suffixes.agg(F.percentile_approx("suffix", quantiles, SAMPLES_PER_RANGE * ranges)).first()[0] if quantiles else []
    compared = stored(
        waiting.mapInArrow(_emit(length, unit, splitters or []), f"{ids}, suffix long, blocks long, first long, last long, anchor long, range long, strings binary")
        .withColumn("block", F.pmod(F.xxhash64(*_IDS, "first"), F.col("blocks")))
        .repartition(ranges, "range", "block").sortWithinPartitions("suffix", "block")
        .mapInArrow(_compare(length), f"{ids}, first long, last long, suffix long, whole long"), "compared")
    across = compared.where("suffix is not null")
    again = across.groupBy("suffix", "whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("suffix", "whole")
    more = compared.where("suffix is null").select(*_IDS, "first", "last") \
        .union(across.join(again, ["suffix", "whole"]).select(*_IDS, "first", "last")) \
        .groupBy(*_IDS).agg(F.collect_list(F.struct("first", "last")).alias("more"))

    late = waiting.select("doc_id", *_IDS, "repeated", F.col("kept").cast("string").alias("text")).join(more, _IDS, "left") \
        .select("doc_id", *_IDS, "text", F.concat("repeated", F.coalesce("more", F.array())).alias("repeated"),
                F.lit(None).cast(lists.partition("undecided ")[2]).alias("undecided")) \
        .mapInArrow(_cut(length, unit, keep_text), f"doc_id long, {ids}, {lists}, {result}")
    return cut.where("undecided is null").unionByName(late).drop("repeated", "undecided")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the extract under ``root`` loses to passages repeated elsewhere."""
    return without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"), keep_text=False) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
