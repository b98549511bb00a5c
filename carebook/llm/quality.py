"""Quality of documents by hashed n-grams, trusted texts against the whole corpus.

Words and word pairs are hashed into buckets.  One multinomial over the buckets
comes from a bounded sample of documents labelled as good, another from every
document of the corpus.  A document's score is the mean log-likelihood ratio of
its n-grams under the two, so length does not matter.  The threshold is fixed
by labelled documents kept out of the counts: of all cuts that lose hardly any
good document it is the one that rejects most bad ones, and every document is
judged by it alike.  Plain counts (repeated phrases, lines, symbols) go along
with the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.examples import labelled_texts
from carebook.llm.text_batches import Words, byte_table, coded, mix, slices, split_words, text_bytes, widened, windows

BUCKETS = 1 << 16
#: Labelled documents that counts and threshold are taken from.
MAX_LABELLED = 20_000
#: Share of good documents that the threshold may reject.
GOOD_LOST = 0.002
#: Standard deviations below the mean of good documents at which the threshold lies if no document is labelled as bad.
TOLERANCE = 5.0
LEAST_WORDS, REPEATED_PERCENT = 50, 50
_LOWER = byte_table(lower=True)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and each pair of neighbouring words of a row, and the row."""
    hashes = mix(words.hashes())[words.codes]
    pair = np.flatnonzero(words.rows[1:] == words.rows[:-1])
    pairs = mix(hashes[pair] * np.uint64(31) + hashes[pair + 1])
    return (np.concatenate((hashes, pairs)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((words.rows, words.rows[pair]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, texts in slices(batch, "text"):
            total += np.bincount(buckets(split_words(texts, _LOWER))[0], minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    counts = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Per row, the words in runs of n words that occur twice or more in it."""
    numbers, starts = windows(words.codes, words.rows, n)
    numbers = np.unique(numbers, return_inverse=True)[1]
    key = words.rows[starts] * (int(numbers.max(initial=0)) + 1) + numbers
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    marked = np.zeros(len(words.codes), dtype=bool)
    for k in range(n):
        marked[starts[order[same]] + k] = marked[starts[order[same + 1]] + k] = True
    return words.per_row(marked).astype(np.int64)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    lines = coded(pc.split_pattern(texts, "\n"))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)), 0).to_numpy(zero_copy_only=False)
    on = worded[lines.codes] if len(lines.codes) else np.zeros(0, dtype=bool)
    pairs = lines.rows[on] * (len(lines.distinct) + 1) + lines.codes[on]
    return np.bincount(lines.rows[on], minlength=len(texts)) - np.bincount(np.unique(pairs) // (len(lines.distinct) + 1), minlength=len(texts))


def _judge(ratio: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                data, ends = text_bytes(texts)
                words = split_words(texts)
                n = words.per_row()
                symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))
                repeated = repeated_words(words)
                bucket, rows = buckets(split_words(texts, _LOWER))
                score = np.bincount(rows, weights=ratio[bucket], minlength=len(part)) / np.maximum(np.bincount(rows, minlength=len(part)), 1)
                failed = (n < LEAST_WORDS) | (100 * repeated > REPEATED_PERCENT * n)
                chars = words.per_row(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.codes] if len(n) and n.any() else None)
                columns = [n, chars.astype(np.int64), symbols[ends[1:]] - symbols[ends[:-1]], repeated_lines(texts), repeated, failed, score, ~failed & (score >= threshold)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(part.num_columns)), *map(pa.array, columns)], [*part.schema.names, *NEW_COLUMNS])

    return run


NEW_COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
               "base_failed": "boolean", "quality_score": "double", "kept": "boolean"}


def choose_threshold(good: np.ndarray, bad: np.ndarray, good_lost: float = GOOD_LOST) -> float:
    """Score from which a document passes, given scores of good and bad documents.

    As many bad ones lie below it as can while at most the share ``good_lost``
    of the good ones does; it lies midway between the best of these bad ones and
    the next good one.  Without good documents everything passes.
    """
    if not len(good):
        return -np.inf
    least = np.sort(good)[int(good_lost * len(good))]
    below = bad[bad < least]
    if len(below):
        return float((below.max() + good[good > below.max()].min()) / 2)
    return float(min(least, good.mean() - TOLERANCE * good.std()))


def with_quality(docs: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> DataFrame:
    """``docs`` with word counts, ``quality_score`` and the verdict ``kept``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1: good, 0: bad).  Words lie between ASCII white space.  A document
    fails outright with fewer than 50 words, or if over half of its words lie
    in three-word runs that it repeats; null and empty texts do.  Others are
    kept if their score reaches the threshold.  Without good labelled documents
    every score is 0 and passes.  Columns named like the new ones are replaced.
    Each row is judged by its text alone, whatever its id.
    """
    docs, added = docs.drop(*NEW_COLUMNS), ", ".join(f"{name} {kind}" for name, kind in NEW_COLUMNS.items())
    known = labelled_texts(docs, labels, "quality", MAX_LABELLED)
    counted = (F.col("label") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0)
    good, all_ = bucket_counts(known.where(counted)), bucket_counts(docs.select(F.col("text").cast("string").alias("text")))
    if good.sum():
        # Each bucket is smoothed towards the corpus by as much weight as a bucket has on average.
        weight = good.sum() / BUCKETS
        whole = (all_ + 1) / (all_.sum() + BUCKETS)
        ratio = np.log((good + weight * whole * BUCKETS) / (good.sum() + weight * BUCKETS) / whole)
        unseen = known.where(~counted).select("label", "text")
        scores = unseen.mapInArrow(_judge(ratio, 0.0), widened(unseen, added)).where("not base_failed").select("label", "quality_score").collect()
        threshold = choose_threshold(*(np.array([r["quality_score"] for r in scores if r["label"] == label]) for label in (1, 0)), good_lost)
    else:
        ratio, threshold = np.zeros(BUCKETS), -np.inf
    return docs.mapInArrow(_judge(ratio, threshold), widened(docs, added))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document of the extract under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_quality(docs, spark.read.parquet(f"{root}/labels.parquet")).drop("text")
