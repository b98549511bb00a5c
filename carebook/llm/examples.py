"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``bound`` labelled documents, chosen by a hash of their ids.

    Labels of held-out documents are never read.  The chosen ids are few enough
    to be sent to every task, so the texts are filtered where they are read.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy(F.col("doc_id").alias("chosen_id")).agg(F.max(F.col(label).cast("int")).alias("label")) \
        .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(bound)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("doc_id", "text", "label")
