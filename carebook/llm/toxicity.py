"""Toxicity of documents from their nearest labelled examples.

Terms are words and word beginnings.  A bounded sample of labelled documents
gives each term's inverse document frequency and shows which terms go with the
label, or against it, more than any of so many terms would by chance; only
those count, so that rare words that two texts share by accident do not.
Every document is then compared with the examples by exact TF-IDF cosine
(:mod:`carebook.llm.nearest`).  The nearest ones vote, closer ones more, and
the share of votes becomes a probability by the rates that the same vote has
among the examples themselves, each left out of its own vote.  The neighbours
are returned as evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.examples import held_out, labelled_texts
from carebook.llm.nearest import BlockMaxIndex
from carebook.llm.text_batches import Words, byte_table, slices, split_words, widened
from carebook.session import stored

#: Labelled documents that the examples are drawn from.
MAX_EXAMPLES = 10_000
#: Examples that must hold a term for it to count.
LEAST_EXAMPLES = 3
NEIGHBOURS, EVIDENCE = 15, 3
#: Lengths of word beginnings, in characters.
BEGINNINGS = (4, 5, 6)
_LETTERS = byte_table(lower=True, spaces=bytes(b for b in range(128) if not chr(b).isalpha()))


def _terms(words: Words) -> list[pa.Array]:
    """For every distinct word: itself, then its beginnings with a mark (null if it is no longer than that)."""
    whole = pc.utf8_lower(words.distinct)
    length = pc.utf8_length(whole)
    mark, none = pa.scalar("-", pa.large_string()), pa.scalar("", pa.large_string())
    begin = [pc.if_else(pc.greater(length, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(whole, 0, n), mark, none),
                        pa.scalar(None, pa.large_string())) for n in BEGINNINGS]
    return [whole, *begin]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            words = split_words(texts, _LETTERS)
            for column in _terms(words):
                held = column.take(pa.array(words.codes))
                table = pa.table({"row": words.rows, "term": held}).filter(pc.is_valid(held)).group_by(["row", "term"]).aggregate([([], "count_all")])
                row = table["row"].combine_chunks()
                yield from pa.table([part.column(0).take(row), part.column(2).take(row), table["term"], table["count_all"]],
                                    names=["doc_id", "label", "term", "n"]).to_batches()


def known_terms(words: Words, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given terms that each row holds, as (row, number of the term, occurrences), by row."""
    rows, numbers = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for column in _terms(words) if len(terms) else ():
        place = pc.fill_null(pc.index_in(column, value_set=terms), -1).to_numpy()[words.codes]
        rows.append(words.rows[place >= 0])
        numbers.append(place[place >= 0])
    pairs, count = np.unique(np.concatenate(rows) * (len(terms) + 1) + np.concatenate(numbers), return_counts=True)
    return *np.divmod(pairs, len(terms) + 1), count


def _known(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        for batch in batches:
            for part, texts in slices(batch, "text"):
                row, term, count = known_terms(split_words(texts, _LETTERS), known)
                held, first = np.unique(row, return_index=True)
                ends = pa.array(np.append(first, len(row)), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(held)), part.column(2).take(pa.array(held)),
                                                  *(pa.ListArray.from_arrays(ends, pa.array(v, pa.int64())) for v in (term, count))],
                                                 ["doc_id", "label", "terms", "counts"])

    return run


class Model:
    """Examples, term weights and calibration; small enough to be sent to every task."""

    def __init__(self, terms: list[str], idf: np.ndarray, entries: list[tuple[int, int, int]], labels: dict[int, int], n: int, n_toxic: int):
        self.terms, self.idf = pa.array(terms, pa.large_string()), idf
        ids = sorted({e[0] for e in entries}, key=lambda i: (labels[i], i))
        number = {i: k for k, i in enumerate(ids)}
        self.ids, self.labels = np.array(ids, dtype=np.int64), np.array([labels[i] for i in ids], dtype=float)
        rows = np.array([(number[i], t, c) for i, t, c in entries], dtype=np.int64).reshape(-1, 3)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        weight = (1 + np.log(rows[:, 2])) * idf[rows[:, 1]]
        self.index = BlockMaxIndex(rows[:, 0], rows[:, 1], weight, len(terms))
        self.without = (n_toxic - self.labels.sum() + 0.5 * n_toxic / max(n, 1)) / (n - len(ids) + 1)
        cuts = np.searchsorted(rows[:, 0], np.arange(len(ids) + 1))
        votes = np.array([self.vote(rows[a:b, 1], weight[a:b], k)[0] for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
        self.votes, self.rates = calibration(votes, self.labels)

    def vote(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of the neighbours' votes for the label, and the neighbours; a vote counts by the inverse of its distance."""
        found, cosine = self.index.nearest(terms, weights, NEIGHBOURS, skip)
        weight = 1 / (0.1 + 1 - np.minimum(cosine, 1))
        return float((weight * self.labels[found]).sum() / weight.sum()) if len(found) else 0.0, found, cosine

    def probability(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.rates))


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic rate of the label by vote: pooled until it never falls, each pool smoothed by half a case of either kind."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        at = votes == vote
        pools.append([vote * at.sum(), labels[at].sum(), at.sum()])
        while len(pools) > 1 and (pools[-2][1] + 0.5) / (pools[-2][2] + 1) >= (pools[-1][1] + 0.5) / (pools[-1][2] + 1):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    if not pools:
        return np.zeros(1), np.zeros(1)
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5) / (sums[:, 2] + 1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> Model:
    """Model from at most ``max_examples`` labelled documents that are not held out."""
    texts = labelled_texts(docs, labels, label, max_examples)
    counts = stored(texts.mapInArrow(_term_counts, "doc_id long, label int, term string, n long"), "term-counts")
    n, n_toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = min(max(n_toxic / max(n, 1), 1e-9), 1 - 1e-9)
    terms = stored(counts.groupBy("term").agg(F.count(F.lit(1)).alias("held"), F.sum("label").alias("marked")).where(F.col("held") >= LEAST_EXAMPLES), "terms")
    rate = F.col("marked") / F.col("held")
    part = lambda r, s: F.when(r > 0, r * F.log(r / s)).otherwise(0.0)
    surprise = F.col("held") * (part(rate, share) + part(1 - rate, 1 - share))
    telling = terms.where(surprise >= math.log(max(terms.count(), 2))).orderBy("term").collect()
    terms = [r["term"] for r in telling]
    idf = np.array([np.log((n + 1) / r["held"]) for r in telling])
    held = texts.mapInArrow(_known(terms), "doc_id long, label int, terms array<long>, counts array<long>") \
        .groupBy("doc_id").agg(F.max(F.struct("label", "terms", "counts")).alias("e")).select("doc_id", "e.*").collect()
    entries = [(r["doc_id"], t, c) for r in held for t, c in zip(r["terms"], r["counts"], strict=True)]
    return Model(terms, idf, entries, {r["doc_id"]: r["label"] for r in held}, n, n_toxic)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                row, term, count = known_terms(split_words(texts, _LETTERS), model.terms)
                weight = (1 + np.log(count)) * model.idf[term]
                score = np.full(len(part), model.without)
                evidence: list[list[dict]] = [[] for _ in range(len(part))]
                telling, first = np.unique(row, return_index=True)
                for k, a, b in zip(telling, first, np.append(first[1:], len(row)), strict=False):
                    vote, found, cosine = model.vote(term[a:b], weight[a:b])
                    score[k] = model.probability(vote)
                    evidence[k] = [{"doc_id": int(model.ids[i]), "label": int(model.labels[i]), "cosine": float(c)}
                                   for i, c in zip(found[:EVIDENCE], cosine, strict=False)]
                kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))
                others = [part.column(k) for k in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays([*others, pa.array(np.clip(score, 0, 1)), pa.array(evidence, kind)],
                                                 [*part.schema.names, "toxicity", "toxicity_evidence"])

    return run


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` (probability, 0 to 1) and ``toxicity_evidence`` (nearest examples: id, label, cosine).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0, 1 or null).  Columns named like the new ones are replaced.
    A text without a telling term, a null or an empty one get the rate that
    such examples have, or 0 if there are no labels.  Each row is scored by its
    text alone, so repeated rows and rows without an id are scored as well.
    """
    docs = docs.drop("toxicity", "toxicity_evidence")
    model = fit(docs, labels)
    added = "toxicity double, toxicity_evidence array<struct<doc_id:long,label:int,cosine:double>>"
    return docs.mapInArrow(_score(model), widened(docs, added))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document of the extract under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxicity_evidence")
