"""Sharding, mixing and packing: nothing lost, and the promised balance."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from carebook.llm.mixing import mix_sources
from carebook.llm.packing import default_vocabulary, first_fit_decreasing, pack_documents
from carebook.llm.sharding import shard_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size string, range int"


def rows():
    """Invented texts: one makes up a third of the rows; some are null, empty, long or repeated."""
    texts = [f"word{i} " * (1 + i * 7 % 90) for i in range(600)] + ["the same text again"] * 300 + [None, "", "é" * 3000, " \n", "it's  <|endoftext|>\n\n x"]
    out = [(i, t, "big" if i % 3 else f"s{i % 9}", "x", 1) for i, t in enumerate(texts)]
    return out + out[:3] + [(None, "no id", None, "x", 1), (None, None, None, None, None)]


def test_shards_hold_equal_bytes_without_gaps(spark):
    data = rows()
    got = shard_documents(spark.createDataFrame(data, SCHEMA).repartition(5), 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == \
        Counter((d[0], len((d[1] or "").encode()) + 8, zlib.crc32((d[1] or "").encode())) for d in data)
    bytes_, slots = Counter(), defaultdict(list)
    for r in got:
        bytes_[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(bytes_) == [0, 1, 2, 3] and max(bytes_.values()) - min(bytes_.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_reaches_its_weights_and_keeps_every_row(spark):
    data = rows()
    mixed = mix_sources(spark.createDataFrame(data, SCHEMA).repartition(5), max_passes=2.0)
    got = mixed.collect()
    passes = Counter((r.doc_id, r.text) for r in got)
    assert set(passes) == {(d[0], d[1]) for d in data}
    words, weight = Counter(), {}
    for r in got:
        words[r.source] += len((r.text or "").split())
        weight[r.source] = r.mix_weight
    total = sum(words.values())
    assert abs(sum(weight.values()) - 1) < 1e-6
    assert all(abs(words[s] - weight[s] * total) < 200 for s in words)
    assert max(r.mix_pass for r in got) == 2 and mixed.columns == ["doc_id", "text", "source", "size", "range", "mix_pass", "mix_place", "mix_weight"]


def test_mixture_reaches_an_entropy(spark):
    docs = spark.createDataFrame([(i, "a b c", "x" if i % 10 else "y") for i in range(4000)], "doc_id long, text string, source string")
    weights = [r[0] for r in mix_sources(docs, 20.0, entropy=0.6).select("mix_weight").distinct().collect()]
    assert abs(-sum(w * np.log(w) for w in weights) - 0.6) < 1e-3


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(default_vocabulary()), "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    data = rows()
    got = pack_documents(spark.createDataFrame(data, SCHEMA).repartition(5), default_vocabulary(), sequence_tokens=64).collect()
    want = Counter((d[0], (*encoder.encode(d[1] or "", add_special_tokens=False).ids, 1)) for d in data)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    single = {k: v for k, v in want.items() if v == 1 and k[0] is not None}
    for doc_id, ids in single:
        parts = sorted(pieces[doc_id, len(ids)])
        assert tuple(x for _, p in parts for x in p) == ids and [s for s, _ in parts] == list(range(0, len(ids), 64))
    assert sum(r.length for r in got) == sum(len(k[1]) * v for k, v in want.items())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in got) / (64 * len(sequences)) > 0.97


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    sequence, _ = first_fit_decreasing(lengths, 100)
    room = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 100) - length]
    assert len(set(sequence)) == len(room) and max(np.bincount(sequence, weights=lengths)) <= 100


@pytest.mark.parametrize("run", [shard_documents, mix_sources, lambda d: pack_documents(d, default_vocabulary())])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).select(F.lit(1)).collect() == []
