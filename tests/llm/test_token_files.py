"""Token files by exact round trip, and the number sequences in them against plain lists."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from carebook.llm.elias_fano import EliasFano
from carebook.llm.token_files import VOCABULARY, load_tokenizer, read_token_files, with_start, write_token_files

SCHEMA = "doc_id long, text string, part string, start int"
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 7, 2**63], list(range(5000)), [2**64 - 1],
                                    np.cumsum(np.random.default_rng(3).integers(0, 900, 3000)).tolist()])
def test_sequence_gives_back_each_number(values):
    made = EliasFano.encode(np.array(values, dtype=np.uint64))
    data = b"before" + made.to_bytes() + b"after"
    back, end = EliasFano.from_bytes(memoryview(data), 6)
    assert end == len(data) - 5
    assert back.select(np.arange(len(values))).tolist() == values
    picked = np.random.default_rng(4).permutation(len(values))[:50]
    assert back.select(picked).tolist() == [values[i] for i in picked]


def test_sequence_is_small():
    ends = np.cumsum(np.random.default_rng(5).integers(1, 1000, 20_000))
    assert len(EliasFano.encode(ends).to_bytes()) < 1.6 * len(ends)


def rows():
    """Invented texts: odd white space and letters, special-token strings, repeated rows, null and negative ids."""
    odd = [None, "", " \n\t", "It's I'M ΣΑΣ Σ", "<|endoftext|> a<|startoftext|>", "é ́x", "a b c\x85d", "12345 ½ ３", "日本語 text", "\x00 \x1c\x1f x", "x" * 50_000,
           "don't.'s a's' ='=a9-b_c ''t.. O''RE,'ll", "a=\u0338b K\u212a\u0301.e\u0301,", "İSTANBUL.ß,"]
    texts = odd + [f"Word{i % 50} and more, " * (i % 40) for i in range(500)]
    out = [(i * 7919 - 1000, t, "clash", i) for i, t in enumerate(texts)]
    return out + out[:20] + [(None, "without an id", None, None)] * 3 + [(None, None, None, None), (2**62, "far away", None, None)]


def test_round_trip(spark):
    data = rows()
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    write_token_files(spark.createDataFrame(data, SCHEMA).repartition(4), path, PATH, end_token=2, file_tokens=5000)
    got = with_start(read_token_files(spark, path)).collect()
    tokenizer = load_tokenizer(PATH)
    want = Counter((d[0], (*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, 2)) for d in data)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, dtype="<u4").tolist())) for r in got) == want
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens == len(r.ids) // 4 for r in got)
    end, last = 0, -2**63
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == end and (last if r.doc_id is None else r.doc_id) >= last
        end, last = end + r.n_tokens, last if r.doc_id is None else r.doc_id
    assert len({(r.part, r.number) for r in got}) > 4


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    write_token_files(spark.createDataFrame([], SCHEMA), path, PATH)
    assert with_start(read_token_files(spark, path)).collect() == []
