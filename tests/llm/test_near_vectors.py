"""Near-duplicate vectors against all pairwise cosines."""

from __future__ import annotations

import numpy as np
import pytest
from carebook.llm import near_vectors as nv


def brute(ids, vectors, cosine=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= cosine
    np.fill_diagonal(links, False)
    label = np.array(ids)
    while True:
        new = np.array([min(label[k], label[links[k]].min(initial=label[k])) for k in range(len(ids))])
        if (new == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), label)}
        label = new


@pytest.mark.parametrize("block", [1000, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nv, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    vectors = np.concatenate([c + rng.uniform(0, 0.35) * rng.standard_normal((rng.integers(1, 25), 24)) for c in centres])
    vectors = np.concatenate((vectors, np.tile(vectors[0], (40, 1)), 2 * vectors[1:3]))
    ids = (np.arange(len(vectors)) * 7 % 10007).tolist()
    rows = [(i, v.tolist(), 1, "x") for i, v in zip(ids, vectors)]
    bad = [(20000, None), (20001, []), (20002, [0.0] * 24), (20003, [float("nan")] + [1.0] * 23), (20004, [None] + [1.0] * 23), (20005, [1.0, 2.0]), (None, vectors[0].tolist())]
    got = nv.near_vector_groups(spark.createDataFrame(rows + [(*b, 1, "x") for b in bad], "vec_id long, embedding array<double>, code int, block string")).collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert len(got) == len(rows) + len(bad) and all(found.pop(i) == (0, i) for i, _ in bad)
    want = brute(ids, vectors)
    missed = sum(want[i][0] - found[i][0] for i in want)
    assert 0 <= missed <= 0.005 * sum(n for n, _ in want.values()) and all(found[i][0] <= want[i][0] for i in want)
    assert sum(found[i][1] == want[i][1] for i in want) >= 0.99 * len(want)


def test_two_lengths_with_a_shared_direction(spark):
    """Vectors of two models, all of them leaning the same way."""
    rng, rows, want = np.random.default_rng(8), [], {}
    for start, size in ((0, 32), (5000, 12)):
        centres = 0.9 * rng.standard_normal(size) / 1.2 + 0.6 * rng.standard_normal((400, size))
        vectors = np.concatenate((centres, centres[:100] + 0.08 * rng.standard_normal((100, size)), centres[:5]))
        ids = list(range(start, start + len(vectors)))
        rows += list(zip(ids, vectors.tolist()))
        want |= brute(ids, vectors)
    found = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(n for n, _ in want.values()) > 300 and set(found) == set(want)
    assert sum(found[i] == want[i] for i in want) >= 0.99 * len(want) and all(found[i][0] <= want[i][0] for i in want)


def test_mean_is_taken_off_as_far_as_codes_allow():
    rng = np.random.default_rng(1)
    for lean in (0, 1, 2, 20):
        sample = rng.standard_normal((2000, 64)) + lean
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        centre, close = nv.centred(sample, 0.95)
        assert 0.8 <= close <= 0.951 and (lean not in (1, 2) or np.linalg.norm(centre) > 0.3)


def test_given_vectors(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    want = brute([r.vec_id for r in rows], np.array([r.embedding for r in rows], dtype=float))
    assert {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vectors(spark, small).collect()} == want


def test_empty_table(spark):
    assert nv.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
