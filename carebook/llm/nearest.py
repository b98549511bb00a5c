"""Exact nearest neighbours by cosine over a block-max inverted index.

Examples lie in blocks.  For every term the index knows the largest weight in
each block, so a query gets an upper bound for every block from a few numbers,
and only blocks that can still hold one of the k nearest are scored in full.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
#: Blocks scored before the first look at the bounds; each further look takes twice as many.
FIRST_BLOCKS = 4


class BlockMaxIndex:
    """Sparse unit vectors of examples, given as (example, term, weight) entries."""

    def __init__(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        size = int(examples.max(initial=-1)) + 1
        norm = np.sqrt(np.bincount(examples, weights=weights**2, minlength=size))
        weights = weights / norm[examples]
        order = np.lexsort((examples, terms))
        self.examples, self.weights, terms = examples[order], weights[order], terms[order]
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))
        self.blocks = -(-size // BLOCK)
        group = terms.astype(np.int64) * max(self.blocks, 1) + self.examples // BLOCK
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, dtype=np.int64)
        self.tops = np.maximum.reduceat(self.weights, first) if len(first) else self.weights
        self.top_block = self.examples[first] // BLOCK
        self.top_start = np.append(first, len(group))
        self.top_terms = np.searchsorted(terms[first], np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples that share a term, best first (ties: smallest number), and their cosines."""
        weights = weights / np.sqrt((weights**2).sum())
        spans = [np.arange(self.top_terms[t], self.top_terms[t + 1]) for t in terms]
        tops = np.concatenate(spans)
        factor = np.repeat(weights, [len(s) for s in spans])
        bounds = np.bincount(self.top_block[tops], weights=factor * self.tops[tops], minlength=self.blocks)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        order, start, step = np.argsort(-bounds, kind="stable"), 0, FIRST_BLOCKS
        while start < len(order) and bounds[order[start]] > 0:
            if len(found) == k and bounds[order[start]] < scores[-1] - 1e-9:
                break
            chosen = np.zeros(self.blocks, dtype=bool)
            chosen[order[start : start + step]] = True
            on = chosen[self.top_block[tops]]
            first, count = self.top_start[tops[on]], self.top_start[tops[on] + 1] - self.top_start[tops[on]]
            at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            total = np.bincount(self.examples[at], weights=np.repeat(factor[on], count) * self.weights[at])
            if 0 <= skip < len(total):
                total[skip] = 0
            hit = np.flatnonzero(total)
            found, scores = np.concatenate((found, hit)), np.concatenate((scores, total[hit]))
            best = np.lexsort((found, -np.round(scores, 9)))[:k]
            found, scores = found[best], scores[best]
            start, step = start + step, 2 * step
        return found, scores
