"""Anchor suffixes: the few suffixes of a text that stand for all of them.

Every string of `length` bytes holds one anchor: the position whose next eight
bytes hash lowest, among those with `lead` more bytes before the string ends.
Equal strings have their anchors at the same place, so strings need to be
compared only where the suffixes at their anchors begin alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Strings whose starts are worked on at once.
CHUNK = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as an integer, zeros after the end."""
    padded = np.concatenate((data, np.zeros(16 - len(data) % 8, dtype=np.uint8)))
    out = np.empty(len(padded) - 8, dtype="<u8")
    for shift in range(8):
        part = padded[shift : shift + (len(padded) - shift) // 8 * 8].view("<u8")
        target = out[shift::8]
        target[:] = part[: len(target)]
    return out[: len(data)]


def digest(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 1) -> np.ndarray:
    """64-bit hash of the string of each length (at least 8) from each start; `words` are the grams."""
    value = np.full(len(starts), seed, dtype=np.uint64) + np.asarray(lengths, dtype=np.uint64) * _ODD
    lengths = np.broadcast_to(lengths, len(starts))
    order = None
    if len(starts) and lengths.min() != lengths.max():
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, value = starts[order], lengths[order], value[order]
    ends, steps = starts + lengths - 8, -(-lengths // 8)
    for k in range(int(steps.max(initial=0))):
        active = np.searchsorted(-steps, -k, side="left")
        at = np.minimum(starts[:active] + 8 * k, ends[:active])
        part = (value[:active] ^ words[at]) * _ODD
        value[:active] = part ^ (part >> np.uint64(29))
    if order is not None:
        back = np.empty_like(value)
        back[order] = value
        value = back
    return value


def suffix_key(words: np.ndarray, starts: np.ndarray, lead: int) -> np.ndarray:
    """Sort key of suffixes: four leading bytes in text order, then a hash of `lead` leading bytes."""
    first = words[starts].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :4]
    front = np.ascontiguousarray(first).view(">u4").ravel().astype(np.uint64)
    return (front << np.uint64(32)) | (digest(words, starts, lead) >> np.uint64(32))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: quicksort by the first, then only the tied runs by the next."""
    order = np.argsort(keys[0])
    group = np.cumsum(np.append(False, keys[0][order][1:] != keys[0][order][:-1])) if len(order) else order
    for key in keys[1:]:
        same = np.flatnonzero(group[1:] == group[:-1])
        tied = np.union1d(same, same + 1)
        if not len(tied):
            break
        part = order[tied]
        part = part[np.argsort(key[part])]
        rank = np.empty(len(order), dtype=group.dtype)
        rank[order] = group
        part = part[np.argsort(rank[part], kind="stable")]
        order[tied] = part
        new = (group[1:] != group[:-1]) | (key[order][1:] != key[order][:-1])
        group = np.cumsum(np.append(False, new))
    return order


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, lead: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts that share an anchor, as arrays: text, first start, last start, anchor,
    key of the suffix at the anchor, hash of all bytes of the run's strings.

    ``offsets`` bound the texts in ``data``; starts are counted from their text's beginning.
    """
    window = length - lead + 1
    for base in range(0, max(0, len(data) - length + 1), CHUNK):
        words = grams(data[base : base + CHUNK + length])
        n = len(words)
        bits = np.uint64(n.bit_length())
        mixed = words * _ODD
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        packed = np.full(-(-n // window) * window + window, np.uint64(2**64 - 1))
        packed[:n] = ((mixed >> bits) << bits) | np.arange(n, dtype=np.uint64)
        blocks = packed.reshape(-1, window)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        count = min(CHUNK, n - length + 1)
        lowest = np.minimum(ahead[:count], behind[window - 1 : window - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))
        lows = np.clip(offsets[:-1] - base, 0, count)
        highs = np.clip(offsets[1:] - base - length + 1, lows, count)
        change = np.zeros(count + 1, dtype=np.int32)
        np.add.at(change, lows, 1)
        np.add.at(change, highs, -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]))
        if not len(starts):
            continue
        anchor = lowest[starts].astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))))
        first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
        text = np.searchsorted(offsets, first + base, side="right") - 1
        inner = digest(words, first, last - first + length) ^ (anchor - first).astype(np.uint64)
        at = base - offsets[text]
        yield text, first + at, last + at, anchor + at, suffix_key(words, anchor, lead), inner
