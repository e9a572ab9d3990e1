"""Suffix arrays by induced sorting, and common prefixes of neighbours, with numpy.

Suffixes are S-type where the text rises to the next different byte and L-type where it
falls. The leftmost S-type ones are sorted first; all others follow from them in one
pass up and one pass down the alphabet, a bucket of equal first bytes at a time.
"""

from __future__ import annotations

import numpy as np


def _smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one is not."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""

    def before(found: np.ndarray, wanted: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == wanted]

    def spread(found: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
        first = text[found]
        order = np.argsort(first, kind="stable")
        ends = np.flatnonzero(np.diff(first[order], append=-1))
        for part in np.split(order, ends[:-1] + 1) if len(order) else ():
            waiting[first[part[0]]].append(found[part])

    def close(symbol: int, found: np.ndarray, wanted: bool) -> np.ndarray:
        """The bucket with the suffixes that its own members induce in it."""
        parts = [found]
        while len(found):
            found = before(found, wanted)
            found = found[text[found] == symbol]
            parts.append(found)
        return np.concatenate(parts)

    empty = np.empty(0, dtype=np.int64)
    starts: list[list[np.ndarray]] = [[] for _ in range(256)]
    spread(leftmost, starts)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1]))
    for symbol in range(256):
        bucket = close(symbol, np.concatenate([empty, *larger[symbol]]), False)
        larger[symbol] = [bucket]
        found = before(np.concatenate([bucket, *starts[symbol]]), False)
        spread(found[text[found] > symbol], larger)
    lower: list[list[np.ndarray]] = [[] for _ in range(256)]
    for symbol in range(255, -1, -1):
        bucket = close(symbol, np.concatenate([empty, *lower[symbol]]), True)
        lower[symbol] = [bucket]
        found = before(np.concatenate([bucket, larger[symbol][0][::-1]]), True)
        spread(found[text[found] < symbol], lower)
    return np.concatenate([part for i in range(256) for part in (larger[i][0], lower[i][0][::-1])])


def _pieces_differ(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches at a and b differ, ``lengths`` being those at b."""
    differ = np.zeros(len(a), dtype=bool)
    active, at = np.arange(len(a)), 0
    while len(active):
        inside = a[active] + at < len(text)
        same = np.zeros(len(active), dtype=bool)
        same[inside] = text[a[active][inside] + at] == text[b[active][inside] + at]
        differ[active[~same]] = True
        at += 1
        active = active[same & (at < lengths[active])]
    return differ


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        order = _induce(text, smaller, leftmost)
        order = order[is_leftmost[order]]
        lengths = np.zeros(len(text), dtype=np.int64)
        lengths[leftmost] = np.diff(leftmost, append=len(text) - 1) + 1
        new = (lengths[order[1:]] != lengths[order[:-1]]) | _pieces_differ(text, order[:-1], order[1:], lengths[order[1:]])
        names = np.zeros(len(text), dtype=np.int64)
        names[order] = np.concatenate(([1], 1 + np.cumsum(new)))
        leftmost = leftmost[_sorted_by_names(names[leftmost])]
    return _induce(text, smaller, leftmost)


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of the reduced text of names. Its alphabet is about as large as the
    text, so ranks of doubling length sort it faster than buckets would."""
    ranks, step = names, 1
    while True:
        following = np.zeros_like(ranks)
        following[:-step] = ranks[step:]
        keys = ranks * (len(ranks) + 2) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.diff(keys[order], prepend=-1) != 0
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(fresh)
        if fresh.all() or step >= len(ranks):
            return order
        step *= 2


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """Per start the length of the prefix its suffix shares with the one before it in
    order, up to ``most``."""
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]
    words = np.ascontiguousarray(words).view("<u8").ravel()
    shared = np.zeros(len(text), dtype=np.int64)
    here, other, at = suffixes[1:], suffixes[:-1], 0
    while len(here) and at < most:
        inside = np.maximum(here, other) + at < len(text)
        here, other = here[inside], other[inside]
        differ = words[here + at] ^ words[other + at]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        shared[here] = np.minimum(at + np.minimum(equal, len(text) - at - np.maximum(here, other)), most)
        here, other, at = here[equal == 8], other[equal == 8], at + 8
    return shared
