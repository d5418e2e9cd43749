"""Suffix arrays by induced sorting, in numpy.

Suffixes are classified as smaller (S) or larger (L) than the next one. The leftmost of each run
of S suffixes are sorted first: by their substrings up to the next of them, then, where those tie,
by the names of the substrings that follow. All other suffixes fall into place in two passes over
the buckets of first bytes, each of which moves whole groups of suffixes at once.
"""

from __future__ import annotations

import numpy as np


def rank_by_doubling(names: np.ndarray) -> np.ndarray:
    """The rank of each suffix of ``names``; what ends first is smaller."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    rank = np.empty(n, np.int64)
    new = np.concatenate([[True], names[order[1:]] != names[order[:-1]]])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, n))
    rank[order] = np.repeat(heads, sizes)
    tied, step = order[np.repeat(sizes > 1, sizes)], 1
    while len(tied):
        ahead = tied + step
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[tied]))
        tied, second = tied[order], second[order]
        lead = rank[tied]
        first = np.concatenate([[True], lead[1:] != lead[:-1]])
        heads = np.flatnonzero(first | np.concatenate([[True], second[1:] != second[:-1]]))
        sizes = np.diff(np.append(heads, len(tied)))
        starts = np.flatnonzero(first)
        starts = np.repeat(starts, np.diff(np.append(starts, len(tied))))
        rank[tied] = np.repeat((lead + np.arange(len(tied)) - starts)[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    return rank


def _deal(buckets: list[list[np.ndarray]], text: np.ndarray, places: np.ndarray) -> None:
    """Append places to the buckets of their bytes, keeping their order."""
    if len(places):
        own = text[places]
        order = np.argsort(own, kind="stable")
        places, own = places[order], own[order]
        cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
        for part, value in zip(np.split(places, cuts), own[np.concatenate([[0], cuts])].tolist()):
            buckets[value].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _sweep(
    text: np.ndarray, moves: np.ndarray, seeds: list[np.ndarray], values: range
) -> list[np.ndarray]:
    """Per bucket the suffixes that ``moves`` marks, in the order in which a scan reaches them.

    Bucket by bucket, a suffix found brings the one before it, if marked; those of the same byte
    are scanned in turn, then the bucket's seeds.
    """
    found: list[list[np.ndarray]] = [[] for _ in range(256)]
    for value in values:
        front, own = _joined(found[value]), []
        while len(front):
            own.append(front)
            before = front[front > 0] - 1
            before = before[moves[before]]
            same = text[before] == value
            _deal(found, text, before[~same])
            front = before[same]
        found[value] = own
        before = seeds[value][seeds[value] > 0] - 1
        _deal(found, text, before[moves[before]])
    return [_joined(x) for x in found]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the given order of the leftmost S suffixes."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text, leftmost)
    larger = _sweep(text, ~smaller, [_joined(s) for s in seeds], range(256))
    # The last suffix has none after it, so no scan reaches it; it is the least and a seed itself.
    falling = _sweep(text, smaller, [x[::-1] for x in larger], range(255, -1, -1))
    parts = [p for value in range(256) for p in (larger[value], falling[value][::-1])]
    return np.concatenate([[len(text) - 1], *parts])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of the suffixes of ``text`` (uint8) in rising order.

    The last byte must be 0 and occur nowhere else.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # A suffix is S if the first byte that differs from its own, further on, is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(change, np.arange(n - 1))
    smaller = np.append(text[change[run] + 1] > text[:-1], True)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, starts)
    is_start = np.zeros(n, bool)
    is_start[starts] = True
    ordered = order[is_start[order]]
    # Equal neighbours share a name: same length and same bytes up to the next leftmost suffix.
    length = np.ones(n, np.int64)
    length[starts[:-1]] = np.diff(starts) + 1
    a, b = ordered[:-1], ordered[1:]
    same = np.flatnonzero(length[a] == length[b])
    offset = 0
    equal = np.zeros(len(a), bool)
    while len(same):
        same = same[text[a[same] + offset] == text[b[same] + offset]]
        offset += 1
        done = length[a[same]] == offset
        equal[same[done]] = True
        same = same[~done]
    names = np.empty(n, np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(~equal)])
    rank = rank_by_doubling(names[starts])
    return _induce(text, smaller, starts[np.argsort(rank)])


def repeats_predecessor(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of ``order``, whether its common prefix with the one before reaches ``length``.

    Every place in ``order`` must have ``length`` bytes after it.
    """
    words, width = text.astype(np.uint64), 1
    while width < 8:
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
        width *= 2
    reached = np.zeros(len(order), bool)
    open_ = np.arange(1, len(order))
    for offset in [*range(0, length - 8, 8), length - 8]:
        open_ = open_[words[order[open_] + offset] == words[order[open_ - 1] + offset]]
    reached[open_] = True
    return reached
