"""Groups of equal substrings, found on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the next ``depth`` bytes or more; the text is read as a ring."""
    n = len(text)
    padded = np.resize(text, n + 8)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:n + i]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        if known >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(True, key[order][1:] != key[order][:-1]))
        key = rank << np.uint64(32) | np.roll(rank, -known)
        known *= 2


def equal_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For every position the number of the class of positions with the same next ``length`` bytes.

    Intervals of the suffix order that share a prefix are expanded backwards, one character per
    round, so common prefixes become known by increasing length: a border first reached in round l
    lies between suffixes with l equal bytes. After ``length`` rounds the borders still unknown are
    those inside a class, and the expansion stops without ever reaching longer prefixes. The last
    positions read on at the start of the text.
    """
    n = len(text)
    order = suffix_order(text, length + 1)
    before = text[order - 1]  # the transform
    following = np.empty(n, np.int64)
    following[np.argsort(before, kind="stable")] = np.arange(n)
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    start, stop = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(length):
        size = stop - start
        at = np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)
        group = np.repeat(np.arange(len(size)), size) << 8 | before[at]
        # The rows of one interval and character move to neighbouring places.
        place = following[at]
        by_place = np.argsort(place, kind="stable") if len(size) > 1 else np.argsort(place)
        place, group = place[by_place], group[by_place]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
        start, stop = place[first], place[np.append(first[1:], len(place)) - 1] + 1 if len(first) else first
        new = ~border[stop]
        start, stop = start[new], stop[new]
        border[stop] = True
        if not len(start):
            break
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(border[:n])
    return classes
