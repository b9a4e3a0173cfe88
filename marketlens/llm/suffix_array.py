"""Suffix array of a byte string in linear time, by grouping suffixes.

A suffix belongs to the group of its Lyndon prefix, the longest prefix that is
smaller than each of its own suffixes. Groups start as first bytes and are
visited from the largest down. When a group is visited, each of its suffixes
points to the closest earlier suffix of a smaller group, and those it points to
move up into groups of their own, by how often they are pointed to. One more
pass then emits the order inside all groups, following the same pointers. The
string is never renamed and nothing is sorted recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``data`` in ascending order; a prefix comes before what it begins."""
    n = len(data) + 1
    if n == 1:
        return np.zeros(0, dtype=np.int64)
    values = np.append(np.frombuffer(data, dtype=np.uint8).astype(np.int16) + 1, 0)
    by_value = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=258)
    first = np.cumsum(counts) - counts
    order: list[int] = by_value.tolist()
    place = np.empty(n, dtype=np.int64)
    place[by_value] = np.arange(n)
    at: list[int] = place.tolist()
    group: list[int] = first[values].tolist()
    size = [0] * n
    for value in np.flatnonzero(counts).tolist():
        size[first[value]] = int(counts[value])
    previous = [-1] * n

    end = n
    while end > 1:
        start = group[order[end - 1]]
        if end - start == 1:
            suffix = order[start]
            p = suffix - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[suffix] = p
            if p >= 0:
                g = group[p]
                left = size[g] - 1
                if left:
                    # The one suffix pointed to moves behind the rest of its group.
                    size[g] = left
                    new = g + left
                    other, hole = order[new], at[p]
                    order[hole], at[other] = other, hole
                    order[new], at[p] = p, new
                    group[p] = new
                    size[new] = 1
            end = start
            continue
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            p = suffix - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[suffix] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for p in by_count[count]:
                g = group[p]
                size[g] -= 1
                new = g + size[g]
                other, hole = order[new], at[p]
                order[hole], at[other] = other, hole
                order[new], at[p] = p, new
                moved[g] = moved.get(g, 0) + 1
            starts = {g: g + size[g] for g in moved}
            for p in by_count[count]:
                group[p] = starts[group[p]]
            for g, number in moved.items():
                size[starts[g]] = number
        end = start

    sorted_suffixes = [0] * n
    sorted_suffixes[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    filled = [0] * n
    for i in range(n):
        p = sorted_suffixes[i] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            sorted_suffixes[g + filled[g]] = p
            filled[g] += 1
            placed[p] = 1
            p = previous[p]
    return np.array(sorted_suffixes[1:], dtype=np.int64)
