"""Multiway Karmarkar-Karp differencing: near-equal parts from indivisible sizes."""

from __future__ import annotations

import heapq

import numpy as np


def combine_partitions(sums: np.ndarray) -> np.ndarray:
    """Merge partial partitions into one whose parts have near-equal sums.

    ``sums[i, p]`` is the size of part ``p`` of partial partition ``i``. The two
    partial partitions with the largest spread are repeatedly combined in
    opposite order, so that the largest part of one meets the smallest of the
    other. Returns the final part of each ``[i, p]``.
    """
    count, ways = sums.shape
    if not count:
        return np.zeros((0, ways), dtype=np.int64)
    order = np.argsort(-sums, axis=1, kind="stable")
    parts = list(np.take_along_axis(sums, order, axis=1))
    heap = [(int(part[-1] - part[0]), i) for i, part in enumerate(parts)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, left = heapq.heappop(heap)
        _, right = heapq.heappop(heap)
        total = parts[left] + parts[right][::-1]
        parts[left] = parts[right] = None
        ranked = np.argsort(-total, kind="stable")
        total = total[ranked]
        merges.append((left, right, ranked))
        parts.append(total)
        heapq.heappush(heap, (int(total[-1] - total[0]), len(parts) - 1))
    places: list[np.ndarray | None] = [None] * len(parts)
    places[-1] = np.arange(ways)
    for node in range(len(parts) - 1, count - 1, -1):
        left, right, ranked = merges[node - count]
        place = np.empty(ways, dtype=np.int64)
        place[ranked] = places[node]
        places[node] = None
        places[left], places[right] = place, place[::-1]
    final = np.empty((count, ways), dtype=np.int64)
    np.put_along_axis(final, order, np.stack(places[:count]), axis=1)
    return final


def divide(sizes: np.ndarray, ways: int) -> np.ndarray:
    """The part, from 0 to ``ways - 1``, of each size."""
    sums = np.zeros((len(sizes), ways), dtype=np.int64)
    sums[:, 0] = sizes
    return combine_partitions(sums)[:, 0]
