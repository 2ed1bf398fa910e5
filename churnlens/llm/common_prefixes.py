"""Strings that several texts share, found on a Burrows-Wheeler transform.

All rotations of the joined texts are sorted, which brings equal beginnings together. The
transform is the column of bytes before them. From it, the sorted interval of every string
``cw`` follows from that of ``w`` (backward extension), so intervals are expanded breadth first:
all strings of one byte, of two, and so on. The end of a new interval parts two neighbours whose
common prefix is exactly as long as the level, so common prefixes are derived by increasing value. An
interval whose end is known already is not expanded again. The expansion stops at the least length of
interest: neighbours that are not parted by then share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

from churnlens.llm.arrow_text import gather_runs

# Stands between texts; no UTF-8 text holds this byte.
SEPARATOR = 0xFF


def sorted_rotations(data: np.ndarray) -> np.ndarray:
    """The starts of all rotations of ``data`` in sorted order, found by prefix doubling.

    ``data`` must not be a repetition of a shorter string.
    """
    n = len(data)
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | np.roll(data, -i)
    order = np.argsort(head, kind="stable")
    fresh = np.diff(head[order], prepend=~head[order[:1]]) != 0
    slots, known = np.arange(n), 8
    rank = np.empty(n, np.int64)
    while True:
        # A rotation's rank is the first slot of those that begin alike.
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        open_ = ~(fresh & np.append(fresh[1:], True))
        slots = slots[open_]
        if not len(slots):
            return order
        begins = order[slots]
        key = rank[begins] * n + rank[(begins + known) % n]
        by_key = np.argsort(key, kind="stable")
        order[slots] = begins[by_key]
        fresh = np.diff(key[by_key], prepend=-1) != 0
        known *= 2


def parted_neighbours(last: np.ndarray, least: int) -> np.ndarray:
    """Marks each place in sorted order whose rotation shares fewer than ``least`` bytes with the one before.

    ``last`` is the Burrows-Wheeler transform: the byte before each sorted rotation.
    """
    n = len(last)
    before = np.argsort(last, kind="stable")
    step = np.empty(n, np.int64)  # the place of the rotation that starts one byte earlier
    step[before] = np.arange(n)
    sorted_bytes = last[before]
    opens = np.flatnonzero(np.diff(last, prepend=~last[:1]))
    run_of = np.cumsum(np.diff(last, prepend=~last[:1]) != 0) - 1
    closes = np.append(opens[1:], n)
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        # One step of backward extension: every byte that occurs before an interval's rotations.
        runs = run_of[high - 1] - run_of[low] + 1
        run = gather_runs(np.arange(len(opens)), run_of[low], runs)
        from_, to = np.repeat(low, runs), np.repeat(high, runs)
        first = step[np.maximum(opens[run], from_)]
        final = step[np.minimum(closes[run], to) - 1]
        earlier, later = np.maximum(first - 1, 0), np.minimum(final + 1, n - 1)
        is_first = (earlier == first) | (sorted_bytes[earlier] != sorted_bytes[first]) | (before[earlier] < from_)
        is_final = (later == final) | (sorted_bytes[later] != sorted_bytes[final]) | (before[later] >= to)
        low, high = np.sort(first[is_first]), np.sort(final[is_final]) + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(high):
            break
    return parted[:n]


def shared_classes(data: np.ndarray, least: int) -> np.ndarray:
    """For each place in ``data`` the number of its class: those that agree in ``least`` bytes.

    ``data`` holds distinct texts, each followed by :data:`SEPARATOR`.
    """
    order = sorted_rotations(data)
    classes = np.empty(len(data), np.int64)
    classes[order] = np.cumsum(parted_neighbours(data[order - 1], least))
    return classes
