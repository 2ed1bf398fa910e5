"""Words of many texts at once, found on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from churnlens.llm.arrow_text import gather_runs

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
# Every byte with A to Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_table(ascii_bytes: bytes) -> np.ndarray:
    """Marks the bytes that words consist of: the given ones and all of characters beyond ASCII."""
    table = np.arange(256) >= 0x80
    table[list(ascii_bytes)] = True
    return table


def words_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case, each with a space after it, their n + 1 bounds, and the text of each.

    ``offsets`` bound the texts in ``data``; no word reaches from one text into the next.
    """
    lower = np.append(LOWER[data], np.uint8(0x20))
    inside = table[lower]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, lengths = np.flatnonzero(opens), np.flatnonzero(closes) - np.flatnonzero(opens) + 1
    bounds = np.append(0, np.cumsum(lengths + 1))
    words = gather_runs(lower, starts, lengths + 1)
    words[bounds[1:] - 1] = 0x20
    return words, bounds, np.searchsorted(offsets, starts, side="right") - 1
