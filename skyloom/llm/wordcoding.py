"""Simple-8b coding: as many small integers per 64-bit word as fit one width.

The top four bits of a word select how many values of which width its other
60 bits hold.  Values of 60 bits and more are escapes: a word of their own
marks the place, and the value stands in a list beside the words.  Blocks of
``BLOCK`` values start on a new word, so any of them can be decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
ESCAPE = len(WIDTHS)
_TAKES = np.append(COUNTS, 1)
_LIMITS = np.array([1 << int(w) for w in WIDTHS], np.uint64)
_MARGIN = int(COUNTS[0])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the number of words up to the end of each block, and the escaped values in order."""
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros((blocks, BLOCK + _MARGIN), np.uint64)
    filled = np.zeros(blocks * BLOCK, np.uint64)
    filled[:len(values)] = values
    grid[:, :BLOCK] = filled.reshape(blocks, BLOCK)
    need = np.searchsorted(_LIMITS, grid.ravel(), "right").astype(np.uint8).reshape(grid.shape)

    # The widest need among the next COUNTS[k] values, from the shortest run to the longest.
    choice = np.where(need == ESCAPE, ESCAPE, 0).astype(np.uint8)
    unset = need != ESCAPE
    widest, reach = need.copy(), 1
    for k in range(ESCAPE - 1, -1, -1):
        while reach < COUNTS[k]:
            step = min(reach, int(COUNTS[k]) - reach)
            shifted = np.zeros_like(widest)
            shifted[:, :-step] = widest[:, step:]
            widest = np.maximum(widest, shifted)
            reach += step
        choice[unset & (widest <= k)] = k

    length = np.full(blocks, BLOCK)
    if blocks:
        length[-1] = len(values) - BLOCK * (blocks - 1)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    rows, places, picks = [], [], []
    while len(row):
        pick = choice[row, at]
        rows.append(row)
        places.append(at)
        picks.append(pick)
        at = at + _TAKES[pick]
        more = at < length[row]
        row, at = row[more], at[more]
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row, at, pick = np.concatenate(rows), np.concatenate(places), np.concatenate(picks)
    order = np.argsort(row, kind="stable")
    row, at, pick = row[order], at[order], pick[order]
    words = pick.astype(np.uint64) << np.uint64(60)
    for k in range(ESCAPE):
        of = np.flatnonzero(pick == k)
        run = np.arange(COUNTS[k])
        parts = grid[row[of][:, None], at[of][:, None] + run] << (run * WIDTHS[k]).astype(np.uint64)
        words[of] |= np.bitwise_or.reduce(parts, axis=1)
    escaped = pick == ESCAPE
    return words, np.cumsum(np.bincount(row, minlength=blocks)), grid[row[escaped], at[escaped]]


def decode(words: np.ndarray, block_ends: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that :func:`encode` turned into these parts, as unsigned 64-bit integers."""
    blocks = len(block_ends)
    pick = (words >> np.uint64(60)).astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(_TAKES[pick])])
    first = np.concatenate([[0], block_ends[:-1]]).astype(np.int64)
    block = np.repeat(np.arange(blocks), np.diff(np.append(first, len(words))))
    at = upto[:-1] - upto[first][block] + block * (BLOCK + _MARGIN)
    out = np.zeros(blocks * (BLOCK + _MARGIN), np.uint64)
    for k in range(ESCAPE):
        of = np.flatnonzero(pick == k)
        run = np.arange(COUNTS[k])
        low = np.uint64((1 << int(WIDTHS[k])) - 1)
        # A block's last word may reach past its values, into the margin.
        out[at[of][:, None] + run] = (words[of][:, None] >> (run * WIDTHS[k]).astype(np.uint64)) & low
    out[at[pick == ESCAPE]] = escapes
    return out.reshape(blocks, BLOCK + _MARGIN)[:, :BLOCK].ravel()[:count]
