"""Words of many texts at once, as numpy arrays of byte positions and hashes.

A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
LONG_WORD = 256

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on after a task, and all of an executor's workers share its memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` slices holding about ``SLICE_BYTES`` of text each; nulls become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last
    give_back_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs alone stay equal."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte range, read eight bytes at a time."""
    length = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = mix(length.astype(np.uint64) + np.uint64(1))
    rows = np.arange(len(length))
    for at in range(0, LONG_WORD, 8):
        left = length[rows] - at
        rows, left = rows[left > 0], left[left > 0]
        if not len(rows):
            break
        out[rows] = mix(out[rows] ^ (eight[starts[rows] + at] & _LOW_BYTES[np.minimum(left, 8)]))
    for row in np.flatnonzero(length > LONG_WORD):
        word = data[starts[row]:ends[row]].tobytes()
        out[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


class Words:
    """Bytes, document borders and words of one slice of texts."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
        self.borders = offsets.astype(np.int64) - int(offsets[0])
        size = int(self.borders[-1])
        self.data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
        if fold_case:
            self.data = LOWER[self.data]
        self.inside = ~_SPACE[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.borders] = True
        before = np.concatenate([[False], self.inside[:-1]]) if size else self.inside
        after = np.concatenate([self.inside[1:], [False]]) if size else self.inside
        self.starts = np.flatnonzero(self.inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(self.inside & (~after | edge[1:])) + 1
        #: Index of each text's first word; one more entry than texts.
        self.first = np.searchsorted(self.starts, self.borders)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[self.borders])

    def per_text_words(self, mask: np.ndarray) -> np.ndarray:
        """How many marked words each text has."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[self.first])

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``width``-word windows inside one text, and the index of each one's first word."""
        if len(hashes) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        count = len(hashes) - width + 1
        joined = np.zeros(count, np.uint64)
        for k in range(width):
            joined = mix(joined ^ hashes[k:k + count])
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        whole = text[:count] == text[width - 1:]
        return joined[whole], np.flatnonzero(whole)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
