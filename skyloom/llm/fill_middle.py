"""Rearrange texts for fill-in-the-middle training, cut between words.

A text is cut into chunks where a rolling hash of its bytes says so, so texts
that share a passage share most of its chunks.  Each distinct chunk is counted
once and its counts are kept; the counts of a text's chunks, added up, tell
where its n-th word ends, and only the chunk that holds a cut is searched.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordscan import mix, text_slices

#: Marks before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_SPACE = b" \t\n\v\f\r"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Bytes that continue a UTF-8 character.
_CONTINUATION = bytes(range(0x80, 0xC0))

#: A chunk ends where the upper bits of the hash of the last 32 bytes are zero: every 1024 bytes on average.
_GEAR = mix(np.arange(1, 257, dtype=np.uint64))
_WINDOW_STEPS = (1, 2, 4, 8, 16)
_CHUNK_BITS = 10
_LEAST_CHUNK = 64
_BLOCK = 1 << 20
#: Chunks remembered by a Python worker, and the longest one that is.
_KEPT_CHUNKS, _KEPT_BYTES = 32_768, 4096


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end; they depend on nothing but the bytes shortly before."""
    codes, before, found = np.frombuffer(data, np.uint8), 2 * _WINDOW_STEPS[-1] - 1, []
    for start in range(0, len(data), _BLOCK):
        first = max(0, start - before)
        rolled = _GEAR[codes[first:start + _BLOCK]]
        for step in _WINDOW_STEPS:
            rolled[step:] += rolled[:-step] << np.uint64(step)
        hits = np.flatnonzero(rolled >> np.uint64(64 - _CHUNK_BITS) == 0) + first + 1
        found.append(hits[hits > start])
    hits = np.concatenate([[0], *found])
    apart = hits[1:][np.diff(hits) >= _LEAST_CHUNK].tolist()
    return apart if apart and apart[-1] == len(data) else [*apart, len(data)]


def _count(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Words and code points of a chunk, and whether its first and its last byte belong to a word."""
    return (len(chunk.split()), len(chunk.translate(None, _CONTINUATION)), chunk[0] not in _SPACE, chunk[-1] not in _SPACE)


#: Found again by the chunk's whole content, so equal hashes of different chunks do no harm.
_remembered = lru_cache(maxsize=_KEPT_CHUNKS)(_count)


class CountedText:
    """A text with the running word and code point counts of its chunks.

    Its tokens are words with the white space before them; white space after
    the last word is one more.
    """

    def __init__(self, data: bytes):
        self.data, self.n_tokens = data, 0
        if not data:
            return
        self.ends = chunk_ends(data)
        chunks = (data[a:b] for a, b in zip([0, *self.ends], self.ends))
        words, points, opens, closes = np.array(
            [_remembered(x) if len(x) <= _KEPT_BYTES else _count(x) for x in chunks], np.int64).T
        # A word that goes on in the next chunk ends there.
        words[:-1] -= closes[:-1] & opens[1:]
        self.words, self.points = np.cumsum(words), np.cumsum(points)
        self.n_tokens = int(self.words[-1]) + (data[-1] in _SPACE)

    def cut(self, n_tokens: int) -> tuple[int, int]:
        """Bytes and code points of the first ``n_tokens`` tokens."""
        if n_tokens == 0:
            return 0, 0
        if n_tokens > self.words[-1]:
            return len(self.data), int(self.points[-1])
        at = int(np.searchsorted(self.words, n_tokens))
        start, words, points = (self.ends[at - 1], self.words[at - 1], self.points[at - 1]) if at else (0, 0, 0)
        chunk = self.data[start:self.ends[at]]
        end = next(islice(_WORD.finditer(chunk), int(n_tokens - words) - 1, None)).end()
        return start + end, int(points) + len(chunk[:end].translate(None, _CONTINUATION))


def _draws(seed: int, key: str | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def _rearrange(data: bytes, draws: list[int], rate: int, spm_rate: int) -> tuple:
    """Number of tokens, form, code points of prefix and middle, and the text as rearranged."""
    text = CountedText(data)
    n = text.n_tokens
    if not data or draws[2] % 100 >= rate or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    (a, prefix_chars), (b, upto) = (text.cut(k) for k in sorted(h % (n + 1) for h in draws[:2]))
    prefix, middle, suffix = PREFIX.encode() + data[:a], MIDDLE.encode() + data[a:b], SUFFIX.encode() + data[b:]
    spm = draws[3] % 100 < spm_rate
    return (n, "spm" if spm else "psm", prefix_chars, upto - prefix_chars,
            suffix + prefix + middle if spm else prefix + suffix + middle)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Rearrange ``rate`` in 100 texts so that their middle comes last, behind what surrounds it.

    Returns ``key, n, form, prefix_chars, middle_chars, output``: ``n`` counts
    the text's tokens, ``form`` is ``spm`` (suffix first, for ``spm_rate`` in
    100 rearranged texts), ``psm`` (prefix first) or ``plain``.  Seed and key
    alone decide cuts and form, so reruns agree and rows with equal keys are
    drawn alike; a null key counts as an empty one.  Null texts are empty.
    Empty texts and texts that hold a mark themselves stay plain, whatever
    their length; an empty table gives an empty result.  Other columns are
    left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearrange(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(2)):
                keys = batch.column(1).slice(first, len(texts)).to_pylist()
                rows = [_rearrange(data, _draws(seed, k), rate, spm_rate)
                        for k, data in zip(keys, texts.cast(pa.binary()).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *map(pa.array, zip(*rows), kinds)], names)

    return docs.select(F.col(key), F.col(key).cast("string").alias("_drawn_by"), "text").mapInArrow(
        rearrange, f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one; no mark can occur in it but those that were put there."""
    part = lambda k: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), k)
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))
