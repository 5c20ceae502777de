"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that never join text across white space, the ids of a text are
those of its white-space separated pieces in order.  Each Python worker keeps
the ids of the pieces it has met, found again by a 64-bit hash, so a repeated
word costs a lookup.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .wordscan import LOWER, Words, hash_ranges

WORD_BPE = "word_bpe_49k.json"
KEPT_PIECES = 800_000
NEAR_BITS = 20
_JOINED = 400

_LETTER, _MARK, _OTHER = 1, 2, 4
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[65:91] = _KIND[97:123] = _LETTER
#: ASCII punctuation, without the apostrophe, which starts contractions.
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = _MARK


def tokenizer_path(folder: str | None = None, name: str = WORD_BPE) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _kinds(data: np.ndarray) -> np.ndarray:
    """Letter, mark or other for each byte; U+00C0 to U+017F are letters but for the times and division signs."""
    kinds = _KIND[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC5))
    follow = data[lead + 1]
    lead = lead[(data[lead] != 0xC3) | (follow != 0x97) & (follow != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    return kinds


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer that drops white space and marks word ends with ``</w>``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.word_end[number] = token.endswith("</w>")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        #: The piece met last for each value of the hash's upper bits: hash, start, length.
        self.near = [np.zeros(1 << NEAR_BITS, kind) for kind in (np.uint64, np.int64, np.int32)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and numbers of ids of pieces; words go many to a call, as each ends with a word-end token."""
        lines = [pieces[k:k + _JOINED] for k in range(0, len(pieces), _JOINED)]
        ids, lengths = [], []
        for line, got in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines],
                                                                     add_special_tokens=False)):
            found = np.array(got.ids, np.uint32)
            ends = np.flatnonzero(self.word_end[found]) + 1
            if len(ends) != len(line):
                apart = [x.ids for x in self.tokenizer.encode_batch_fast(line, add_special_tokens=False)]
                found, ends = np.concatenate([np.array(x, np.uint32) for x in apart]), np.cumsum([len(x) for x in apart])
            ids.append(found)
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, hashes: np.ndarray, pieces: list[str], simple: np.ndarray) -> None:
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        together = int(simple.sum())
        coded = [self._encode_pieces([pieces[k] for k in order[:together]])] if together else []
        if together < len(order):
            apart = [x.ids for x in self.tokenizer.encode_batch_fast([pieces[k] for k in order[together:]],
                                                                     add_special_tokens=False)]
            coded.append((np.concatenate([np.array(x, np.uint32) for x in apart]), np.array([len(x) for x in apart])))
        ids, lengths = (np.concatenate(x) for x in zip(*coded))
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(end, np.uint32)])
        self.ids[self.used:end] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used = end
        back = np.argsort(order)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts[back])
        self.lengths = np.insert(self.lengths, at, lengths[back])

    def _slots(self, hashes, simple, data, starts, ends) -> np.ndarray:
        """Where each piece's ids are listed, after encoding the pieces not met before."""
        distinct, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != distinct
        if new.any():
            rows, data = sample[new], data.tobytes()
            pieces = [data[a:b].decode() for a, b in zip(starts[rows].tolist(), ends[rows].tolist())]
            self._learn(distinct[new], pieces, simple[rows])
            at = np.searchsorted(self.known, distinct)
        return at[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's number of ids."""
        words = Words(texts)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts, ends = words.starts, words.ends
        kinds = _kinds(words.data)
        whole = np.bitwise_or.reduceat(kinds, np.stack([starts, np.minimum(ends, len(kinds) - 1)], 1).ravel())[::2]
        if ends[-1] == len(kinds):
            whole[-1] |= kinds[-1]
        # A word of letters followed by marks makes two pieces; what mixes them otherwise stays whole.
        turn = np.flatnonzero((kinds[:-1] != kinds[1:]) & words.inside[:-1] & words.inside[1:])
        word = np.searchsorted(starts, turn, "right") - 1
        turn, word = turn[turn + 1 < ends[word]], word[turn + 1 < ends[word]]
        turns = np.bincount(word, minlength=len(starts))
        cut = (turns[word] == 1) & (whole[word] == _LETTER | _MARK) & (kinds[turn] == _LETTER)
        turn, word = turn[cut] + 1, word[cut]
        simple = (whole == _LETTER) | (whole == _MARK)
        simple[word] = True
        pieces = np.ones(len(starts), np.int64)
        pieces[word] = 2
        first = np.cumsum(pieces) - pieces
        piece_starts, piece_ends = np.repeat(starts, pieces), np.repeat(ends, pieces)
        piece_ends[first[word]] = piece_starts[first[word] + 1] = turn
        simple = np.repeat(simple, pieces)

        hashes = hash_ranges(LOWER[words.data], piece_starts, piece_ends)
        if not simple.all():
            hashes[~simple] = hash_ranges(words.data, piece_starts[~simple], piece_ends[~simple]) ^ np.uint64(1)
        if len(self.known) > KEPT_PIECES:
            self.forget()
        near = (hashes >> np.uint64(64 - NEAR_BITS)).astype(np.int64)
        id_starts, lengths = self.near[1][near], self.near[2][near].astype(np.int64)
        missed = np.flatnonzero(self.near[0][near] != hashes)
        if len(missed):
            slots = self._slots(hashes[missed], simple[missed], words.data, piece_starts[missed], piece_ends[missed])
            id_starts[missed], lengths[missed] = self.starts[slots], self.lengths[slots]
            # Pieces that share a cell: one of them takes all three fields.
            cells, last = np.unique(near[missed], return_index=True)
            for kept, now in zip(self.near, (hashes, id_starts, lengths)):
                kept[cells] = now[missed[last]]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(id_starts - upto[:-1], lengths) + np.arange(upto[-1])]
        piece_borders = np.concatenate([first, [len(hashes)]])[words.first]
        return ids, np.diff(upto[piece_borders])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, with the words met so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
