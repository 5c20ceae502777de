"""SentencePiece byte-pair encoding of many words at once, and decoding.

Words are flat arrays of symbols.  In every round the best pair of each word is
found, its occurrences are merged from the left, and the arrays are compacted,
until no word holds a pair that the vocabulary joins.  Each Python worker keeps
the ids of the words it has met, found again by a 64-bit hash.
"""

from __future__ import annotations

import codecs
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from .wordscan import give_back_memory, hash_ranges, text_slices

PIECE_BPE = "piece_bpe_32k.model"
KEPT_WORDS = 800_000
#: Ids decoded in one step, to bound the memory that a long text takes.
_IDS_AT_ONCE = 1 << 18

_BLANK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Rank of a pair that the vocabulary doesn't join.
_NEVER = np.int32(np.iinfo(np.int32).max)
_SHIFT = np.int64(21)

codecs.register_error("each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end))


def model_path(folder: str | None = None, name: str = PIECE_BPE) -> str:
    """Path of a SentencePiece model; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Pieces, pair ranks and byte ids of a byte-pair model with byte fallback.

    Symbols are ids of pieces, and ``size`` plus the code point for characters
    that are no piece.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        names = [model.id_to_piece(k) for k in range(self.size)]
        hidden = [model.is_control(k) or model.is_unknown(k) or model.is_byte(k) for k in range(self.size)]
        ids = {name: k for k, name in enumerate(names) if not hidden[k]}
        #: Blanks that one piece can hold.
        self.blanks = max(len(name) for name in ids if not name.strip(_BLANK))
        self._check(model, ids)

        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for name, k in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = k
        symbol = lambda part: ids.get(part, self.size + ord(part) if len(part) == 1 else None)
        scores = sorted({-model.get_score(k) for k in ids.values()})
        rank = {score: place for place, score in enumerate(scores)}
        pairs = [(a << int(_SHIFT) | b, rank[-model.get_score(k)], k) for name, k in ids.items() for cut in range(1, len(name))
                 if (a := symbol(name[:cut])) is not None and (b := symbol(name[cut:])) is not None]
        self.keys, self.ranks, self.joined = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()
        self.ranks = self.ranks.astype(np.int32)

        self.byte_ids = np.zeros(256, np.int64)
        for k in range(self.size):
            if model.is_byte(k):
                self.byte_ids[int(names[k][1:-1], 16)] = k
        texts = [b"" if model.is_control(k) else bytes([int(name[1:-1], 16)]) if model.is_byte(k)
                 else " \N{DOUBLE QUESTION MARK} ".encode() if model.is_unknown(k) else name.replace(_BLANK, " ").encode()
                 for k, name in enumerate(names)]
        self.lengths = np.array([len(x) for x in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.silent = np.array([model.is_control(k) for k in range(self.size)])
        self.blank_first = np.array([not h and name.startswith(_BLANK) for h, name in zip(hidden, names)])

    def _check(self, model, ids: dict) -> None:
        """Refuse models for which words can't be encoded apart from each other."""
        blanks = [k for name, k in ids.items() if len(name) > 1 and not name.strip(_BLANK)]
        longest = ids[_BLANK * self.blanks]
        if (any(_BLANK in name[1:] and name.strip(_BLANK) for name in ids)
                # Blanks join each other last, from the left, up to the longest piece.
                or {model.get_score(k) for k in blanks} - {min(model.get_score(k) for k in ids.values())}
                or model.encode(" " * (3 * self.blanks - 1)) != [longest] * 3
                or model.normalize(" ﬁ  x ") != f"{_BLANK}{_BLANK}ﬁ{_BLANK}{_BLANK}x{_BLANK}"):
            raise ValueError("the model joins words, or changes texts before it encodes them")

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of pairs of symbols."""
        key = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER), self.joined[at]


def merge_words(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of words (one after the other, ``lengths`` symbols each) until no pair remains.

    Each round takes the lowest rank of every word and merges its pairs of that
    rank from the left.  It stops within a word where a merge makes a new pair
    that comes first, as merging one pair at a time would.
    """
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_symbols, done_words = [], []

    def ranked(at):
        """Ranks and pieces of the pairs that start at the given places."""
        ranks, joined = vocabulary.pair(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
        inside = (at + 1 < len(symbols)) & (word[np.minimum(at + 1, len(word) - 1)] == word[at])
        return np.where(inside, ranks, _NEVER), joined

    ranks, joined = ranked(np.arange(len(symbols)))
    while len(symbols):
        edge = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(edge, append=len(word))
        best = np.minimum.reduceat(ranks, edge)
        open_ = np.repeat(best < _NEVER, sizes)
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, ranks, joined = symbols[open_], word[open_], ranks[open_], joined[open_]
            if not len(symbols):
                break
            best, sizes = best[best < _NEVER], sizes[best < _NEVER]
        hits = np.flatnonzero(ranks == np.repeat(best, sizes))
        # In a run of overlapping pairs every other one is merged.
        place = np.arange(len(hits))
        first = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
        hits = hits[(place - first) % 2 == 0]
        repeated = np.flatnonzero(np.diff(word[hits], prepend=-1) == 0)
        if len(repeated):
            hits = hits[_in_turn(vocabulary, symbols, word, ranks, joined, hits)]

        symbols[hits] = joined[hits]
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        at = hits - np.arange(len(hits))
        symbols, word, ranks, joined = symbols[kept], word[kept], ranks[kept], joined[kept]
        beside = np.zeros(len(symbols), bool)
        beside[at] = beside[np.maximum(at - 1, 0)] = True
        changed = np.flatnonzero(beside)
        ranks[changed], joined[changed] = ranked(changed)

    if not done_symbols:
        return symbols, np.zeros(len(lengths), np.int64)
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


def _in_turn(vocabulary, symbols, word, ranks, joined, hits) -> np.ndarray:
    """Which of the equally ranked pairs can be merged in one round: in each word, up to one whose merge comes before the next."""
    new, rank = joined[hits], ranks[hits]
    beside = lambda at: np.where((at >= 0) & (at < len(symbols)), symbols[np.clip(at, 0, len(symbols) - 1)], 0)
    stops = np.zeros(len(hits), bool)
    for left, right in ((beside(hits - 1), new), (new, beside(hits + 2)), (new, new)):
        stops |= vocabulary.pair(left, right)[0] <= rank
    before = np.cumsum(stops) - stops
    own = word[hits]
    return before == before[np.searchsorted(own, own)]


class PieceEncoder:
    """Encodes texts, each distinct word once."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and their numbers; a word may start with blanks."""
        vocabulary, texts = self.vocabulary, [word.decode() for word in words]
        points = np.frombuffer("".join(texts).replace(" ", _BLANK).encode("utf-32-le"), "<u4")
        symbols, lengths = merge_words(vocabulary, vocabulary.symbols[points], np.array([len(x) for x in texts]))
        strange = np.flatnonzero(symbols >= vocabulary.size)
        if not len(strange):
            return symbols, lengths
        # Characters that are no piece become the ids of their UTF-8 bytes.
        coded = [chr(c).encode() for c in (symbols[strange] - vocabulary.size).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = [len(x) for x in coded]
        out = np.repeat(symbols, sizes)
        out[np.repeat(symbols >= vocabulary.size, sizes)] = vocabulary.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return out, np.diff(upto[np.concatenate([[0], np.cumsum(lengths)])])

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, lengths = self._encode_words(words)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.lengths = (
            np.insert(old, at, new) for old, new in ((self.known, hashes), (self.starts, starts), (self.lengths, lengths)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the borders of each text's ids."""
        # The model reads its own mark for blanks as a blank, and puts one before every text that isn't empty.
        texts = pc.replace_substring(pc.fill_null(texts, ""), _BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        text_borders = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)])
        if not data:
            return np.zeros(0, np.int32), text_borders
        codes = np.frombuffer(data, np.uint8)
        blank = codes == 32
        # Words start with their blanks.  A text starts anew, and so does every piece's worth of blanks.
        start = blank & ~np.concatenate([[False], blank[:-1]])
        start[text_borders[:-1][np.diff(text_borders) > 0]] = True
        place = np.arange(len(codes), dtype=np.int32 if len(codes) < 1 << 31 else np.int64)
        run = place - np.maximum.accumulate(np.where(start, place, 0))
        start |= blank & (run % self.vocabulary.blanks == 0)
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes))

        hashes, sample, back = np.unique(hash_ranges(codes, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != hashes
        if new.any():
            rows = sample[new]
            self._learn(hashes[new], [data[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist())])
            at = np.searchsorted(self.known, hashes)
        slots = at[back]
        lengths = self.lengths[slots]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[slots] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, text_borders)]


def _bytes(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that ids stand for, one after the other."""
    lengths = vocabulary.lengths[ids]
    skipped = np.repeat(vocabulary.starts[ids] - np.cumsum(lengths) + lengths, lengths)
    return vocabulary.bytes[skipped + np.arange(len(skipped))].tobytes()


def decode(vocabulary: Vocabulary, ids: np.ndarray, borders: np.ndarray) -> list[str]:
    """The text of each run of ids.

    A blank that starts the first piece is the one that encoding put there.
    Bytes that form no character become one replacement character each.
    """
    texts = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        data = b"".join(_bytes(vocabulary, ids[k:min(k + _IDS_AT_ONCE, b)]) for k in range(a, b, _IDS_AT_ONCE))
        first = next((k for k in range(a, b) if not vocabulary.silent[ids[k]]), None)
        added = first is not None and bool(vocabulary.blank_first[ids[first]])
        texts.append(data[added:].decode(errors="each_byte"))
    return texts


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, with the words met so far."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """``key, ids``: the piece ids of every whole ``text``, without begin or end ids.

    Null and empty texts have no ids.  Repeated rows and null keys are kept; an
    empty table gives an empty result.  Other columns are left out.  Long texts
    take memory in proportion to their length.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, borders = piece_encoder(model).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(borders.astype(np.int32), ids)],
                    [key, "ids"])

    return docs.select(key, "text").mapInArrow(encoded, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """``key, ids, text``: the text that each row's ``ids`` stand for; null ids are none."""
    kind = encoded.schema[key].dataType.simpleString()

    def texts(batches):
        for batch in batches:
            ids = np.asarray(batch.column(1).flatten())
            borders = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(batch.column(1)), 0)))])
            # Few rows at a time, so that no batch holds much more text than a long one's.
            rows = np.flatnonzero(np.diff(borders[:-1] // _IDS_AT_ONCE, prepend=-1)).tolist()
            for first, last in zip(rows, [*rows[1:], batch.num_rows]):
                read = decode(piece_encoder(model).vocabulary, ids, borders[first:last + 1])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pa.array(read, pa.string())],
                                                 [key, "ids", "text"])
        give_back_memory()

    return encoded.select(key, "ids").mapInArrow(texts, f"`{key}` {kind}, ids array<int>, text string")
