"""SentencePiece encoding by merging pairs, and decoding.

Merge-type vocabularies encode a text by joining, again and again, the pair of
neighbouring symbols whose joined piece has the best score, the leftmost of
equals.  `PairMerger` keeps those pairs in a score-ordered agenda: one row of a
matrix for each short word, so that one numpy step advances many words, and a
heap for a long one.  Each new word of a batch is checked against the
sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cablake.llm.text import map_texts

SPACE = "▁"
# Words up to this length are merged side by side.
SHORT_WORD = 40
# Encoded words that a worker remembers between texts, some 70 MB.
REMEMBERED_WORDS = 300_000

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NO_PAIR = np.iinfo(np.int64).max
_SLOTS = 1 << 20


class PairMerger:
    """The vocabulary's symbols, and what each pair of them merges to."""

    def __init__(self, model: SentencePieceProcessor):
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i): i for i in ids}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("pieces that span words are not supported")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = model.get_piece_size()
        # Letters get their piece's id, ASCII letters without one their byte's id, others a number above all ids.
        self.letters = np.arange(0x110000, dtype=np.int64) + self.size
        self.letters[:128] = self.byte_ids[:128]
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        scores = sorted({model.get_score(i) for i in ids}, reverse=True)
        order = {score: place for place, score in enumerate(scores)}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = order[model.get_score(i)], i
        self._fill_table()

    def _symbol(self, text: str) -> int | None:
        return int(self.letters[ord(text)]) if len(text) == 1 else self.pieces.get(text)

    def _fill_table(self) -> None:
        """An open-addressing table of the merges for lookups by array."""
        self.keys = np.full(_SLOTS, -1, dtype=np.int64)
        self.values = np.full(_SLOTS, _NO_PAIR, dtype=np.int64)
        keys = np.array([left << 21 | right for left, right in self.merges], dtype=np.int64)
        values = np.array([place << 32 | i for place, i in self.merges.values()], dtype=np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) % _SLOTS

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair its place by score and the merged symbol, in one number (`_NO_PAIR`: none)."""
        keys = left << 21 | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], _NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % _SLOTS
            now = self.keys[slots[open_]]
            hit = now == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (now != -1)]
        return found

    def merge_short(self, words: list[str]) -> list[bytes]:
        """Symbols of words that all have the same length, as 32-bit ids."""
        length = len(words[0])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)
        symbols = np.full((len(words), length + 1), -1, dtype=np.int64)
        symbols[:, :length] = self.letters[letters]
        sizes = np.full(len(words), length)
        pairs = np.full((len(words), length), _NO_PAIR, dtype=np.int64)
        if length > 1:
            pairs[:, :-1] = self.agenda(symbols[:, :-2].ravel(), symbols[:, 1:-1].ravel()).reshape(len(words), -1)
        rows, places = np.arange(len(words)), np.arange(length)
        while len(rows):
            now = pairs[rows]
            at = np.argmin(now >> 32, axis=1)
            best = now[np.arange(len(rows)), at]
            going = best != _NO_PAIR
            rows, at, best = rows[going], at[going], best[going]
            if not len(rows):
                break
            # The right one of the pair goes; what follows moves up.
            source = places + (places > at[:, None])
            symbols[rows, :length] = np.take_along_axis(symbols[rows], source, axis=1)
            symbols[rows, length - 1] = -1
            symbols[rows, at] = best & 0xFFFFFFFF
            pairs[rows] = np.take_along_axis(np.pad(pairs[rows], ((0, 0), (0, 1)), constant_values=_NO_PAIR), source, axis=1)
            sizes[rows] -= 1
            last = at + 1 >= sizes[rows]
            pairs[rows[last], at[last]] = _NO_PAIR
            for place, new in ((at - 1, at > 0), (at, ~last)):
                r, p = rows[new], place[new]
                pairs[r, p] = self.agenda(symbols[r, p], symbols[r, p + 1])
        used = places < sizes[:, None]
        flat = symbols[:, :length][used]
        ends = np.cumsum(sizes)
        data, bounds = flat.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        encoded = [data[a:b] for a, b in pairwise(bounds)]
        for row in np.flatnonzero((symbols >= self.size).any(axis=1)):
            encoded[row] = self._ids(symbols[row, : sizes[row]])
        return encoded

    def merge_long(self, word: str) -> bytes:
        """Symbols of one word, with the agenda in a heap."""
        symbols = self.letters[np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)].tolist()
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merges.get((symbols[left], symbols[right]))):
                heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1]))

        for place in range(len(symbols) - 1):
            propose(place, place + 1)
        while agenda:
            _, left, one, two, merged = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != one or right < 0 or symbols[right] != two:
                continue  # one of them has been merged since
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return self._ids(np.array([x for x in symbols if x >= 0]))

    def _ids(self, symbols: np.ndarray) -> bytes:
        """Ids of symbols, with the bytes of letters that the vocabulary lacks."""
        ids: list[int] = []
        for symbol in symbols.tolist():
            ids += [symbol] if symbol < self.size else [self.byte_ids[b] for b in chr(symbol - self.size).encode()]
        return np.array(ids, dtype="<u4").tobytes()


class PieceEncoder:
    """Encodes and decodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: bytes):
        self.model = SentencePieceProcessor(model_proto=vocabulary)
        self.merger = PairMerger(self.model)
        self.known: dict[str, bytes] = {}
        self.ends = [np.array([i], dtype="<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id())]

    def _learn(self, words: set[str]) -> tuple[set[str], int]:
        """Encode words that are new; which they are, and how many the library encodes differently (its ids are then taken)."""
        new = words.difference(self.known)
        by_length = defaultdict(list)
        for word in new:
            by_length[len(word)].append(word)
        wrong = 0
        for length, group in by_length.items():
            encoded = self.merger.merge_short(group) if length <= SHORT_WORD else list(map(self.merger.merge_long, group))
            # The library puts a space before each text by itself, and has no text for that space alone.
            checked = self.model.encode([word[1:] for word in group], num_threads=1) if length > 1 else [[self.model.piece_to_id(SPACE)]]
            flat = np.fromiter(chain.from_iterable(checked), dtype="<u4").tobytes()
            if flat != b"".join(encoded):
                expected = [np.array(ids, dtype="<u4").tobytes() for ids in checked]
                wrong += sum(a != b for a, b in zip(encoded, expected, strict=True))
                encoded = expected
            self.known.update(zip(group, encoded, strict=True))
        return new, wrong

    def encode(self, texts: list[str]) -> tuple[list[bytes], int]:
        """Ids of each text with begin and end as 32-bit numbers, and the number of corrected words."""
        split = [_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new, corrected = self._learn(set(chain.from_iterable(split)))
        get = self.known.__getitem__
        encoded = [self.ends[0] + b"".join(map(get, words)) + self.ends[1] for words in split]
        if len(self.known) > REMEMBERED_WORDS:  # the first words met are mostly the common ones
            for word in new:
                del self.known[word]
        return encoded, corrected

    def decode(self, encoded: list[bytes]) -> list[str]:
        return [self.model.decode(np.frombuffer(ids, dtype="<u4").tolist()) for ids in encoded]


_encoders: dict[str, PieceEncoder] = {}


def encoder(vocabulary: bytes) -> PieceEncoder:
    """The worker's encoder for a model file's bytes."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, decoded, n_corrected) of every document.

    `ids` holds the ids, begin and end included, as little-endian 32-bit
    numbers; `decoded` is what they decode to.  `n_corrected` counts words
    that are new to the worker with this piece of texts and that the library
    encodes differently, in which case its ids are taken.  A null text is
    encoded as an empty one.  `model` is a model file that the driver can read.
    """
    vocabulary = Path(model).read_bytes()

    def encode(texts: pa.Array) -> list:
        own = encoder(vocabulary)
        encoded, corrected = own.encode([text or "" for text in texts.to_pylist()])
        return [pa.array(encoded, pa.binary()), own.decode(encoded), np.full(len(encoded), corrected)]

    return map_texts(docs, [id_column], text_column, "ids binary, decoded string, n_corrected long", encode, 1 << 22)
