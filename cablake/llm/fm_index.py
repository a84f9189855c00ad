"""An FM-index over sequences of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length.

    Symbol 0 ends a sequence: zeros count as different, the earlier the smaller.
    """
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, zeros.sum() + symbols)
    length = 1
    while True:
        rank = np.unique(rank, return_inverse=True)[1]
        if len(rank) == 0 or rank.max() == len(rank) - 1:
            order = np.empty(len(rank), dtype=np.int64)
            order[rank] = np.arange(len(rank))
            return order
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        rank = rank * (len(rank) + 1) + following
        length *= 2


class WaveletTree:
    """Counts of any symbol before any place, from one row of bits for each binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.digits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.zeros = []
        for digit in self.digits:
            ones = (symbols >> digit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        first = np.zeros_like(places)
        for digit, zeros in zip(self.digits, self.zeros, strict=True):
            one = (symbols >> digit & 1).astype(bool)
            first, places = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (first, places))
        return places - first


class FMIndex:
    """Finds phrases in a text of words (1 and up) whose sequences each end with a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_array(symbols)
        self.size = len(symbols)
        self.before = symbols[order - 1] if self.size else symbols
        self.tree = WaveletTree(self.before, largest)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # Positions are kept at regular places and wherever a sequence begins, as no step leads back from there.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.slot = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; phrases stand at the right of their rows."""
        active = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        done = []
        for step in range(phrases.shape[1]):
            ended = lengths[active] == step
            done.append((active[ended], low[ended], high[ended]))
            active, low, high = active[~ended], low[~ended], high[~ended]
            word = phrases[active, phrases.shape[1] - 1 - step]
            low, high = self._back(word, low), self._back(word, high)
            found = low < high
            active, low, high = active[found], low[found], high[found]
        done.append((active, low, high))
        phrase, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
        return np.repeat(phrase, high - low), self.locate(np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum()))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the index, by stepping back to a sampled one."""
        found, steps = np.zeros(len(rows), dtype=np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            here = self.sampled[rows]
            found[waiting[here]] = self.positions[self.slot[rows[here]]] + steps
            waiting, rows = waiting[~here], rows[~here]
            rows = self._back(self.before[rows], rows)
            steps += 1
        return found
