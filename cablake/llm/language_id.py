"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads each stretch of bytes in both directions and
gives every position a probability for each language; a document's language
has the highest mean over all its positions.  The network is trained in numpy
by backpropagation through time and runs on many stretches at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import TEXT, map_texts, text_bytes

# Most documents of each language that the network is trained on, and the characters taken from anywhere in each.
TRAINING_ROWS = 3_000
TRAINING_CHARACTERS = 2_000
UNKNOWN = "und"

HIDDEN = 8
STRETCH = 64
STEPS = 320
BATCH = 96
RATE = 0.02
# Stretches that run side by side; their states stay in the processor's cache.
LANES = 1_024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class ByteNetwork:
    """Weights of both directions (inputs for each byte, and recurrent ones) and of the output."""

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        new = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, [new(256, 3 * HIDDEN) for _ in "fb"], [new(3 * HIDDEN, HIDDEN) for _ in "fb"], new(len(languages), 2 * HIDDEN), np.zeros((len(languages), 1), np.float32))

    def _read(self, side: int, data: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States of one direction: (position, HIDDEN, lane)."""
        inputs, weights, size = np.ascontiguousarray(self.inputs[side].T), self.recurrent[side], HIDDEN
        state = np.zeros((size, data.shape[1]), np.float32)
        states = np.empty((len(data), *state.shape), np.float32)
        for place in range(len(data)) if side == 0 else range(len(data) - 1, -1, -1):
            given, own = np.take(inputs, data[place], axis=1), weights @ state
            gates = _sigmoid(given[: 2 * size] + own[: 2 * size])
            update, reset = gates[:size], gates[size:]
            new = np.tanh(given[2 * size :] + reset * own[2 * size :])
            if kept is not None:
                kept.append((place, state, update, reset, new, own[2 * size :]))
            state = new + update * (state - new)
            states[place] = state
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (position, language, lane) for bytes (position, lane)."""
        return self._softmax(np.concatenate([self._read(0, data), self._read(1, data)], axis=1))

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        odds = self.output @ states + self.bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss of all positions, in the order of `_weights`."""
        kept: list[list] = [[], []]
        states = np.concatenate([self._read(side, data, kept[side]) for side in (0, 1)], axis=1)
        error = self._softmax(states)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= data.size
        output = np.einsum("pln,phn->lh", error, states)
        back = self.output.T @ error
        inputs, recurrent = [], []
        for side in (0, 1):
            weights, own = self.recurrent[side], back[:, side * HIDDEN : (side + 1) * HIDDEN]
            given = np.zeros_like(self.inputs[side])
            shared = np.zeros_like(weights)
            carried = np.zeros_like(own[0])
            for place, before, update, reset, new, pull in reversed(kept[side]):
                total = own[place] + carried
                new_in = total * (1 - update) * (1 - new * new)
                gates = np.concatenate([total * (before - new) * update * (1 - update), new_in * pull * reset * (1 - reset)])
                to_own = np.concatenate([gates, new_in * reset])
                shared += to_own @ before.T
                np.add.at(given, data[place], np.concatenate([gates, new_in]).T)
                carried = total * update + weights.T @ to_own
            inputs.append(given)
            recurrent.append(shared)
        return [*inputs, *recurrent, output, error.sum(axis=(0, 2))[:, None]]

    def _weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.bias]

    def train(self, texts: list[bytes], labels: np.ndarray, seed: int = 2) -> None:
        """Fit the weights on stretches drawn from the texts, each language as often as any other."""
        draw = np.random.default_rng(seed)
        by_language = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        means = [(np.zeros_like(w), np.zeros_like(w)) for w in self._weights()]
        for step in range(1, STEPS + 1):
            chosen = np.arange((step - 1) * BATCH, step * BATCH) % len(by_language)
            data = np.full((STRETCH // 2, BATCH), 32, dtype=np.uint8)
            for lane, language in enumerate(chosen):
                text = texts[draw.choice(by_language[language])]
                start = draw.integers(0, max(1, len(text) - len(data) + 1))
                part = text[start : start + len(data)]
                data[: len(part), lane] = np.frombuffer(part, dtype=np.uint8)
            rate = RATE * (1 - step / (STEPS + 1))
            for weight, gradient, (mean, square) in zip(self._weights(), self._gradients(data, chosen), means, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def document_probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text."""
        sizes = np.diff(bounds)
        counts = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(sizes)), counts)
        start = bounds[row] + STRETCH * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        totals = np.zeros((len(sizes), len(self.languages)))
        places = np.arange(STRETCH)[:, None]
        for first in range(0, len(row), LANES):
            lanes = slice(first, first + LANES)
            at = start[lanes] + places
            inside = at < bounds[row[lanes] + 1]
            found = self.label(np.where(inside, data[np.minimum(at, len(data) - 1)], 32).astype(np.uint8))
            np.add.at(totals, row[lanes], (found * inside[:, None]).sum(axis=0).T)
        return totals / np.maximum(1, sizes)[:, None]


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> ByteNetwork | None:
    """Train on documents with a text and a language; None if there are none.

    At most `TRAINING_ROWS` documents of each language are taken, those whose ids
    hash lowest, with `TRAINING_CHARACTERS` characters from a place in the text
    that the hash gives.  Each language's number of documents tells below which
    hash these lie, so that no task has to sort a language.
    """
    text = F.col(f"`{text_column}`")
    known = docs.where(text.isNotNull() & (F.length(text) > 0) & F.col(f"`{language_column}`").isNotNull())
    order = F.xxhash64(F.col(f"`{id_column}`"), text)
    part = F.substring(text, 1 + F.pmod(order, F.greatest(F.lit(1), F.length(text) - TRAINING_CHARACTERS)).cast("int"), F.lit(TRAINING_CHARACTERS))
    language = F.col(f"`{language_column}`").alias("_language")
    # Hashes are spread evenly; six standard deviations more make sure that there are enough.
    wanted = TRAINING_ROWS + 6 * TRAINING_ROWS**0.5
    highest = known.groupBy(language).agg((F.lit(wanted) / F.count("*") * 2.0**64 - 2.0**63).alias("_highest"))
    low = known.select(part.alias("_part"), language, order.alias("_order")).join(F.broadcast(highest), "_language").where("_order <= _highest")
    by_language: dict[str, list] = {}
    for row in low.select("_language", "_order", "_part").collect():
        by_language.setdefault(row[0], []).append((row[1], row[2]))
    if not by_language:
        return None
    languages = sorted(by_language)
    sample = [(text, i) for i, name in enumerate(languages) for _, text in sorted(by_language[name])[:TRAINING_ROWS]]
    model = ByteNetwork.untrained(languages)
    model.train([text.encode() for text, _ in sample], np.array([i for _, i in sample]))
    return model


def identify_languages(docs: DataFrame, model: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every document; `und` and 0 for a text without letters or without a model."""
    text = F.when(F.col(f"`{text_column}`").rlike(r"\p{L}"), F.col(f"`{text_column}`"))

    def identify(texts: pa.Array) -> list:
        if model is None:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        chances = model.document_probabilities(*text_bytes(texts))
        best, letters = chances.argmax(axis=1), np.asarray(texts.is_valid())
        names = [model.languages[i] if known else UNKNOWN for i, known in zip(best.tolist(), letters.tolist(), strict=True)]
        return [names, np.where(letters, np.clip(chances.max(axis=1), 0, 1), 0.0)]

    return map_texts(docs.select(F.col(f"`{id_column}`"), text.alias(TEXT)), [id_column], TEXT, "lang_pred string, score double", identify)
