"""Quality classifier: an additive model of text features and of pairs of them.

The model's log-odds are a sum of lookup tables, one for each feature and for
some pairs of features.  Shallow trees are boosted in a cycle over the
features, each on what the others leave unexplained, and are added up in the
tables' bins.  Scoring a document means adding the bins that its features
fall in, and each table can be read as the effect of its feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import WHITE_SPACE, byte_mask, map_texts, split_words, text_bytes, word_hashes

FEATURES = ("words", "word_length", "symbols", "marks", "capitals", "digits", "repeats", "lines", "accents")
# Most labelled documents that the model is fitted on.
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.3

BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 50
PAIRS = 4
LEARNING_RATE = 0.1
LEAF_WEIGHT = 2.0

_WORD = (~byte_mask(WHITE_SPACE)).astype(np.uint8)
_CLASSES = [byte_mask(b"#*$%&|<>"), byte_mask(b"!?.,;:"), byte_mask(bytes(range(65, 91))), byte_mask(bytes(range(48, 58)))]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of `FEATURES` for each text (null or empty: zeros)."""
    data, bounds = text_bytes(texts)
    words = split_words(data, bounds, _WORD)
    hashes = word_hashes(words)
    count = words.per_row
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
    letters = np.maximum(1, per_text(_WORD[data]))
    shares = [per_text(mask[data]) / letters for mask in _CLASSES]
    columns = [
        np.log1p(count),
        per_text(_WORD[data]) / np.maximum(1, count),
        *shares,
        np.bincount(words.row[again], minlength=len(texts)) / np.maximum(1, count),
        per_text(data == 10) / np.maximum(1, count),
        per_text(data >= 0xC0) / letters,
    ]
    return np.stack(columns, axis=1).astype(np.float64)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins (gain 0: none)."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    side = lambda a, b: a * a / (b + LEAF_WEIGHT)
    gains = side(g[:-1], w[:-1]) + side(g[-1] - g[:-1], w[-1] - w[:-1]) - side(g[-1], w[-1])
    best = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[best]), best + 1) if len(gains) and gains[best] > 1e-9 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree's leaves, spread over the bins of one feature."""
    gain, cut = _cut(gradient, weight) if depth else (0.0, 0)
    if not gain:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + LEAF_WEIGHT))
    return np.concatenate([shallow_tree(gradient[:cut], weight[:cut], depth - 1), shallow_tree(gradient[cut:], weight[cut:], depth - 1)])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that splits the first feature, then each side by the second."""
    best, values = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        halves, total = [], 0.0
        for part in (slice(0, cut), slice(cut, None)):
            g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
            leaf = shallow_tree(g, w, 1)
            total += float(leaf @ g)
            halves.append((part, leaf))
        if total > best:
            best = total
            for part, leaf in halves:
                values[part] = leaf
    return best, values


@dataclass
class AdditiveModel:
    """Log-odds as a sum of tables over binned features and pairs of features."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(features))))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on labels 0 and 1.  Without rows, every score is 0.5."""
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * features.shape[1], 0.0, [np.zeros(1)] * features.shape[1])
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins = model.bins(features)
    odds = np.full(len(labels), model.base)

    def sums(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return np.bincount(places, labels - chance, size), np.bincount(places, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = LEARNING_RATE * shallow_tree(*sums(bins[i], len(table)))
            table += step
            odds += step[bins[i]]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return pair_tree(*(x.reshape(shape) for x in sums(bins[i] * shape[1] + bins[j], shape[0] * shape[1])))

    gains = {pair: pair_step(*pair)[0] for pair in combinations(range(len(edges)), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = LEARNING_RATE * pair_step(i, j)[1]
            table += step
            odds += step[bins[i], bins[j]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> AdditiveModel:
    """Fit the model on the documents that `labels` (id, quality) marks 0 or 1.

    About `TRAINING_ROWS` of them are taken at most, those whose ids hash
    lowest; only their texts are measured.  An id with several labels counts as
    good if one of them is 1.
    """
    marks = labels.where("quality in (0, 1)").groupBy(F.col(f"`{id_column}`").alias("_id")).agg(F.max("quality").alias("_label"))
    wanted = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text_column}`").alias("_words"))
    marks = marks.join(wanted.select("_id"), "_id", "left_semi")
    # The share of all hashes that leaves so many rows; their ids and labels are few enough for every task.
    lowest = F.shiftrightunsigned(F.xxhash64("_id"), 32) < int(2**32 * min(1.0, TRAINING_ROWS / max(1, marks.count())))
    chosen = wanted.join(F.broadcast(marks.where(lowest)), "_id")
    measured = map_texts(chosen, ["_id", "_label"], "_words", "features array<double>", lambda texts: [list(text_features(texts))])
    # The order of rows must not change the sums.
    rows = sorted(measured.select("features", "_label").collect())
    return fit(np.array([row[0] for row in rows]).reshape(-1, len(FEATURES)), np.array([row[1] for row in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns `keep` of every document, with `score` (0 to 1) and `accepted`."""

    def score(texts: pa.Array) -> list[np.ndarray]:
        scores = model.score(text_features(texts))
        return [scores, scores >= ACCEPTED_SCORE]

    return map_texts(docs, keep, text_column, "score double, accepted boolean", score)
