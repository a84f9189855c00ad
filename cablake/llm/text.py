"""Words of a whole Arrow batch of texts as flat numpy arrays.

Tasks that look at every word of every text work on the bytes of a batch at
once instead of text by text: `split_words` finds the words of all texts,
`word_hashes` and `run_hashes` give each word, or each run of consecutive
words, a 64-bit hash that is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TEXT = "_text_of_row"

# Text bytes that are turned into arrays at once; the arrays of one piece take
# some 60 times as much memory.
PIECE_BYTES = 1 << 19

# Rows and bytes of texts that Spark hands to Python at once.
BATCH_ROWS = 500
BATCH_BYTES = 4 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20160101).integers(1, 2**63, 256, dtype=np.uint64)


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes of text, or with one text."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def byte_mask(values: bytes) -> np.ndarray:
    """A table that is True at the given byte values."""
    mask = np.zeros(256, dtype=bool)
    mask[list(values)] = True
    return mask


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of several texts: byte range [start, end) and row of each, and each row's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> Words:
    """Maximal runs of bytes of one kind, `kinds` giving each byte's kind (0: between words).

    A word never spans two texts.
    """
    kind = kinds[data].astype(np.uint8)
    change = np.ones(len(kind) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0 if len(kind) else np.zeros(0, dtype=bool)
    start, end = edges[:-1][inside], edges[1:][inside]
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, start, end, row, first)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = pow(base, -1, 1 << 64)
    powers = []
    for value in (base, inverse):
        steps = np.full(size, value, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return powers[0], powers[1]


def powers(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(int(base), 1 << max(10, (size - 1).bit_length()))
    return up[:size], down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    up, down = powers(_BASE, len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * up[:-1], out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * down[words.start])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive hashes (empty if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(_RUN_BASE, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[:count])


def within_row(words: Words, length: int) -> np.ndarray:
    """Whether the run of `length` words from each word stays in one text (as long as `run_hashes`)."""
    count = len(words.row) - length + 1
    return words.row[length - 1 :] == words.row[:count] if count > 0 else np.zeros(0, dtype=bool)


def small_batches(docs: DataFrame) -> None:
    """Let Spark hand texts to Python in small batches: texts can be long, and both sides hold a batch."""
    for limit, value in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        docs.sparkSession.conf.set(f"spark.sql.execution.arrow.{limit}", str(value))


def map_texts(docs: DataFrame, keep: list[str], text: str, added: str, function: Callable[[pa.Array], list], limit: int = PIECE_BYTES) -> DataFrame:
    """The columns `keep` of `docs` with columns that `function` makes from a piece of texts.

    `added` declares the new columns as a Spark schema string; `function` gets
    the texts of one piece, of `limit` bytes or one text, and returns one array
    for each of them.
    """
    small_batches(docs)
    kept = [StructField(name, docs.schema[name].dataType) for name in keep]
    schema = StructType([*kept, *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, TEXT, limit):
                arrays = [pa.array(values) for values in function(piece.column(TEXT))]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *arrays], names=schema.names)

    return docs.select(*[F.col(f"`{name}`") for name in keep], F.col(f"`{text}`").alias(TEXT)).mapInArrow(run, schema)


def join_grouped(rows: DataFrame, grouped: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join `rows` with an aggregate that has one row for each value of the long column `key`.

    Any share of the rows may have the same key.  Adaptive execution splits
    such a key only if both sides are shuffled for the join, and an aggregate
    already lies where its key puts it; so the join is on the key's complement.
    """
    place = F.bitwise_not(F.col(key))
    return rows.withColumn("_place", place).join(grouped.withColumn("_place", place).drop(key), "_place", how).drop("_place")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of at least `rows` rows that never cut a run of equal keys.

    The input is sorted by `key`; a run of equal keys is held in memory.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) < rows:
            continue
        whole = pa.concat_batches(held)
        keys = whole.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(np.append(keys[1:] != keys[:-1], False))[-1:].sum() + 1) if keys[0] != keys[-1] else 0
        if cut:
            yield whole.slice(0, cut)
        held = [whole.slice(cut)]
    if held:
        yield pa.concat_batches(held)
