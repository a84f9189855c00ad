"""Benchmark decontamination: find benchmark passages in documents and cut them out.

A benchmark item is searched by all its windows of ten words, a shorter item
as a whole.  Tasks index the documents that they read: an FM-index for each
shard finds all phrases by backward search and gives their places, which are
merged into spans.  Only stretches of words that occur in the benchmark are
indexed, as no phrase can reach beyond them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cablake.llm.fm_index import FMIndex
from cablake.llm.text import TEXT, pieces, small_batches

WINDOW = 10
# Benchmark text that a task holds at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case: runs of letters, digits and all that is not ASCII."""
    return (text or "").encode().translate(_PLAIN).split()


class Phrases:
    """The distinct windows of some benchmark items, and the items that have each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in plain_words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + window]), set()).add(item)
        self.lengths = np.array([len(phrase) for phrase in owners], dtype=np.int64)
        self.words = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in enumerate(owners):
            self.words[row, window - len(phrase) :] = phrase
        self.items = [sorted(names) for names in owners.values()]

    def find(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """For each text: its number of words, which of them are hit, and the items found."""
        shortest = int(self.lengths.min()) if len(self.lengths) else 0
        found, symbols, places, owners = [], [], [], []
        for row, text in enumerate(texts):
            words = plain_words(text)
            found.append((len(words), np.zeros(len(words), dtype=bool), set()))
            if not shortest or len(words) < shortest:
                continue
            ids = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
            starts, ends = edges[::2], edges[1::2]
            long = ends - starts >= shortest
            keep = np.zeros(len(words) + 1, dtype=np.int32)
            keep[starts[long]] += 1
            keep[ends[long]] -= 1
            kept = np.flatnonzero((np.cumsum(keep) > 0) | (keep < 0))  # with the place after each stretch, for its 0
            symbols.append(np.append(ids, 0)[kept])
            places.append(kept)
            owners.append(np.full(len(kept), row))
        if not sum(map(len, symbols)):
            return found
        place, owner = np.concatenate(places), np.concatenate(owners)
        phrase, position = FMIndex(np.concatenate(symbols), len(self.numbers)).search(self.words, self.lengths)
        for p, at in zip(phrase.tolist(), position.tolist(), strict=True):
            _, hit, items = found[owner[at]]
            hit[place[at] : place[at] + self.lengths[p]] = True
            items.update(self.items[p])
        return found


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about `BLOCK_BYTES`."""
    items = benchmark.select(F.coalesce(F.col(f"`{item_column}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{text_column}`").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for block in range(count):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()]


def cut_spans(text: str, spans: list[dict[str, int]]) -> str:
    """A text without the words of some spans, and without what stands between them."""
    words = [match.span() for match in _WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*parts, text[at:]])


def find_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """(row, text, n_words, spans, items, cut) for every document, `row` holding all its columns.

    `spans` are the [start, end) word places that benchmark phrases cover,
    merged; `items` are the ids, as strings, of the items that they come from;
    `cut` is the text without those spans, null where there are none.
    Null texts have no words, null items are not searched.  Documents are read
    once for each block of the benchmark, without a shuffle.
    """
    small_batches(docs)
    found = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{text_column}`").alias(TEXT),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.lit(None).cast("string").alias("cut"),
    )
    schema: StructType = found.schema
    for items in _blocks(benchmark, item_column, "text"):
        phrases = Phrases(items, window)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, TEXT, SHARD_BYTES):
                    spans, names, counts, left = [], [], [], []
                    texts = piece.column(TEXT).to_pylist()
                    before = zip(piece.column("spans").to_pylist(), piece.column("items").to_pylist(), strict=True)
                    for (count, hit, items), (old, known) in zip(phrases.find(texts), before, strict=True):
                        for span in old:
                            hit[span["start"] : span["end"]] = True
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist() if hit.any() else []
                        counts.append(count)
                        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                        names.append(sorted(items.union(known)))
                        left.append(cut_spans(texts[len(left)], spans[-1]) if edges else None)
                    new = [pa.array(values, piece.schema.field(name).type) for name, values in (("n_words", counts), ("spans", spans), ("items", names), ("cut", left))]
                    yield pa.RecordBatch.from_arrays([*piece.columns[:2], *new], names=piece.schema.names)

        found = found.mapInArrow(search, schema)
    return found.withColumnRenamed(TEXT, "text")
