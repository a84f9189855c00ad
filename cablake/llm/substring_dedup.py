"""Substring dedup: remove passages whose words also stand elsewhere in the corpus.

Repeats are the deep inner nodes of a suffix tree over all texts.  That tree is
cut by prefixes into subtrees that fit a task.  So that not every word has to
travel with its context, each window of `WINDOW` words belongs to one of its
own runs of `PREFIX_WORDS` words, the one with the lowest hash: equal windows
then share that prefix, and the prefix decides which subtree they go to.

1. Prefixes that occur once cannot lead to a repeat and are left out.
2. A prefix takes along the words around it, and a task builds the subtree of
   all suffixes it gets.  Inner nodes at least `WINDOW` words deep are repeats,
   as long as the node is deep.
3. A prefix with more than `SUBTREE_ROWS` occurrences would make a subtree too
   large for a task.  It is lengthened to the whole window, which is a deep node
   by itself once it occurs twice.  Those windows are counted by partial
   aggregation, so that a passage of all documents never meets in one task.

A text counts its equal prefixes, and its equal windows, before it is compared
with others: one word or line repeated all through a text gives a single row.

Texts are known by a 64-bit hash; among 50 billion texts some 70 pairs may
share one and would then also lose each other's repeats.  Words of a subtree are
known by 32 bits of their hash: of four billion pairs of windows that differ in
a single word, one counts as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cablake.llm.text import TEXT, WHITE_SPACE, Words, byte_mask, join_grouped, map_texts, pieces, run_hashes, split_words, text_bytes, whole_groups, within_row, word_hashes

WINDOW = 35
PREFIX_WORDS = 8
# Occurrences of prefixes whose subtrees a task builds at once, in some 150 MB.
SUBTREE_ROWS = 20_000

_WORD = (~byte_mask(WHITE_SPACE)).astype(np.uint8)
_PLACE_BITS = np.uint64(26)


def _windows(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words and their hashes, the starts of all windows, and the place of each window's prefix."""
    words = split_words(*text_bytes(texts), _WORD)
    hashes = word_hashes(words)
    starts = np.flatnonzero(within_row(words, window))
    if not len(starts):
        return words, hashes, starts, starts
    runs = run_hashes(hashes, PREFIX_WORDS)
    # The lowest hash wins, among equals the first: the place stands in the low bits.
    lowest = (runs >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(runs), dtype=np.uint64)
    span, width = window - PREFIX_WORDS + 1, 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    return words, hashes, starts, (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _changes(*values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins, or of equal tuples of several arrays."""
    if not len(values[0]):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in values], axis=0)]))


def _window_prefixes(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    return run_hashes(hashes, PREFIX_WORDS)[places].view(np.int64) if len(places) else places


def _prefixes(window: int):
    """For each text the different hashes of its windows' prefixes, and at how many places each stands."""

    def find(texts: pa.Array) -> list[list]:
        words, hashes, _, places = _windows(texts, window)
        places = places[_changes(places)]
        prefixes, row = _window_prefixes(hashes, places), words.row[places]
        order = np.lexsort((prefixes, row))
        first = _changes(row[order], prefixes[order])
        ends = pa.array(np.searchsorted(row[order][first], np.arange(len(texts) + 1)).astype(np.int32))
        times = np.diff(np.append(first, len(order)))
        return [pa.ListArray.from_arrays(ends, pa.array(prefixes[order][first])), pa.ListArray.from_arrays(ends, pa.array(times))]

    return find


def _marked_windows(batches: Iterator[pa.RecordBatch], window: int, marks: str) -> Iterator[tuple]:
    """Pieces of the texts, with their words and the windows whose prefix is in the column `marks`.

    A prefix is marked in all texts that have it, so those of a piece are looked up together.
    Copies of one text in a batch are looked at once; the piece has their number in `copies`.
    """
    for whole in batches:
        batch = whole.select(["key", marks, TEXT])
        _, first, copies = np.unique(np.asarray(batch.column("key")), return_index=True, return_counts=True)
        once = pa.RecordBatch.from_arrays([*batch.take(pa.array(first)).columns, pa.array(copies)], names=[*batch.schema.names, "copies"])
        for piece in pieces(once, TEXT):
            words, hashes, starts, places = _windows(piece.column(TEXT), window)
            own = np.isin(_window_prefixes(hashes, places), np.asarray(piece.column(marks).flatten()))
            if own.any():
                yield piece, words, hashes, starts[own], places[own]


def _located(piece: pa.RecordBatch, words: Words, at: np.ndarray) -> list[pa.Array]:
    """Key, place within the text and number of copies of the words `at`."""
    row = words.row[at]
    return [pa.array(x) for x in (np.asarray(piece.column("key"))[row], (at - words.first[row]).astype(np.int32), np.asarray(piece.column("copies"))[row])]


def _suffixes(window: int):
    """Each marked prefix with the words of all windows that belong to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words, hashes, starts, places in _marked_windows(batches, window, "in_trees"):
            first = _changes(places)
            begins, ends = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window
            symbols = np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype("<u4").tobytes()
            around = [symbols[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            prefixes = _window_prefixes(hashes, places[first])
            yield pa.RecordBatch.from_arrays([pa.array(prefixes), *_located(piece, words, begins), pa.array(around, pa.binary())], names=["prefix", "key", "start", "copies", "words"])

    return run


def _whole_windows(window: int):
    """The different windows of each text that belong to marked prefixes, each known by its hash, with all their spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words, hashes, starts, _ in _marked_windows(batches, window, "too_large"):
            nodes = run_hashes(hashes, window)[starts].view(np.int64)
            order = np.lexsort((starts, nodes, words.row[starts]))
            nodes, starts = nodes[order], starts[order]
            first = _changes(words.row[starts], nodes)
            key, _, copies = _located(piece, words, starts[first])
            begin = _located(piece, words, starts)[1]
            spans = pa.StructArray.from_arrays([begin, pc.add(begin, pa.scalar(window, pa.int32()))], names=["start", "end"])
            ends = np.append(first, len(starts))
            places = np.asarray(copies) * np.diff(ends)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[first]), key, pa.array(places), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans)], names=["node", "key", "places", "spans"])

    return run


def deepest_nodes(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Depth of the deepest inner node above each suffix in a suffix tree of those at `starts`.

    The tree is kept as the sorted suffixes and the number of symbols that
    neighbours share: an inner node is a run of suffixes that share its depth.
    A 0 ends a text and is different from every other 0.
    """
    zeros = symbols == 0
    rank = np.unique(np.where(zeros, np.cumsum(zeros) - 1, zeros.sum() + symbols.astype(np.int64)), return_inverse=True)[1]
    # Ranks by the first 1, 2, 4, ... symbols, until no two suffixes are equal.
    ranks = [rank.astype(np.int32)]
    while rank.max(initial=0) + 1 < len(rank):
        step = 1 << (len(ranks) - 1)
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        ranks.append(rank.astype(np.int32))
    order = np.argsort(rank[starts])
    left, right = starts[order[:-1]], starts[order[1:]]
    shared = np.zeros(len(left), dtype=np.int64)
    for power in reversed(range(len(ranks))):
        shared += (ranks[power][left + shared] == ranks[power][right + shared]).astype(np.int64) << power
    depths = np.zeros(len(starts), dtype=np.int64)
    depths[order[:-1]] = shared
    depths[order[1:]] = np.maximum(depths[order[1:]], shared)
    return depths


def _repeats(window: int):
    """Maximal repeats of at least `window` words, from the suffixes of whole prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "prefix", SUBTREE_ROWS):
            key, start, copies = (np.asarray(batch.column(name)) for name in ("key", "start", "copies"))
            texts = batch.column("words").to_pylist()
            symbols = np.frombuffer(b"".join(text + b"\0\0\0\0" for text in texts), dtype="<u4")
            sizes = np.array([len(text) // 4 for text in texts])
            counts = sizes - window + 1  # suffixes of each text that are long enough
            owner = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            depth = deepest_nodes(symbols, (np.cumsum(sizes + 1) - sizes - 1)[owner] + place)
            depth = np.where(copies[owner] > 1, sizes[owner] - place, depth)
            end = np.where(depth >= window, place + depth, 0)
            # A repeat that goes on to the left is part of the one found there.
            before = np.concatenate([[0], end[:-1]]) * (place > 0)
            found = np.flatnonzero(end > before)
            base = start[owner[found]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[owner[found]], base + place[found].astype(np.int32), base + end[found].astype(np.int32))], names=["key", "start", "end"])

    return run


def remove_repeats(docs: DataFrame, text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """(row, n_words, n_removed, kept) for every document, `row` holding all its columns.

    A word is removed if it lies in a window of `window` words that also starts
    anywhere else, in the same document too; all copies go.  `kept` is the text
    without those words and without the white space after them, unchanged
    where nothing is removed, and null for a null text.  Repeated rows count as
    different documents; an empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(f"`{text_column}`")).alias("key"))
    # Whole rows go through every join and into Python, so that texts are shuffled once for all of them.
    text = F.col("row").getField(text_column)

    listed = map_texts(keyed.withColumn(TEXT, text), ["key"], TEXT, "prefixes array<long>, times array<long>", _prefixes(window))
    prefixes = listed.select("key", F.explode(F.arrays_zip("prefixes", "times")).alias("x")).select("key", F.col("x.prefixes").alias("prefix"), "x.times")
    counts = prefixes.groupBy("prefix").agg(F.sum("times").alias("count")).where("count > 1")
    fits = F.col("count") <= SUBTREE_ROWS
    marks = [F.collect_set(F.when(kind, F.col("prefix"))).alias(name) for name, kind in (("in_trees", fits), ("too_large", ~fits))]
    repeated = join_grouped(prefixes.select("key", "prefix"), counts, "prefix").groupBy("key").agg(*marks)
    marked = join_grouped(keyed, repeated, "key").withColumn(TEXT, text)
    suffixes = marked.mapInArrow(_suffixes(window), "prefix long, key long, start int, copies long, words binary")
    in_trees = suffixes.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_repeats(window), "key long, start int, end int")
    # The condition needs both sides of the join, so that both uses share their shuffles.
    large = marked.where(F.when(F.col(TEXT).isNotNull(), F.size("too_large") > 0))
    windows = large.mapInArrow(_whole_windows(window), "node long, key long, places long, spans array<struct<start: int, end: int>>")
    common = windows.groupBy("node").agg(F.sum("places").alias("all_places")).where("all_places > 1")
    spans = in_trees.select("key", F.array(F.struct("start", "end")).alias("spans")).union(join_grouped(windows, common, "node").select("key", "spans"))
    spans = spans.groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans"))

    schema = StructType([keyed.schema["row"], *StructType.fromDDL("n_words long, n_removed long, kept string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, TEXT):
                data, bounds = text_bytes(piece.column(TEXT))
                words = split_words(data, bounds, _WORD)
                spans, texts = piece.column("spans"), piece.column(TEXT).to_pylist()
                removed = np.zeros(len(texts), dtype=np.int64)
                for row in np.flatnonzero(np.asarray(spans.is_valid().to_numpy(zero_copy_only=False))).tolist():
                    own = slice(words.first[row], words.first[row + 1])
                    edges = np.zeros(own.stop - own.start + 1, dtype=np.int64)
                    flat = spans[row].values
                    np.add.at(edges, np.asarray(flat.field(0)), 1)
                    np.add.at(edges, np.asarray(flat.field(1)), -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    removed[row] = gone.sum()
                    texts[row] = _without(texts[row].encode(), words.start[own] - bounds[row], gone).decode()
                yield pa.RecordBatch.from_arrays([piece.column("row"), *map(pa.array, (words.per_row.astype(np.int64), removed)), pa.array(texts, pa.string())], names=schema.names)

    return join_grouped(keyed, spans, "key", "left").withColumn(TEXT, text).mapInArrow(cut, schema)


def _without(data: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """A text without some words; a word takes along the white space up to the next."""
    bounds = np.append(starts, len(data))
    changes = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    kept = b"".join(data[bounds[a] : bounds[b]] for a, b in changes.reshape(-1, 2))
    return data[: bounds[0]] + kept if not gone[0] else kept
