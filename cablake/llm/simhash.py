"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Two fingerprints within `MAX_BITS` differing bits agree on at least two of six
blocks of bits.  Each pair of blocks sends a fingerprint to one group, so that
linked ones meet in a group; within it a binary trie is joined with itself:
pairs of nodes are followed down together, their differing bits are added up,
and a pair is dropped as soon as it has too many.  Links become connected
components, and a document's component is named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.components import connected_components, forest
from cablake.llm.text import join_grouped, map_texts, whole_groups
from cablake.session import checkpoint_root, scratch_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
# Fingerprints that one trie holds at least, if there are as many, and pairs of nodes followed at a time.
TRIE_ROWS = 200_000
FRONTIER = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_texts(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text's word shingles; 0 for a text without words."""
    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode().translate(_LOWER).split()
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        starts = np.concatenate([[0], ends + 1])
        width = min(shingle_words, len(words))
        places = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()) if words else ()
        own = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places]
        hashes.append(np.array(own, dtype="<u8"))
        counts.append(len(own))
    counts, bits = np.array(counts), np.concatenate([np.zeros(0, dtype="<u8"), *hashes])
    found = np.zeros(len(texts), dtype="<u8")
    filled = counts > 0
    if filled.any():
        flags = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(flags, firsts, axis=0, dtype=np.int32)
        found[filled] = np.packbits(2 * ones > counts[filled][:, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def trie_self_join(prints: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of the same group that differ in at most `max_bits` bits.

    `prints` is sorted within each group, and groups are contiguous: a trie
    node is then a range of places.  Pairs of nodes are followed depth first in
    blocks of `FRONTIER`, which bounds the memory.
    """
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    stack = [(0, np.stack([low, high, low, high, np.zeros_like(low)])[:, high - low > 1])]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(depth, part) for part in np.array_split(pairs, 1 + pairs.shape[1] // FRONTIER, axis=1)]
            continue
        a, a_end, b, b_end, errors = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            yield x[near], y[near]
            a, a_end, b, b_end, errors = pairs[:, ~single]
        if not len(a):
            continue
        if depth == 64:  # equal fingerprints of one group, or all bits compared
            for i in range(len(a)):
                x, y = np.meshgrid(np.arange(a[i], a_end[i]), np.arange(b[i], b_end[i]))
                yield x[x < y], y[x < y]
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum(prints >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)])
        split = lambda start, end: end - (ones[depth][end] - ones[depth][start])
        a_mid, b_mid, same = split(a, a_end), split(b, b_end), a == b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, errors]),
                np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~same],
            ],
            axis=1,
        )
        a, a_end, b, b_end, errors = children
        alone = (a == b) & (a_end - a < 2)
        stack.append((depth + 1, children[:, (a < a_end) & (b < b_end) & (errors <= max_bits) & ~alone]))


def _joined(pairs: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each of `size` places the smallest one that pairs reach, holding few pairs at a time."""
    root, held, count = np.arange(size), [], 0
    for pair in chain(pairs, [None]):
        if pair is not None:
            held.append(pair)
            count += len(pair[0])
        if held and (pair is None or count >= FRONTIER):
            left, right = (np.concatenate(side) for side in zip((np.arange(size), root), *held, strict=True))
            root, held, count = forest(left, right, size), [], 0
    return root


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "place", TRIE_ROWS):
            groups, prints = (np.asarray(batch.column(i)) for i in (0, 1))
            prints = prints.view(np.uint64)
            order = np.lexsort((prints, groups))
            groups, prints = groups[order], prints[order]
            root = _joined(trie_self_join(prints, groups, max_bits), len(prints))
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (linked, root[linked])], names=["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_bits` bits of each other.

    `prints` has one distinct fingerprint per row in the column `print`.  Of
    the pairs in a group only a spanning forest is returned, so that dense
    groups stay small.
    """
    if max_bits > len(BLOCK_BITS) - 2:
        raise ValueError(f"blocks are cut for at most {len(BLOCK_BITS) - 2} differing bits")
    masks, top = [], 64
    for bits in BLOCK_BITS:
        masks.append(((1 << bits) - 1) << (top - bits))
        top -= bits
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    # A place is the hash of two blocks' bits; should two places meet, the trie still compares all bits.
    places = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))]
    dealt = prints.select(F.explode(F.array(*places)).alias("place"), "print")
    return dealt.repartition("place").sortWithinPartitions("place").mapInArrow(_links(max_bits), "a long, b long")


def _fingerprints(docs: DataFrame, keep: list[str], text_column: str, shingle_words: int) -> DataFrame:
    return map_texts(docs, keep, text_column, "print long", lambda texts: [fingerprint_texts(texts.to_pylist(), shingle_words).view(np.int64)])


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, print, component_id) of every document.

    Texts without words, null ones too, have the fingerprint 0 and are linked
    like any others.  `component_id` is the smallest id among all documents
    that links reach, null only where all of them are null.
    """
    checkpoint_root(docs.sparkSession)
    prints = _fingerprints(docs, [id_column], text_column, shingle_words).checkpoint()
    roots = connected_components(near_links(prints.select("print").distinct(), max_bits))
    named = prints.join(roots, prints.print == roots.node, "left").select(f"`{id_column}`", "print", F.coalesce("root", "print").alias("_root"))
    smallest = named.groupBy("_root").agg(F.min(f"`{id_column}`").alias("component_id"))
    return join_grouped(named, smallest, "_root").select(f"`{id_column}`", "print", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of the documents that have the group's lowest fingerprint, the one with the
    smallest id stays.  The fingerprints are stored with the rows in the shared
    scratch folder, so that they are computed once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text_column}`").alias("_words"))
    prints, folder = _fingerprints(rows, ["row"], "_words", shingle_words), scratch_dir(docs.sparkSession, "fingerprints")
    prints.write.parquet(folder)
    prints = docs.sparkSession.read.schema(prints.schema).parquet(folder)
    others = connected_components(near_links(prints.select("print").distinct(), max_bits)).select(F.col("node").alias("print"))
    own_id = F.col("row").getField(id_column)
    order = F.struct(own_id.isNull(), own_id, F.xxhash64(F.col("row").getField(text_column)))
    first = prints.groupBy("print").agg(F.min_by("row", order).alias("row"))
    return first.join(others, "print", "left_anti").select("row.*")
