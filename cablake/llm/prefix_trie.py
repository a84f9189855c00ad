"""A trie of conversations: every distinct beginning is a node with counts.

Each turn of a conversation extends a 128-bit digest of the turns before it, so
that equal beginnings have equal digests.  Subtrees of limited size are shards:
below every beginning that too many turns share, each continuation is a shard
of its own.  A task enumerates the distinct digests of its shards and gives
each a slot by a minimal perfect hash, which keeps the digests to verify what
it finds.  Counts lie in flat arrays by slot and are summed up through the
parents' slots from the deepest level to the top.  What the shards' top nodes
sum up to goes to the few shared beginnings above them, which are counted in
the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.llm.text import mixed, whole_groups
from cablake.session import scratch_dir

#: The digest of the beginning without turns, and that of its parent, which no node has.
ROOT, NOWHERE = bytes(16), b"\xff" * 16

# Rows that a task turns into one node table, if a shard has no more.
TABLE_ROWS = 1 << 17

_PREFIXES = "conv_id long, depth long, prefix binary, parent binary, n_chars long, rest long"
_NODES = "prefix binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class PrefixTrie(NamedTuple):
    """`nodes`, one row for each; `ends`, the node (prefix) where each conversation (conv_id) ends."""

    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """A minimal perfect hash from distinct 128-bit digests to the slots 0..n-1.

    On each level, digests that hash to a place of their own keep it and the
    others go on to the next level; a digest's slot is the rank of its place.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros_like(digests)
        used = 0
        while len(digests):
            place = self._place(digests, len(self.levels), 2 * len(digests))
            alone = np.bincount(place, minlength=2 * len(digests)) == 1
            rank = used + np.cumsum(alone) - 1
            self.levels.append((alone, rank))
            settled = alone[place]
            self.digests[rank[place[settled]]] = digests[settled]
            used += int(settled.sum())
            digests = digests[~settled]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, 0] + mixed(digests[:, 1] + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 if the table lacks it."""
        found = np.full(len(digests), -1)
        todo = np.arange(len(digests))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(digests[todo], level, len(alone))
            here = alone[place]
            found[todo[here]] = rank[place[here]]
            todo = todo[~here]
        wrong = found >= 0
        wrong[wrong] = (self.digests[found[wrong]] != digests[wrong]).any(axis=1)
        found[wrong] = -1
        return found


def _digests(column: pa.Array) -> np.ndarray:
    """16-byte values as rows of two numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _summed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of all rows of some shards, with what their subtrees add up to.

    A row stands for n_convs conversations that go through its prefix, and
    brings in what is already known of children that are not in the batch.
    """
    value = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    own = _digests(batch.column("prefix"))
    order = np.lexsort((own[:, 1], own[:, 0]))
    new = np.ones(len(own), dtype=bool)
    new[1:] = (own[order[1:]] != own[order[:-1]]).any(axis=1)
    one = order[new]  # a row of each node
    table = SlotTable(own[one])
    slot, at = table.slots(own), table.slots(own[one])
    size = len(one)

    def scattered(name: str) -> np.ndarray:
        sums = np.zeros(size, dtype=np.int64)
        np.add.at(sums, slot, value(name))
        return sums

    def of_node(values: np.ndarray) -> np.ndarray:
        placed = np.zeros(size, dtype=np.int64)
        placed[at] = values[one]
        return placed

    convs, children, leaves, saved = (scattered(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    first = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, value("conv_id"))
    depth, parent = of_node(value("depth")), of_node(table.slots(_digests(batch.column("parent"))))
    saved += (convs - 1) * of_node(value("n_chars"))
    inner = np.flatnonzero(parent >= 0)
    np.add.at(children, parent[inner], 1)
    leaves[children == 0] = 1
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    before = pa.array(np.where(parent >= 0, first[parent], 0), mask=parent < 0)
    row = np.zeros(size, dtype=np.int64)
    row[at] = one
    keys = [batch.column(name).take(pa.array(row)) for name in ("prefix", "parent")]
    return pa.RecordBatch.from_arrays([*keys, *map(pa.array, (depth, first)), before, *map(pa.array, (convs, children, leaves, saved))], names=[x.split()[0] for x in _NODES.split(", ")])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: the digest of the conversation up to it and before it, and how many turns follow, itself included."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    light = turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content"), F.length(text).cast("long").alias("n_chars"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    light = light.withColumn("depth", F.row_number().over(ordered).cast("long"))
    light = light.withColumn("rest", F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = ROOT
        for batch in batches:
            before, after = [], []
            for depth, content in zip(batch.column("depth").to_pylist(), batch.column("content").to_pylist(), strict=True):
                before.append(state if depth > 1 else ROOT)
                state = hashlib.blake2b(before[-1] + content, digest_size=16).digest()
                after.append(state)
            arrays = [batch.column("conv_id"), batch.column("depth"), pa.array(after, pa.binary()), pa.array(before, pa.binary()), batch.column("n_chars"), batch.column("rest")]
            yield pa.RecordBatch.from_arrays(arrays, names=[x.split()[0] for x in _PREFIXES.split(", ")])

    return light.sortWithinPartitions("conv_id", "depth").mapInArrow(chain, _PREFIXES)


def _node_rows(rows: DataFrame) -> DataFrame:
    """Add what `_summed` expects where it is not known yet."""
    for name, value in (("n_convs", 1), ("n_children", 0), ("n_leaves", 0), ("saved_tokens", 0)):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(value).cast("long"))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first; those with equal numbers by a
    digest of their content.  A null role or text is an empty one; a turn
    without conv_id belongs to no conversation and is left out.
    `conversations` (conv_id) may name conversations without turns, which end
    at the root.  Repeated rows are turns of their own.  Without conversations
    there are no nodes, not even a root.

    A node is named by conv_id, the smallest conversation that goes through it,
    and depth, its number of turns.  saved_tokens adds up, over the node's
    subtree, the code points of each node's last turn times the conversations
    beyond the first that share it: what a cache of prefixes saves.  Turns of
    one conversation are hashed in sequence; one shard holds at most four times
    the square root of the number of turns, if no single node has more.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(turns), "prefixes")
    limit = 4 * isqrt(prefixes.count()) + 4
    known = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    shared = prefixes.groupBy("prefix", "parent", "depth", "n_chars").agg(*known, F.sum("rest").alias("rows")).where(F.col("rows") > limit).drop("rows")
    shared = stored(shared, "shared")

    light = prefixes.join(shared.select("prefix"), "prefix", "left_anti")
    top = F.first("prefix").over(Window.partitionBy("conv_id").orderBy("depth"))
    shards = _node_rows(light.withColumn("shard", F.xxhash64(top))).repartition("shard").sortWithinPartitions("shard")
    summed = shards.mapInArrow(lambda batches: map(_summed, whole_groups(batches, "shard", TABLE_ROWS)), _NODES)
    below = stored(summed, "below")

    first_turns = prefixes.where("depth = 1").select("conv_id")
    everyone = first_turns if conversations is None else first_turns.union(conversations.select("conv_id")).distinct()
    root = everyone.agg(*known).where("n_convs > 0").select(F.lit(ROOT).alias("prefix"), F.lit(NOWHERE).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_chars"), "conv_id", "n_convs")
    tops = below.where("parent_conv_id is null")
    sums = tops.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    crown = shared.unionByName(root).join(sums, "prefix", "left").na.fill(0, ["n_children", "n_leaves", "saved_tokens"])
    crown = stored(crown.repartition(1).mapInArrow(lambda batches: map(_summed, whole_groups(batches, "depth", 1 << 62)), _NODES), "crown")

    above = crown.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above"))
    tops = tops.join(above, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")
    nodes = crown.unionByName(tops).unionByName(below.where("parent_conv_id is not null"))
    ends = prefixes.where("rest = 1").select("conv_id", "prefix")
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(first_turns.distinct(), "conv_id", "left_anti")
        ends = ends.union(silent.withColumn("prefix", F.lit(ROOT)))
    return PrefixTrie(nodes, ends)


def ending_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the SHA-256 of the ids of the conversations that end at each node.

    The ids are in ascending order, as decimals with commas between them.  They
    pass through the digest one by one, so that any number may end at a node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for prefix, conv in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if prefix == now:
                    state.update(b",%d" % conv)
                    continue
                if state:
                    done.append((now, state.hexdigest()))
                now, state = prefix, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], names=["prefix", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["prefix", "ends_sha256"])

    return ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id").mapInArrow(digest, "prefix binary, ends_sha256 string")
