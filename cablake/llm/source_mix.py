"""Mix documents of several sources to target weights, as blocks of words.

The words of each source, its documents in a fixed pseudorandom order, are
packed into blocks of one length; the last block of a source may be shorter.
The mix is a number of shards, each with the same number of slots for blocks.
Every shard draws from a multinomial how many of its slots each source gets.
The slots of a source go through its blocks in a pseudorandom order, a new one
for each pass, and blocks and slots meet in a join on the block's number.

Independent draws miss the targets by chance, so the slots that a source drew
beyond its target go to sources that drew too few.  Every source then gives the
mix as many words as its target says, rounded to a whole number.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.llm.text import mixed
from cablake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

BLOCK_WORDS = 1024
SHARD_SLOTS = 1 << 16


def target_words(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """How many words of each source the mix takes: `share` of all words, by weight.

    No source gives more than `most` times its size; what it can't give is
    shared by the others.  Sources without a weight give nothing.
    """
    left = Fraction(share) * sum(sizes.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    active = {source: Fraction(weights.get(source, 0)) for source in sizes if weights.get(source, 0) > 0}
    while active:
        unit = left / sum(active.values())
        full = [source for source, weight in active.items() if unit * weight >= Fraction(most) * sizes[source]]
        if not full:
            targets |= {source: unit * weight for source, weight in active.items()}
            break
        for source in full:
            targets[source] = Fraction(most) * sizes[source]
            left -= targets[source]
            del active[source]
    return {source: float(words) for source, words in targets.items()}


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 at `index`, another one for each key.

    Four Feistel rounds permute the next power of four; numbers that leave the
    range go through them again until they are back in it.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    place, key = index.astype(np.uint64), np.broadcast_to(key, index.shape).astype(np.uint64)
    todo = np.arange(len(place))
    while len(todo):
        left, right = place[todo] >> half, place[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mixed(right + (key[todo] << np.uint64(3)) + np.uint64(turn + 1)) & low)
        place[todo] = (left << half) | right
        todo = todo[place[todo] >= size]
    return place.astype(np.int64)


@dataclass
class Budget:
    """What the mix takes of each source, as arrays by the source's number."""

    size: np.ndarray
    words: np.ndarray
    block: int

    def __post_init__(self) -> None:
        safe = np.maximum(self.size, 1)
        self.whole = self.size // self.block
        self.blocks = -(-self.size // self.block)
        self.slots = self.words // safe * self.blocks + -(-(self.words % safe) // self.block)

    def chances(self) -> np.ndarray:
        return self.slots / max(1, self.slots.sum())

    def block_of(self, source: int, slot: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The block that each slot of a source holds, and how many of its words."""
        turn, place = np.divmod(slot, self.blocks[source])
        block = place.copy()
        inside = place < self.whole[source]
        block[inside] = permuted(place[inside], int(self.whole[source]), (turn[inside] << 20) + (seed << 40) + source)
        before = place * self.block
        left = np.minimum(self.size[source] - before, self.words[source] - turn * self.size[source] - before)
        return block, np.minimum(left, self.block)


def _draws(spark: SparkSession, budget: Budget, shard_slots: int, seed: int) -> DataFrame:
    """(shard, source, drawn, place): slots that each source drew in each shard, and the first one's place there."""
    total, chances = int(budget.slots.sum()), budget.chances()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = np.random.default_rng([seed, shard]).multinomial(min(shard_slots, total - shard * shard_slots), chances)
                source = np.flatnonzero(counts)
                place = (np.cumsum(counts) - counts)[source]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(source), shard), source, counts[source], place)], names=["shard", "source", "drawn", "place"])

    return spark.range(-(-total // shard_slots)).mapInArrow(draw, "shard long, source long, drawn long, place long")


def draw_slots(spark: SparkSession, budget: Budget, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """(shard, place, source, block, words) of every slot of the mix.

    `source` is the source's number in `budget`; the slot takes the first
    `words` words of the block.
    """
    draws = _draws(spark, budget, shard_slots, seed)
    drawn = np.zeros(len(budget.size), dtype=np.int64)
    for row in draws.groupBy("source").agg(F.sum("drawn").alias("drawn")).collect():  # one row for each source
        drawn[row["source"]] = row["drawn"]
    surplus, lack = np.maximum(drawn - budget.slots, 0), np.maximum(budget.slots - drawn, 0)
    surplus_before, lack_end = np.cumsum(surplus) - surplus, np.cumsum(lack)
    total = int(budget.slots.sum())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number, slot = row["source"], np.arange(row["before"], row["before"] + row["drawn"])
                place = permuted(row["place"] + np.arange(row["drawn"]), min(shard_slots, total - row["shard"] * shard_slots), np.int64(row["shard"]))
                source = np.full(len(slot), number)
                over = slot >= budget.slots[number]
                rank = slot[over] - budget.slots[number] + surplus_before[number]
                source[over] = np.searchsorted(lack_end, rank, side="right")
                slot[over] = rank - (lack_end - lack)[source[over]] + drawn[source[over]]
                for each in np.unique(source):
                    of = source == each
                    block, words = budget.block_of(each, slot[of], seed)
                    arrays = (np.full(len(block), row["shard"]), place[of], source[of], block, words)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["shard", "place", "source", "block", "words"])

    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counted = draws.withColumn("before", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
    # Few rows become many, so their number rather than their size tells how to spread them.
    return counted.repartition(1 + total // (4 * shard_slots), "shard").mapInArrow(fill, "shard long, place long, source long, block long, words long")


def _placed(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> tuple[DataFrame, dict[str | None, int]]:
    """Every document with the place of its first word among the words of its source, and each source's size.

    Documents are dealt to as many buckets as a bucket has documents, so that
    neither the sums within a bucket nor those over buckets grow large.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_column}`")
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source_column}`").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text).alias("content"),
    ).checkpoint()
    order = F.xxhash64("id", "content")
    sized = sized.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(isqrt(sized.count()) + 1)))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy(F.col("source").alias("of"), F.col("bucket").alias("part")).agg(F.sum("size").alias("words"))
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).checkpoint()
    sizes = {row["of"]: row["words"] for row in parts.groupBy("of").agg(F.sum("words").alias("words")).collect()}  # one row for each source
    within = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = within.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
    return placed.select("row", "id", "content", "source", "size", (F.col("before") + F.col("within")).alias("start")), sizes


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Which words of which document stand where in the mix.

    The mix has `share` times as many words as all documents, taken from the
    sources by their `weights`; see `target_words`.  One row for each use of a
    piece of a document: row (a number for each row of `docs`), id, content (a
    hash of the text), source, size (words of the document), source_size,
    target, shard, place (the slot), at (the piece's first word in the block),
    first (the same word in the document) and taken (words).  A piece that the
    mix leaves out has one row with taken = 0 and no slot, and so has a
    document without words.

    The same documents give the same mix on every run, in whatever order they
    are read.  A null text has no words, a null source is a source of its own,
    repeated rows are documents of their own, and an empty table gives no rows.
    The driver holds a few numbers for each source.
    """
    spark = docs.sparkSession
    placed, sizes = _placed(docs, id_column, source_column, text_column)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = target_words(sizes, weights, share, most)
    budget = Budget(np.array([sizes[x] for x in names], dtype=np.int64), np.array([round(targets[x]) for x in names], dtype=np.int64), block_words)
    table = spark.createDataFrame([(x, i, sizes[x], targets[x]) for i, x in enumerate(names)], "name string, number long, source_size long, target double")
    numbered = placed.join(table, F.col("source").eqNullSafe(F.col("name")))

    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), last))
    pieces = numbered.withColumn("block", F.explode_outer(blocks)).withColumn("from", F.greatest("start", F.col("block") * block_words))
    pieces = pieces.withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words))

    slots = draw_slots(spark, budget, shard_slots, seed).withColumnsRenamed({"source": "number", "words": "filled"})
    at = F.col("from") - F.col("block") * block_words
    end = F.least(F.col("to") - F.col("block") * block_words, F.coalesce("filled", F.lit(0)))
    taken = F.greatest(end - F.coalesce(at, F.lit(0)), F.lit(0))
    return pieces.join(slots, ["number", "block"], "left").select(
        "row", "id", "content", "source", "size", "source_size", "target", "shard", "place", at.alias("at"), (F.col("from") - F.col("start")).alias("first"), taken.alias("taken")
    )


def mixed_texts(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(shard, place, text) of every slot of a mix of `docs`, words joined by one space."""
    texts = docs.select(F.col(f"`{id_column}`").alias("of"), F.xxhash64(f"`{text_column}`").alias("hash"), F.col(f"`{text_column}`").alias("text"))
    uses = mix.where("taken > 0").groupBy("id", "content").agg(F.collect_list(F.struct("shard", "place", "at", "first", "taken")).alias("uses"))
    found = texts.dropDuplicates(["of", "hash"]).join(uses, F.col("of").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("content")))
    found = found.select("uses", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    cut = lambda use: F.struct(
        use["shard"].alias("shard"), use["place"].alias("place"), use["at"].alias("at"),
        F.array_join(F.slice("words", use["first"].cast("int") + 1, use["taken"].cast("int")), " ").alias("text"),
    )
    pieces = found.select(F.explode(F.transform("uses", cut)).alias("piece")).select("piece.*")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ")
    return pieces.groupBy("shard", "place").agg(joined.alias("text"))
