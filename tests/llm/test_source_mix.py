"""Mixing sources: targets, permutations, and the words that reach the mix."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cablake.llm.source_mix import mix_sources, mixed_texts, permuted, target_words
from tests.llm.rows import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WEIGHTS = {"a": 5, "b": 2, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    """Three sources, one of them null, with odd texts, repeated rows and columns that clash with the operator's."""
    rows = [(i % 40, text, ("a", "b", None, "a", "b")[i % 5], i, "x") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows + rows[:10], "doc_id long, text string, source string, size int, block string").repartition(3).cache()


def test_targets_stop_at_twice_the_size():
    assert target_words({"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == {"a": 200.0, "b": pytest.approx(500 / 3), "c": pytest.approx(250 / 3)}
    assert target_words({"a": 10, "b": 1000, "c": 0}, {"a": 100, "b": 1, "c": 1}, share=1.0) == {"a": 20.0, "b": 990.0, "c": 0.0}
    assert target_words({"a": 10, "b": 10}, {"a": 1}) == {"a": 20.0, "b": 0.0}
    assert target_words({}, {}) == {}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutations_use_every_index_once(size):
    found = permuted(np.arange(size), size, np.int64(7))
    assert sorted(found.tolist()) == list(range(size))
    if size > 100:
        assert (found != permuted(np.arange(size), size, np.int64(8))).any()


@pytest.mark.parametrize(("block", "slots"), [(16, 50), (1024, 4)])
def test_each_source_gives_its_target(docs, block, slots):
    mix = mix_sources(docs, WEIGHTS, block_words=block, shard_slots=slots).collect()
    sizes, taken, of_row = Counter(), Counter(), defaultdict(int)
    for row in docs.collect():
        sizes[row.source] += len(WORD.findall(row.text or ""))
    size = {row.row: (row.size, row.source) for row in mix}
    for row in mix:
        taken[row.source] += row.taken
        of_row[row.row] += row.taken
        assert row.source_size == sizes[row.source]
    assert len(size) == docs.count()
    targets = target_words(sizes, WEIGHTS)
    assert {source: round(words) for source, words in targets.items()} == dict(taken)
    assert all(words <= 2 * size[row][0] for row, words in of_row.items())
    used = [(row.shard, row.place) for row in mix if row.taken]
    assert max(place for _, place in used) < slots


def test_runs_agree_whatever_the_order_of_rows(docs):
    drawn = lambda rows: sorted((str(r.id), r.content, r.shard or 0, r.place or 0, r.at or 0, r.taken) for r in mix_sources(rows, WEIGHTS, block_words=16, shard_slots=50).collect())
    assert drawn(docs) == drawn(docs.repartition(7, "text"))


def test_texts_of_the_mix_come_from_the_documents(docs):
    mix = mix_sources(docs, WEIGHTS, block_words=16, shard_slots=50)
    blocks = {(row.shard, row.place): row.text.split(" ") for row in mixed_texts(docs, mix).collect()}
    rows = mix.where("taken > 0").collect()
    words = {(row.doc_id, len(found), found[0]): found for row in docs.collect() if (found := WORD.findall(row.text or ""))}
    assert sum(map(len, blocks.values())) == sum(row.taken for row in rows)
    assert max(map(len, blocks.values())) == 16
    for row in rows:
        piece = blocks[row.shard, row.place][row["at"] : row["at"] + row.taken]
        assert any(piece == found[row["first"] : row["first"] + row.taken] for (doc, size, _), found in words.items() if (doc, size) == (row.id, row.size))


def test_empty_tables_and_empty_texts(spark, docs):
    assert mix_sources(docs.limit(0), WEIGHTS).collect() == []
    silent = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, " ", None)], "doc_id long, text string, source string")
    assert [(row.size, row.target, row.taken) for row in mix_sources(silent, WEIGHTS).collect()] == [(0, 0.0, 0)] * 3
