"""The trie of conversations against nested dictionaries.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from cablake.llm.prefix_trie import SlotTable, ending_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, prefix string"


def made_up_turns(seed: int = 3) -> list[tuple]:
    """Conversations that share beginnings: a very common one, nulls, equal turn numbers and a long one."""
    draw, rows = random.Random(seed), []
    for conv in range(150):
        for turn in range(draw.randint(1, 7)):
            text = draw.choice(["hi", "hi", "no", "", None, "ß\U0001f600"]) if turn or conv % 3 else "hello"
            rows.append((conv, None if turn == 0 and conv % 5 == 0 else turn, draw.choice(["user", None]) if turn else "user", text, "x"))
    rows += [(500, turn, "user", "again " * (turn % 50), "x") for turn in range(400)]
    return rows + [(501, 4, "user", "same", "x"), (501, 4, "user", "same", "x")]


def plain_trie(rows: list[tuple], silent: tuple[int, ...] = ()) -> dict:
    talks, members, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    for conv in {*talks, *silent}:
        path = tuple(x[1:] for x in sorted(talks[conv], key=lambda x: x[0]))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    sums, children = {}, defaultdict(list)
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = [sums[x] for x in children[path]]
        sums[path] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
        if path:
            children[path[:-1]].append(path)
    return {
        (min(members[path]), len(path)): (min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), *sums[path], ",".join(map(str, sorted(ends[path]))))
        for path in members
    }


def found_trie(trie) -> dict:
    rows = trie.nodes.join(ending_digests(trie.ends), "prefix", "left").collect()
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}


def hashed(trie: dict) -> dict:
    return {key: (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else None) for key, row in trie.items()}


def test_nodes_match_nested_dictionaries(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    assert found_trie(prefix_trie(turns)) == hashed(plain_trie(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    rows = made_up_turns()[:40]
    everyone = spark.createDataFrame([(conv,) for conv in {0, 1, 900, 901}], "conv_id long")
    found = found_trie(prefix_trie(spark.createDataFrame(rows, TURNS), everyone))
    assert found == hashed(plain_trie(rows, (900, 901)))
    nobody = spark.createDataFrame([], TURNS)
    assert found_trie(prefix_trie(nobody, everyone)) == hashed(plain_trie([], (0, 1, 900, 901)))
    assert found_trie(prefix_trie(nobody)) == {}


def test_copies_of_one_conversation_make_one_path(spark):
    rows = [(conv, turn, "user", "copy", "x") for conv in range(300) for turn in range(4)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS)).nodes.orderBy("depth").collect()
    assert [(row.n_convs, row.n_children, row.n_leaves, row.saved_tokens) for row in found] == [(300, 1, 1, 4784), (300, 1, 1, 4784), (300, 1, 1, 3588), (300, 1, 1, 2392), (300, 0, 1, 1196)]


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    digests[:2500, 0] = digests[2500:, 0]  # halves that collide
    table = SlotTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert len(SlotTable(digests[:0]).slots(digests[:3])) == 3
