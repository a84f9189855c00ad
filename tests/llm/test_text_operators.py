"""Text operators against plain, slow versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cablake.llm import decontamination, piece_encoding, quality_rules, simhash, substring_dedup, token_counts
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def values():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, values):
    return documents(spark, values).repartition(3).cache()


def by_text(rows, text="text"):
    return {(row["row"]["doc_id"], row["row"]["text"]): row for row in rows}


def covered(words, length, starts):
    flags = [False] * len(words)
    for start in starts:
        flags[start : start + length] = [True] * length
    return flags


def test_defects_match_plain_counts(values):
    import pyarrow as pa

    from cablake.llm.text import text_bytes

    found = np.stack(quality_rules.defects(*text_bytes(pa.array(values, pa.string()))), axis=1).tolist()
    for text, row in zip(values, found, strict=True):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = covered(words, 3, [i for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1])
        assert row == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), sum(repeated)]


def test_quality_rules_prefer_trusted_text(spark):
    good = ["the cat sat on the mat and looked at all the birds " * 1 + f"number {i} " + "while it was raining on the old roof " * (1 + i % 3) for i in range(40)]
    bad = [" ".join(f"w{i}{j}***" for j in range(60)) for i in range(40)]
    pad = " ".join(f"plain{j}" for j in range(45))
    docs = spark.createDataFrame([(i, f"{text} {pad}") for i, text in enumerate(good + bad)], "doc_id long, text string")
    ratios = quality_rules.ngram_log_ratios(docs, docs.where("doc_id < 20"))
    kept = {row.doc_id for row in quality_rules.apply_quality_rules(docs, ratios).where("kept").collect()}
    assert kept == set(range(40))
    assert not quality_rules.ngram_log_ratios(docs.limit(0), docs.limit(0)).any()


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(201_000).selectExpr("id doc_id", "concat('word', id) text")
    assert np.allclose(quality_rules.ngram_log_ratios(docs, docs), 0, atol=1e-9)


def test_repeated_windows_are_removed(docs, values):
    windows = Counter(tuple(w[i : i + 35]) for w in (WORD.findall(t or "") for t in values) for i in range(len(w) - 34))
    found = by_text(substring_dedup.remove_repeats(docs).collect())
    assert len(found) == len({(None if i == 3 else i) for i in range(len(values))})
    for i, text in enumerate(values):
        row, words = found[None if i == 3 else i, text], WORD.findall(text or "")
        gone = covered(words, 35, [j for j in range(len(words) - 34) if windows[tuple(words[j : j + 35])] > 1])
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert WORD.findall(row.kept or "") == [word for word, out in zip(words, gone, strict=True) if not out]
        if not any(gone):
            assert row.kept == text


def test_frequent_prefixes_give_the_same_repeats(docs, monkeypatch):
    expected = sorted((r.n_removed, r.kept or "") for r in substring_dedup.remove_repeats(docs).collect())
    for limit in (1, 10**6):
        monkeypatch.setattr(substring_dedup, "SUBTREE_ROWS", limit)
        assert sorted((r.n_removed, r.kept or "") for r in substring_dedup.remove_repeats(docs).collect()) == expected


def test_a_word_repeated_through_a_text_is_compared_once(spark, monkeypatch):
    import pyarrow as pa

    # Made up for the test.
    values = ["la " * 1000, None, " ".join(f"w{i}" for i in range(34)), "la " * 40 + " ".join(f"v{i}" for i in range(40))]
    prefixes, times = (x.to_pylist() for x in substring_dedup._prefixes(35)(pa.array(values)))
    assert [len(x) for x in prefixes[:3]] == [1, 0, 0]
    assert times[0] == [966] and prefixes[0][0] in prefixes[3]
    for limit in (1, 10**6):
        monkeypatch.setattr(substring_dedup, "SUBTREE_ROWS", limit)
        found = by_text(substring_dedup.remove_repeats(documents(spark, values)).collect())
        assert sorted(row.n_removed for row in found.values()) == [0, 0, 40, 1000]


def test_deepest_nodes_are_the_longest_shared_beginnings():
    draw = np.random.default_rng(5)
    for _ in range(30):
        texts = [draw.integers(1, 3, draw.integers(1, 20)).tolist() for _ in range(6)]
        symbols = np.array([x for text in texts for x in [*text, 0]], dtype="<u4")
        starts = np.flatnonzero(symbols)
        suffixes = [text[i:] for text in texts for i in range(len(text))]
        shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        expected = [max((shared(a, b) for j, b in enumerate(suffixes) if i != j), default=0) for i, a in enumerate(suffixes)]
        assert substring_dedup.deepest_nodes(symbols, starts).tolist() == expected


def test_benchmark_passages_are_found_and_cut(spark, docs, values, monkeypatch):
    words = [decontamination.plain_words(text) for text in values]
    items = [("a", " ".join(x.decode() for x in words[5][3:25])), ("b", values[21]), ("c", "One!"), ("c2", "one"), ("d", None), ("e", "..."), ("f", "not anywhere at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, own in enumerate(words):
        hit, names = [False] * len(own), set()
        for name, text in items:
            item = decontamination.plain_words(text)
            width = min(10, len(item))
            for phrase in {tuple(item[j : j + width]) for j in range(len(item) - width + 1)} if item else ():
                for j in range(len(own) - width + 1):
                    if tuple(own[j : j + width]) == phrase:
                        hit[j : j + width] = [True] * width
                        names.add(name)
        expected[None if i == 3 else i] = (len(own), sum(hit), sorted(names), [w for w, h in zip(own, hit, strict=True) if not h])
    for block in (decontamination.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for row in decontamination.find_passages(docs, benchmark).collect():
            count, hits, names, left = expected[row.row.doc_id]
            assert (row.n_words, sum(b - a for a, b in row.spans), row["items"]) == (count, hits, names)
            assert decontamination.plain_words(row.text if row["cut"] is None else row["cut"]) == left


def test_near_duplicates_match_all_pairs(docs, values):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split() if text and text.isascii() else [w for w in WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in values]
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {}
    for i, root in enumerate(group):
        if i != 3:
            smallest.setdefault(root, i)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(values)
    for row in found:
        i = 3 if row.doc_id is None else row.doc_id
        assert row.print % 2**64 == prints[i]
        assert row.component_id == smallest.get(group[i])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_trie_join_finds_all_close_pairs():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 2**63, 300, dtype=np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 64, (300, 3), dtype=np.uint64)).sum(axis=1).astype(np.uint64)
    prints = np.sort(np.concatenate([prints, prints ^ flips, prints[:5]]))
    found = {(min(a, b), max(a, b)) for x, y in simhash.trie_self_join(prints, np.zeros(len(prints))) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True) if a < b}


def test_links_joined_in_blocks_reach_the_same_places(monkeypatch):
    draw = np.random.default_rng(4)
    pairs = [tuple(draw.integers(0, 400, (2, 20))) for _ in range(12)]
    whole = simhash.forest(*(np.concatenate(side) for side in zip(*pairs, strict=True)), 400)
    for limit in (1, 50, 10**6):
        monkeypatch.setattr(simhash, "FRONTIER", limit)
        assert np.array_equal(simhash._joined(iter(pairs), 400), whole)
    assert np.array_equal(simhash._joined(iter([]), 3), np.arange(3))


def odd_strings(count=600):
    draw = random.Random(8)
    return ["".join(draw.choice(" ▁aeinrst\n\t.é日\U0001f60012\x1c\xa0") for _ in range(draw.randrange(60))) for _ in range(count)]


def test_piece_encoding_equals_the_library(spark, docs, values):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        own = piece_encoding.PieceEncoder(file.read())
    cases = [*(text or "" for text in values), *odd_strings()]
    encoded, corrected = own.encode(cases)
    expected = own.model.encode(cases, add_bos=True, add_eos=True)
    assert corrected == 0
    assert encoded == [np.array(ids, dtype="<u4").tobytes() for ids in expected]
    rows = piece_encoding.encode_pieces(docs, model).collect()
    assert Counter(row.decoded for row in rows) == Counter(own.model.decode(own.model.encode(text or "")) for text in values)


def test_token_counts_come_from_the_cache(spark, docs, values, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    vocabulary, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(vocabulary)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    with open(vocabulary, "rb") as file:
        assert token_counts.TokenCounter(file.read(), ".json").count(odd_strings()) == [count(text) for text in odd_strings()]
    for part in (docs.where("doc_id % 2 = 0"), docs, docs):
        rows = token_counts.count_tokens(part, vocabulary, cache).collect()
        assert len(rows) == part.count()
        for row in rows:
            text = values[3 if row.doc_id is None else row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count(text), count(text) > 512)
    assert spark.read.parquet(cache).count() == len({hashlib.sha256((text or "").encode()).digest() for text in values})
