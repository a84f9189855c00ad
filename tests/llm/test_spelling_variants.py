"""Spelling variants against a comparison of all pairs.  All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cablake.llm.spelling_variants import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], min_length: int) -> dict:
    small = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    counts = Counter(run.translate(small) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= min_length and n >= 2}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def made_up_texts(seed: int = 4) -> list[str | None]:
    """Frequent words, their misspellings, chains of forms, runs of one letter, letters beyond ASCII and ties."""
    draw = random.Random(seed)
    alphabet = "abcé"
    words = ["".join(draw.choice(alphabet) for _ in range(draw.randint(6, 9))) for _ in range(40)]
    texts: list[str | None] = [" ".join([word] * draw.choice([2, 30])) for word in words]
    for word in words * 4:
        place = draw.randrange(len(word) + 1)
        changed = word[:place] + draw.choice([draw.choice(alphabet), "", "ÿ"]) + word[place + draw.randint(0, 1) :]
        texts.append(f"{changed}, {changed.upper()}; {changed}9{changed}")
    texts += ["abcdefg " * 300, "abcdefgh " * 25, "abcdefghi " * 2, "aaaaaaa aaaaaaaa " * 2, "aaaaaaaaa " * 30]
    return [*texts, None, "", " 12 ", "x" * 3000, "x" * 3001 + " " + "x" * 3001, "x" * 3000, "×÷×÷×÷×", "×÷×÷×÷×"]


@pytest.mark.parametrize("file_words", [1 << 15, 3])
def test_variants_match_all_pairs(spark, file_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, i, "x") for i, text in enumerate(texts)], "text string, n int, word string").repartition(3)
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling_variants(docs, file_words=file_words).collect()}
    assert found == plain_variants(texts, 7)
    assert found["abcdefghi"][:2] == ("abcdefgh", "abcdefg")


def test_tables_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("once only",)], "text string")).collect() == []
