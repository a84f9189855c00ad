"""Group spelling variants: words that one letter turns into a far more frequent one.

Two words that differ by one edit agree before it and after it.  Each word is
therefore filed under what is left of it when the half with the edit is left
out, and only words in the same file are compared.  A file with too many words
is split again by halving the part that may hold the edit.

A task scans the sorted words of a file for each of its words and keeps one
banded row of the edit matrix for each letter read.  The next word of the list
starts from the row of the last letter that it shares with the one before; once
all cells of a row exceed one edit, all words with that beginning are skipped.
The scans of all words advance together, one matrix row at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import TEXT, byte_mask, pieces, small_batches, split_words, text_bytes, whole_groups
from cablake.session import checkpoint_root

# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
# Words that a task scans at once, and words in a file before it is split.
# What differs in one letter alone makes files of some 4,000 words at most.
SCANNED_WORDS = 1 << 17
FILE_WORDS = 1 << 15

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
_LETTER = byte_mask(bytes(range(ord("a"), ord("z") + 1)) + b"\xc3")


def count_words(docs: DataFrame, min_length: int, text_column: str = "text") -> DataFrame:
    """(word, n) of all runs of the letters A-Z, a-z and U+00C0 to U+00FF with `min_length` or more of them; A-Z count as small."""
    small_batches(docs)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode() for word in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for piece in pieces(batch, TEXT):
                data, bounds = text_bytes(piece.column(TEXT))
                data = _SMALL[data]
                letters = _LETTER[data]
                letters[1:] |= data[:-1] == 0xC3  # the second byte of a letter from U+00C0 on
                words = replace(split_words(letters.view(np.uint8), bounds, np.arange(2)), data=data)
                later = np.append(0, np.cumsum((data & 0xC0) == 0x80))
                long = words.end - words.start - later[words.end] + later[words.start] >= min_length
                whole = data.tobytes()
                counts.update([whole[start:end] for start, end in zip(words.start[long].tolist(), words.end[long].tolist(), strict=True)])
            if len(counts) > COUNTED_WORDS:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    counted = docs.select(F.col(f"`{text_column}`").alias(TEXT)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _filed(words: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
    """File words under what they have outside the letters first..last-1, one of which may differ.

    `short` is the length of the shorter word of a pair, which this word may be.
    """
    after = F.greatest(F.col("short") - last, F.lit(0))
    key = F.xxhash64("short", first, last, F.substring("word", F.lit(1), first), F.substring("word", F.length("word") - after + 1, after))
    return words.select("word", "n", "short", first.cast("int").alias("first"), last.cast("int").alias("last"), key.alias("file"))


def _files(words: DataFrame, min_length: int, file_words: int) -> DataFrame:
    """Every word in the files of all places where it may differ from another one."""
    roles = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    roles = words.select("word", "n", roles).where(F.col("short") >= min_length)
    half, end = F.floor(F.col("short") / 2), F.col("short") + 1
    sides = roles.withColumn("side", F.explode(F.array(F.struct(F.lit(0).alias("a"), half.alias("b")), F.struct(half.alias("a"), end.alias("b")))))
    filed, done = _filed(sides, F.col("side.a"), F.col("side.b")), None
    while True:
        large = filed.groupBy("file").agg(F.count("*").alias("words"), F.max(F.col("last") - F.col("first")).alias("wide"))
        large = large.where((F.col("words") > file_words) & (F.col("wide") > 1)).select("file").checkpoint()
        if large.isEmpty():
            return filed if done is None else done.unionByName(filed)
        fitting = filed.join(large, "file", "left_anti")
        done = fitting if done is None else done.unionByName(fitting)
        middle = F.floor((F.col("first") + F.col("last")) / 2)
        parts = F.explode(F.array(F.struct(F.col("first").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("last").alias("b"))))
        wide = filed.join(large, "file", "left_semi").withColumn("part", parts).where("part.a < part.b")
        filed = _filed(wide, F.col("part.a"), F.col("part.b")).checkpoint()


def _agreeing(codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many letters words that begin at `left` and at `right` have in common before they differ or one ends."""
    length = np.zeros(len(left), dtype=np.int64)
    todo = np.arange(len(left))
    while len(todo):
        a, b = codes[left[todo] + length[todo]], codes[right[todo] + length[todo]]
        todo = todo[(a == b) & (a > 0)]
        length[todo] += 1
    return length


def near_pairs(words: list[str], file: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words one edit apart in the same file; i has `short` letters, j as many or one more.

    The words are sorted by file, then by code points below 256.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    # Two empty places between words: the band reads a letter before and after them.
    codes = np.frombuffer(b"\0" + b"\0\0".join(word.encode("latin-1") for word in words) + b"\0\0\0", dtype=np.uint8)
    start = 1 + np.cumsum(lengths + 2) - lengths - 2
    common = np.full(len(words) + 1, -1)  # letters shared with the word before; -1 begins a file
    common[1:-1] = np.where(file[1:] == file[:-1], np.minimum(_agreeing(codes, start[:-1], start[1:]), lengths[1:] - 1), -1)
    place = np.arange(len(common))
    less = np.full(len(common), len(words))  # the next word that shares fewer letters
    for value in np.unique(common[common >= 0]):
        smaller, here = np.flatnonzero(common < value), place[common == value]
        less[here] = smaller[np.searchsorted(smaller, here)]

    query = np.flatnonzero(lengths == short)
    opens = np.maximum.accumulate(np.where(common[:-1] < 0, place[:-1], 0))
    rows = np.cumsum(lengths[query] + 4) - lengths[query] - 4
    # Edits between the letters read and one letter less, as many, and one more of the word sought.
    band = np.full((3, int((lengths[query] + 4).sum())), 2, dtype=np.uint8)
    band[1, rows], band[2, rows] = 0, 1
    word, read, found = opens[query], np.zeros(len(query), dtype=np.int64), []
    while len(query):
        at = rows + read
        behind, level, ahead = band[:, at]
        letter, own = codes[start[word] + read], start[query] + read
        behind = np.minimum(behind + (letter != codes[own - 1]), level + 1)
        level = np.minimum(np.minimum(level + (letter != codes[own]), ahead + 1), behind + 1)
        ahead = np.minimum(ahead + (letter != codes[own + 1]), level + 1)
        band[:, at + 1] = np.minimum((behind, level, ahead), 2)
        read = read + 1
        over = np.minimum(np.minimum(behind, level), ahead) > 1
        ended = ~over & (read == lengths[word])
        more = lengths[word] - lengths[query]
        hit = ended & (((more == 0) & (level == 1)) | ((more == 1) & (behind == 1)))
        found.append((query[hit], word[hit]))
        following = np.where(over | ended, word + 1, word)
        skipping = np.flatnonzero(over)
        while len(skipping):
            skipping = skipping[common[following[skipping]] >= read[skipping]]
            following[skipping] = less[following[skipping]]
        read = np.where(over | ended, common[following], read)
        going = read >= 0
        query, rows, word, read = query[going], rows[going], following[going], read[going]
    left, right = (np.concatenate([pair[side] for pair in found] or [query]) for side in (0, 1))
    return left, right


def _neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each word of whole files: how many words are near it there, and the most frequent one."""
    words = batch.column("word").to_pylist()
    file, short, first, last, n = (batch.column(name).to_numpy() for name in ("file", "short", "first", "last", "n"))
    left, right = near_pairs(words, file, short)
    # A pair may share several files; the first letter that differs tells which one counts.
    edit = np.fromiter((_first_difference(words[i], words[j]) for i, j in zip(left.tolist(), right.tolist(), strict=True)), dtype=np.int64, count=len(left))
    kept = (first[left] <= edit) & (edit < last[left])
    left, right = left[kept], right[kept]
    longer = np.fromiter((len(words[j]) > len(words[i]) for i, j in zip(left.tolist(), right.tolist(), strict=True)), dtype=bool, count=len(left))
    of, near = np.concatenate([left, right[longer]]), np.concatenate([right, left[longer]])
    order = np.lexsort((near, -n[near], of))
    of, near = of[order], near[order]
    new = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else of
    counts = np.diff(np.append(new, len(of)))
    pick = lambda index: pa.array([words[i] for i in index.tolist()], pa.string())
    return pa.RecordBatch.from_arrays([pick(of[new]), pa.array(counts), pa.array(n[near[new]]), pick(near[new])], names=["word", "n_near", "near_n", "near"])


def _first_difference(left: str, right: str) -> int:
    return next((i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), min(len(left), len(right)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's form, that one's form and so on lead.  Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        joined = roots.join(further, "root", "left").checkpoint()
        roots = joined.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined.where("beyond is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10, text_column: str = "text", file_words: int = FILE_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with `min_length` letters that occurs `min_count` times.

    Words are near if one letter put in, left out or replaced turns one into
    the other; n_near counts them.  A word's form is the most frequent near
    word, the first in code-point order among equals, if it occurs at least
    `times` as often as the word; form_n is its number.  root is the form that
    has no form of its own, or the word itself.  A null text has no words;
    repeated rows count each time; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, min_length, text_column).where(F.col("n") >= min_count).checkpoint()
    files = _files(words, min_length, file_words).repartition("file").sortWithinPartitions("file", "word")
    found = files.mapInArrow(lambda batches: map(_neighbours, whole_groups(batches, "file", SCANNED_WORDS)), "word string, n_near long, near_n long, near string")
    every = words.withColumns({"n_near": F.lit(0).cast("long"), "near_n": F.lit(None).cast("long"), "near": F.lit(None).cast("string")})
    most = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    known = every.unionByName(found, allowMissingColumns=True).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), most.alias("most"))
    form = -F.col("most.less") >= times * F.col("n")
    known = known.select("word", F.when(form, F.col("most.near")).alias("form"), "n", "n_near", F.when(form, -F.col("most.less")).alias("form_n")).checkpoint()
    joined = known.join(_roots(known.where("form is not null")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
