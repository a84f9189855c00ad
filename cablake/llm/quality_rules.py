"""Quality rules: counted defects and an n-gram likelihood ratio against trusted text.

A document is kept if it passes two base rules (enough words, not mostly
repeated phrases) and if its words look more like trusted text than like
unusable text.  For the latter, hashed unigrams and bigrams of the whole
corpus and of its trusted documents give two multinomials; the mean log ratio
of their probabilities over a document's n-grams is compared with a fixed
threshold, so that the same document always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import (
    TEXT,
    WHITE_SPACE,
    Words,
    byte_mask,
    map_texts,
    mixed,
    pieces,
    run_hashes,
    split_words,
    text_bytes,
    within_row,
    word_hashes,
)

BUCKETS = 1 << 14
PRIOR = 1_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Mean log ratio of an n-gram: e^-0.2 is 18 % less likely in trusted text than in all text.
MIN_LOG_RATIO = -0.2

_WORD = (~byte_mask(WHITE_SPACE)).astype(np.uint8)
_SYMBOL = byte_mask(b"#*$%&|<>")
_LINE = (~byte_mask(b"\n")).astype(np.uint8)
# Runs of letters and digits, and runs of ASCII punctuation, are tokens of their own.
_TOKEN = np.where(_WORD == 0, 0, np.where([c >= 0x80 or chr(c).isalnum() for c in range(256)], 1, 2)).astype(np.uint8)


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all unigrams and bigrams, and the text that each is in."""
    tokens = split_words(data, bounds, _TOKEN)
    hashes = word_hashes(tokens)
    inside = within_row(tokens, 2)
    found = np.concatenate([hashes, run_hashes(hashes, 2)[inside]])
    rows = np.concatenate([tokens.row, tokens.row[: len(inside)][inside]])
    return (found % np.uint64(BUCKETS)).astype(np.int64), rows


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability in trusted documents to that in all documents.

    `trusted` holds the ids of trusted documents.  Every document is counted;
    each task adds up its own documents first, so that what reaches the driver
    is one row for each of the `BUCKETS` buckets.  Trusted text starts as
    `PRIOR` n-grams spread like all text, so that little of it says little.
    Without trusted documents, or without any, all ratios are zero.
    """
    ids = trusted.select(F.col(f"`{id_column}`").alias("_id")).distinct().withColumn("_trusted", F.lit(True)).hint("merge")
    marked = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text_column}`").alias(TEXT))
    marked = marked.join(ids, "_id", "left").select(TEXT, F.coalesce("_trusted", F.lit(False)).alias("_trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, TEXT):
                buckets, rows = ngram_buckets(*text_bytes(piece.column(0)))
                good = np.asarray(piece.column(1).to_numpy(zero_copy_only=False), dtype=bool)
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[good[rows]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x[seen]) for x in totals)], names=["bucket", "every", "good"])

    counted = marked.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(F.sum("every"), F.sum("good"))
    totals = np.zeros((2, BUCKETS))
    for bucket, every, good in counted.collect():
        totals[:, bucket] = every, good
    every, good = totals
    if not good.any():
        return np.zeros(BUCKETS)
    share = np.where(every > 0, every, 1) / every.sum()
    return np.where(every > 0, np.log((good + PRIOR * share) / (good.sum() + PRIOR) / share), 0.0)


def repeated_in_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: does it occur again in its text, and does it occur earlier in its text."""
    own = mixed(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, earlier = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = earlier[order[1:][same]] = True
    return again, earlier


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a run of `length` words from one of `starts`."""
    edges = np.zeros(size + length + 1, dtype=np.int32)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges)[:size] > 0


def defects(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
    words = split_words(data, bounds, _WORD)
    count = lambda rows: np.bincount(rows, minlength=len(bounds) - 1).astype(np.int64)
    word_chars = per_text((_WORD[data] > 0) & ((data & 0xC0) != 0x80))

    lines: Words = split_words(data, bounds, _LINE)
    written = np.concatenate([[0], np.cumsum(_WORD[data], dtype=np.int64)])
    filled = written[lines.end] > written[lines.start]
    _, earlier = repeated_in_row(word_hashes(lines)[filled], lines.row[filled])

    inside = within_row(words, 3)
    starts = np.flatnonzero(inside)
    again, _ = repeated_in_row(run_hashes(word_hashes(words), 3)[inside], words.row[starts])
    repeated = covered(starts[again], 3, len(words.row))
    return [words.per_row.astype(np.int64), word_chars, per_text(_SYMBOL[data]), count(lines.row[filled][earlier]), count(words.row[repeated])]


def apply_quality_rules(docs: DataFrame, log_ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document with its counts, its mean log ratio and the verdict `kept`.

    A null text has no words.  Texts without words have the log ratio 0 and
    fail the base rules.  Rows that repeat are judged each by itself.
    """

    def judge(texts: pa.Array) -> list[np.ndarray]:
        data, bounds = text_bytes(texts)
        counts = defects(data, bounds)
        buckets, rows = ngram_buckets(data, bounds)
        sums = np.bincount(rows, weights=log_ratios[buckets], minlength=len(texts))
        ratio = sums / np.maximum(1, np.bincount(rows, minlength=len(texts)))
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        return [*counts, ratio, failed, ~failed & (ratio >= MIN_LOG_RATIO)]

    return map_texts(
        docs,
        [id_column],
        text_column,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double, base_failed boolean, kept boolean",
        judge,
    )
