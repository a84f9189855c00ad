"""Documents that the tests of the text operators build: all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n\n", "one", "ÀÉ ß 日本語 \U0001f600", "tab\tand\x0bfeed\x0c end ", "<|endoftext|> a<s>b", "x" * 3000, "same " * 400, "  two  spaces   here "]


def texts(count: int = 120, seed: int = 5) -> list[str | None]:
    """Texts of random words with shared passages, copies, near copies and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("aeinrstlö") for _ in range(draw.randint(1, 7))) for _ in range(60)]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    shared = [" ".join(words(45)) for _ in range(3)]
    made: list[str | None] = []
    for i in range(count):
        parts = [" ".join(words(draw.randint(1, 90)))]
        if i % 7 == 0:
            parts.insert(draw.randint(0, 1), draw.choice(shared))
        made.append(draw.choice([" ", "\n", ". "]).join(parts))
    return [*made, *made[:9], made[20] + " extra", *ODD_TEXTS, *ODD_TEXTS[:4]]


def documents(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """(doc_id, text) with columns that operators also use, and one null id."""
    rows = [(None if i == 3 else i, text, "x", 7) for i, text in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, spans int")
