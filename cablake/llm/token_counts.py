"""Token counts of whole texts from a cache keyed by content and tokenizer.

The cache is a Parquet table of (tokenizer digest, content digest, count).
`count_tokens` looks up the digest of every text, encodes each distinct
content that the cache lacks once, appends those counts to the cache and joins
them to all documents.  The next run over grown data encodes only what is new.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm.text import TEXT, map_texts

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
TOKEN_LIMIT = 512
# Counts of words that a worker remembers between texts, some 40 MB.
REMEMBERED_WORDS = 100_000
# Text bytes whose words are counted together.
COUNTED_BYTES = 1 << 20
# Words encoded in one call; the library keeps a large object for each until it returns.
ENCODED_WORDS = 2_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts the tokens of texts with the library that the vocabulary file is for.

    Byte-level tokenizers never join what a single space separates, so that a
    text has as many tokens as its words have; each word is then encoded once
    and remembered.  Other tokenizers get whole texts.
    """

    def __init__(self, vocabulary: bytes, kind: str):
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=vocabulary)
            self.encode = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.by_word = False
            return
        from tokenizers import Tokenizer

        # Spark's tasks share the cores already; threads of the library's own would each keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        rules = json.loads(vocabulary)
        splits = rules.get("pre_tokenizer") or {}
        plain = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
        added = rules.get("added_tokens") or []
        self.by_word = plain and not rules.get("normalizer") and not any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] for x in added)

    def _learn(self, known: dict[str, int], words: set[str], lead: str) -> set[str]:
        """Count the tokens of words that are new; which they are."""
        new = words.difference(known)
        for some in batched(new, ENCODED_WORDS):
            known.update(zip(some, self.encode([lead + word for word in some]), strict=True))
        return new

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self.encode(texts)
        split = [_BETWEEN_WORDS.split(text) for text in texts]
        heads = [words.pop(0) for words in split]
        new = [(self.first, self._learn(self.first, set(heads), "")), (self.later, self._learn(self.later, set(chain.from_iterable(split)), " "))]
        get = self.later.__getitem__
        counts = [self.first[head] + sum(map(get, words)) for head, words in zip(heads, split, strict=True)]
        for known, words in new:
            if len(known) > REMEMBERED_WORDS:  # the first words met are mostly the common ones
                for word in words:
                    del known[word]
        return counts


_counters: dict[str, TokenCounter] = {}


def _cached(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every document.

    `tokenizer` is a vocabulary file that the driver can read, `cache` the
    folder of the cache table, on storage that all executors share; it need
    not exist.  Contents are compared as the tokenizer gets them, a null text
    as an empty one.  Begin, end and added special tokens are not counted.
    """
    spark = docs.sparkSession
    vocabulary, kind = Path(tokenizer).read_bytes(), Path(tokenizer).suffix
    version = hashlib.sha256(vocabulary).hexdigest()
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    content = F.unhex(F.sha2(text, 256))

    def counts(texts: pa.Array) -> list:
        if version not in _counters:
            _counters.clear()
            _counters[version] = TokenCounter(vocabulary, kind)
        return [_counters[version].count(texts.to_pylist())]

    known = _cached(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")
    missing = docs.select(content.alias("content"), text.alias(TEXT)).dropDuplicates(["content"]).join(known, "content", "left_anti")
    encoded = map_texts(missing, ["content"], TEXT, "n_tokens long", counts, COUNTED_BYTES)
    encoded.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    # Two runs at a time may both have added a content.
    known = _cached(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = docs.select(F.col(f"`{id_column}`"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("_content"))
    # The second key has both sides shuffled for the join, so that adaptive execution can split the copies of one text.
    same = (F.col("_content") == F.col("content")) & (F.xxhash64("_content") == F.xxhash64("content"))
    return sizes.join(known, same).select(
        f"`{id_column}`", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
