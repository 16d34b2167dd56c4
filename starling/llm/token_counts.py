"""Token counts with a stored cache.

Contents are keyed by digest, and so is the tokenizer, by its file. Counts that
an earlier run stored are joined; only distinct contents without one are
encoded, and their counts are appended to the cache. A stop while appending is
harmless: whatever part of the new counts is visible is right, and the next run
encodes the rest.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.columns import in_parts
from starling.session import ship_package

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
#: Characters of distinct chunks whose counts a worker remembers before it starts anew.
REMEMBERED = 4_000_000
#: Python counts these as white space, the split pattern of byte-level tokenizers does not.
_ODD = "\x1c\x1d\x1e\x1f"


def chunks(text: str) -> list[str] | None:
    """The text cut wherever white space follows other characters.

    No piece of the split pattern spans such a place, so each chunk (a word with
    the white space before it) has the same tokens alone as in its text. None if
    the text has characters for which that does not hold; encode it whole.
    """
    return None if any(c in text for c in _ODD) else re.findall(r"\s*\S+|\s+", text)


class JsonCounter:
    """Counts tokens of a ``tokenizers`` file, without special tokens added.

    A byte-level tokenizer without a normalizer encodes each word with the white
    space before it by itself, so their counts can be remembered and summed. All
    other tokenizers, and texts that spell out an added token, are encoded whole.
    """

    def __init__(self, content: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(content)
        cut = config.get("pre_tokenizer") or {}
        self.by_chunk = (
            config.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
        )
        self.added = [token["content"] for token in config.get("added_tokens", [])]
        self.known: dict[str, int] = {}
        self.characters = 0

    def count(self, texts: list[str]) -> list[int]:
        whole = [not self.by_chunk or any(token in text for token in self.added) for text in texts]
        cut = [None if alone else chunks(text) for text, alone in zip(texts, whole)]
        if self.characters > REMEMBERED:
            self.known.clear()
            self.characters = 0
        fresh = list(set().union(*(parts for parts in cut if parts)).difference(self.known))
        self.characters += sum(map(len, fresh))
        self.known.update(zip(fresh, map(len, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False))))
        return [
            len(self.tokenizer.encode(text, add_special_tokens=False).ids) if parts is None else sum(map(self.known.__getitem__, parts))
            for text, parts in zip(texts, cut)
        ]


class SentencePieceCounter:
    """Counts tokens of a ``sentencepiece`` model."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)

    def count(self, texts: list[str]) -> list[int]:
        return [len(self.model.encode(text)) for text in texts]


@lru_cache(maxsize=4)
def _loaded(content: bytes, kind: str) -> JsonCounter | SentencePieceCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return SentencePieceCounter(content) if kind == ".model" else JsonCounter(content)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, UTF-8 bytes and token count of every row, and whether the
    count exceeds ``limit``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file that the driver
    can read, ``cache`` a folder of counts that all executors reach; it is made
    if absent and grows by what this call encodes. A null text counts as empty.
    Equal texts are encoded once. Other columns are ignored, so none can clash.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    kind, version = os.path.splitext(tokenizer)[1], hashlib.sha256(content).hexdigest()

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _loaded(content, kind)
        for texts in batches:
            yield pd.Series([n for part in in_parts(texts) for n in counter.count(part)], dtype="int64")

    ship_package(spark)
    spark.createDataFrame([], CACHE_SCHEMA).write.partitionBy("tokenizer").mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        """One count a content; two runs at once may have appended the same."""
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("content")
    distinct = docs.select(digest, text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(stored(), "content", "left_anti")
    misses.select("content", counts("text").alias("n_tokens"), F.lit(version).alias("tokenizer")).write.partitionBy(
        "tokenizer"
    ).mode("append").parquet(cache)

    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest)
    lost = F.raise_error(F.lit("the cache lacks the count of a text")).cast("long")
    counted = rows.join(stored(), "content", "left").withColumn("n_tokens", F.coalesce("n_tokens", lost))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
