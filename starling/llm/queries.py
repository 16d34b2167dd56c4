"""Jobs over a folder of Parquet tables: each takes (spark, root) and returns
the full result of one operator for every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starling.llm import (
    byte_bpe,
    fingerprints,
    jaccard_groups,
    licenses,
    main_text,
    mixing,
    quality_net,
    repetition,
    sharding,
    target_sampling,
    token_counts,
    url_rules,
)
from starling.session import work_location

#: Rules on page addresses: verdict, host and start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.measure_documents(spark.read.parquet(f"{root}/documents.parquet"))


def token_count_cache(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, through a new, empty cache."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), work_location(spark, "token-counts"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return byte_bpe.round_trip_digests(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"))


def byte_net_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a network trained on the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return quality_net.score_documents(docs, quality_net.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared."""
    return fingerprints.compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.words_taken(spark.read.parquet(f"{root}/documents.parquet"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    return sharding.assign_shards(spark.read.parquet(f"{root}/documents.parquet"), 16)


def near_duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """The class of linked near-duplicates that every document belongs to."""
    return jaccard_groups.link_documents(spark.read.parquet(f"{root}/documents.parquet"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(spark.read.parquet(f"{root}/pages.parquet"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_documents(spark.read.parquet(f"{root}/documents.parquet"))


def benchmark_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank
    of the tenth that is drawn by it."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return target_sampling.rank_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules on addresses allow or block every web page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_pages(spark.read.parquet(f"{root}/pages.parquet"), rules)
