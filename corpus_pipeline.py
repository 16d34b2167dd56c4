"""Turn raw documents into token ids for training a language model.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the Parquet tables
that the documents come from, and returns the documents for the next one.

Null, empty and very short texts go in the first stage. Of equal or nearly equal
texts the one with the smallest ``doc_id`` stays. Extra columns are carried along,
whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starling.llm import byte_bpe, jaccard_groups, mixing, quality_net, repetition
from starling.llm.columns import kept_table


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition.drop_repetitive(docs)


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones takes for good."""
    net = quality_net.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_net.drop_poor(docs, net)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return jaccard_groups.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", "ids")


STAGES = [
    ("quality rules", reject_repetitive),
    ("quality classifier", reject_poor),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), "stage")
    return docs
