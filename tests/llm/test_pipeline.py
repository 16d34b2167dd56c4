"""The whole corpus pipeline over small tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import byte_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_odd_rows_and_copies_leave_and_the_rest_is_encoded_whole(spark, sf001, tmp_root):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = spark.createDataFrame([(2_000_000, None, None, None, None), (2_000_001, "", "en", "web", 0), (None, None, None, None, None)], docs.schema)
    # Two more columns, with names that stages use themselves.
    rows = docs.unionAll(copies).unionAll(odd).withColumn("place", F.lit(1)).withColumn("quality_score", F.lit("x"))
    rows.write.parquet(f"{tmp_root}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{tmp_root}/labels.parquet")

    found = corpus_pipeline.run(spark, tmp_root).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        decoder = byte_bpe.Decoder(byte_bpe.read_ranks(file.read()))
    assert found
    for row in found:  # no copy, null or empty text is among them
        assert b"".join(decoder.bytes_of[k] for k in row.ids).decode() == texts[row.doc_id]
    ids = [row.doc_id for row in found]
    assert max(map(ids.count, ids)) <= 2  # the mix uses no source more than twice


def test_empty_tables_give_an_empty_result(spark, sf001, tmp_root):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_root}/{name}.parquet")
    found = corpus_pipeline.run(spark, tmp_root)
    assert found.columns == ["doc_id", "ids"] and found.count() == 0
