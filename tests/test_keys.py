"""Surrogate ids that loads give to new rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.operators.keys import with_packed_ids


def test_packed_ids_stay_with_their_rows_however_they_are_read(spark):
    calls = spark.range(1000).repartition(7).withColumn("drawn", F.rand())
    rows, last = with_packed_ids(calls, "n", 5)
    first = {r.n: (r.id, r.drawn) for r in rows.collect()}
    assert last == 1004 and sorted(first) == list(range(5, 1005))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert {r.n: (r.id, r.drawn) for r in rows.select("*").collect()} == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
