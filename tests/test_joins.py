"""Joins with tables too large to be broadcast whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators.joins import join_frequent_first, measured


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_joins_find_the_same_rows_however_much_is_broadcast(spark, share):
    # Keys made up for the test: 0 is frequent, 1 repeats in the table, 7 and NULL are not in it.
    keys = [0] * 50 + [1, 1, 2, 3, 3, 7, None]
    rows = spark.createDataFrame(list(zip(keys, range(len(keys)))), "k int, row int")
    table = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e"), (9, "f"), (None, "g")], "k int, found string")
    got = join_frequent_first(rows, table, ["k"], int(measured(table)[1] * share))
    assert sorted(got.collect()) == sorted(rows.join(table, "k").collect())
    assert got.columns == ["k", "row", "found"]


def test_rows_of_frequent_keys_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("k"), "id")
    table = spark.range(1000).select(F.col("id").alias("k"), F.lit("x").alias("found"))
    got = join_frequent_first(rows, table, ["k"], 1000)
    assert got.count() == 1000
    assert "strategy=broadcast" in got._jdf.queryExecution().optimizedPlan().toString()
