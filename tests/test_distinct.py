"""Distinct rows by hash, and the latest rows per key."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.operators import distinct
from starling.operators.distinct import count_distinct_rows, distinct_rows, not_among, one_of_equal_rows
from starling.operators.latest import latest_rows


def test_distinct_rows_tell_apart_what_distinct_does(spark):
    # Values made up for the test: equal ones in other columns, NULLs, and both zeros.
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "", 0.0), ("a", None, None), ("a", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert sorted(map(str, distinct_rows(df, "x").collect())) == sorted(map(str, df.distinct().select("x").collect()))


def test_latest_rows_are_found_without_sorting(spark):
    df = spark.range(100).select("id", (F.col("id") % 3).alias("k"), F.floor(F.col("id") / 6).alias("at"))
    latest = latest_rows(df, ["k"], "at")
    assert latest.columns == ["id", "k", "at"] and sorted(r.id for r in latest.collect()) == [96, 97, 98, 99]
    assert "Window" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_equal_rows_are_merged_without_shuffling_the_others(spark):
    # Ids and values made up for the test; NULLs equal each other.
    rows = [(5, "a", None), (3, "a", None), (4, "a", ""), (1, None, "a"), (2, "b", "b"), (9, "a", None)]
    df = spark.createDataFrame(rows, "id bigint, x string, y string")
    assert sorted(r.id for r in one_of_equal_rows(df, "id").collect()) == [1, 2, 3, 4]
    single = one_of_equal_rows(df.where("id < 5"), "id")
    assert single.columns == df.columns and single.count() == 4


def test_many_equal_rows_are_merged_too(spark, monkeypatch):
    monkeypatch.setattr(distinct, "BROADCAST_LIMIT", 0)
    df = spark.range(100).select("id", (F.col("id") % 7).alias("x"))
    assert sorted(r.id for r in one_of_equal_rows(df, "id").collect()) == list(range(7))


def test_distinct_rows_are_counted_by_comparing_only_similar_ones(spark):
    # Values made up for the test.
    rows = [("a", None), (None, "a"), ("a", None), ("b", "b"), (None, None), (None, None), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert count_distinct_rows(df) == df.distinct().count() == 4
    assert count_distinct_rows(df.limit(0)) == 0


def test_held_rows_are_left_out(spark):
    # Times and names made up for the test; NULL names equal each other.
    def plays(*rows):
        frame = spark.createDataFrame(rows, "id int, at string, name string")
        return frame.withColumn("at", F.col("at").cast("timestamp_ntz"))

    noon, night = "2021-01-01 12:00:00", "2021-01-02 23:00:00"
    rows = plays((1, noon, "a"), (2, noon, None), (3, noon, "b"), (4, night, "a"), (5, None, "a"), (6, noon, "a"))
    held = plays((7, noon, "a"), (8, noon, None), (9, None, "a"), (9, "2021-01-03 00:00:00", "b"))
    left = not_among(rows, held, ["at", "name"], "at")
    assert left.columns == rows.columns and sorted(r.id for r in left.collect()) == [3, 4, 5]
