"""Approximate reports against exact answers, and models against held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from starling.plans import reports as R
from starling.plans import sketches as K


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_listeners_within_five_percent(spark, root):
    exact = {r.day: r.listeners for r in R.daily_active_listeners(spark, root).collect()}
    approx = {r.day: (r.listeners, r.plays) for r in K.approx_daily_listeners(spark, root).collect()}
    plays = {r.day: r.plays for r in R.daily_active_listeners(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day][0] - n) <= 0.05 * n
        assert approx[day][1] == plays[day]


def test_percentiles_within_five_percent(spark, root):
    durations = sorted(
        r.duration_ms
        for r in R.session_summary(spark, root).where((F.col("user_id") != "") & F.col("duration_ms").isNotNull()).collect()
    )
    n = len(durations)
    got = K.approx_session_length_percentiles(spark, root).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact = durations[max(0, math.ceil(q * n) - 1)]
        assert abs(value - exact) <= 0.05 * exact


def test_top_songs_bounds(spark, root):
    log = spark.read.parquet(f"{root}/listen_events.parquet").where(
        (F.col("page") == "NextSong") & F.col("artist_name").isNotNull() & F.col("song").isNotNull()
    )
    total = log.count()
    exact = {(r.artist_name, r.song): r["count"] for r in log.groupBy("artist_name", "song").count().collect()}
    got = {(r.artist_name, r.song): r.plays for r in K.approx_top_songs(spark, root).collect()}
    for song, n in exact.items():
        if n >= 0.01 * total:
            assert song in got
        if n < 0.009 * total:
            assert song not in got
    for song, est in got.items():
        assert exact[song] <= est <= exact[song] + 0.001 * total


def test_heavy_hitters_on_a_skewed_column(spark):
    # Made-up items for the test: one item holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"i{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r.item: r.estimate for r in K.frequent_items(df, "item", 0.01, tracked=1000).collect()}
    assert 3000 <= got["hot"] <= 3012
    assert all(k == "hot" or n >= 0.01 * 9000 for k, n in got.items())
