"""Sessions, level changes, transitions and PageRank against SQL or brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from starling.operators.sequence import number_sessions, previous_in_order
from starling.plans import listening as LS
from tests.oracle import assert_same

@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_level_changes(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(LS.level_changes(spark, root), root, LS.LEVEL_CHANGES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_level_history(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(LS.user_level_history(spark, root), root, LS.USER_LEVEL_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessionize(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(LS.sessionize_by_inactivity(spark, root), root, LS.SESSIONIZE_BY_INACTIVITY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_transitions(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(LS.song_transitions(spark, root), root, LS.SONG_TRANSITIONS_SQL)


def test_small_buckets_give_the_same_sessions(spark):
    # Made-up event times for the test: gaps just under, at and over the limit,
    # crossing many small buckets, with a repeated instant.
    ts = [0, 10, 10, 1_799_999, 3_599_999, 5_400_000, 5_400_001, 9_000_000, 9_000_000]
    df = spark.createDataFrame([("u", t) for t in ts] + [("v", 5)], "user_id string, ts bigint")
    small = number_sessions(df, "user_id", "ts", 1_800_000, bucket_ms=1000)
    got = sorted((r.user_id, r.ts, r.session_no) for r in small.collect())
    assert got == [
        ("u", 0, 1), ("u", 10, 1), ("u", 10, 1), ("u", 1_799_999, 1), ("u", 3_599_999, 2),
        ("u", 5_400_000, 3), ("u", 5_400_001, 3), ("u", 9_000_000, 4), ("u", 9_000_000, 4), ("v", 5, 1),
    ]
    prev = previous_in_order(df, "user_id", "ts", [], ["ts"], bucket_ms=7)
    firsts = [r for r in prev.collect() if r.prev_ts is None]
    assert sorted((r.user_id, r.ts) for r in firsts) == [("u", 0), ("v", 5)]


def test_pagerank_matches_power_iteration(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.artist_name, r.song): r.rank for r in LS.song_transition_pagerank(spark, root).collect()}
    edges = LS.song_transitions(spark, root).collect()
    nodes = sorted({(e.from_artist, e.from_song) for e in edges} | {(e.to_artist, e.to_song) for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[(e.from_artist, e.from_song)], idx[(e.to_artist, e.to_song)]] += e.transitions
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        done = np.abs(new - r).max() < 1e-13
        r = new
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - r[i]) < 1e-8
