"""Star loads against SQL statements of the same rules, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.plans import loads as L
from starling.plans import star
from starling.sources.warehouse import Warehouse
from tests.oracle import assert_same

PLAY_COLS = [c for c in star.SONGPLAYS.columns if c != "songplay_id"]


def test_first_load_sizes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same(L.first_load_star(spark, root), root, L.FIRST_LOAD_STAR_SQL)


def test_incremental_load_sizes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same(L.incremental_load_star(spark, root), root, L.INCREMENTAL_LOAD_STAR_SQL)


def test_fact_with_null_required_value_appends_nothing(spark, data_dir, tmp_root):
    # The odd tables hold matched plays with a NULL user id or time.
    root = f"{data_dir}/odd"
    wh = Warehouse(spark, tmp_root + "/wh")
    events, songs = L.staged(spark, root)
    with pytest.raises(Exception, match="constraint violated in songplays"):
        star.load_star(wh, events, songs)
    assert wh.count("songplays") == 0
    assert wh.count("users") > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flagship(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(L.top_listeners_after_load(spark, root), root, L.TOP_LISTENERS_AFTER_LOAD_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (L.load_users_dimension, L.LOAD_USERS_DIMENSION_SQL),
        (L.load_songs_dimension, L.LOAD_SONGS_DIMENSION_SQL),
        (L.load_artists_dimension, L.LOAD_ARTISTS_DIMENSION_SQL),
        (L.load_time_dimension, L.LOAD_TIME_DIMENSION_SQL),
    ],
    ids=["users", "songs", "artists", "time"],
)
def test_dimension_loads(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_same(job(spark, root), root, sql)


def test_fact_load_rows_and_ids(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = L.load_songplays_fact(spark, root)
    assert_same(got, root, L.LOAD_SONGPLAYS_FACT_SQL, PLAY_COLS)
    known = spark.read.parquet(f"{root}/known_plays.parquet").select("songplay_id")
    ids = got.select("songplay_id")
    assert ids.distinct().count() == ids.count()
    assert ids.join(known, "songplay_id").count() == 0


def test_dense_ids_are_consecutive_and_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = L.dense_play_ids(spark, root)
    top = spark.read.parquet(f"{root}/known_plays.parquet").agg(F.max("songplay_id")).first()[0]
    rows = a.orderBy("songplay_id").collect()
    assert [r.songplay_id for r in rows] == list(range(top + 1, top + 1 + len(rows)))
    keys = [tuple(r[c] for c in PLAY_COLS) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))
    again = {r.songplay_id: tuple(r[c] for c in PLAY_COLS) for r in L.dense_play_ids(spark, root).collect()}
    assert again == {r.songplay_id: tuple(r[c] for c in PLAY_COLS) for r in rows}


def test_new_plays_only_is_idempotent(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    wh = L.seeded_warehouse(spark, root, "x", target=tmp_root + "/wh")
    events, songs = L.staged(spark, root)
    wh.append("songs", star.new_songs(songs, wh.read("songs")))
    wh.append("artists", star.new_artists(songs, wh.read("artists")))
    first = star.append_plays(wh, events, skip_held=True)
    assert first.count() > 0
    assert star.append_plays(wh, events, skip_held=True).count() == 0


def test_rerun_adds_no_dimension_rows_but_repeats_plays(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, tmp_root + "/wh")
    events, songs = L.staged(spark, root)
    first = {r.table_name: r for r in star.load_star(wh, events, songs)}
    second = {r.table_name: r for r in star.load_star(wh, events, songs)}
    for t in ("users", "songs", "artists", "time"):
        assert second[t].rows_added == 0
    assert second["songplays"].rows_added == first["songplays"].rows_added
    ids = wh.read("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_two_step_load_equals_first_load_except_users(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    one = dict(L.first_load_star(spark, root).collect())
    two = dict(L.two_step_incremental_load(spark, root).collect())
    for t in ("songs", "artists", "time", "songplays"):
        assert one[t] == two[t]


def test_exact_length_plays_are_a_subset(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = L.load_songplays_exact_length(spark, root).select(PLAY_COLS)
    events, songs = L.staged(spark, root)
    empty_s = spark.createDataFrame([], star.SONGS.schema)
    empty_a = spark.createDataFrame([], star.ARTISTS.schema)
    whole = star.resolve_plays(events, star.new_songs(songs, empty_s), star.new_artists(songs, empty_a))
    assert exact.count() > 0
    assert exact.exceptAll(whole).count() == 0
    assert exact.count() < whole.count()


def test_load_log_records_each_load(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    log = L.load_audit_trail(spark, root).collect()
    assert len(log) == 10 and len({r.load_id for r in log}) == 2
    final = {r.table_name: r.rows_after for r in log[5:]}
    sizes = dict(L.two_step_incremental_load(spark, root).collect())
    assert final == sizes
    for t in ("users", "songs", "artists", "time", "songplays"):
        added = sum(r.rows_added for r in log if r.table_name == t)
        assert added == final[t]
