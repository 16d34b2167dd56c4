"""The star builders on a hand-built fixture with the edge cases that matter:
exact duplicates, truncation, an artist under two names, ties at a user's
latest instant, the empty user id, a NULL user id, case differences and an
ISO week 53. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starling.plans import star
from starling.sources.warehouse import Warehouse

SONG_COLS = (
    "song_id string, title string, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double, duration double, year int, num_songs int"
)
SONGS = [
    ("SO1", "Alpha", "AR1", "Ann", "Paris", 48.85, 2.35, 152.92036, 0, 1),
    ("SO1", "Alpha", "AR1", "Ann", "Paris", 48.85, 2.35, 152.92036, 0, 1),
    ("SO2", "Beta", "AR1", "Ann", "Paris", 10.5, 7.9, 200.5, 2001, 1),
    ("SO3", "Gamma", "AR2", "Bo", "", None, None, 99.99, 1999, 1),
    ("SO4", "Delta", "AR2", "Bo feat. Cy", "", -33.87, -73.99, 300.0, 2005, 1),
]

EVENT_COLS = (
    "user_id string, level string, ts bigint, session_id int, artist_name string, song string, "
    "length double, first_name string, last_name string, gender string, location string, "
    "user_agent string, page string, auth string, item_in_session int, method string, "
    "registration string, status string"
)


def _event(user, level, ts, session, artist, song, length):
    page = "NextSong" if song else "Home"
    return (user, level, ts, session, artist, song, length, "F", "L", "F", "Here, ST", "UA", page,
            "Logged In", 0, "PUT", None, "200")


EVENTS = [
    _event("1", "free", 1541903636796, 10, "Ann", "Alpha", 152.92036),
    _event("1", "free", 1541903636796, 10, "Ann", "Alpha", 152.92036),
    _event("1", "paid", 1541990036796, 11, "Ann", "Beta", 200.9),
    _event("2", "free", 1546214400000, 20, "Bo feat. Cy", "Gamma", 99.99),
    _event("2", "paid", 1546214400000, 20, None, None, None),
    _event("", "free", 1609459200000, 30, None, None, None),
    _event(None, "free", 1541903636797, 31, None, None, None),
    _event("3", "free", 1542412800000, 40, "ann", "Alpha", 152.92036),
]


@pytest.fixture
def loaded(spark, tmp_root):
    songs = star.stage_songs(spark.createDataFrame(SONGS, SONG_COLS))
    events = star.stage_events(spark.createDataFrame(EVENTS, EVENT_COLS))
    wh = Warehouse(spark, tmp_root + "/wh")
    reports = star.load_star(wh, events, songs)
    return wh, events, songs, reports


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_dimensions(loaded):
    wh = loaded[0]
    users = sorted((r.user_id, r.level) for r in wh.read("users").collect())
    assert users == [("", "free"), ("1", "paid"), ("2", "free"), ("2", "paid"), ("3", "free")]
    songs = sorted(tuple(r) for r in wh.read("songs").collect())
    assert songs == [
        ("SO1", "Alpha", "AR1", 0, 152.0),
        ("SO2", "Beta", "AR1", 2001, 200.0),
        ("SO3", "Gamma", "AR2", 1999, 99.0),
        ("SO4", "Delta", "AR2", 2005, 300.0),
    ]
    artists = sorted(tuple(r) for r in wh.read("artists").collect())
    assert artists == [
        ("AR1", "Ann", "Paris", 48.0, 7.0),
        ("AR2", "Bo", "", None, None),
        ("AR2", "Bo feat. Cy", "", -33.0, -73.0),
    ]


def test_time(loaded):
    rows = sorted(tuple(r) for r in loaded[0].read("time").collect())
    assert rows == [
        (_ts("2018-11-11 02:33:56.796"), 2, 11, 45, 11, 2018, 0),
        (_ts("2018-11-11 02:33:56.797"), 2, 11, 45, 11, 2018, 0),
        (_ts("2018-11-12 02:33:56.796"), 2, 12, 46, 11, 2018, 1),
        (_ts("2018-11-17 00:00:00"), 0, 17, 46, 11, 2018, 6),
        (_ts("2018-12-31 00:00:00"), 0, 31, 1, 12, 2018, 1),
        (_ts("2021-01-01 00:00:00"), 0, 1, 53, 1, 2021, 5),
    ]


def test_plays(loaded):
    plays = sorted(
        (r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id)
        for r in loaded[0].read("songplays").collect()
    )
    assert plays == [
        (_ts("2018-11-11 02:33:56.796"), "1", "free", "SO1", "AR1", 10),
        (_ts("2018-11-12 02:33:56.796"), "1", "paid", "SO2", "AR1", 11),
        (_ts("2018-12-31 00:00:00"), "2", "free", "SO3", "AR2", 20),
    ]


def test_rerun_keeps_dimensions_and_repeats_plays(loaded):
    wh, events, songs, _ = loaded
    again = {r.table_name: r.rows_added for r in star.load_star(wh, events, songs)}
    assert again == {"users": 0, "songs": 0, "artists": 0, "time": 0, "songplays": 3}
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(ids) == len(set(ids)) == 6


def test_five_places_drops_the_truncation_match(spark):
    songs = star.stage_songs(spark.createDataFrame(SONGS, SONG_COLS), places=5)
    events = star.stage_events(spark.createDataFrame(EVENTS, EVENT_COLS), places=5)
    empty_s = spark.createDataFrame([], star.SONGS.schema)
    empty_a = spark.createDataFrame([], star.ARTISTS.schema)
    plays = star.resolve_plays(events, star.new_songs(songs, empty_s), star.new_artists(songs, empty_a))
    assert sorted(r.song_id for r in plays.collect()) == ["SO1", "SO3"]


def test_not_in_null_rules(spark):
    from starling.operators.keys import not_in

    src = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    empty = spark.createDataFrame([], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    plain = spark.createDataFrame([("a",)], "k string")
    assert sorted((r.k or "") for r in not_in(src, empty, "k").collect()) == ["", "a", "b"]
    assert not_in(src, with_null, "k").count() == 0
    assert [r.k for r in not_in(src, plain, "k").collect()] == ["b"]


def test_insert_by_position_drop_and_reset(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh")
    rows = spark.createDataFrame([("u1", "paid"), ("u2", "free")], "a string, b string")
    wh.insert("users", rows, ["user_id", "level"])
    got = sorted((r.user_id, r.first_name, r.level) for r in wh.read("users").collect())
    assert got == [("u1", None, "paid"), ("u2", None, "free")]
    with pytest.raises(ValueError):
        wh.insert("users", rows, ["user_id"])
    wh.drop("users")
    assert not wh.exists("users") and wh.read("users").count() == 0
    wh.insert("users", rows, ["user_id", "level"])
    wh.reset()
    again = Warehouse(spark, tmp_root + "/wh")
    assert all(again.exists(t) and again.count(t) == 0 for t in ("users", "songs", "songplays"))


def test_overlong_value_fails_the_write(spark, tmp_root):
    # A made-up song whose title is over the declared 1024-byte width ('Ø' is two bytes).
    songs = star.stage_songs(
        spark.createDataFrame([("SO9", "Ø" * 600, "AR9", "Zed", "", None, None, 100.0, 0, 1)], SONG_COLS)
    )
    wh = Warehouse(spark, tmp_root + "/wh")
    with pytest.raises(Exception, match="constraint violated in songs"):
        wh.append("songs", star.enforce_spec(star.new_songs(songs, None), star.SONGS))
    assert wh.count("songs") == 0


def test_preview_of_a_loaded_warehouse(loaded):
    from starling.plans.maintenance import preview_warehouse

    shown = {}
    for r in preview_warehouse(loaded[0]).collect():
        shown[r.table_name] = shown.get(r.table_name, 0) + 1
    assert shown == {"users": 5, "songs": 4, "artists": 3, "time": 5, "songplays": 3}
