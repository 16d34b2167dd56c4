"""Day reloads, erasure, wide plays, nearest songs and the audit of a stored star."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starling.operators import joins
from starling.plans import audits, corrections, loads, maintenance, matching, star
from starling.sources.tables import STAR_TABLES
from tests.oracle import assert_same, normalized

DAY = dt.date(2020, 12, 1)


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.build_wide_plays, maintenance.BUILD_WIDE_PLAYS_SQL),
        (corrections.erase_users, corrections.ERASE_USERS_SQL),
        (matching.closest_songs_for_unmatched_plays, matching.CLOSEST_SONGS_FOR_UNMATCHED_PLAYS_SQL),
    ],
    ids=["wide", "erase", "closest"],
)
def test_jobs_on_odd_tables(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_same(job(spark, root), root, sql)


def test_reload_of_days(spark, sf001):
    assert_same(corrections.reload_plays_for_days(spark, sf001), sf001, corrections.RELOAD_PLAYS_FOR_DAYS_SQL)


# -- reloads -----------------------------------------------------------------------------------------
@pytest.fixture
def loaded(spark, sf001, tmp_root):
    wh = loads.new_warehouse(spark, "", tmp_root)
    events, songs = loads.staged(spark, sf001)
    star.load_star(wh, events, songs)
    return wh, events


def _plays(wh):
    return Counter(map(tuple, wh.read("songplays").collect()))


def test_reload_repeats_itself_and_survives_a_stop(loaded):
    wh, events = loaded
    before = _plays(wh)
    days = [DAY, DAY + dt.timedelta(days=4), DAY + dt.timedelta(days=2), DAY]
    bad = events.withColumn("user_id", F.when(F.col("ts") % 50 > 0, F.col("user_id")))
    with pytest.raises(Exception, match="constraint violated in songplays"):
        corrections.reload_days(wh, bad, days)
    assert _plays(wh) == before
    for _ in range(2):
        report = corrections.reload_days(wh, events, days).collect()
        assert [r.day for r in report] == sorted(set(days))
        assert all(r.rows_removed == r.rows_added > 0 for r in report[:2])
    after = _plays(wh)
    assert Counter(p[1:] for p in after.elements()) == Counter(p[1:] for p in before.elements())
    assert len({p[0] for p in after}) == after.total()
    kept = {p for p in before if p[1].date() not in days}
    assert kept == {p for p in after if p[1].date() not in days}


def test_day_without_new_plays_is_emptied(loaded):
    wh, events = loaded
    report = corrections.reload_days(wh, events.where("ts IS NULL"), [DAY]).first()
    assert report.rows_removed > 0 == report.rows_added
    assert wh.read("songplays").where(F.to_date("start_time") == DAY).count() == 0
    assert corrections.reload_days(wh, events, []).count() == 0


# -- erasure -----------------------------------------------------------------------------------------
def test_no_file_keeps_an_erased_row(spark, loaded, tmp_root):
    wh, events = loaded
    wh.append("staging_events", events)
    ids = spark.createDataFrame([("97",), ("1000",), ("nobody",), (None,), ("97",)], "user_id string")
    first, second = corrections.erase(wh, ids).collect(), corrections.erase(wh, ids).collect()
    assert all(r.rows_removed > 0 for r in first) and [(r.table_name, 0, r.rows_left) for r in first] == [tuple(r) for r in second]
    for table in corrections.PERSONAL:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_root}/{table}")
        assert stored.where(F.col("user_id").isin("97", "1000")).count() == 0
        assert wh.count(table) == {r.table_name: r.rows_left for r in first}[table]
    assert not wh.exists("files_to_delete")


def test_files_of_earlier_runs_are_listed_for_deletion(spark, loaded, tmp_root):
    later = loads.new_warehouse(spark, "", tmp_root)
    corrections.erase(later, spark.createDataFrame([("97",)], "user_id string"), ("songplays",))
    listed = [r.path for r in later.read("files_to_delete").collect()]
    assert spark.read.parquet(*listed).where("user_id = '97'").count() > 0


# -- wide plays ----------------------------------------------------------------------------------------
def test_large_dimensions_give_the_same_rows(spark, data_dir):
    known = loads.earlier_load(spark, f"{data_dir}/odd")
    expected = normalized(maintenance.wide_plays(known["songplays"], known).collect())
    assert normalized(maintenance.wide_plays(known["songplays"], known, limit=-1).collect()) == expected


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, "hot").alias("k"))
    table = spark.createDataFrame([("hot", 2), ("hot", 1), ("cold", 3), (None, 4)], "k string, v int")
    assert joins.frequent_values(rows, "k") == ["hot"]
    found = joins.look_up(rows, "k", table, {"new": "v"}, limit=-1)
    assert sorted(found.groupBy("k", "new").count().collect(), key=str) == [("hot", 1, 18_000), (None, None, 2_000)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_group" in plan


# -- nearest songs --------------------------------------------------------------------------------------
def test_nearest_song_equals_a_search_of_all_pairs(spark):
    pick = random.Random(2)
    name = lambda: (pick.choice(["Zed", "zed ", " ZED", "Ø", None]), pick.choice(["One", "one", " one"]))
    songs = [(*name(), pick.randint(1, 60) + 0.9, pick.choice(["S1", "S2", "S3", "s0", None])) for _ in range(120)]
    tracks = {(*name(), pick.randint(0, 70)) for _ in range(150)}
    tracks = [(*t, 1) for t in tracks if t[0]]
    plain = lambda text: text.strip(" ").lower()
    expected = set()
    for artist, song, seconds, plays in tracks:
        near = [(abs(int(d) - seconds), i) for a, t, d, i in songs if a and i and (plain(a), plain(t)) == (plain(artist), plain(song))]
        expected.add((artist, song, seconds, plays, *(min(near)[::-1] if near else (None, None))))
    found = matching.closest_songs(
        spark.createDataFrame(tracks, "artist_name string, song string, seconds long, plays long"),
        spark.createDataFrame(songs, "artist_name string, title string, duration double, song_id string"),
    )
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(tracks)


# -- audit -------------------------------------------------------------------------------------------------
def test_audit_counts_every_broken_constraint(spark, tmp_root):
    at = [dt.datetime(2021, 1, 1, h) for h in range(4)]
    wh = loads.new_warehouse(spark, "", tmp_root)
    rows = {
        "users": [("u1",), ("u1",), ("u1",), ("u2",), (None,), (None,)],
        "songs": [("s1",), ("",), ("",)],
        "artists": [],
        "time": [(at[0],), (at[1],)],
        "songplays": [(1, at[0], "u1", "s1", "a1"), (1, at[0], "u1", "", "a1"), (2, at[2], "u3", "S1", None), (None, None, "u3", None, None), (None, at[3], None, "s1", None)],
    }
    for name, values in rows.items():
        columns = {"songplays": ["songplay_id", "start_time", "user_id", "song_id", "artist_id"]}.get(name, list(STAR_TABLES[name].key))
        schema = ", ".join(f"{c} {STAR_TABLES[name].schema[c].dataType.simpleString()}" for c in columns)
        wh.insert(name, spark.createDataFrame(values, schema), columns)
    found = audits.audit_warehouse(wh).collect()
    broken = defaultdict(int, {(r.check, r.table_name, r.column_name): r.violations for r in found})
    assert len(found) == len(broken) == 19
    assert {k: n for k, n in broken.items() if n} == {
        ("primary_key", "users", "user_id"): 1,
        ("primary_key", "songs", "song_id"): 1,
        ("primary_key", "songplays", "songplay_id"): 1,
        ("unique", "songplays", "start_time,user_id"): 1,
        ("foreign_key", "songplays", "start_time"): 2,
        ("foreign_key", "songplays", "user_id"): 2,
        ("foreign_key", "songplays", "song_id"): 1,
        ("foreign_key", "songplays", "artist_id"): 2,
        ("not_null", "users", "user_id"): 2,
        ("not_null", "songplays", "songplay_id"): 2,
        ("not_null", "songplays", "start_time"): 1,
        ("not_null", "songplays", "user_id"): 1,
        ("not_null", "songplays", "song_id"): 1,
        ("not_null", "songplays", "artist_id"): 3,
    }
