"""Load jobs over stored tables: each takes a session and the folder holding the
staged and earlier-loaded tables, writes into a new warehouse folder under the
session's checkpoint folder, and returns what it loaded or a size report.

Inputs (Parquet tables ``<root>/<name>.parquet``):

* ``listen_events``: the staged activity log, lengths as logged;
* ``song_catalog``: the staged song records;
* ``known_users``, ``known_songs``, ``known_artists``, ``known_plays``: the
  star as an earlier load left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import star
from starling.session import stored, work_location
from starling.sources.tables import LOAD_ORDER, SONGPLAYS, read_table
from starling.sources.warehouse import Warehouse


def staged(spark: SparkSession, root: str, places: int = 0) -> tuple[DataFrame, DataFrame]:
    """The staged log and songs of ``root``, conformed to the staging tables."""
    events = star.stage_events(read_table(spark, root, "listen_events"), places)
    songs = star.stage_songs(read_table(spark, root, "song_catalog"), places)
    return events, songs


def earlier_load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables an earlier load left in ``root``, by star table name."""
    return {
        "users": read_table(spark, root, "known_users"),
        "songs": read_table(spark, root, "known_songs"),
        "artists": read_table(spark, root, "known_artists"),
        "songplays": read_table(spark, root, "known_plays"),
    }


def new_warehouse(spark: SparkSession, label: str, target: str | None = None) -> Warehouse:
    return Warehouse(spark, target or work_location(spark, label))


def seeded_warehouse(
    spark: SparkSession, root: str, label: str, target: str | None = None, tables=None
) -> Warehouse:
    """A warehouse holding the earlier load's tables (time rebuilt from its
    plays), or only the named ``tables`` of it."""
    wh = new_warehouse(spark, label, target)
    known = earlier_load(spark, root)
    if tables is None:
        star.seed_from_snapshot(wh, known["users"], known["songs"], known["artists"], known["songplays"])
    else:
        for t in tables:
            wh.import_table(t, star.time_from_plays(known["songplays"]) if t == "time" else known[t])
    return wh


def sizes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per star table: table_name and row_count."""
    return spark.createDataFrame(
        [(t, wh.count(t)) for t in LOAD_ORDER], "table_name string, row_count bigint"
    )


# -- full runs -----------------------------------------------------------------------
def run_first_load(spark: SparkSession, staging_root: str, target: str) -> list:
    """Stage the log and songs of ``staging_root`` and load them into empty
    tables at ``target``; returns the load report."""
    wh = Warehouse(spark, target)
    events, songs = staged(spark, staging_root)
    return star.load_star(wh, events, songs)


def _sizes_of(spark: SparkSession, reports: list) -> DataFrame:
    return star.report_frame(spark, reports, columns=("table_name", "rows_after")).withColumnRenamed(
        "rows_after", "row_count"
    )


def first_load_star(spark: SparkSession, root: str) -> DataFrame:
    """Full first run into empty tables; one row per table with its size."""
    return _sizes_of(spark, run_first_load(spark, root, work_location(spark, "first-load")))


def run_incremental_load(spark: SparkSession, staging_root: str, target: Warehouse) -> list:
    events, songs = staged(spark, staging_root)
    return star.load_star(target, events, songs)


def incremental_load_star(spark: SparkSession, root: str) -> DataFrame:
    """Add the staged log and songs to the star an earlier load filled.

    Only new dimension keys are appended; plays are appended without comparing
    them to earlier plays. Reports rows added and rows after, per table.
    """
    wh = seeded_warehouse(spark, root, "incremental-load")
    return star.report_frame(spark, run_incremental_load(spark, root, wh))


def undo_last_load(spark: SparkSession, root: str) -> DataFrame:
    """Add the staged log and songs to the earlier load's star, then take exactly
    those rows out again. A load that stops at a play without a required value is
    undone as far as it came. One row per table: rows_removed and rows_after."""
    wh = seeded_warehouse(spark, root, "undone-load")
    try:
        run_incremental_load(spark, root, wh)
    except Exception as error:
        if "constraint violated" not in str(error):
            raise
    rows = [(r.table_name, -r.rows_added, r.rows_after) for r in star.undo_load(wh)]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_after bigint")


def two_step_incremental_load(spark: SparkSession, root: str, cutoff_ms: int = 1610668800000) -> DataFrame:
    """Load the log in two time slices: events before ``cutoff_ms`` into empty
    tables, then the rest (later or NULL ``ts``) into the tables the first left.

    Songs stay staged for both steps. Reports each table's size at the end.
    """
    events, songs = staged(spark, root)
    wh = new_warehouse(spark, "two-step-load")
    first = events.where(F.col("ts") < F.lit(cutoff_ms))
    rest = events.where(F.col("ts").isNull() | (F.col("ts") >= F.lit(cutoff_ms)))
    star.load_star(wh, first, songs)
    return _sizes_of(spark, star.load_star(wh, rest, songs))


def load_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """The load log of the two-slice load: one row per table and load, with
    the rows each load added and the table's size after it, in load order."""
    events, songs = staged(spark, root)
    wh = new_warehouse(spark, "audited-load")
    cutoff = 1610668800000
    star.load_star(wh, events.where(F.col("ts") < F.lit(cutoff)), songs)
    star.load_star(wh, events.where(F.col("ts").isNull() | (F.col("ts") >= F.lit(cutoff))), songs)
    return wh.read("load_log").select(
        "load_id", "loaded_at", "step", "table_name", "rows_added", "rows_after"
    ).orderBy("loaded_at", "load_id", "step")


# -- one builder at a time, against the earlier load's tables ----------------------------
def _one_table(spark: SparkSession, root: str, label: str, tables) -> tuple[Warehouse, DataFrame, DataFrame]:
    wh = seeded_warehouse(spark, root, label, tables=tables)
    events, songs = staged(spark, root)
    return wh, events, songs


def load_users_dimension(spark: SparkSession, root: str) -> DataFrame:
    """New users' attributes at their latest event (ties kept), appended and returned."""
    wh, events, _ = _one_table(spark, root, "users-load", ["users"])
    return star.append_users(wh, events)


def load_users_one_row_per_user(spark: SparkSession, root: str) -> DataFrame:
    """As the users load, but exactly one row per new user, the same on every run."""
    wh, events, _ = _one_table(spark, root, "users-load", ["users"])
    return star.append_users(wh, events, one_row=True)


def load_songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged song records with new song ids, appended and returned."""
    wh, _, songs = _one_table(spark, root, "songs-load", ["songs"])
    return star.append_songs(wh, songs)


def load_artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per new (artist id, name, location), appended and returned."""
    wh, _, songs = _one_table(spark, root, "artists-load", ["artists"])
    return star.append_artists(wh, songs)


def load_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Fill an empty time table from every distinct event instant of the log."""
    wh = new_warehouse(spark, "time-load")
    events, _ = staged(spark, root)
    return star.append_times(wh, events)


def _with_new_dimensions(spark: SparkSession, root: str, label: str) -> tuple[Warehouse, DataFrame]:
    wh, events, songs = _one_table(spark, root, label, ["songs", "artists", "songplays"])
    wh.append("songs", star.new_songs(songs, wh.read("songs")))
    wh.append("artists", star.new_artists(songs, wh.read("artists")))
    return wh, events


def load_songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """Plays resolved against known plus newly loaded songs and artists,
    appended to the earlier fact with new unique ids, and returned."""
    wh, events = _with_new_dimensions(spark, root, "plays-load")
    return star.append_plays(wh, events)


def append_new_plays_only(spark: SparkSession, root: str) -> DataFrame:
    """Play load that skips (start_time, user_id) pairs the fact already holds."""
    wh, events = _with_new_dimensions(spark, root, "plays-load")
    return star.append_plays(wh, events, skip_held=True)


def dense_play_ids(spark: SparkSession, root: str) -> DataFrame:
    """The plays a fact load would append, with consecutive, repeatable ids
    continuing after the largest existing id."""
    wh, events = _with_new_dimensions(spark, root, "dense-ids")
    plays = star.resolve_plays(events, wh.read("songs"), wh.read("artists"))
    return star.with_dense_play_ids(plays, wh.read("songplays"))


def load_songplays_exact_length(spark: SparkSession, root: str, places: int = 5) -> DataFrame:
    """First-load play fact matching lengths at five decimal places (truncated)."""
    events, songs = staged(spark, root, places)
    plays = star.resolve_plays(events, star.new_songs(songs, None), star.new_artists(songs, None))
    return star.with_sparse_ids(plays, "songplay_id", 1)


# -- the flagship report ----------------------------------------------------------------
def top_listeners_after_load(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """After a first load of the staged log and songs, the ``k`` (user, level)
    pairs with the most plays. No table is written: the builders compose lazily."""
    from starling.plans.reports import top_listener_pairs

    events, songs = staged(spark, root)
    plays = star.resolve_plays(events, star.new_songs(songs, None), star.new_artists(songs, None))
    return top_listener_pairs(plays, k)


__all__ = [
    "SONGPLAYS",
    "append_new_plays_only",
    "dense_play_ids",
    "first_load_star",
    "incremental_load_star",
    "load_artists_dimension",
    "load_songplays_exact_length",
    "load_songplays_fact",
    "load_songs_dimension",
    "load_time_dimension",
    "load_users_dimension",
    "load_users_one_row_per_user",
    "run_first_load",
    "top_listeners_after_load",
    "two_step_incremental_load",
]


# -- the same loads in SQL, as stated results for tests over Parquet views -----------------
_STAR_CTES = """
WITH ev AS (SELECT *, trunc(length) AS len FROM listen_events),
latest AS (SELECT user_id, max(ts) AS ts FROM ev
           WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
users AS (SELECT DISTINCT e.user_id, e.first_name, e.last_name, e.gender, e.level
          FROM ev e JOIN latest m ON e.user_id = m.user_id AND e.ts = m.ts),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(trunc(duration) AS DOUBLE) AS duration
          FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (SELECT artist_id, artist_name AS name, artist_location AS location,
                   max(CAST(trunc(artist_latitude) AS DOUBLE)) AS latitude,
                   max(CAST(trunc(artist_longitude) AS DOUBLE)) AS longitude
            FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3),
time AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM ev WHERE ts IS NOT NULL),
plays AS (SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, e.user_id, e.level,
                 s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
          FROM ev e
          JOIN songs s ON e.song = s.title AND e.len = s.duration
          JOIN (SELECT DISTINCT artist_id, name FROM artists) a
            ON a.artist_id = s.artist_id AND a.name = e.artist_name)
"""

FIRST_LOAD_STAR_SQL = _STAR_CTES + """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
UNION ALL SELECT 'songplays', count(*) FROM plays
"""

TOP_LISTENERS_AFTER_LOAD_SQL = _STAR_CTES + """
SELECT user_id, level, count(*) AS plays FROM plays GROUP BY 1, 2
ORDER BY plays DESC, user_id, level LIMIT 10
"""

LOAD_USERS_DIMENSION_SQL = _STAR_CTES + """
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM known_users)
"""

LOAD_SONGS_DIMENSION_SQL = _STAR_CTES + """
SELECT * FROM songs WHERE song_id NOT IN (SELECT song_id FROM known_songs)
"""

LOAD_ARTISTS_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       max(CAST(trunc(artist_latitude) AS DOUBLE)) AS latitude,
       max(CAST(trunc(artist_longitude) AS DOUBLE)) AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists)
GROUP BY 1, 2, 3
"""

LOAD_TIME_DIMENSION_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
      FROM listen_events WHERE ts IS NOT NULL)
"""

INCREMENTAL_LOAD_STAR_SQL = """
WITH ev AS (SELECT *, trunc(length) AS len FROM listen_events),
latest AS (SELECT user_id, max(ts) AS ts FROM ev
           WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
new_users AS (SELECT DISTINCT e.user_id, e.first_name, e.last_name, e.gender, e.level
              FROM ev e JOIN latest m ON e.user_id = m.user_id AND e.ts = m.ts
              WHERE e.user_id NOT IN (SELECT user_id FROM known_users)),
new_songs AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(trunc(duration) AS DOUBLE) AS duration
              FROM song_catalog WHERE song_id IS NOT NULL
                AND song_id NOT IN (SELECT song_id FROM known_songs)),
new_artists AS (SELECT artist_id, artist_name AS name, artist_location AS location
                FROM song_catalog WHERE artist_id IS NOT NULL
                  AND artist_id NOT IN (SELECT artist_id FROM known_artists) GROUP BY 1, 2, 3),
old_time AS (SELECT DISTINCT start_time FROM known_plays),
new_time AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM ev
             WHERE ts IS NOT NULL AND make_timestamp(ts * 1000) NOT IN (SELECT start_time FROM old_time)),
songs AS (SELECT song_id, title, artist_id, duration FROM known_songs
          UNION ALL SELECT song_id, title, artist_id, duration FROM new_songs),
names AS (SELECT DISTINCT artist_id, name FROM (SELECT artist_id, name FROM known_artists
          UNION ALL SELECT artist_id, name FROM new_artists)),
plays AS (SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, e.user_id, e.level,
                 s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
          FROM ev e JOIN songs s ON e.song = s.title AND e.len = s.duration
          JOIN names a ON a.artist_id = s.artist_id AND a.name = e.artist_name)
SELECT 'users' AS table_name, (SELECT count(*) FROM new_users) AS rows_added,
       (SELECT count(*) FROM known_users) + (SELECT count(*) FROM new_users) AS rows_after
UNION ALL SELECT 'songs', (SELECT count(*) FROM new_songs),
       (SELECT count(*) FROM known_songs) + (SELECT count(*) FROM new_songs)
UNION ALL SELECT 'artists', (SELECT count(*) FROM new_artists),
       (SELECT count(*) FROM known_artists) + (SELECT count(*) FROM new_artists)
UNION ALL SELECT 'time', (SELECT count(*) FROM new_time),
       (SELECT count(*) FROM old_time) + (SELECT count(*) FROM new_time)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM plays),
       (SELECT count(*) FROM known_plays) + (SELECT count(*) FROM plays)
"""

# The fact rows a load appends against known plus newly loaded songs and
# artists, without their ids (whose values are open).
LOAD_SONGPLAYS_FACT_SQL = """
WITH ev AS (SELECT *, trunc(length) AS len FROM listen_events),
songs AS (SELECT song_id, title, artist_id, duration FROM known_songs
          UNION ALL
          SELECT DISTINCT song_id, title, artist_id, CAST(trunc(duration) AS DOUBLE)
          FROM song_catalog
          WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM known_songs)),
names AS (SELECT DISTINCT artist_id, name FROM (
          SELECT artist_id, name FROM known_artists
          UNION ALL
          SELECT artist_id, artist_name FROM song_catalog
          WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists)))
SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, e.user_id, e.level,
       s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM ev e
JOIN songs s ON e.song = s.title AND e.len = s.duration
JOIN names a ON a.artist_id = s.artist_id AND a.name = e.artist_name
"""
