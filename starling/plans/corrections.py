"""Corrections of stored rows: reload the plays of some days, erase users.

Both change only the files that hold a row concerned, in one step that readers see
whole or not at all, so a run that was stopped can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.time import epoch_ms_to_timestamp
from starling.operators.joins import broadcast_if_small
from starling.plans import star
from starling.plans.loads import earlier_load, new_warehouse, staged, stored
from starling.sources.tables import SONGPLAYS, STAGING_EVENTS
from starling.sources.warehouse import Warehouse

DAY_MS = 86_400_000
#: The week in which the stored plays and the staged log overlap.
OVERLAP = [dt.date(2020, 11, 30) + dt.timedelta(days=n) for n in range(7)]


# -- plays of some days -----------------------------------------------------------------------
def _within(value: Column, days: list[dt.date], at) -> Column:
    """Whether ``value`` lies on one of ``days``: comparisons that files can be
    skipped by, one range for each run of days. ``at`` gives a day's first value."""
    one, held = dt.timedelta(days=1), set(days)
    starts = sorted(day for day in held if day - one not in held)
    ends = sorted(day + one for day in held if day + one not in held)
    ranges = [(value >= at(start)) & (value < at(end)) for start, end in zip(starts, ends)]
    return F.coalesce(reduce(lambda a, b: a | b, ranges, F.lit(False)), F.lit(False))


def reload_days(wh: Warehouse, staging_events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Replace the fact's plays on ``days`` (UTC) by those that the staged log gives
    with the songs and artists as stored. All other plays keep their ids.

    A play without a required value fails the run before anything changes. One row
    per day: ``day``, ``rows_removed``, ``rows_added``.
    """
    in_log = _within(F.col("ts"), days, lambda day: F.lit((day - dt.date(1970, 1, 1)).days * DAY_MS))
    in_fact = _within(F.col("start_time"), days, lambda day: F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))
    plays = star.resolve_plays(staging_events.where(in_log), wh.read("songs"), wh.read("artists"))
    plays, last = star.with_next_play_ids(wh, plays)

    def per_day(rows: DataFrame) -> dict[dt.date, int]:
        return {r.day: r.n for r in rows.groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}

    removed, added = per_day(wh.read("songplays").where(in_fact)), per_day(plays)
    wh.edit("songplays", lambda rows: rows.withColumn("gone", in_fact), star.enforce_spec(plays, SONGPLAYS), top_id=last)
    counts = [(day, removed.get(day, 0), added.get(day, 0)) for day in sorted(set(days))]
    return wh.spark.createDataFrame(counts, "day date, rows_removed bigint, rows_added bigint")


def reload_plays_for_days(spark: SparkSession, root: str, days: list[dt.date] = OVERLAP) -> DataFrame:
    """Reload the week that the earlier load's plays share with the staged log. The
    plays are stored by time, so that a day lies in few files."""
    wh = new_warehouse(spark, "reload-days")
    events, songs = staged(spark, root)
    known = earlier_load(spark, root)
    for name, new in (("songs", star.new_songs), ("artists", star.new_artists)):
        wh.import_table(name, known[name])
        wh.append(name, new(songs, wh.read(name)))
    wh.import_table("songplays", known["songplays"].repartitionByRange("start_time"))
    return reload_days(wh, events, days)


RELOAD_PLAYS_FOR_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-11-30', DATE '2020-12-07', INTERVAL 1 DAY) t(d)),
songs AS (
  SELECT song_id, title, artist_id, duration FROM known_songs
  UNION SELECT song_id, title, artist_id, trunc(duration) FROM song_catalog
  WHERE song_id NOT IN (SELECT song_id FROM known_songs)),
artists AS (
  SELECT artist_id, name FROM known_artists
  UNION SELECT artist_id, artist_name FROM song_catalog
  WHERE artist_id NOT IN (SELECT artist_id FROM known_artists)),
plays AS (
  SELECT DISTINCT epoch_ms(e.ts) AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id,
         e.location, e.user_agent
  FROM listen_events e JOIN songs s ON e.song = s.title AND trunc(e.length) = s.duration
  JOIN artists a ON a.artist_id = s.artist_id AND a.name = e.artist_name)
SELECT day, (SELECT count(*) FROM known_plays WHERE CAST(start_time AS DATE) = day) AS rows_removed,
       (SELECT count(*) FROM plays WHERE CAST(start_time AS DATE) = day) AS rows_added
FROM days
"""


# -- users who are to be forgotten --------------------------------------------------------------
PERSONAL = ("staging_events", "users", "songplays")


def erase(wh: Warehouse, user_ids: DataFrame, tables: tuple[str, ...] = PERSONAL) -> DataFrame:
    """Remove every row of ``user_ids`` (column ``user_id``) from ``tables``, and the
    files that held one.

    One row per table: ``table_name``, ``rows_removed``, ``rows_left``. Files of earlier
    runs are not deleted here; the warehouse's table ``files_to_delete`` then lists
    their paths, and the erasure is complete once they are gone from the store.
    """
    listed = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    listed = broadcast_if_small(stored(listed, "erased-users").withColumn("gone", F.lit(True)))

    def mark(rows: DataFrame) -> DataFrame:
        return rows.join(listed, "user_id", "left").withColumn("gone", F.col("gone").isNotNull())

    report, left_files = [], []
    for name in tables:
        sizes = mark(wh.read(name)).agg(F.count_if("gone").alias("gone"), F.count(F.lit(1)).alias("all")).first()
        wh.edit(name, mark)
        left_files += [(name, path) for path in wh.purge(name)]
        report.append((name, sizes["gone"], sizes["all"] - sizes["gone"]))
    if left_files:
        wh.append("files_to_delete", wh.spark.createDataFrame(left_files, "table_name string, path string"))
    return wh.spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase everyone who has confirmed a cancellation from the staged log, the
    users dimension and the play fact."""
    wh = new_warehouse(spark, "erase-users")
    events, _ = staged(spark, root)
    known = earlier_load(spark, root)
    for name, rows in zip(PERSONAL, (events.select(STAGING_EVENTS.columns), known["users"], known["songplays"])):
        wh.import_table(name, rows)
    left = wh.read("staging_events").where((F.col("page") == "Cancellation Confirmation") & (F.col("user_id") != ""))
    return erase(wh, left)


ERASE_USERS_SQL = """
WITH listed AS (SELECT DISTINCT user_id FROM listen_events
                WHERE page = 'Cancellation Confirmation' AND user_id <> ''),
tables AS (SELECT 'staging_events' AS table_name, user_id FROM listen_events
           UNION ALL SELECT 'users', user_id FROM known_users
           UNION ALL SELECT 'songplays', user_id FROM known_plays)
SELECT table_name, count(l.user_id) AS rows_removed, count(*) - count(l.user_id) AS rows_left
FROM tables t LEFT JOIN listed l ON t.user_id = l.user_id GROUP BY 1
"""
