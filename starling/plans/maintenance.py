"""Table maintenance: cleanups, merges, layouts and previews of the star.

Jobs that replace a table's contents write a new snapshot through
:meth:`~starling.sources.warehouse.Warehouse.replace`, so readers never see a
half-written table and nothing earlier is deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.time import calendar_parts
from starling.operators.joins import BROADCAST_LIMIT, look_up
from starling.plans.loads import earlier_load, new_warehouse, stored
from starling.sources.tables import ARTISTS, SONGPLAYS, SONGS, USERS, read_table
from starling.session import work_location

PLAY_COLUMNS = [c for c in SONGPLAYS.columns if c != "songplay_id"]


# -- repeated plays --------------------------------------------------------------------------
def oldest_copy_per_play(plays: DataFrame) -> DataFrame:
    """One row per play (rows equal apart from ``songplay_id``, NULL equal to
    NULL): the copy with the smallest id. A grouping, so map-side partial
    aggregation shrinks repeats before the shuffle."""
    return plays.groupBy(*PLAY_COLUMNS).agg(F.min("songplay_id").alias("songplay_id")).select(
        SONGPLAYS.columns
    )


def dedupe_known_plays(spark: SparkSession, root: str) -> DataFrame:
    """Remove plays a rerun appended twice under new ids; the fact's contents
    are replaced by the result, which is read back."""
    wh = new_warehouse(spark, "dedupe-plays")
    wh.import_table("songplays", read_table(spark, root, "known_plays"))
    wh.replace("songplays", oldest_copy_per_play(wh.read("songplays")))
    return wh.read("songplays")


# -- merge of users ---------------------------------------------------------------------------
def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per user id (not NULL): its attributes at its largest non-NULL
    ``ts``, the greatest by (level, first_name, last_name, gender) among ties,
    binary order, NULL lowest."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("ts").desc(),
        *[F.col(c).desc_nulls_last() for c in ("level", "first_name", "last_name", "gender")],
    )
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    top = rows.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1)
    return top.select(USERS.columns)


def upsert_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Users updated to their latest logged attributes, new users inserted, and
    users absent from the log kept unchanged (repeats included)."""
    latest = latest_user_rows(events)
    untouched = users.join(latest.select("user_id"), "user_id", "left_anti").select(USERS.columns)
    return untouched.unionByName(latest)


def upsert_user_levels(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log into the users dimension (update known, insert new)."""
    wh = new_warehouse(spark, "users-merge")
    wh.import_table("users", read_table(spark, root, "known_users"))
    wh.replace("users", upsert_users(wh.read("users"), read_table(spark, root, "listen_events")))
    return wh.read("users")


# -- layouts ---------------------------------------------------------------------------------
def write_plays_by_month(plays: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the fact into year=/month= folders of its start time.

    Rows are range-partitioned on (year, month, start_time): a month spreads
    over as many tasks as its size needs, and each task writes to one or two
    month folders, so folders get few files and no task holds a whole month.
    """
    n = partitions or int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        plays.withColumn("year", F.year("start_time").cast("int"))
        .withColumn("month", F.month("start_time").cast("int"))
        .repartitionByRange(n, "year", "month", "start_time")
        .write.mode("errorifexists")
        .partitionBy("year", "month")
        .parquet(path)
    )


def partition_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The fact written by year and month of play, read back (a read limited to
    one month lists and reads only that month's folder)."""
    path = work_location(spark, "plays-by-month")
    write_plays_by_month(read_table(spark, root, "known_plays"), path)
    return spark.read.parquet(path).select(*SONGPLAYS.columns, "year", "month")


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, by: str, sort: list[str]) -> None:
    """Save ``df`` as a catalog table at ``path``, bucketed by ``by`` and sorted
    within buckets, so joins and aggregations on ``by`` read it without a shuffle."""
    (
        df.repartition(buckets, by)
        .write.mode("errorifexists")
        .bucketBy(buckets, by)
        .sortBy(*sort)
        .option("path", path)
        .saveAsTable(table)
    )


def write_star_layout(tables: dict[str, DataFrame], base: str, prefix: str, buckets: int) -> dict[str, str]:
    """Write users, songs, artists and songplays with their distribution and
    sort keys; returns catalog table names by star table."""
    names = {}
    for spec in (USERS, SONGS, ARTISTS, SONGPLAYS):
        name = f"{prefix}_{spec.name}"
        write_bucketed(
            tables[spec.name].select(spec.columns), name, f"{base}/{spec.name}", buckets,
            spec.distribute_by, list(spec.sort_by),
        )
        names[spec.name] = name
    return names


def write_star_bucketed_sorted(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Write the earlier load's star with its declared layouts; returns the
    play fact as read back from its bucketed table."""
    prefix = f"star_{uuid.uuid4().hex[:10]}"
    names = write_star_layout(earlier_load(spark, root), work_location(spark, "bucketed-star"), prefix, buckets)
    return spark.table(names["songplays"])


def compact_tables(wh, tables, target: int) -> DataFrame:
    """Merge the small files of ``tables`` into files of about ``target`` bytes. One
    row per table: files_before, files_after and row_count."""
    found = [(name, *wh.compact(name, target), wh.count(name)) for name in tables]
    return wh.spark.createDataFrame(found, "table_name string, files_before bigint, files_after bigint, row_count bigint")


# -- one wide table ----------------------------------------------------------------------------
#: Columns of the wide table by the dimension they come from: (key, {new name: column}).
WIDE = {
    "users": ("user_id", {"gender": "gender"}),
    "songs": ("song_id", {"title": "title", "song_year": "year"}),
    "artists": ("artist_id", {"artist_name": "name", "artist_location": "location"}),
}


def wide_plays(plays: DataFrame, dimensions: dict[str, DataFrame], limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Each play with the calendar parts of its time and the names and titles of its
    user, song and artist; NULLs where a dimension lacks the id."""
    wide = plays.select(SONGPLAYS.columns)
    for name, (key, columns) in WIDE.items():
        wide = look_up(wide, key, dimensions[name], columns, limit)
    calendar = [part.alias(name) for name, part in calendar_parts("start_time").items()]
    return wide.select(*SONGPLAYS.columns, *calendar, *[c for _, columns in WIDE.values() for c in columns])


def build_wide_plays(spark: SparkSession, root: str) -> DataFrame:
    """The play fact joined with all its dimensions, written as one wide table."""
    known = earlier_load(spark, root)
    return stored(wide_plays(known["songplays"], known), "wide-plays")


# -- preview ---------------------------------------------------------------------------------
PREVIEWED = ("listen_events", "song_catalog", "known_users", "known_songs", "known_artists", "known_plays")


def preview(tables: dict[str, DataFrame], rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of each table as JSON objects (NULLs written as null)."""
    frames = [
        df.limit(rows).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_text"),
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of each staged and star table, to check they are filled."""
    return preview({name: read_table(spark, root, name) for name in PREVIEWED})


DEDUPE_KNOWN_PLAYS_SQL = """
SELECT min(songplay_id) AS songplay_id, start_time, user_id, level, song_id, artist_id,
       session_id, location, user_agent
FROM known_plays GROUP BY ALL
"""

UPSERT_USER_LEVELS_SQL = """
WITH ranked AS (
  SELECT user_id, first_name, last_name, gender, level,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC,
             level DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, gender DESC NULLS LAST) AS r
  FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM known_users
WHERE user_id NOT IN (SELECT user_id FROM ranked)
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE r = 1
"""


def preview_warehouse(wh, rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of each of the warehouse's staging and star tables
    that exist, as JSON objects: a quick check that a load filled them."""
    from starling.sources.tables import ALL_TABLES

    return preview({name: wh.read(name) for name in ALL_TABLES if wh.exists(name)}, rows)


BUILD_WIDE_PLAYS_SQL = """
WITH u AS (SELECT user_id, first(gender ORDER BY gender NULLS FIRST) AS gender FROM known_users GROUP BY 1),
s AS (SELECT song_id, first({'title': title, 'year': year} ORDER BY title NULLS FIRST, year NULLS FIRST) AS r
      FROM known_songs GROUP BY 1),
a AS (SELECT artist_id, first({'name': name, 'location': location} ORDER BY name NULLS FIRST, location NULLS FIRST) AS r
      FROM known_artists GROUP BY 1)
SELECT p.*, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week, month(start_time) AS month,
       year(start_time) AS year, dayofweek(start_time) AS weekday, u.gender, s.r.title AS title, s.r.year AS song_year,
       a.r.name AS artist_name, a.r.location AS artist_location
FROM known_plays p LEFT JOIN u ON p.user_id = u.user_id LEFT JOIN s ON p.song_id = s.song_id
LEFT JOIN a ON p.artist_id = a.artist_id
"""
