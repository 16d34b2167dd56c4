"""Catalog songs for logged tracks that the exact play match loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.numeric import truncate_whole
from starling.sources.tables import read_table

TRACK = ["artist_name", "song", "seconds"]


def unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged tracks (artist name, song and whole seconds, none NULL) that no catalog
    record equals, with their ``plays``."""
    tracks = (
        events.where(F.col("page") == "NextSong")
        .select("artist_name", "song", truncate_whole("length", "bigint").alias("seconds"))
        .dropna()
        .groupBy(TRACK)
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    exact = catalog.select("artist_name", F.col("title").alias("song"), truncate_whole("duration", "bigint").alias("seconds"))
    return tracks.join(exact.distinct(), TRACK, "left_anti")


def closest_songs(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """``tracks`` with the ``song_id`` of the catalog record nearest in length, and the
    ``gap`` in seconds, among those of the same artist and title but for case and outer
    spaces; NULLs without one. Equal gaps go to the smallest id.

    Songs and tracks of a name are sorted by length together. The nearest song is then
    the last one before a track in one of the two directions, so no pairs are formed,
    however many records share a title.
    """
    name = [F.lower(F.trim("artist_name")).alias("artist"), F.lower(F.trim("title")).alias("title")]
    songs = (
        catalog.where(F.col("song_id").isNotNull())
        .select(*name, truncate_whole("duration", "bigint").alias("seconds"), "song_id")
        .dropna()
        .groupBy("artist", "title", "seconds")
        .agg(F.min("song_id").alias("song_id"))
        .select("artist", "title", "seconds", F.struct("seconds", "song_id").alias("found"), F.lit(None).cast(tracks.schema).alias("track"))
    )
    asked = tracks.withColumn("title", F.col("song")).select(
        *name, "seconds", F.lit(None).cast(songs.schema["found"].dataType).alias("found"), F.struct(*tracks.columns).alias("track")
    )
    own = Window.partitionBy("artist", "title")
    songs_first = F.col("track").isNotNull()
    ways = [own.orderBy("seconds", songs_first), own.orderBy(F.desc("seconds"), songs_first)]
    found = [F.last("found", ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, 0)) for way in ways]
    near = [F.when(c.isNotNull(), F.struct(F.abs(c["seconds"] - F.col("seconds")).alias("gap"), c["song_id"].alias("song_id"))) for c in map(F.col, ("below", "above"))]
    return (
        songs.unionByName(asked)
        .withColumns({"below": found[0], "above": found[1]})
        .where(F.col("track").isNotNull())
        .select("track.*", F.least(*near).alias("near"))
        .select(*tracks.columns, "near.song_id", "near.gap")
    )


def closest_songs_for_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """For every logged track that the exact play match loses, the closest catalog song."""
    catalog = read_table(spark, root, "song_catalog")
    return closest_songs(unmatched_tracks(read_table(spark, root, "listen_events"), catalog), catalog)


CLOSEST_SONGS_FOR_UNMATCHED_PLAYS_SQL = """
WITH tracks AS (
  SELECT artist_name, song, CAST(trunc(length) AS BIGINT) AS seconds, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND artist_name IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
songs AS (SELECT *, CAST(trunc(duration) AS BIGINT) AS whole FROM song_catalog),
lost AS (SELECT * FROM tracks t WHERE NOT EXISTS (
  SELECT 1 FROM songs s WHERE s.artist_name = t.artist_name AND s.title = t.song AND s.whole = t.seconds))
SELECT l.artist_name, l.song, l.seconds, l.plays, min_by(s.song_id, (abs(s.whole - l.seconds), s.song_id)) AS song_id,
       min(abs(s.whole - l.seconds)) AS gap
FROM lost l LEFT JOIN songs s ON s.song_id IS NOT NULL AND lower(trim(s.artist_name)) = lower(trim(l.artist_name))
     AND lower(trim(s.title)) = lower(trim(l.song))
GROUP BY ALL
"""
