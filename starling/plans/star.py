"""Builders and loads of the music star schema.

Staging holds the activity log (``staging_events``) and the song records
(``staging_songs``). Four dimension builders derive the rows each dimension
lacks, and the fact builder resolves logged plays to song and artist ids:

    staging_events -> users, time
    staging_songs  -> songs, artists
    staging_events + songs + artists -> songplays

Dimensions are insert-only: a builder appends only keys the target does not
hold (``NOT IN`` with SQL's NULL rules), so a known user keeps its old level.
The fact is not compared with earlier plays, so a rerun appends them again;
:func:`new_plays_only` is the guarded variant.

Each builder is a lazy DataFrame over its inputs. :func:`load_star` writes the
tables in dependency order and re-reads songs and artists after writing them,
so the fact sees the dimensions as stored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.numeric import truncate_decimal, truncate_whole
from starling.functions.time import calendar_parts, epoch_ms_to_timestamp
from starling.operators.distinct import not_among, one_of_equal_rows
from starling.operators.joins import join_frequent_first
from starling.operators.keys import next_id, not_in, with_dense_ids, with_packed_ids, with_sparse_ids
from starling.operators.latest import latest_rows, one_row_per_key
from starling.sources.tables import (
    ARTISTS,
    LOAD_ORDER,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    conform,
)
from starling.sources.warehouse import Warehouse

PLAY_COLUMNS = [c for c in SONGPLAYS.columns if c != "songplay_id"]


# -- staging ------------------------------------------------------------------
def _conform_measured(df: DataFrame, spec, measured: tuple[str, ...], places: int) -> DataFrame:
    cols = []
    for f in spec.schema.fields:
        if f.name in measured:
            cut = truncate_decimal(f.name, places) if places else truncate_whole(f.name, str(f.dataType.simpleString()))
            cols.append(cut.alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(cols)


def stage_events(events: DataFrame, places: int = 0) -> DataFrame:
    """Conform a raw activity log to ``staging_events``.

    ``length`` is truncated toward zero to whole seconds, or to ``places``
    decimal places when given.
    """
    return _conform_measured(events, STAGING_EVENTS, ("length",), places)


def stage_songs(songs: DataFrame, places: int = 0) -> DataFrame:
    """Conform raw song records to ``staging_songs``: coordinates and duration
    truncated toward zero to whole numbers, or to ``places`` decimal places."""
    return _conform_measured(
        songs, STAGING_SONGS, ("artist_latitude", "artist_longitude", "duration"), places
    )


# -- dimension builders ---------------------------------------------------------
def _lacking(rows: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows whose key the target lacks (SQL ``NOT IN``); no target = empty target."""
    return rows if target is None else not_in(rows, target, key)


def new_users(staging_events: DataFrame, users: DataFrame | None) -> DataFrame:
    """Each new user's attributes at their latest logged event, ties kept.

    Any page counts. Rows with a NULL user id or NULL ``ts`` never qualify;
    the empty id '' is an ordinary user. Two rows at a user's latest instant
    that differ (say in level) both load.
    """
    latest = latest_rows(staging_events, ["user_id"], "ts")
    candidates = latest.select(USERS.columns).distinct()
    return _lacking(candidates, users, "user_id")


def new_users_one_row(staging_events: DataFrame, users: DataFrame | None) -> DataFrame:
    """As :func:`new_users`, but exactly one row per user: the greatest of the
    tied rows by (level, first_name, last_name, gender), so reruns agree."""
    rows = new_users(staging_events, users)
    order = [F.col(c).desc_nulls_last() for c in ("level", "first_name", "last_name", "gender")]
    return one_row_per_key(rows, ["user_id"], order)


def new_songs(staging_songs: DataFrame, songs: DataFrame | None) -> DataFrame:
    """Distinct song records whose song id the songs dimension lacks.

    A song id repeats when its records differ in title, artist, year or
    truncated duration; NULL ids are never loaded (the key is required).
    """
    src = staging_songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", F.col("duration").cast("double").alias("duration")
    )
    return _lacking(src, songs, "song_id").distinct()


def new_artists(staging_songs: DataFrame, artists: DataFrame | None) -> DataFrame:
    """One row per new (artist id, name, location) with the largest coordinates.

    Latitude and longitude are separate maxima and may come from different
    rows; NULLs are skipped. An id repeats under several names or locations.
    """
    src = _lacking(staging_songs.where(F.col("artist_id").isNotNull()), artists, "artist_id")
    return src.groupBy("artist_id", "artist_name", "artist_location").agg(
        F.max(F.col("artist_latitude").cast("double")).alias("latitude"),
        F.max(F.col("artist_longitude").cast("double")).alias("longitude"),
    ).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        "latitude",
        "longitude",
    )


def time_rows(instants: DataFrame, column: str = "start_time") -> DataFrame:
    """Calendar rows for a frame of ``timestamp_ntz`` instants."""
    parts = calendar_parts(column)
    return instants.select(F.col(column).alias("start_time"), *[c.alias(n) for n, c in parts.items()])


def new_times(staging_events: DataFrame, time: DataFrame | None) -> DataFrame:
    """One calendar row per distinct event instant the time dimension lacks."""
    instants = (
        staging_events.where(F.col("ts").isNotNull())
        .select(epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return time_rows(_lacking(instants, time, "start_time"))


def time_from_plays(plays: DataFrame) -> DataFrame:
    """Calendar rows of the distinct play instants of a fact table."""
    return time_rows(plays.select("start_time").where(F.col("start_time").isNotNull()).distinct())


# -- fact builder -----------------------------------------------------------------
def song_artist_pairs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song paired with every name its artist id is stored under."""
    names = artists.select("artist_id", F.col("name").alias("artist_name")).distinct()
    return songs.select(
        "song_id", "artist_id", F.col("title").alias("song_name"), "duration"
    ).join(names, "artist_id")


def _with_track(df: DataFrame, artist_name: str, title: str, length: str) -> DataFrame:
    """Rows that name a track, with 128 bits of hashes of its artist, title and length
    in place of these columns."""
    # Adding 0.0 makes -0.0 and 0.0 the same length.
    names = [F.col(artist_name), F.col(title), F.col(length).cast("double") + F.lit(0.0)]
    marks = {f"_track{seed}": F.xxhash64(F.lit(seed), *names) for seed in (1, 2)}
    named = df.where(F.col(artist_name).isNotNull() & F.col(title).isNotNull() & F.col(length).isNotNull())
    return named.withColumns(marks).drop(artist_name, title, length)


def match_plays(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Play rows, repeats included: events matched to a song by artist name, title and length.

    The match is exact (case and blanks matter, NULL never matches) on the
    staged, truncated length against the stored duration. Unmatched events are
    dropped. ``location`` and ``user_agent`` are the listener's. The three are
    compared by 128 bits of hashes. Catalogs too large to be broadcast are
    broadcast for the tracks played most, and only the other plays are shuffled.
    """
    tracks = _with_track(song_artist_pairs(songs, artists), "artist_name", "song_name", "duration")
    columns = ["ts", "user_id", "level", "session_id", "location", "user_agent"]
    events = _with_track(staging_events.select("artist_name", "song", "length", *columns), "artist_name", "song", "length")
    return join_frequent_first(events, tracks, ["_track1", "_track2"]).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), *[c for c in PLAY_COLUMNS if c != "start_time"]
    )


def resolve_plays(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The distinct play rows of :func:`match_plays`."""
    return match_plays(staging_events, songs, artists).distinct()


def enforce_spec(df: DataFrame, spec) -> DataFrame:
    """Fail the write on a row breaking the table's declared constraints: a
    NULL in a required column or a string over its UTF-8 byte width. The
    check is one condition evaluated in the write's own tasks, so the job
    aborts before committing and nothing is appended."""
    from starling.functions.text import byte_length

    conds = [F.col(c).isNull() for c in spec.required]
    conds += [F.coalesce(byte_length(c) > F.lit(w), F.lit(False)) for c, w in spec.widths.items()]
    if not conds:
        return df
    bad = conds[0]
    for c in conds[1:]:
        bad = bad | c
    msg = (
        f"constraint violated in {spec.name}: NULL in a required column ({', '.join(spec.required)}) "
        f"or a value over its byte width ({', '.join(f'{c} {w}' for c, w in spec.widths.items())})"
    )
    first = df.columns[0]
    return df.withColumn(first, F.when(bad, F.raise_error(F.lit(msg))).otherwise(F.col(first)))


def with_play_ids(plays: DataFrame, existing: DataFrame) -> DataFrame:
    """Give play rows new sparse ids above every id of the ``existing`` fact."""
    return with_sparse_ids(plays, "songplay_id", next_id(existing, "songplay_id"))


def with_next_play_ids(wh: Warehouse, plays: DataFrame) -> tuple[DataFrame, int]:
    """Store play rows and give them the ids after the largest one of ``wh``'s fact, without
    gaps; also returns the last. The fact itself is not read if loads wrote it."""
    return with_packed_ids(plays, "songplay_id", wh.highest_id("songplays", "songplay_id") + 1)


def distinct_with_next_ids(wh: Warehouse, plays: DataFrame) -> tuple[DataFrame, int]:
    """As :func:`with_next_play_ids`, but equal rows of ``plays`` count once. They are
    told apart once they are stored, so most plays need no shuffle for it; the ids of
    left out copies stay unused."""
    rows, last = with_next_play_ids(wh, plays)
    return one_of_equal_rows(rows, "songplay_id"), last


def with_dense_play_ids(plays: DataFrame, existing: DataFrame) -> DataFrame:
    """Give play rows consecutive ids after the largest existing id, in the total
    order of their eight columns (ascending, NULL first): the same on every run."""
    order = [F.col(c).asc_nulls_first() for c in PLAY_COLUMNS]
    start = next_id(existing, "songplay_id")
    return with_dense_ids(plays, "songplay_id", order, start)


def new_plays_only(plays: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop play rows whose (start_time, user_id) the fact already holds."""
    held = existing.where(F.col("start_time").isNotNull() & F.col("user_id").isNotNull())
    return not_among(plays, held, ["start_time", "user_id"], "start_time")


def events_without_play(staging_events: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop events at whose time the fact already holds a play of their user."""
    timed = staging_events.withColumn("start_time", epoch_ms_to_timestamp("ts"))
    return new_plays_only(timed, existing).drop("start_time")


# -- loads ---------------------------------------------------------------------------
def append_users(wh: Warehouse, staging_events: DataFrame, one_row: bool = False) -> DataFrame:
    build = new_users_one_row if one_row else new_users
    rows = build(staging_events, wh.read("users") if wh.exists("users") else None)
    return wh.append("users", enforce_spec(rows, USERS))


def append_songs(wh: Warehouse, staging_songs: DataFrame) -> DataFrame:
    rows = new_songs(staging_songs, wh.read("songs") if wh.exists("songs") else None)
    return wh.append("songs", enforce_spec(rows, SONGS))


def append_artists(wh: Warehouse, staging_songs: DataFrame) -> DataFrame:
    rows = new_artists(staging_songs, wh.read("artists") if wh.exists("artists") else None)
    return wh.append("artists", enforce_spec(rows, ARTISTS))


def append_times(wh: Warehouse, staging_events: DataFrame) -> DataFrame:
    rows = new_times(staging_events, wh.read("time") if wh.exists("time") else None)
    return wh.append("time", enforce_spec(rows, TIME))


def append_plays(
    wh: Warehouse,
    staging_events: DataFrame,
    skip_held: bool = False,
    dense_ids: bool = False,
) -> DataFrame:
    """Resolve and append plays against the songs and artists as stored now.

    Ids are new and unique across appends; required columns are checked in
    the write itself, so a NULL key appends nothing.
    """
    fact = wh.read("songplays")
    if skip_held:
        staging_events = events_without_play(staging_events, fact)
    plays = match_plays(staging_events, wh.read("songs"), wh.read("artists"))
    if dense_ids:
        rows, last = with_dense_play_ids(plays.distinct(), fact), None
    else:
        rows, last = distinct_with_next_ids(wh, plays)
    return wh.append("songplays", enforce_spec(rows, SONGPLAYS), top_id=last)


@dataclass
class LoadReport:
    table_name: str
    rows_added: int
    rows_after: int


def load_star(
    wh: Warehouse,
    staging_events: DataFrame,
    staging_songs: DataFrame,
    one_row_per_user: bool = False,
    skip_held_plays: bool = False,
    quarantine_plays: bool = False,
) -> list[LoadReport]:
    """Append users, songs, artists, time, then plays, in that order.

    A table not created yet counts as empty and is created by its first
    append, so the same call serves a first load and an incremental one.
    Sizes are read from the stored tables.

    A play with a NULL required value fails the fact write, so no play is
    appended; with ``quarantine_plays`` such plays go to ``play_quarantine``
    instead and the others load.
    """
    before = {t: wh.count(t) for t in LOAD_ORDER}
    wh.label = f"load-{time.time_ns():020d}"  # tells this load's rows from all others, see undo_load

    def held(name: str) -> DataFrame | None:
        return wh.read(name) if wh.exists(name) else None

    wh.append("users", enforce_spec(_build_users(staging_events, held("users"), one_row_per_user), USERS))
    wh.append("songs", enforce_spec(new_songs(staging_songs, held("songs")), SONGS))
    wh.append("artists", enforce_spec(new_artists(staging_songs, held("artists")), ARTISTS))
    wh.append("time", enforce_spec(new_times(staging_events, held("time")), TIME))
    if skip_held_plays:
        staging_events = events_without_play(staging_events, wh.read("songplays"))
    plays = match_plays(staging_events, wh.read("songs"), wh.read("artists"))
    plays, last = distinct_with_next_ids(wh, plays)
    if quarantine_plays:
        bad = F.lit(False)
        for c in SONGPLAYS.required:
            bad = bad | F.col(c).isNull()
        wh.specs.setdefault("play_quarantine", SONGPLAYS)
        wh.append("play_quarantine", plays.where(bad))
        plays = plays.where(~bad)
    wh.append("songplays", enforce_spec(plays, SONGPLAYS), top_id=last)
    after = {t: wh.count(t) for t in LOAD_ORDER}
    reports = [LoadReport(t, after[t] - before[t], after[t]) for t in LOAD_ORDER]
    record_load(wh, reports)
    return reports


def undo_load(wh: Warehouse, label: str | None = None) -> list[LoadReport]:
    """Take the rows that a load appended out of the star again, by default those of
    the last one, whether it ended or not. All other rows stay, equal ones included.

    Undoing a load twice removes nothing more, so an undo that was stopped can be
    repeated. ``rows_added`` of the report is negative.
    """
    label = label or max((name for table in LOAD_ORDER for name in wh.labels(table) if name.startswith("load-")), default="")
    return [LoadReport(t, -wh.withdraw(t, label), wh.count(t)) for t in reversed(LOAD_ORDER)]


def record_load(wh: Warehouse, reports: list[LoadReport]) -> None:
    """Append one row per table of a finished load to the warehouse's
    ``load_log``: a load id, the time it was recorded (UTC), and the rows
    added and held after, so operators can see what each load did."""
    import datetime as dt
    import uuid

    load_id = uuid.uuid4().hex[:12]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(load_id, now, i + 1, r.table_name, r.rows_added, r.rows_after) for i, r in enumerate(reports)]
    frame = wh.spark.createDataFrame(
        rows, "load_id string, loaded_at timestamp_ntz, step int, table_name string, rows_added bigint, rows_after bigint"
    )
    wh.append("load_log", frame.coalesce(1))


def _build_users(staging_events: DataFrame, users: DataFrame | None, one_row: bool) -> DataFrame:
    return new_users_one_row(staging_events, users) if one_row else new_users(staging_events, users)


def report_frame(spark: SparkSession, reports: list[LoadReport], columns=("table_name", "rows_added", "rows_after")) -> DataFrame:
    """The load's per-table sizes as a small DataFrame (one row per table)."""
    data = [tuple(getattr(r, c) for c in columns) for r in reports]
    types = {"table_name": "string", "rows_added": "bigint", "rows_after": "bigint"}
    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    return spark.createDataFrame(data, schema)


def seed_from_snapshot(
    wh: Warehouse,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    plays: DataFrame,
) -> None:
    """Fill a new warehouse with the tables an earlier load left behind.

    The time dimension is rebuilt from the distinct play instants of the fact.
    """
    wh.import_table("users", users)
    wh.import_table("songs", songs)
    wh.import_table("artists", artists)
    wh.import_table("songplays", plays)
    wh.import_table("time", time_from_plays(plays))


__all__ = [
    "ARTISTS",
    "SONGS",
    "TIME",
    "USERS",
    "LoadReport",
    "append_artists",
    "append_plays",
    "append_songs",
    "append_times",
    "append_users",
    "distinct_with_next_ids",
    "enforce_spec",
    "load_star",
    "match_plays",
    "record_load",
    "new_artists",
    "new_plays_only",
    "new_songs",
    "new_times",
    "new_users",
    "new_users_one_row",
    "report_frame",
    "resolve_plays",
    "seed_from_snapshot",
    "stage_events",
    "stage_songs",
    "time_from_plays",
    "undo_load",
    "with_dense_play_ids",
    "with_next_play_ids",
    "with_play_ids",
    "with_sparse_ids",
]
