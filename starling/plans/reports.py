"""Reports over the play fact, the activity log and the song catalog.

Each report has a DataFrame function over its input tables and a job function
``name(spark, root)`` that reads the Parquet tables under ``root``. Where SQL
states a report's result exactly, a constant ``<NAME>_SQL`` beside it gives
that SQL over tables registered under their own names; the tests run it in
DuckDB and compare.

Conventions shared by the reports:

* "repeats included" counts every row; "exact repeats once" first removes rows
  equal in all columns (NULL equal to NULL), a shuffle on all columns that
  spreads evenly even when one user produces a large share of the log;
* a signed-in user is a ``user_id`` that is neither NULL nor '';
* event days are UTC calendar days of the epoch-millisecond ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.numeric import truncate_whole
from starling.operators.distinct import distinct_rows, row_hash
from starling.operators.joins import broadcast_if_small
from starling.functions.text import listener_state, platform_of
from starling.functions.time import epoch_ms_to_date, month_start, week_start
from starling.sources.tables import read_table

def signed_in() -> Column:
    """A user id that is neither NULL nor the logged-out ''."""
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def next_song() -> Column:
    """A song play event."""
    return F.col("page") == "NextSong"


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_plays")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def _signed_in_distinct(c: str = "user_id"):
    return F.count_distinct(F.when(F.col(c) != "", F.col(c)))


# == the play fact ======================================================================
def count_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Number of plays in the fact, repeats included."""
    return _plays(spark, root).agg(F.count(F.lit(1)).alias("plays"))


COUNT_SONGPLAYS_SQL = "SELECT count(*) AS plays FROM known_plays"


def count_songplay_users(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct non-NULL user ids with a play ('' would count)."""
    return _plays(spark, root).agg(F.count_distinct("user_id").alias("users"))


COUNT_SONGPLAY_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM known_plays"


def top_listener_pairs(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (user_id, level) pairs with the most plays; ties broken by
    user_id, then level (NULL last), so the cut is deterministic."""
    return (
        plays.groupBy("user_id", "level")
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.col("plays").desc(), F.col("user_id").asc(), F.col("level").asc_nulls_last())
        .limit(k)
    )


def top_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The ten (user, level) pairs with the most plays in the fact."""
    return top_listener_pairs(_plays(spark, root), 10)


TOP_LISTENERS_SQL = """
SELECT user_id, level, count(*) AS plays FROM known_plays
GROUP BY user_id, level
ORDER BY plays DESC, user_id ASC, level ASC NULLS LAST
LIMIT 10
"""


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per hour of day of the stored start time."""
    return (
        _plays(spark, root)
        .groupBy(F.hour("start_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM known_plays GROUP BY 1
"""


def plays_by_weekday_and_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per day of week (0 = Sunday) and level; a NULL level is a group."""
    return (
        _plays(spark, root)
        .groupBy((F.dayofweek("start_time") - 1).cast("int").alias("weekday"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


PLAYS_BY_WEEKDAY_AND_LEVEL_SQL = """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, level, count(*) AS plays
FROM known_plays GROUP BY 1, 2
"""


def _top_by(plays: DataFrame, key: str, k: int) -> DataFrame:
    return (
        plays.groupBy(key)
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        .orderBy(F.col("plays").desc(), F.col(key).asc())
        .limit(k)
    )


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most played song ids with their listener counts."""
    return _top_by(_plays(spark, root), "song_id", 20)


TOP_SONGS_SQL = """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM known_plays GROUP BY song_id ORDER BY plays DESC, song_id ASC LIMIT 20
"""


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most played artist ids with their listener counts."""
    return _top_by(_plays(spark, root), "artist_id", 20)


TOP_ARTISTS_SQL = """
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM known_plays GROUP BY artist_id ORDER BY plays DESC, artist_id ASC LIMIT 20
"""


def paid_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of play: plays, plays at level 'paid', and their share."""
    return (
        _plays(spark, root)
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
        )
        .withColumn("paid_share", F.col("paid_plays") / F.col("plays"))
    )


PAID_SHARE_BY_DAY_SQL = """
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM known_plays GROUP BY 1
"""


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per listener state code read from the play location."""
    return (
        _plays(spark, root)
        .groupBy(listener_state("location").alias("state"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


PLAYS_BY_STATE_SQL = """
SELECT CASE WHEN strpos(location, ',') > 0
            THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM known_plays GROUP BY 1
"""


# == the activity log ===================================================================
def count_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Number of events in the staged log, repeats included."""
    return _log(spark, root).agg(F.count(F.lit(1)).alias("events"))


COUNT_LOG_EVENTS_SQL = "SELECT count(*) AS events FROM listen_events"


def count_log_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL user ids of the log, the empty id '' included."""
    return _log(spark, root).agg(F.count_distinct("user_id").alias("users"))


COUNT_LOG_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM listen_events"


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct signed-in users per app page."""
    return _log(spark, root).groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), _signed_in_distinct().alias("users")
    )


PAGE_FUNNEL_SQL = """
SELECT page, count(*) AS events, count(DISTINCT nullif(user_id, '')) AS users
FROM listen_events GROUP BY page
"""


def error_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: events, events with status '404', and their share."""
    return (
        _log(spark, root)
        .where(F.col("ts").isNotNull())
        .groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "404").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


ERROR_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE status = '404') AS errors,
       (count(*) FILTER (WHERE status = '404')) / count(*) AS error_rate
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
"""


def listener_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct signed-in users per device platform of the user agent."""
    return (
        _log(spark, root)
        .groupBy(platform_of("user_agent").alias("platform"))
        .agg(F.count(F.lit(1)).alias("events"), _signed_in_distinct().alias("users"))
    )


LISTENER_PLATFORMS_SQL = """
SELECT CASE WHEN user_agent IS NULL THEN 'unknown'
            WHEN contains(user_agent, 'iPhone') THEN 'iphone'
            WHEN contains(user_agent, 'Macintosh') THEN 'mac'
            WHEN contains(user_agent, 'Windows') THEN 'windows'
            WHEN contains(user_agent, 'Linux') THEN 'linux'
            ELSE 'other' END AS platform,
       count(*) AS events, count(DISTINCT nullif(user_id, '')) AS users
FROM listen_events GROUP BY 1
"""


def _distinct_plays(log: DataFrame, *kept: str | Column) -> DataFrame:
    return distinct_rows(log.where(next_song() & F.col("ts").isNotNull()), *kept)


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of event: distinct signed-in listeners and song plays
    (exact repeats once; plays by '' users included)."""
    return (
        _distinct_plays(_log(spark, root), epoch_ms_to_date("ts").alias("day"), "user_id")
        .groupBy("day")
        .agg(_signed_in_distinct().alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


DAILY_ACTIVE_LISTENERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(DISTINCT nullif(user_id, '')) AS listeners, count(*) AS plays
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
GROUP BY 1
"""


def listening_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Plays and hours of music (logged lengths) per UTC month and level."""
    return (
        _distinct_plays(_log(spark, root), month_start(epoch_ms_to_date("ts")).alias("month"), "level", "length")
        .groupBy("month", "level")
        .agg(F.count(F.lit(1)).alias("plays"), (F.sum("length") / 3600.0).alias("hours"))
    )


LISTENING_HOURS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level,
       count(*) AS plays, sum(length) / 3600.0 AS hours
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
GROUP BY 1, 2
"""


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Events logged more than once: the 18 columns and the number of copies.

    Copies share a hash, so events whose hash occurs once are left out before the
    others are compared in full.
    """
    log = _log(spark, root)
    mark = row_hash(log.columns, 1).alias("_mark")
    repeated = log.select(mark).groupBy("_mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_mark")
    log = log.select("*", mark).join(broadcast_if_small(repeated), "_mark", "left_semi").drop("_mark")
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_EVENTS_REPORT_SQL = """
SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL HAVING count(*) > 1
"""


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-in user: events, plays, distinct songs, sessions, first and last ts."""
    log = distinct_rows(_log(spark, root).where(signed_in()), "user_id", "page", "artist_name", "song", "session_id", "ts")
    song = F.when(next_song() & F.col("artist_name").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist_name", "song"))
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(next_song()).alias("plays"),
        F.count_distinct(song).alias("songs"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist_name IS NOT NULL AND song IS NOT NULL
                           THEN struct_pack(a := artist_name, s := song) END) AS songs,
       count(DISTINCT session_id) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM listen_events) WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id
"""


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user_id, session_id): events, plays, distinct songs, span."""
    log = distinct_rows(_log(spark, root).where(F.col("user_id").isNotNull()), "user_id", "page", "artist_name", "song", "session_id", "ts")
    song = F.when(next_song() & F.col("artist_name").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist_name", "song"))
    return (
        log.groupBy("user_id", "session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(next_song()).alias("plays"),
            F.count_distinct(song).alias("songs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))
    )


SESSION_SUMMARY_SQL = """
SELECT user_id, session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist_name IS NOT NULL AND song IS NOT NULL
                           THEN struct_pack(a := artist_name, s := song) END) AS songs,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms
FROM (SELECT DISTINCT * FROM listen_events) WHERE user_id IS NOT NULL
GROUP BY user_id, session_id
"""


def repeat_listens(spark: SparkSession, root: str, at_least: int = 3) -> DataFrame:
    """(user, artist, song) triples a signed-in user played at least three times."""
    plays = next_song() & signed_in() & F.col("artist_name").isNotNull() & F.col("song").isNotNull()
    log = distinct_rows(_log(spark, root).where(plays), "user_id", "artist_name", "song")
    return (
        log.groupBy("user_id", "artist_name", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= at_least)
    )


REPEAT_LISTENS_SQL = """
SELECT user_id, artist_name, song, count(*) AS plays
FROM (SELECT DISTINCT * FROM listen_events)
WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> ''
  AND artist_name IS NOT NULL AND song IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
"""


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who confirmed a cancellation, when first, and their distinct plays before.

    The plays are matched to churned users by an inner join (the churned
    users broadcast when their measured size is small; otherwise a shuffle
    join that adaptive execution can split when one user holds many plays)
    and counted before being attached back, so users without plays get 0.
    """
    log = _log(spark, root).where(signed_in())
    churn = (
        log.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min("ts").alias("churn_ts"))
    )
    plays = log.where(next_song()).join(broadcast_if_small(churn), "user_id").where(F.col("ts") < F.col("churn_ts"))
    before = (
        distinct_rows(plays, "user_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return churn.join(before, "user_id", "left").select(
        "user_id", "churn_ts", F.coalesce("plays_before", F.lit(0)).alias("plays_before")
    )


CHURNED_USERS_SQL = """
WITH churn AS (
  SELECT user_id, min(ts) AS churn_ts FROM listen_events
  WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL
    AND user_id IS NOT NULL AND user_id <> '' GROUP BY user_id),
plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
SELECT c.user_id, c.churn_ts, count(p.ts) FILTER (WHERE p.ts < c.churn_ts) AS plays_before
FROM churn c LEFT JOIN plays p ON p.user_id = c.user_id
GROUP BY c.user_id, c.churn_ts
"""


def latest_event_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Every logged event at its user's latest instant, ties and repeats kept."""
    from starling.operators.latest import latest_rows

    return latest_rows(_log(spark, root), ["user_id"], "ts")


LATEST_EVENT_PER_USER_SQL = """
SELECT e.* FROM listen_events e
JOIN (SELECT user_id, max(ts) AS ts FROM listen_events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id) m
  ON e.user_id = m.user_id AND e.ts = m.ts
"""


def new_listeners_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: signed-in users unknown to the users dimension first seen that day."""
    log = _log(spark, root).where(signed_in())
    known = read_table(spark, root, "known_users").select("user_id")
    first = log.groupBy("user_id").agg(F.min("ts").alias("first_ts")).where(F.col("first_ts").isNotNull())
    new = first.join(known, "user_id", "left_anti")
    return new.groupBy(epoch_ms_to_date("first_ts").alias("first_day")).agg(
        F.count(F.lit(1)).alias("new_listeners")
    )


NEW_LISTENERS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS first_day, count(*) AS new_listeners
FROM (SELECT user_id, min(ts) AS first_ts FROM listen_events
      WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id) f
WHERE first_ts IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known_users)
GROUP BY 1
"""


def weekly_retention_by_registration_month(spark: SparkSession, root: str) -> DataFrame:
    """Per registration-month cohort and ISO week: cohort users who played that week."""
    log = _log(spark, root).where(signed_in())
    reg_ms = F.split(F.col("registration"), r"\.").getItem(0).cast("bigint")
    cohorts = (
        log.where(F.col("registration").isNotNull())
        .groupBy("user_id")
        .agg(F.min(reg_ms).alias("reg_ms"))
        .where(F.col("reg_ms").isNotNull())
        .select("user_id", month_start(epoch_ms_to_date("reg_ms")).alias("cohort_month"))
    )
    plays = (
        log.where(next_song() & F.col("ts").isNotNull())
        .select("user_id", week_start(epoch_ms_to_date("ts")).alias("week_start"))
        .distinct()
    )
    active = cohorts.join(plays, "user_id")
    weekly = active.groupBy("cohort_month", "week_start").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = active.groupBy("cohort_month").agg(F.count_distinct("user_id").alias("cohort_users"))
    return weekly.join(sizes, "cohort_month")


WEEKLY_RETENTION_BY_REGISTRATION_MONTH_SQL = """
WITH cohorts AS (
  SELECT user_id, CAST(date_trunc('month', make_timestamp(min(reg) * 1000)) AS DATE) AS cohort_month
  FROM (SELECT user_id, CAST(split_part(registration, '.', 1) AS BIGINT) AS reg FROM listen_events
        WHERE user_id IS NOT NULL AND user_id <> '' AND registration IS NOT NULL)
  GROUP BY user_id),
plays AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
    AND user_id IS NOT NULL AND user_id <> ''),
active AS (SELECT c.cohort_month, p.week_start, c.user_id FROM cohorts c JOIN plays p USING (user_id))
SELECT a.cohort_month, a.week_start, count(*) AS active_users, s.cohort_users
FROM active a JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY 1) s
  USING (cohort_month)
GROUP BY a.cohort_month, a.week_start, s.cohort_users
"""


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: logged song plays, those the catalog resolves, and the share."""
    log = _log(spark, root).where(next_song() & F.col("ts").isNotNull())
    keys = (
        _catalog(spark, root)
        .select(
            F.col("artist_name").alias("k_artist"),
            F.col("title").alias("k_title"),
            truncate_whole("duration", "bigint").alias("k_len"),
        )
        .where(F.col("k_artist").isNotNull() & F.col("k_title").isNotNull() & F.col("k_len").isNotNull())
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    keys = broadcast_if_small(keys)
    joined = log.join(
        keys,
        (log.artist_name == keys.k_artist)
        & (log.song == keys.k_title)
        & (truncate_whole(log.length, "bigint") == keys.k_len),
        "left",
    )
    return (
        joined.groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("hit")).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


MATCH_RATE_BY_DAY_SQL = """
WITH k AS (SELECT DISTINCT artist_name, title, CAST(trunc(duration) AS BIGINT) AS len
           FROM song_catalog)
SELECT CAST(make_timestamp(e.ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM k WHERE k.artist_name = e.artist_name
                        AND k.title = e.song AND k.len = CAST(trunc(e.length) AS BIGINT))) AS matched,
       matched / plays AS match_rate
FROM listen_events e WHERE e.page = 'NextSong' AND e.ts IS NOT NULL GROUP BY 1
"""


# == the song catalog ===================================================================
def catalog_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Distinct songs and artists per release decade; unknown years (0, NULL) apart."""
    cat = _catalog(spark, root)
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10).cast("int")
    return cat.groupBy(decade.alias("decade")).agg(
        F.count_distinct("song_id").alias("songs"), F.count_distinct("artist_id").alias("artists")
    )


CATALOG_BY_DECADE_SQL = """
SELECT CAST(CASE WHEN year > 0 THEN year - year % 10 END AS INTEGER) AS decade,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
FROM song_catalog GROUP BY 1
"""


def artists_with_several_names(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids listed under more than one name, with locations and songs."""
    return (
        _catalog(spark, root)
        .groupBy("artist_id")
        .agg(
            F.count_distinct("artist_name").alias("names"),
            F.count_distinct("artist_location").alias("locations"),
            F.count_distinct("song_id").alias("songs"),
        )
        .where(F.col("names") > 1)
    )


ARTISTS_WITH_SEVERAL_NAMES_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) AS locations, count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY artist_id HAVING count(DISTINCT artist_name) > 1
"""


def conflicting_song_records(spark: SparkSession, root: str) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    versions = (
        _catalog(spark, root)
        .where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )
    return versions.groupBy("song_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)


CONFLICTING_SONG_RECORDS_SQL = """
SELECT song_id, count(*) AS versions
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
      WHERE song_id IS NOT NULL)
GROUP BY song_id HAVING count(*) > 1
"""


def new_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog song ids the songs dimension lacks, with NOT IN's NULL rules."""
    from starling.operators.keys import not_in

    ids = _catalog(spark, root).select("song_id").distinct()
    return not_in(ids, read_table(spark, root, "known_songs"), "song_id")


NEW_SONG_IDS_SQL = """
SELECT DISTINCT song_id FROM song_catalog
WHERE song_id NOT IN (SELECT song_id FROM known_songs)
"""


__all__ = [n for n in dir() if not n.startswith("_")]


# == play matching quality ================================================================
MATCH_REASONS = ("matched", "case_or_blanks", "length_differs", "artist_name_differs", "unknown_title")


def play_match_reasons(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each logged song play (repeats included) with why the catalog does or
    does not resolve it, the first that holds of:

    * matched: artist name, title and whole-second length equal a catalog row;
    * case_or_blanks: equal after lower-casing and trimming names and titles;
    * length_differs: the artist and title exist, at other whole-second lengths;
    * artist_name_differs: the title exists, under other artist names;
    * unknown_title: no catalog row has the title.

    Each test is a left join with a distinct key set of the catalog, broadcast
    when its measured size is small.
    """
    plays = log.where(next_song() & F.col("ts").isNotNull())
    cat = catalog.select(
        "artist_name", "title", truncate_whole("duration", "bigint").alias("len")
    ).where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())

    def flag(keys: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(keys.distinct().withColumn(name, F.lit(True)))

    def fold(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    p = plays.select(
        "ts",
        F.col("artist_name").alias("a"),
        F.col("song").alias("t"),
        truncate_whole("length", "bigint").alias("l"),
    )
    p = p.join(flag(cat.select(F.col("artist_name").alias("a"), F.col("title").alias("t"), F.col("len").alias("l")), "_exact"),
               ["a", "t", "l"], "left")
    p = p.withColumn("fa", fold("a")).withColumn("ft", fold("t")).join(
        flag(cat.select(fold("artist_name").alias("fa"), fold("title").alias("ft"), F.col("len").alias("l")), "_folded"),
        ["fa", "ft", "l"], "left")
    p = p.join(flag(cat.select(F.col("artist_name").alias("a"), F.col("title").alias("t")), "_pair"), ["a", "t"], "left")
    p = p.join(flag(cat.select(F.col("title").alias("t")), "_title"), ["t"], "left")
    reason = (
        F.when(F.col("_exact"), F.lit("matched"))
        .when(F.col("_folded"), F.lit("case_or_blanks"))
        .when(F.col("_pair"), F.lit("length_differs"))
        .when(F.col("_title"), F.lit("artist_name_differs"))
        .otherwise(F.lit("unknown_title"))
    )
    return p.select("ts", reason.alias("reason"))


def unmatched_plays_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Logged song plays per match outcome, with their share of all plays, to
    show how many plays the exact artist/title/length match loses and why."""
    from starling.session import checkpoint_dir

    checkpoint_dir(spark)
    reasons = play_match_reasons(_log(spark, root), _catalog(spark, root))
    counted = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("plays")).checkpoint(eager=True)
    total = counted.agg(F.sum("plays")).first()[0] or 0
    return counted.select("reason", "plays", (F.col("plays") / F.lit(total)).cast("double").alias("share"))


UNMATCHED_PLAYS_BY_REASON_SQL = """
WITH p AS (SELECT artist_name AS a, song AS t, CAST(trunc(length) AS BIGINT) AS l FROM listen_events
           WHERE page = 'NextSong' AND ts IS NOT NULL),
c AS (SELECT artist_name, title, CAST(trunc(duration) AS BIGINT) AS len FROM song_catalog
      WHERE artist_name IS NOT NULL AND title IS NOT NULL),
r AS (SELECT CASE
        WHEN EXISTS (SELECT 1 FROM c WHERE c.artist_name = p.a AND c.title = p.t AND c.len = p.l) THEN 'matched'
        WHEN EXISTS (SELECT 1 FROM c WHERE lower(trim(c.artist_name)) = lower(trim(p.a))
                     AND lower(trim(c.title)) = lower(trim(p.t)) AND c.len = p.l) THEN 'case_or_blanks'
        WHEN EXISTS (SELECT 1 FROM c WHERE c.artist_name = p.a AND c.title = p.t) THEN 'length_differs'
        WHEN EXISTS (SELECT 1 FROM c WHERE c.title = p.t) THEN 'artist_name_differs'
        ELSE 'unknown_title' END AS reason FROM p)
SELECT reason, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY reason
"""
