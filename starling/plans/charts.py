"""Reports that rank or accumulate: song charts, open sessions, artists' payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.time import epoch_ms_to_date, month_start, week_start
from starling.operators.joins import broadcast_if_small
from starling.plans.listening import sessionize_by_inactivity
from starling.plans.loads import stored
from starling.sources.tables import read_table

HOUR_MS = 3_600_000


# -- weekly chart ---------------------------------------------------------------------------------
def song_chart(plays: DataFrame, length: int = 20) -> DataFrame:
    """The ``length`` most played songs of every week and their ranks a week before.

    Only the first songs of a week are sorted. A song's rank in the week before is one
    more than the number of songs ahead of it, so the week's other songs are
    compared with a chart's few entries but never put in order.
    """
    week = week_start(F.col("start_time")).alias("week_start")
    counts = stored(plays.groupBy(week, "song_id").agg(F.count(F.lit(1)).alias("plays")), "weekly-plays")
    best = Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_id")
    chart = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length)

    before = counts.select(F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("plays").alias("had"))
    asked = broadcast_if_small(chart.select("week_start", "song_id").join(before, ["week_start", "song_id"]))
    others = before.select("week_start", F.col("song_id").alias("other"), F.col("had").alias("others_had"))
    ahead = (F.col("others_had") > F.col("had")) | ((F.col("others_had") == F.col("had")) & (F.col("other") < F.col("song_id")))
    ranks = others.join(asked, "week_start").groupBy("week_start", "song_id").agg((F.count_if(ahead) + 1).cast("int").alias("previous_rank"))
    return chart.join(ranks, ["week_start", "song_id"], "left").select("week_start", "rank", "song_id", "plays", "previous_rank")


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most played songs of every week, with their ranks a week before."""
    return song_chart(read_table(spark, root, "known_plays"))


WEEKLY_SONG_CHART_SQL = """
WITH counts AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays
                FROM known_plays GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT r.week_start, r.rank, r.song_id, r.plays, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.song_id = r.song_id WHERE r.rank <= 20
"""


# -- open sessions ----------------------------------------------------------------------------------
def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day the largest number of ``sessions`` (``first_ts`` to ``last_ts``, both
    included) open at once, and the first millisecond with that number.

    A session counts in every hour that it touches, from the hour's start if it began
    before. So each hour is counted by itself, and no task holds a whole day.
    """
    hours = sessions.select("first_ts", "last_ts", F.explode(F.sequence(F.floor(F.col("first_ts") / HOUR_MS), F.floor(F.col("last_ts") / HOUR_MS))).alias("hour"))
    opened = F.struct(F.greatest("first_ts", F.col("hour") * HOUR_MS).alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.col("last_ts") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = hours.select("hour", F.inline(F.array(opened, closed))).where(F.col("at") < (F.col("hour") + 1) * HOUR_MS)
    moments = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.select("at", F.sum("change").over(so_far).alias("open"))
    most = F.max(F.struct("open", -F.col("at"))).alias("most")
    days = counted.where("open > 0").groupBy(epoch_ms_to_date("at").alias("day")).agg(most)
    return days.select("day", F.col("most.open").alias("peak"), (-F.col("most.col2")).alias("peak_ts"))


def peak_open_sessions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most listening sessions open at the same moment, and when."""
    return peak_open_sessions(sessionize_by_inactivity(spark, root))


# -- payouts -----------------------------------------------------------------------------------------
def artist_payouts(plays: DataFrame) -> DataFrame:
    """Each paying listener's monthly fee of 1.0, divided among artists by that
    listener's own plays, totalled per month and artist."""
    paid = plays.where(F.col("level") == "paid")
    counts = paid.groupBy(month_start(F.col("start_time")).alias("month"), "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    part = F.col("n") / F.sum("n").over(Window.partitionBy("month", "user_id"))
    return counts.withColumn("part", part).groupBy("month", "artist_id").agg(F.count("user_id").alias("listeners"), F.sum("part").alias("payout"))


def artist_payouts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """What every artist receives of the fees paid in each month."""
    return artist_payouts(read_table(spark, root, "known_plays"))


ARTIST_PAYOUTS_BY_MONTH_SQL = """
WITH counts AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id, count(*) AS n
                FROM known_plays WHERE level = 'paid' GROUP BY ALL),
parts AS (SELECT *, n / sum(n) OVER (PARTITION BY month, user_id) AS part FROM counts)
SELECT month, artist_id, count(DISTINCT user_id) AS listeners, sum(part) AS payout FROM parts GROUP BY ALL
"""
