"""Approximate reports for logs too large for exact distinct counts, exact
percentiles or exact per-song counts: small-memory sketches with stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.time import epoch_ms_to_date
from starling.plans.reports import next_song
from starling.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def approx_daily_listeners(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per UTC day: estimated distinct signed-in listeners and exact plays,
    exact repeats once.

    The estimate is a HyperLogLog sketch of 2^``lg_k`` buckets (a few
    kilobytes per day; relative standard error about 0.8% at the default).
    Small days are counted exactly: the sketch keeps individual hashes until
    it fills, so a day with a handful of listeners is not off by a collision.
    Sketches are mergeable, so per-partition partial aggregation applies.
    """
    plays = _log(spark, root).where(next_song() & F.col("ts").isNotNull()).distinct()
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("user_id") != "", F.col("user_id")), lg_k))
        .cast("double")
        .alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_session_length_percentiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile session length (ms) in one pass over
    the sessions, with rank error at most sessions / ``accuracy``."""
    from starling.plans.reports import session_summary

    sessions = session_summary(spark, root).where(
        (F.col("user_id") != "") & F.col("duration_ms").isNotNull()
    )
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def frequent_items(df: DataFrame, item: str, share: float, tracked: int = 10_000) -> DataFrame:
    """``item`` and ``estimate`` of everything that makes up at least ``share`` of
    the rows, in one pass with ``tracked`` counters.

    An estimate is never below the true count and above it by at most 1.34 /
    ``tracked`` of all rows.
    """
    most = int(1 / share) + 100
    found = df.agg(F.expr(f"approx_top_k({item}, {most}, {tracked})").alias("top"), F.count(item).alias("n"))
    top = found.select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= share * F.col("n")).select(F.col("t.item").alias("item"), F.col("t.count").alias("estimate"))


def approx_top_songs(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Songs (artist, title) with at least ``share`` of all plays, found in one
    pass with bounded memory; ``plays`` is a close upper bound of the true count."""
    plays = _log(spark, root).where(
        next_song() & F.col("artist_name").isNotNull() & F.col("song").isNotNull()
    )
    keyed = plays.select(F.to_json(F.array("artist_name", "song")).alias("item"))
    parts = F.from_json("item", "array<string>")
    return frequent_items(keyed, "item", share).select(
        parts[0].alias("artist_name"), parts[1].alias("song"), F.col("estimate").alias("plays")
    )
