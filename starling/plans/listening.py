"""Listening behaviour over the activity log: sessions, level changes,
song-to-song transitions and a PageRank of songs over those transitions.

Per-user orderings use :mod:`starling.operators.sequence`, which partitions by
(user, day) so a very active listener does not land in one task. Transitions
are ordered within a logged session, whose size the app bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.distinct import distinct_rows
from starling.operators.history import empty_history, merge_level_history
from starling.operators.joins import BROADCAST_LIMIT, measured
from starling.operators.keys import with_packed_ids
from starling.operators.sequence import number_sessions, previous_in_order
from starling.plans.reports import next_song, signed_in
from starling.session import stored, work_location
from starling.sources.tables import read_table
from starling.sources.warehouse import Warehouse

IDLE_MS = 30 * 60 * 1000


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


# -- level changes and history ------------------------------------------------------------------
def level_change_rows(log: DataFrame) -> DataFrame:
    """Each row whose level differs from the previous row of the same signed-in
    user, ordered by ts then level: user_id, ts, from_level, to_level."""
    rows = log.where(signed_in() & F.col("ts").isNotNull()).select("user_id", "ts", "level")
    prev = previous_in_order(rows, "user_id", "ts", ["level"], ["ts", "level"])
    changed = F.col("prev_ts").isNotNull() & ~F.col("prev_level").eqNullSafe(F.col("level"))
    return prev.where(changed).select(
        "user_id", "ts", F.col("prev_level").alias("from_level"), F.col("level").alias("to_level")
    )


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of subscription level in each signed-in user's history."""
    return level_change_rows(_log(spark, root))


def user_level_history(spark: SparkSession, root: str, recent_days: int = 7) -> DataFrame:
    """Periods of unchanged level per signed-in user, from a stored history
    table: the log up to its last ``recent_days`` is merged first, then the rest."""
    log = _log(spark, root).where(signed_in() & F.col("ts").isNotNull())
    wh = Warehouse(spark, work_location(spark, "level-history"), specs={})
    last = log.agg(F.max("ts")).first()[0] or 0
    recent = F.col("ts") > last - recent_days * 86_400_000
    earlier = log.where(~recent)
    wh.replace("user_level_history", merge_level_history(empty_history(spark), earlier, earlier))
    wh.replace("user_level_history", merge_level_history(wh.read("user_level_history"), log.where(recent), log))
    return wh.read("user_level_history")


# Results of the level and session jobs stated in SQL with per-user windows
# (exact on any data; the jobs compute the same with (user, day) windows).
LEVEL_CHANGES_SQL = """
WITH r AS (SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
           FROM listen_events WHERE user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL)
SELECT user_id, ts, prev AS from_level, level AS to_level FROM r
WHERE prev IS NOT NULL AND prev IS DISTINCT FROM level
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT user_id, ts, level,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, level) AS n,
                  lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
           FROM listen_events WHERE user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL),
s AS (SELECT user_id, level, ts AS valid_from FROM r WHERE n = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) IS NULL AS is_current
FROM s
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_events
           WHERE user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL),
g AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
        OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800000 THEN 1 ELSE 0 END AS s
      FROM d),
n AS (SELECT user_id, ts, sum(s) OVER (PARTITION BY user_id ORDER BY ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events FROM n GROUP BY 1, 2
"""



# -- sessions -------------------------------------------------------------------------------------
def inactivity_sessions(log: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Sessions rebuilt from event times: per signed-in user, a new session
    starts after ``idle_ms`` or more without events. Exact repeats count once.

    The log is first reduced to one row per (user, instant) with the number of
    distinct events there, and that compact table is stored, so the
    sessionization's several passes read it instead of the whole log.
    """
    events = distinct_rows(log.where(signed_in() & F.col("ts").isNotNull()), "user_id", "ts")
    compact = stored(events.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n")), "user-instants")
    numbered = number_sessions(compact, "user_id", "ts", idle_ms)
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("n").alias("events")
    )


def sessionize_by_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions that close after thirty idle minutes (logged ids ignored)."""
    return inactivity_sessions(_log(spark, root))


# -- transitions and PageRank -----------------------------------------------------------------------
def transitions(log: DataFrame) -> DataFrame:
    """How often song (from_artist, from_song) is followed by (to_artist, to_song)
    within a logged session, ordered by ts then item_in_session (then artist
    and title, so rows tied on both still have one order)."""
    plays = log.where(
        next_song()
        & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("artist_name").isNotNull()
        & F.col("song").isNotNull()
    )
    plays = distinct_rows(plays, "user_id", "session_id", "ts", "item_in_session", "artist_name", "song")
    w = Window.partitionBy("user_id", "session_id").orderBy("ts", "item_in_session", "artist_name", "song")
    pairs = plays.select(
        F.col("artist_name").alias("from_artist"),
        F.col("song").alias("from_song"),
        F.lead("artist_name").over(w).alias("to_artist"),
        F.lead("song").over(w).alias("to_song"),
    ).where(F.col("to_artist").isNotNull())
    return pairs.groupBy("from_artist", "from_song", "to_artist", "to_song").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one song following another within listening sessions."""
    return transitions(_log(spark, root))


SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
             AND artist_name IS NOT NULL AND song IS NOT NULL),
t AS (SELECT artist_name AS from_artist, song AS from_song,
             lead(artist_name) OVER w AS to_artist, lead(song) OVER w AS to_song
      FROM p WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session, artist_name, song))
SELECT from_artist, from_song, to_artist, to_song, count(*) AS transitions
FROM t WHERE to_artist IS NOT NULL GROUP BY ALL
"""


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight): the fixed point of
    rank(v) = (1-d)/N + d * (sum_u rank(u) * w(u,v)/out(u) + D/N),
    where D is the rank held by nodes without out-edges. Iterates until the
    largest change is below ``tolerance``; ranks sum to 1.

    Nodes get whole numbers as ids, and every node has a link of no weight to itself,
    so an iteration is one join of the links with the ranks and one aggregation. Where
    the ranks can be broadcast, the links stay where they are, arranged by
    destination, and hardly anything is shuffled. Ranks are stored every few iterations
    to keep the plan short.
    """
    edges = stored(edges, "rank-edges")
    ends = edges.select(F.col("src").alias("id"), "weight").union(edges.select(F.col("dst").alias("id"), F.lit(0.0)))
    nodes, last = with_packed_ids(ends.groupBy("id").agg(F.sum("weight").alias("out")), "node", 0)
    n = last + 1
    if not n:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    links = (
        edges.join(nodes.select(F.col("id").alias("src"), F.col("node").alias("from"), "out"), "src")
        .join(nodes.select(F.col("id").alias("dst"), F.col("node").alias("to")), "dst")
        .select("from", "to", (F.col("weight") / F.col("out")).alias("p"), F.lit(False).alias("own"), F.lit(False).alias("sink"))
    )
    own = nodes.select(F.col("node").alias("from"), F.col("node").alias("to"), F.lit(0.0).alias("p"), F.lit(True).alias("own"), (F.col("out") == 0).alias("sink"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    small = measured(ranks)[1] <= BROADCAST_LIMIT
    links = stored(links.union(own).repartition("to" if small else "from"), "rank-links").repartition("to" if small else "from").persist()
    dangling = nodes.where("out = 0").count() / n
    previous = None
    for i in range(1, max_iterations + 1):
        held = ranks.select(F.col("node").alias("from"), "rank")
        new = (
            links.join(F.broadcast(held) if small else held, "from")
            .groupBy(F.col("to").alias("node"))
            .agg(
                F.sum(F.col("rank") * F.col("p")).alias("c"),
                F.max(F.when(F.col("own"), F.col("rank"))).alias("old"),
                F.max("sink").alias("sink"),
            )
            .select("node", "sink", "old", (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("rank"))
        )
        new = stored(new, "ranks") if i % checkpoint_every == 0 else new.persist()
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("node", "rank")
        if change < tolerance:
            found = stored(nodes.join(ranks, "node").select("id", "rank"), "node-ranks")
            previous.unpersist()
            links.unpersist()
            return found
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")


def song_transition_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Songs ranked by PageRank over the within-session transition graph."""
    t = transitions(_log(spark, root))
    edges = t.select(
        F.struct(F.col("from_artist").alias("a"), F.col("from_song").alias("s")).alias("src"),
        F.struct(F.col("to_artist").alias("a"), F.col("to_song").alias("s")).alias("dst"),
        F.col("transitions").cast("double").alias("weight"),
    )
    ranks = pagerank(edges)
    return ranks.select(
        F.col("id.a").alias("artist_name"), F.col("id.s").alias("song"), "rank"
    )
