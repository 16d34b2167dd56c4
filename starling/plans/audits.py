"""Data-quality audits of the star.

:func:`audit_warehouse` checks the tables of any warehouse. All other audits read
the star as an earlier load left it: the audited tables are ``known_users``, ``known_songs``, ``known_artists`` and
``known_plays``, whose keys, uniqueness rule, foreign keys, required columns
and byte widths come from the table specs of the star schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import quality as Q
from starling.plans import loads
from starling.sources.tables import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, USERS, read_table
from starling.sources.warehouse import Warehouse

# Audited table name -> its star-schema spec.
AUDITED = {
    "known_users": USERS,
    "known_songs": SONGS,
    "known_artists": ARTISTS,
    "known_plays": SONGPLAYS,
}

# Foreign keys of the fact: column -> (parent table, parent column).
FACT_LINKS = {
    "user_id": ("known_users", "user_id"),
    "song_id": ("known_songs", "song_id"),
    "artist_id": ("known_artists", "artist_id"),
}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in AUDITED}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_repeats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each non-NULL key value held by more than one row."""
    frames = []
    for name, spec in AUDITED.items():
        key = spec.key[0]
        frames.append(
            Q.repeated_keys(tables[name], [key]).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows"
            )
        )
    return _union(frames)


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values found in more than one row of each audited table."""
    return primary_key_repeats(_tables(spark, root))


AUDIT_PRIMARY_KEYS_SQL = """
SELECT 'known_users' AS table_name, user_id AS key_value, count(*) AS rows FROM known_users
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'known_songs', song_id, count(*) FROM known_songs
WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'known_artists', artist_id, count(*) FROM known_artists
WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'known_plays', CAST(songplay_id AS VARCHAR), count(*) FROM known_plays
WHERE songplay_id IS NOT NULL GROUP BY songplay_id HAVING count(*) > 1
"""


def audit_play_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """(start_time, user_id) pairs held by more than one play."""
    return Q.repeated_keys(read_table(spark, root, "known_plays"), ["start_time", "user_id"])


AUDIT_PLAY_UNIQUENESS_SQL = """
SELECT start_time, user_id, count(*) AS rows FROM known_plays
WHERE start_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""


def fact_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    plays = tables["known_plays"]
    frames = []
    for column, (parent, parent_column) in FACT_LINKS.items():
        frames.append(
            Q.orphans(plays, column, tables[parent], parent_column).select(
                "songplay_id", F.lit(column).alias("fk_column"), F.col(column).alias("value")
            )
        )
    return _union(frames)


def audit_fact_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Plays whose user, song or artist id is missing from its dimension."""
    return fact_orphans(_tables(spark, root))


AUDIT_FACT_ORPHANS_SQL = """
SELECT songplay_id, 'user_id' AS fk_column, user_id AS value FROM known_plays
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known_users WHERE user_id IS NOT NULL)
UNION ALL SELECT songplay_id, 'song_id', song_id FROM known_plays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM known_songs WHERE song_id IS NOT NULL)
UNION ALL SELECT songplay_id, 'artist_id', artist_id FROM known_plays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists WHERE artist_id IS NOT NULL)
"""


def required_nulls(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of required columns: one aggregation per table, unpivoted
    to one row per column; all tables run as one query."""
    frames = []
    for name, spec in AUDITED.items():
        exprs = Q.null_counts(tables[name], list(spec.required))
        agg = tables[name].agg(*[e.alias(c) for c, e in exprs.items()])
        frames.append(
            agg.unpivot([], list(spec.required), "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


def audit_required_values(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column, zeros included (one pass per table)."""
    return required_nulls(spark, _tables(spark, root))


AUDIT_REQUIRED_VALUES_SQL = """
SELECT 'known_users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM known_users
UNION ALL SELECT 'known_songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM known_songs
UNION ALL SELECT 'known_artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM known_artists
UNION ALL SELECT 'known_plays', 'songplay_id', count(*) FILTER (WHERE songplay_id IS NULL) FROM known_plays
UNION ALL SELECT 'known_plays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM known_plays
UNION ALL SELECT 'known_plays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM known_plays
UNION ALL SELECT 'known_plays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM known_plays
UNION ALL SELECT 'known_plays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM known_plays
"""


def overlong_values(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of values over their byte width: one aggregation per table,
    unpivoted to one row per column; all tables run as one query."""
    frames = []
    for name, spec in AUDITED.items():
        exprs = Q.overlong_counts(tables[name], spec.widths)
        agg = tables[name].agg(*[e.alias(c) for c, e in exprs.items()])
        widths = F.create_map(*[x for c, w in spec.widths.items() for x in (F.lit(c), F.lit(w))])
        frames.append(
            agg.unpivot([], list(spec.widths), "column_name", "overlong_rows").select(
                F.lit(name).alias("table_name"),
                "column_name",
                widths[F.col("column_name")].cast("int").alias("width"),
                F.col("overlong_rows").cast("bigint"),
            )
        )
    return _union(frames)


def audit_string_widths(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared UTF-8 byte width, per column, zeros included."""
    return overlong_values(spark, _tables(spark, root))


def _width_sql() -> str:
    parts = []
    for name, spec in AUDITED.items():
        for c, w in spec.widths.items():
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, {w} AS width, "
                f"count(*) FILTER (WHERE octet_length(encode({c})) > {w}) AS overlong_rows FROM {name}"
            )
    return "\nUNION ALL ".join(parts)


AUDIT_STRING_WIDTHS_SQL = _width_sql()


def quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Fourteen violation counts: per table repeated keys, rows missing a
    required value and rows with an overlong value; for the fact also orphan
    rows and repeated (start_time, user_id) pairs. Built as one query of
    one-row aggregations."""

    def row(table: str, check: str, counted: DataFrame) -> DataFrame:
        return counted.select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.col("v").cast("bigint").alias("violations")
        )

    frames = []
    for name, spec in AUDITED.items():
        df = tables[name]
        frames += [
            row(name, "duplicate_key", Q.repeated_keys(df, list(spec.key)).agg(F.count(F.lit(1)).alias("v"))),
            row(name, "null_required", df.agg(F.count_if(Q.any_null(list(spec.required))).alias("v"))),
            row(name, "overlong", df.agg(F.count_if(Q.any_overlong(spec.widths)).alias("v"))),
        ]
    plays = tables["known_plays"]
    links = {c: (tables[p], pc) for c, (p, pc) in FACT_LINKS.items()}
    frames += [
        row("known_plays", "orphan", Q.flag_orphans(plays, links).agg(F.count_if(F.col("orphan")).alias("v"))),
        row("known_plays", "duplicate_play",
            Q.repeated_keys(plays, ["start_time", "user_id"]).agg(F.count(F.lit(1)).alias("v"))),
    ]
    return _union(frames)


def star_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality summary over the audited tables (fourteen rows)."""
    return quality_report(spark, _tables(spark, root))


def _quality_sql() -> str:
    parts = []
    for name, spec in AUDITED.items():
        key = spec.key[0]
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.required)
        longs = " OR ".join(f"octet_length(encode({c})) > {w}" for c, w in spec.widths.items())
        parts += [
            f"SELECT '{name}' AS table_name, 'duplicate_key' AS check, (SELECT count(*) FROM "
            f"(SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations",
            f"SELECT '{name}', 'null_required', (SELECT count(*) FROM {name} WHERE {nulls})",
            f"SELECT '{name}', 'overlong', (SELECT count(*) FROM {name} WHERE coalesce({longs}, false))",
        ]
    orphan = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
        for c, (p, pc) in FACT_LINKS.items()
    )
    parts += [
        f"SELECT 'known_plays', 'orphan', (SELECT count(*) FROM known_plays WHERE {orphan})",
        "SELECT 'known_plays', 'duplicate_play', (SELECT count(*) FROM (SELECT start_time, user_id "
        "FROM known_plays WHERE start_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2 "
        "HAVING count(*) > 1))",
    ]
    return "\nUNION ALL ".join(parts)


STAR_QUALITY_REPORT_SQL = _quality_sql()


# -- the stored star of any warehouse ----------------------------------------------------------
def audit_warehouse(wh: Warehouse) -> DataFrame:
    """Every key and required-value constraint that the star's tables declare, with
    the number of ``violations``, zeros included: table_name, check, column_name.

    * primary_key: distinct non-NULL values held by more than one row;
    * unique: the same for combinations of columns;
    * foreign_key: rows whose non-NULL value the parent table lacks;
    * not_null: rows without a value in a key or foreign key.

    All key columns are counted in one aggregation, a row per table, column and
    value. Repeated keys, missing values and the parents' keys are read from its
    stored result, so each table is scanned once, and a very frequent value is added
    up before it is shuffled.
    """
    tables = {name: wh.read(name) for name in STAR_TABLES}
    columns = {name: [*spec.key, *spec.foreign_keys] for name, spec in STAR_TABLES.items()}
    values = [
        df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns[name]])))
        for name, df in tables.items()
    ]
    counted = _union(values).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    counted = loads.stored(counted, "key-counts")

    links = [(name, c, *parent) for name, spec in STAR_TABLES.items() for c, parent in spec.foreign_keys.items()]
    declared = [("primary_key", name, c) for name, spec in STAR_TABLES.items() for c in spec.key]
    declared += [("foreign_key", name, c) for name, c, *_ in links]
    declared += [("not_null", name, c) for name in tables for c in columns[name]]

    is_key = reduce(lambda a, b: a | b, [(F.col("table_name") == n) & F.col("column_name").isin(*s.key) for n, s in STAR_TABLES.items()])
    known = F.col("value").isNotNull()
    by_column = ["table_name", "column_name"]
    repeated = counted.where(is_key & known & (F.col("rows") > 1)).groupBy(by_column).agg(F.count(F.lit(1)).alias("n"))
    missing = counted.where(~known).groupBy(by_column).agg(F.sum("rows").alias("n"))
    parents = counted.sparkSession.createDataFrame(links, "table_name string, column_name string, parent string, parent_column string")
    held = counted.where(is_key & known).select(F.col("table_name").alias("parent"), F.col("column_name").alias("parent_column"), "value")
    orphans = (
        counted.where(known)
        .join(F.broadcast(parents), by_column)
        .join(held, ["parent", "parent_column", "value"], "left_anti")
        .groupBy(by_column)
        .agg(F.sum("rows").alias("n"))
    )
    found = [(repeated, "primary_key"), (orphans, "foreign_key"), (missing, "not_null")]
    for name, spec in STAR_TABLES.items():
        if spec.unique:
            together = ",".join(spec.unique)
            declared.append(("unique", name, together))
            pairs = Q.repeated_keys(tables[name], list(spec.unique)).agg(F.count(F.lit(1)).alias("n"))
            found.append((pairs.select(F.lit(name).alias("table_name"), F.lit(together).alias("column_name"), "n"), "unique"))
    counts = _union([df.select("*", F.lit(check).alias("check")) for df, check in found])
    checks = wh.spark.createDataFrame(declared, "check string, table_name string, column_name string")
    return checks.join(counts, ["table_name", "check", "column_name"], "left").select(
        "table_name", "check", "column_name", F.coalesce("n", F.lit(0)).alias("violations")
    )


def audit_loaded_star(spark: SparkSession, root: str) -> DataFrame:
    """The constraints of a star to which the staged log and songs were just added."""
    wh = loads.seeded_warehouse(spark, root, "audited-star")
    loads.run_incremental_load(spark, root, wh)
    return audit_warehouse(wh)
