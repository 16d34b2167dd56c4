"""Distinct rows of wide tables without shuffling or holding the wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.joins import BROADCAST_LIMIT, broadcast_if_small, measured
from starling.session import stored


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of all ``columns``. Spark's hashes pass over NULLs, so where they
    stand is hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def distinct_rows(df: DataFrame, *kept: str | Column) -> DataFrame:
    """``df.distinct().select(*kept)``: the ``kept`` columns of each different row once.

    Rows are told apart by 128 bits of hashes over all columns (two of a trillion
    different rows share them with a chance below one in 10^14), so only those and the
    kept columns are shuffled and held in memory.
    """
    marks = [row_hash(df.columns, seed).alias(f"_mark{seed}") for seed in (1, 2)]
    return df.select(*kept, *marks).distinct().drop("_mark1", "_mark2")


def count_distinct_rows(df: DataFrame) -> int:
    """``df.distinct().count()``, comparing only rows whose 64-bit hash occurs several
    times; for all others just that hash is shuffled."""
    marked = df.withColumn("_mark", row_hash(df.columns, 1))
    repeated = stored(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-rows")
    alike = marked.join(broadcast_if_small(repeated.select("_mark")), "_mark", "left_semi")
    return df.count() - (repeated.agg(F.sum("n")).first()[0] or 0) + distinct_rows(alike).count()


def not_among(rows: DataFrame, held: DataFrame, columns: list[str], time: str) -> DataFrame:
    """Rows that no row of ``held`` equals in ``columns``, where NULL equals NULL.

    ``time`` is one of the columns; rows without it are kept. Only rows on days that
    both sides have are compared, by 128 bits of hashes, so ``rows`` need no shuffle
    unless very many of them are held. They are read more than once.
    """
    marks = [row_hash(columns, seed).alias(f"_mark{seed}") for seed in (1, 2)]
    day = F.to_date(time).alias("_day")
    days = stored(rows.select(day).distinct().join(held.select(day).distinct(), "_day"), "shared-days")

    def compared(some: DataFrame) -> DataFrame:
        return some.select(day, *marks).join(broadcast_if_small(days), "_day", "left_semi").drop("_day")

    both = stored(compared(rows).join(compared(held), ["_mark1", "_mark2"], "left_semi").distinct(), "held-rows")
    return rows.select("*", *marks).join(broadcast_if_small(both), ["_mark1", "_mark2"], "left_anti").select(rows.columns)


def one_of_equal_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """Rows that are equal but for ``id_column`` once, with the smallest of their ids.

    Equal rows share a hash, so only rows whose hash occurs several times are compared,
    and all others stay where they are. Where those are too many for that, all rows are
    compared. ``rows`` are read more than once and should be stored.
    """
    columns = [c for c in rows.columns if c != id_column]

    def merged(some: DataFrame) -> DataFrame:
        return some.groupBy(*columns).agg(F.min(id_column).alias(id_column)).select(rows.columns)

    marked = rows.withColumn("_mark", row_hash(columns, 1))
    repeated = stored(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_mark"), "repeated-rows")
    if measured(repeated)[1] > BROADCAST_LIMIT:
        return merged(rows)
    single = marked.join(F.broadcast(repeated), "_mark", "left_anti").select(rows.columns)
    return single.unionByName(merged(marked.join(F.broadcast(repeated), "_mark", "left_semi")))
