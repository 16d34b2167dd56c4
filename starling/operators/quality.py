"""Checks of declared constraints that Spark's file tables do not enforce.

Primary keys, uniqueness, foreign keys, NOT NULL and string widths are only
declared in the warehouse model. Each check returns its violations (or their
counts) as a DataFrame, computed by ordinary aggregations and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.text import byte_length
from starling.operators.joins import broadcast_if_small


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL key values held by more than one row, with ``rows``."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from the parent.

    The parent's distinct keys are broadcast when their measured size is
    small; otherwise both sides are shuffled on the key."""
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias(column)).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Aggregate expressions counting NULLs per column (one pass for all)."""
    return {c: F.count_if(F.col(c).isNull()) for c in columns}


def overlong_counts(df: DataFrame, widths: dict[str, int]) -> dict[str, object]:
    """Aggregate expressions counting values over their UTF-8 byte width."""
    return {c: F.count_if(byte_length(c) > F.lit(w)) for c, w in widths.items()}


def any_null(columns: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def any_overlong(widths: dict[str, int]):
    return reduce(lambda a, b: a | b, [F.coalesce(byte_length(c) > F.lit(w), F.lit(False)) for c, w in widths.items()])


def flag_orphans(child: DataFrame, links: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Add a boolean ``orphan`` column: some non-NULL foreign key of the row is
    absent from its parent. Parent keys are de-duplicated before the joins, so
    child rows are never multiplied."""
    out = child
    flags = []
    for i, (column, (parent, parent_column)) in enumerate(links.items()):
        flag = f"_has_{i}"
        keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn(flag, F.lit(True))
        out = out.join(broadcast_if_small(keys), column, "left")
        flags.append(F.col(column).isNotNull() & F.col(flag).isNull())
    orphan = reduce(lambda a, b: a | b, flags)
    return out.withColumn("orphan", orphan).drop(*[f"_has_{i}" for i in range(len(links))])
