"""Latest rows per key, ties kept, and one-row-per-key picks.

The latest values themselves are a small aggregate. Where they can be broadcast, rows
are compared with them as they are read, and none is sorted. Otherwise a ``rank() = 1`` filter over a window is planned by Spark as a window group
limit: each map task first keeps only its locally latest rows per key, so a key
holding a large share of all rows (a logged-out visitor id, a very active
listener) shrinks before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.joins import BROADCAST_LIMIT, measured


def latest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the largest value among rows of the same key.

    All rows at that value are kept (ties and exact repeats). Rows with a NULL
    key or a NULL ``order_col`` never appear, as in an equi-join on them.
    """
    cond = F.col(order_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    latest = df.where(cond).groupBy(*keys).agg(F.max(order_col).alias(order_col))
    if measured(latest)[1] <= BROADCAST_LIMIT:
        return df.join(F.broadcast(latest), [*keys, order_col], "left_semi").select(df.columns)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.where(cond).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under a total ``order`` (deterministic on every run)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")
