"""Slowly changing history of an attribute, one row per period of unchanged value.

A period is stored by its start (``valid_from``) and closed by the next
period's start (``valid_to``); the open period has ``valid_to`` NULL. Merging
new events rebuilds the periods of the users they touch from the stored log, so
late events split older periods correctly, events may arrive in any order, and
merging the same ones twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HISTORY_SCHEMA = "user_id string, level string, valid_from bigint, valid_to bigint, is_current boolean"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def level_periods(rows: DataFrame, key: str = "user_id", value: str = "level", at: str = "ts") -> DataFrame:
    """Periods from (key, at, value) rows: ordered by time, then value; a period
    starts at a key's first row and wherever the value differs from the
    previous row's. The previous row is found per (key, day), so a key with
    very many rows does not land in one task."""
    from starling.operators.sequence import previous_in_order

    base = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, value)
    prev = previous_in_order(base, key, at, [value], [at, value])
    starts = prev.where(F.col(f"prev_{at}").isNull() | ~F.col(f"prev_{value}").eqNullSafe(F.col(value)))
    starts = starts.select(key, value, F.col(at).alias("valid_from"))
    w = Window.partitionBy(key).orderBy("valid_from", value)
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(w))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def merge_level_history(history: DataFrame, events: DataFrame, log: DataFrame) -> DataFrame:
    """Merge new (user_id, ts, level) ``events`` into a stored level history.

    ``log`` holds all events so far, the new ones included. Users without new
    events keep their rows; those of the others are built again from the log,
    since periods alone do not tell when a level was last confirmed.
    """
    touched = events.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    kept = history.join(touched, "user_id", "left_anti")
    return kept.unionByName(level_periods(log.join(touched, "user_id", "left_semi")))
