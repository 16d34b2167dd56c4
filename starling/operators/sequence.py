"""Ordered, per-key sequence operators that survive a very hot key.

A window partitioned by user alone sends all rows of a user to one task; when
one listener produces a large share of the log, that task holds that share.
These operators partition by (key, time bucket) instead: rows are ordered
within each bucket, and what crosses a bucket boundary (the previous row's
values, the running number of sessions) is carried by a small per-(key,
bucket) summary, ordered per key over its buckets. The summary grows with the
number of buckets a key spans, not with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _bucket(ts: str, bucket_ms: int) -> Column:
    return F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint")


def previous_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    ties: list[str],
    values: list[str],
    bucket_ms: int = DAY_MS,
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value in the previous row of
    the same ``key`` ordered by ``ts`` then ``ties`` (NULL for a key's first row).

    Rows need a non-NULL key and ``ts``. Rows equal in (``ts``, ``ties``) are
    peers whose mutual order is arbitrary.
    """
    order = [F.col(ts)] + [F.col(t) for t in ties]
    b = df.withColumn("_b", _bucket(ts, bucket_ms))
    w_in = Window.partitionBy(key, "_b").orderBy(*order)
    lagged = b
    for v in values:
        lagged = lagged.withColumn(f"_in_{v}", F.lag(v).over(w_in))
    lagged = lagged.withColumn("_first", F.row_number().over(w_in) == 1)

    # Last row of each (key, bucket), then the previous bucket's last row per key.
    last = b.groupBy(key, "_b").agg(
        F.max(F.struct(*[F.col(c) for c in [ts, *ties]], *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_last")
    )
    w_key = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(w_key).alias("_carry"))
    joined = lagged.join(carry, [key, "_b"], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}",
            F.when(F.col("_first"), F.col(f"_carry._v_{v}")).otherwise(F.col(f"_in_{v}")),
        )
    return joined.drop("_b", "_first", "_carry", *[f"_in_{v}" for v in values])


def number_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_ms: int,
    bucket_ms: int = DAY_MS,
) -> DataFrame:
    """Add ``session_no`` (1, 2, ... in time order per key): a session starts at a
    key's first row and at each row at least ``gap_ms`` after the previous one.

    Rows at the same instant always share a session.
    """
    with_prev = previous_in_order(df, key, ts, [], [ts], bucket_ms)
    flagged = with_prev.withColumn(
        "_start",
        (F.col(f"prev_{ts}").isNull() | (F.col(ts) - F.col(f"prev_{ts}") >= F.lit(gap_ms))).cast("int"),
    ).withColumn("_b", _bucket(ts, bucket_ms))
    per_bucket = flagged.groupBy(key, "_b").agg(F.sum("_start").alias("_n"))
    w_key = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.coalesce(F.sum("_n").over(w_key), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(key, "_b").orderBy(ts)
    running = flagged.withColumn("_run", F.sum("_start").over(w_in))
    out = running.join(offsets, [key, "_b"], "left").withColumn(
        "session_no", (F.col("_offset") + F.col("_run")).cast("int")
    )
    return out.drop("_start", "_b", "_run", "_offset", f"prev_{ts}")
