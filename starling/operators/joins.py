"""Joins whose small side is broadcast only after its size is measured.

Catalyst's own choice rests on file-size estimates, which for compressed
columnar files can be far below the rows' real size. Here one aggregation
over the small side measures its rows and bytes (string bytes counted
exactly, fixed-width columns by type); the side is broadcast only when that
size is under the limit, and otherwise the join stays a shuffle join, which
adaptive execution can still split when one key is very frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import stored

BROADCAST_LIMIT = 64 * 1024 * 1024
ROW_OVERHEAD = 16

_FIXED = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.FloatType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _width(field: T.StructField) -> Column:
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    for typ, size in _FIXED.items():
        if isinstance(t, typ):
            return F.lit(size)
    return F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0))


def size_aggregates(df: DataFrame) -> list[Column]:
    """Aggregates giving (rows, bytes) of ``df``; add them to a pass over it."""
    width = F.lit(ROW_OVERHEAD)
    for f in df.schema.fields:
        width = width + _width(f)
    return [F.count(F.lit(1)).alias("_rows"), F.sum(width).alias("_bytes")]


def measured(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes of ``df`` (one aggregation job)."""
    row = df.agg(*size_aggregates(df)).first()
    return row["_rows"], row["_bytes"] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under ``limit``."""
    _, size = measured(df)
    return F.broadcast(df) if size <= limit else df


def join_frequent_first(rows: DataFrame, table: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """``rows.join(table, keys)``, moving as few ``rows`` as possible where ``table`` is large.

    A table of up to ``limit`` bytes is broadcast. Of a larger one, the rows of the keys
    that ``rows`` hold most often are broadcast, as many as ``limit`` allows, and only
    ``rows`` with other keys are shuffled. ``rows`` are then read several times.
    """
    limit = BROADCAST_LIMIT if limit is None else limit
    count, size = measured(table)
    if size <= limit:
        return rows.join(F.broadcast(table), keys)
    uses = rows.groupBy(keys[0]).agg(F.count(F.lit(1)).alias("_uses"))
    used = stored(table.join(uses, keys[0]), "used-keys")
    room, least = count * limit // size, None
    for n, held in used.groupBy("_uses").count().orderBy(F.desc("_uses")).collect():
        room -= held
        if room < 0:
            break
        least = n
    if least is None:
        return rows.join(used.drop("_uses"), keys)
    often = F.col("_uses") >= least
    near, far = used.where(often).drop("_uses"), used.where(~often).drop("_uses")
    others = rows.join(F.broadcast(near.select(keys[0]).distinct()), keys[0], "left_anti")
    return rows.join(F.broadcast(near), keys).unionByName(others.join(far, keys))


#: A value is frequent if more than one row in SHARE holds it, so there are fewer than SHARE such values.
SHARE = 1000
#: Groups that the rows of one frequent value are spread over.
SPREAD = 64


def frequent_values(df: DataFrame, column: str, share: int = SHARE) -> list:
    """Non-NULL values of ``column`` held by more than one row in ``share``."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    least = df.count() // share
    return [r[0] for r in counts.where(F.col(column).isNotNull() & (F.col("n") > least)).select(column).collect()] if least else []


def look_up(
    rows: DataFrame, key: str, table: DataFrame, columns: dict[str, str], limit: int = BROADCAST_LIMIT, share: int = SHARE
) -> DataFrame:
    """Add ``columns`` (new name -> column of ``table``) to all ``rows`` by ``key``.

    Every row stays one row, with NULLs if ``table`` lacks its key. Where a key
    repeats in ``table``, all its rows get the values of the same, smallest one.

    A table larger than ``limit`` bytes is joined by a shuffle. The rows of a
    frequent key, and those without one, are then spread over several groups by
    their own hash, and that key's values are copied to each group.
    """
    source = table.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(new) for new, c in columns.items()])
    single = source.groupBy(key).agg(F.min(F.struct(*columns)).alias("_found"))
    if measured(single)[1] <= limit:
        return rows.join(F.broadcast(single), key, "left").select(*rows.columns, "_found.*")
    often = F.coalesce(F.col(key).isin(frequent_values(rows, key, share)), F.lit(True))
    zero = F.lit(0).cast("bigint")
    group = F.when(often, F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(zero)
    groups = F.when(often, F.sequence(zero, F.lit(SPREAD - 1).cast("bigint"))).otherwise(F.array(zero))
    copied = single.withColumn("_group", F.explode(groups))
    return rows.withColumn("_group", group).join(copied, [key, "_group"], "left").select(*rows.columns, "_found.*")
