"""Key operators: NOT IN with SQL's NULL rules, and surrogate ids.

``not_in`` keeps source rows whose key the target lacks. A plain left anti join
keeps NULL source keys, which SQL's ``NOT IN`` never does once the target has
rows, and Spark's own null-aware ``NOT IN`` plan needs a broadcastable target.
Here two counts of the target (a one-row aggregate) pick the rule, and the
anti join itself is an ordinary distributed join, so the target can be any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.joins import BROADCAST_LIMIT, size_aggregates
from starling.session import stored


def not_in(source: DataFrame, target: DataFrame, key: str, target_key: str | None = None) -> DataFrame:
    """Rows of ``source`` where ``key NOT IN (SELECT target_key FROM target)``.

    * empty target: every source row passes, NULL keys included;
    * target holding a NULL key: no row passes;
    * otherwise: rows with a non-NULL key absent from the target.

    The same pass that counts the target measures its key bytes; the keys are
    broadcast only when that measured size is small.
    """
    tk = target_key or key
    keys = target.select(F.col(tk).alias(key))
    stats = keys.agg(F.count(F.col(key)).alias("_keyed"), *size_aggregates(keys)).first()
    rows, keyed = stats["_rows"], stats["_keyed"]
    if rows == 0:
        return source
    if keyed < rows:
        return source.where(F.lit(False))
    probe = F.broadcast(keys) if (stats["_bytes"] or 0) <= BROADCAST_LIMIT else keys
    return source.where(F.col(key).isNotNull()).join(probe, on=key, how="left_anti")


def next_id(table: DataFrame, id_column: str) -> int:
    """One more than the largest id of ``table`` (1 for an empty table)."""
    top = table.agg(F.max(id_column)).first()[0]
    return (top or 0) + 1


def with_sparse_ids(df: DataFrame, id_column: str, start: int) -> DataFrame:
    """Prepend ids that are unique and at least ``start``, but not consecutive.

    Uses the partition index and the row position within it, so no shuffle or
    single-task step is needed and ids stay unique across retried tasks.
    """
    return df.select((F.lit(start) + F.monotonically_increasing_id()).alias(id_column), "*")


def with_packed_ids(rows: DataFrame, id_column: str, start: int) -> tuple[DataFrame, int]:
    """Prepend consecutive ids ``start, start+1, ...`` to ``rows``, in the order of their
    partitions and within them; also returns the last id.

    The rows are computed once and stored with their place (the partition in its upper
    bits), so their ids don't depend on how they are read later. Each partition's
    offset is the number of rows in earlier ones; only those counts, one number per
    partition, reach the driver.
    """
    rows = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    partition = F.shiftright("_place", 33)
    counts = {r["p"]: r["count"] for r in rows.groupBy(partition.alias("p")).count().collect()}
    offsets, last = [], start - 1
    for p in range(max(counts, default=0) + 1):
        offsets.append(last + 1)
        last += counts.get(p, 0)
    first = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), partition.cast("int") + 1)
    position = F.col("_place") - F.shiftleft(partition, 33)
    return rows.select((first + position).alias(id_column), "*").drop("_place"), last


def with_dense_ids(
    df: DataFrame, id_column: str, order: list[Column | str], start: int, partitions: int | None = None
) -> DataFrame:
    """Prepend consecutive ids ``start, start+1, ...`` in the total ``order`` given.

    The rows are range-partitioned and sorted on the order before they are numbered.
    The ids equal a global ``row_number`` but need no single-partition window.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    return with_packed_ids(ordered, id_column, start)[0]
