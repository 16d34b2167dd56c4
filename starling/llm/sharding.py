"""Shards of nearly equal size that never split a group of equal texts.

Groups are ordered by a hash of their text. The smallest shard capacity for
which a greedy walk over the ordered group sizes needs no more shards than
allowed is found by binary search, and the order is cut within that capacity.
The rows themselves are only touched by DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.columns import kept_table, position

#: Ranges of the text hash. A range is the unit that is packed: with fewer texts
#: than ranges nearly every group of equal texts is one by itself.
RANGE_BITS = 17
#: Parts of a shard that are numbered side by side.
PARTS = 1024


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ``sizes`` into ``shards`` runs so that the largest is as small as
    possible: the index that each run after the first begins at.

    Within that capacity every cut lies as near as it can to an equal share.
    """
    sums = list(accumulate(sizes, initial=0))
    furthest = lambda at, capacity: bisect_right(sums, sums[at] + capacity) - 1

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = furthest(at, capacity)
        return at == len(sizes)

    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)

    earliest = [len(sizes)]  # where the last runs may begin and still fit
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - low))
    cuts, at = [], 0
    for k, least in zip(range(1, shards), reversed(earliest[1:])):
        share = sums[-1] * k / shards
        near = bisect_left(sums, share)
        near -= near > 0 and share - sums[near - 1] < sums[near] - share
        at = min(max(near, least, at), furthest(at, low))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and slot of every row of ``docs``, with its size and CRC-32.

    A row's size is its text's UTF-8 bytes and one more. Shards are nearly equal
    in bytes, as far as groups of equal texts allow. Slots count from 0 in each
    shard without gaps. Null and empty texts are equal; repeated rows get slots
    of their own; only ``doc_id`` and ``text`` are read, so no column can clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = kept_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).alias("range"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "rows",
    )
    # At most 2 ** RANGE_BITS rows, however many documents there are.
    groups = rows.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect()
    cuts = even_cuts([row["size"] for row in groups], shards)
    begins = [groups[k]["range"] if k < len(groups) else 1 << RANGE_BITS for k in cuts]
    edges = F.array(*map(F.lit, begins)).cast("array<bigint>")
    rows = rows.withColumn("shard", position(edges, F.col("range"), len(begins)))

    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    counts = F.broadcast(counts.select("shard", "part", before.alias("before")))  # shards x PARTS rows
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    placed = rows.withColumn("inside", inside).join(counts, ["shard", "part"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + F.col("inside")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
