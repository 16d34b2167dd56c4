"""Mixing sources to target weights.

The documents of each source are laid end to end in a shuffled order, and that
text is repeated until it has the words that the source is to give. It is cut
into blocks of equally many words, only the last of which may be shorter.

The mix is a row of slots. Each slot has a point of the golden-ratio sequence,
which fills an interval evenly at every length, and goes to the source in whose
part of the cumulative weights that point lies. A source's slots are ranked, and
its blocks fill them in that order. So any stretch of the mix is close to the
weights. Everything is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.columns import WORD, kept_table, position, spare_name

#: Words in a block.
BLOCK = 256
#: Weights that the sources take in turn, in code point order of their names.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of those of all documents, and how often a
#: source may be used up at most.
SHARE, MOST = 1.5, 2
#: Hash ranges that a source's shuffled documents are split over; running sums go
#: over these first, then inside them. And slots that are ranked together.
PARTS, STRETCH = 4096, 1 << 17
#: Sources that a mix can have; their names and sizes must fit in the driver.
SOURCES = 100_000
#: The golden-ratio sequence in whole numbers: point i is i * STEP modulo CIRCLE.
CIRCLE = 1 << 41
STEP = round(CIRCLE * (math.sqrt(5) - 1) / 2) | 1


def targets(sizes: list[int]) -> list[float]:
    """How many words each source gives, from the words it has.

    The mix has ``SHARE`` of all words, dealt out by weight. No source gives more
    than ``MOST`` times what it has; its excess is dealt to the others again.
    """
    weights = [WEIGHTS[k % len(WEIGHTS)] for k in range(len(sizes))]
    left, open_, out = SHARE * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] >= MOST * sizes[k]}
        for k in full or open_:
            out[k] = float(MOST * sizes[k]) if full else unit * weights[k]
            left -= out[k]
        open_ -= full or set(open_)
    return out


@dataclass
class Mix:
    """``rows``: each document's source number, size and place in its source's
    shuffled text; ``schedule``: source number and rank (``turn``) of every slot, and
    its ``place`` in the mix; ``sources``: number, name, words and target of each source,
    and the target in whole words."""

    rows: DataFrame
    schedule: DataFrame
    sources: DataFrame


def _before(df: DataFrame, keys: list[str], part: str, order: list[str], amount: str) -> Column:
    """The sum of ``amount`` over the rows of a part that come before a row."""
    return F.coalesce(F.sum(amount).over(Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix(docs: DataFrame) -> Mix:
    """Lay out the documents and schedule the turns of their sources.

    Documents without a source form one of their own, ordered last; a null or
    blank text has size 0 and is never taken. Repeated rows count each. Only
    ``doc_id``, ``text`` and ``source`` are read, so no column can clash. More than
    ``SOURCES`` sources are an error.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = kept_table(
        docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("turn")),
        "sizes",
    )
    ranges = (
        sized.withColumn("part", F.pmod(F.shiftright("turn", 40), F.lit(PARTS)))
        .groupBy("source", "part")
        .agg(F.sum("size").alias("size"))
    )
    found = ranges.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).limit(SOURCES + 1).collect()
    if len(found) > SOURCES:
        raise ValueError(f"the documents have more than {SOURCES} sources; join small ones before mixing")
    goals = targets([row["size"] for row in found])
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(k, row["source"], row["size"], goal, round(goal)) for k, (row, goal) in enumerate(zip(found, goals))],
        "number int, source string, source_size long, target double, due long",
    )

    known = F.broadcast(sources.select("number", F.col("source").alias("name")))
    numbered = lambda df: df.join(known, df["source"].eqNullSafe(known["name"])).drop("name")
    offsets = numbered(ranges)
    offsets = offsets.select("number", "part", _before(offsets, [], "number", ["part"], "size").alias("offset"))
    rows = numbered(sized).withColumn("part", F.pmod(F.shiftright("turn", 40), F.lit(PARTS)))
    inside = _before(rows, ["number"], "part", ["turn", "doc_id", "size"], "size")
    rows = rows.withColumn("inside", inside).join(offsets, ["number", "part"])
    rows = rows.select("doc_id", "turn", "number", "size", (F.col("offset") + F.col("inside")).alias("begin"))
    return Mix(rows, _schedule(sources), sources)


def _schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix, ranked per source.

    A source's part of the circle is as wide as its share of all blocks. Any n
    consecutive points leave no gap of twice the n-th part of the circle, so twice
    as many slots as blocks are enough for every source to place its own; slots
    that are left over stay empty.
    """
    blocks = [(r.number, -(-r.due // BLOCK)) for r in sources.orderBy("number").collect() if r.due]
    if not blocks:
        return sources.sparkSession.createDataFrame([], "number int, turn long, place long")
    total = sum(n for _, n in blocks)
    ends = [CIRCLE * end // total for end in accumulate(n for _, n in blocks)]
    i = F.col("id")
    high = F.shiftright(i, 20) * F.lit((STEP << 20) % CIRCLE)  # in two steps, so that no product overflows
    point = F.pmod(high + i.bitwiseAND(F.lit((1 << 20) - 1)) * F.lit(STEP), F.lit(CIRCLE))
    listed = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")  # one literal
    source = F.get(listed(number for number, _ in blocks), position(listed(ends), point, len(ends))).cast("int")
    slots = sources.sparkSession.range(2 * total).select(i.alias("place"), source.alias("number"), F.floor(i / STRETCH).alias("stretch"))
    counts = slots.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    counts = counts.select("number", "stretch", _before(counts, [], "number", ["stretch"], "n").alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("place")) - 1
    ranked = slots.withColumn("inside", inside).join(counts, ["number", "stretch"])
    return ranked.select("number", (F.col("earlier") + F.col("inside")).alias("turn"), "place")


def taken_pieces(mixed: Mix) -> DataFrame:
    """The mix, in order of ``place``, ``number`` and ``at``: for every turn the
    documents it holds, with the first word taken from each and how many."""
    rows = mixed.rows.filter("size > 0").join(F.broadcast(mixed.sources.select("number", "source_size", "due")), "number")
    starts = F.sequence(F.col("begin"), F.col("begin") + (MOST - 1) * F.col("source_size"), F.col("source_size"))
    rows = rows.withColumn("at", F.explode(starts)).filter("at < due").withColumn("stop", F.least(F.col("at") + F.col("size"), "due"))
    pieces = rows.withColumn("turn", F.explode(F.sequence(F.floor(F.col("at") / BLOCK), F.floor((F.col("stop") - 1) / BLOCK))))
    start = F.greatest(F.col("turn") * BLOCK, "at")
    end = F.least((F.col("turn") + 1) * BLOCK, "stop")
    pieces = pieces.select("number", "turn", "doc_id", "begin", "size", "at", (start - F.col("at")).alias("first_word"), (end - start).alias("words"))
    return pieces.join(mixed.schedule, ["number", "turn"])


def words_taken(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its size, its source's size and target, and how many
    of its words the mix takes, repeats counted."""
    mixed = mix(docs)
    taken = taken_pieces(mixed).groupBy("number", "begin").agg(F.sum("words").alias("taken"))
    # In its source's text no other document with words begins where one does.
    rows = mixed.rows.join(taken, ["number", "begin"], "left")
    return rows.join(F.broadcast(mixed.sources), "number").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does and where it
    begins in the mix, with all their columns.

    A document of which only a part is taken comes whole, which adds less than one
    document to each source. Rows that share an id are taken equally often.
    """
    begins = taken_pieces(mix(docs)).filter("first_word = 0").groupBy("doc_id", "number", "begin")
    places = begins.agg(F.sort_array(F.collect_list("place")).alias("places"))  # MOST at most
    most = F.max(F.struct(F.size("places"), "places")).alias("most")
    taken = places.groupBy(F.col("doc_id").alias("mixed_id")).agg(most).select("mixed_id", F.explode("most.places").alias("mixed_at"))
    name = spare_name(docs, "place")
    columns = [docs[c] for c in docs.columns]
    found = docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed_id"])).select(*columns, taken["mixed_at"].alias(name))
    return found.orderBy(name).drop(name)
