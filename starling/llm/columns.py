"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import work_location

#: A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spare_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def kept_table(df: DataFrame, stem: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is
    computed once and survives the loss of executors."""
    spark = df.sparkSession
    path = work_location(spark, stem)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def position(bounds: Column, value: Column, size: int) -> Column:
    """How many of the ascending array ``bounds`` (``size`` long) are at most
    ``value``: a binary search inside one expression."""
    steps = [1 << k for k in reversed(range(max(size, 1).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at),
    )


def in_parts(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """All texts in order, in lists of about ``characters``; null as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
