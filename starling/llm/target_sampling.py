"""Draw the documents that are most like a target, by importance resampling.

Words and runs of words fall into BUCKETS by their hash. A bucket's gain tells how
much likelier the target is to hold its words than all documents are, and a
document's weight is the sum of the gains of its words. Random noise of the Gumbel
distribution turns the highest scores into a draw without replacement in which the
weights act as log probabilities. The noise comes from the document's id, so that
reruns agree.

Weights are exact whole numbers from bit-sliced sums: bit k of a document's counts
in all buckets forms one plane of BUCKETS bits, and so does each bit of the positive
and of the negative gains. The bits that two planes share, counted and multiplied by
their two powers of two, add up to the weight.

Defined cases: a null text has no words and weight 0; a null id draws its noise from
the empty text; repeated rows are drawn each by itself; without target texts, or
without documents, counts are 0 and all formulas still hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import kept_table
from starling.operators.keys import with_dense_ids
from starling.session import ship_package

BUCKETS = 10_000
#: Buckets as whole 64-bit words, the last bits unused.
WIDTH = -(-BUCKETS // 64) * 64
#: Bytes of text whose words are held at once.
PART = 1_000_000
#: Lower-cases A-Z and blanks every other ASCII character but digits and a-z.
PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def bucket_counts(text: str | None, longest: int = 1) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and how many of its runs of up to
    ``longest`` words, joined by a space, fall into each bucket."""
    data = (text or "").encode().translate(PLAIN)
    counts, n_words, start, before = np.zeros(WIDTH, np.int64), 0, 0, []
    while start < len(data):
        end = data.find(b" ", start + PART)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        line = before + words
        for n in range(1, longest + 1):
            tail = line[max(0, len(before) - n + 1) :]
            runs = map(b" ".join, zip(*(tail[k:] for k in range(n)))) if n > 1 else words
            hashes = np.fromiter(map(crc32, runs), np.uint32)
            counts += np.bincount(hashes % BUCKETS, minlength=WIDTH)
        n_words, start = n_words + len(words), end
        before = line[max(0, len(line) - longest + 1) :]
    return n_words, counts


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of each of ``values`` (none negative), 64 to a number."""
    places = np.arange(int(values.max()).bit_length())
    return np.packbits((values >> places[:, None] & 1).astype(np.uint8), axis=1).view(np.uint64)


class Weigher:
    """Sums the gains of a document's words."""

    def __init__(self, gains: np.ndarray) -> None:
        gains = np.pad(gains, (0, WIDTH - BUCKETS))
        above, below = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.planes = np.concatenate([above, below])
        self.powers = np.concatenate([1 << np.arange(len(above)), -(1 << np.arange(len(below)))])

    def weight(self, counts: np.ndarray) -> int:
        own = bit_planes(counts)
        shared = np.bitwise_count(own[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return int((1 << np.arange(len(own))) @ shared @ self.powers)


def corpus_counts(docs: DataFrame, longest: int = 1) -> np.ndarray:
    """How many words and runs of all texts fall into each bucket. Every task adds
    up its own texts first, and BUCKETS sums at most reach the driver."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WIDTH, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += bucket_counts(text, longest)[1]
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    ship_package(docs.sparkSession)
    sums = docs.select("text").mapInPandas(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to hold a
    bucket's words, each count raised by one, rounded down."""
    docs, target = docs.astype(float), target.astype(float)
    ratio = (target + 1) * (docs.sum() + BUCKETS) / ((docs + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (words and runs), ``weight`` and
    ``score`` of every row of ``docs``, by the texts of ``target``."""
    gains = bucket_gains(corpus_counts(docs, longest), corpus_counts(target, longest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weigher = Weigher(gains)
        for texts in batches:
            rows = []
            for text in texts:
                n_words, counts = bucket_counts(text, longest)
                rows.append((n_words, int(counts.sum()), weigher.weight(counts)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    weighed = docs.select("doc_id", weigh.asNondeterministic()("text").alias("w")).select("doc_id", "w.*")
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """:func:`score_documents` with ``rank``: 1, 2, 3 and so on for the ``percent``
    of the documents of ``least_words`` or more that have the highest scores, ties to
    the smaller ``doc_id``; null for all others."""
    scored = kept_table(score_documents(docs, target, longest, seed), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.filter(long_enough).count() // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()]
    ranked = with_dense_ids(scored, "rank", order, 1)
    return ranked.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_documents` draws, with all their columns."""
    drawn = rank_documents(docs, target, **how).filter("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")
