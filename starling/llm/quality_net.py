"""A small convolutional network over bytes that scores text quality.

A text's UTF-8 bytes are read as bit planes, and learned filters slide over
them. In each of the overlapping chunks that cover the whole document a filter
gives its mean and its largest response. Over the document two maxima are kept:
that of the means, which finds the chunk most full of a pattern, and that of the
negated largest responses, which finds the chunk that most lacks it, as where
one word is repeated. A logistic layer combines them into one probability.
Everything is plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.columns import spare_name
from starling.session import ship_package

#: Bytes that a filter sees, bytes between two filter positions, and filters.
WIDTH, STRIDE, FILTERS = 6, 2, 16
#: Filter positions in half a chunk; chunks overlap by half (256 bytes each).
HALF = 64
#: From this score on a document counts as good.
THRESHOLD = 0.3
#: Labelled documents that training uses of each class at most. Their texts are
#: read whole, as in scoring.
SAMPLE_PER_CLASS = 1000
#: One document in this many is held out, by the CRC-32 of its id.
FOLDS = 5


@dataclass
class ByteNet:
    """The network's weights: filters, their biases, output weights and bias."""

    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> ByteNet:
        start = np.random.default_rng(seed).normal(0, 0.2, (WIDTH * 8, FILTERS)).astype(np.float32)
        return cls(start, np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))

    def responses(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each position, and their rectified responses."""
        data = np.frombuffer(text.encode(), np.uint8)
        data = np.pad(data, (0, max(WIDTH - data.size, 0) + STRIDE))
        planes = np.unpackbits(data).astype(np.float32)
        seen = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(planes, WIDTH * 8)[:: STRIDE * 8])
        return seen, np.maximum(seen @ self.filters + self.biases, 0)

    def pooled(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both maxima of each filter, the chunks they come from, and the chunks' starts."""
        starts = np.arange(0, max(len(responses) - HALF, 0) + 1, HALF)
        means = np.add.reduceat(responses, starts)
        sizes = np.diff(starts, append=len(responses))
        peaks = np.maximum.reduceat(responses, starts)
        if len(starts) > 1:  # a chunk is two neighbouring halves
            means, sizes = means[:-1] + means[1:], sizes[:-1] + sizes[1:]
            peaks = np.maximum(peaks[:-1], peaks[1:])
        both = np.hstack([means / sizes[:, None], -peaks])
        best = both.argmax(0)
        return both[best, np.arange(2 * FILTERS)], best, starts

    def probability(self, maxima: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(maxima @ self.weights + self.bias[0], -30, 30))))

    def score(self, text: str) -> float:
        """The probability that the text is good; the whole text is read."""
        return self.probability(np.max([self.pooled(self.responses(part)[1])[0] for part in _parts(text)], axis=0))

    def gradient(self, text: str, label: int) -> list[np.ndarray]:
        """The log loss's gradient for one text, in the order of the weights."""
        parts, owner = _parts(text), np.zeros(2 * FILTERS, int)
        if len(parts) > 1:  # the part that each maximum comes from
            owner = np.argmax([self.pooled(self.responses(part)[1])[0] for part in parts], axis=0)
        maxima = np.zeros(2 * FILTERS, np.float32)
        filters, biases = np.zeros_like(self.filters), np.zeros_like(self.biases)
        for at in np.unique(owner):
            seen, responses = self.responses(parts[at])
            tops, best, starts = self.pooled(responses)
            maxima[owner == at] = tops[owner == at]
            back = np.zeros_like(responses)
            ends = np.append(starts, len(responses))
            for k in np.flatnonzero(owner == at):
                part = slice(starts[best[k]], ends[min(best[k] + 2, len(starts))])
                if k < FILTERS:
                    back[part, k] += self.weights[k] / (part.stop - part.start)
                else:
                    back[part.start + responses[part, k - FILTERS].argmax(), k - FILTERS] -= self.weights[k]
            back *= responses > 0
            filters += seen.T @ back
            biases += back.sum(0)
        error = self.probability(maxima) - label
        return [error * filters, error * biases, error * maxima, np.array([error])]


def _parts(text: str) -> list[str]:
    """The text in overlapping parts, so that a huge one needs little memory."""
    step, overlap = 1 << 20, 2 * HALF * STRIDE
    return [text[at : at + step + overlap] for at in range(0, max(len(text) - overlap, 0) + 1, step)]


def train(texts: list[str], labels: list[int], epochs: int = 10, batch: int = 16, rate: float = 0.01) -> ByteNet:
    """Fit a network with Adam on whole texts; the same input gives the same network."""
    net = ByteNet.fresh()
    order = np.random.default_rng(11)
    net.weights += order.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
    weights = [net.filters, net.biases, net.weights, net.bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        mixed = order.permutation(len(texts))
        for at in range(0, len(mixed), batch):
            rows = mixed[at : at + batch]
            grads = [net.gradient(texts[i], labels[i]) for i in rows]
            step += 1
            for w, m, v, parts in zip(weights, first, second, zip(*grads)):
                g = sum(parts) / len(rows)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> ByteNet:
    """Train on a bounded sample of labelled documents outside the held-out fold.

    Of each class the ``SAMPLE_PER_CLASS`` ids with the smallest hashes are
    used, with their whole texts; of rows that share an id, one text. Without
    labels the network is left as it starts, and its scores mean nothing.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).distinct()
    mark = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("quality") == k).orderBy(mark, "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.quality, row.text))
    return train([row.text for row in rows], [row.quality for row in rows])


def quality_score(text: Column, net: ByteNet) -> Column:
    """The probability that ``text`` is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(text or "") for text in texts], dtype="float64")

    ship_package(SparkSession.active())
    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, net: ByteNet) -> DataFrame:
    """``doc_id``, its fold, score and predicted class for every row of ``docs``.

    Other columns are ignored, so none can clash; repeated rows stay repeated.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), net).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_poor(docs: DataFrame, net: ByteNet) -> DataFrame:
    """The rows of ``docs`` that the network predicts good, with all their columns."""
    name = spare_name(docs, "quality_score")
    return docs.withColumn(name, quality_score(docs["text"], net)).filter(F.col(name) >= THRESHOLD).drop(name)
