"""Quality rules that find text repeating itself.

For several n-gram lengths the words of a text get rolling hashes, each length
built from the one before, and the characters inside n-grams that occur more
than once are measured. Repeated lines are measured the same way.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from starling.llm.columns import WORD, spare_name
from starling.session import ship_package

#: Largest share of a text's word characters that may lie in repeated n-grams,
#: by n-gram length. Longer repeats are rarer in sound text, so they get less.
GRAM_LIMITS = {5: 0.35, 6: 0.34, 7: 0.33, 8: 0.32, 9: 0.31, 10: 0.30}
#: Largest share of a text's characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: A text with fewer words is rejected.
MIN_WORDS = 20
#: Length of the windows whose repeats ``n_repeat_words`` counts (one of the
#: lengths above), and the percentage of words inside them from which a text is rejected.
WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = StructType(
    [StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField(name, BooleanType()) for name in ("base_failed", "kept")]
    + [StructField(name, LongType()) for name in ("dup_line_chars", *(f"dup_{n}gram_chars" for n in GRAM_LIMITS))]
)


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(hashes, twice) if twice.size else np.zeros(hashes.size, bool)


def _inside_repeats(hashes: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in an n-gram that occurs more than once."""
    again = _repeated(hashes)
    if not again.any():
        return np.zeros(n_words, bool)
    edges = np.zeros(n_words + 1, np.int64)
    edges[: again.size] += again
    edges[n : n + again.size] -= again
    return edges[:-1].cumsum() > 0


def measure(text: str | None) -> tuple:
    """The measures and verdict of one text, in the order of the result's fields."""
    text = text or ""
    words = re.findall(WORD, text)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    word_chars = int(lengths.sum())

    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    n_dup_lines = sum(lines.values()) - len(lines)
    dup_line_chars = sum(len(line) * (n - 1) for line, n in lines.items() if n > 1)

    # Python's string hash is keyed per process, which is enough inside one text.
    single = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    rolling, repeat_words, gram_chars = single, 0, dict.fromkeys(GRAM_LIMITS, 0)
    for n in range(2, min(max(GRAM_LIMITS), n_words) + 1):
        rolling = rolling[:-1] * _STEP + single[n - 1 :]
        if n in GRAM_LIMITS:
            inside = _inside_repeats(rolling, n, n_words)
            if not inside.any():  # then no longer n-gram repeats either
                break
            gram_chars[n] = int(lengths[inside].sum())
            if n == WINDOW:
                repeat_words = int(inside.sum())

    base_failed = n_words < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n_words
    kept = (
        not base_failed
        and dup_line_chars <= LINE_LIMIT * len(text)
        and all(gram_chars[n] <= most * word_chars for n, most in GRAM_LIMITS.items())
    )
    n_symbols = sum(map(text.count, SYMBOLS))
    return (n_words, word_chars, n_symbols, n_dup_lines, repeat_words, base_failed, kept, dup_line_chars, *gram_chars.values())


@F.pandas_udf(_FIELDS)
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=_FIELDS.names)


def repetition(text: Column) -> Column:
    """A struct of repetition measures of ``text`` and its verdict ``kept``.

    A null text counts as empty, and an empty one has too few words to be kept.
    Every text is read whole. Repeated rows get equal measures.
    """
    ship_package(SparkSession.active())
    return _measures.asNondeterministic()(text)


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the repetition measures of each row of ``docs``.

    Other columns of ``docs`` are ignored, so none can clash. An empty table
    gives an empty result.
    """
    return docs.select("doc_id", repetition(F.col("text")).alias("m")).select("doc_id", "m.*")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    name = spare_name(docs, "repetition")
    return docs.withColumn(name, repetition(docs["text"])).filter(F.col(name)["kept"]).drop(name)
