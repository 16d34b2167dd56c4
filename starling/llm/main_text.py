"""The main text of web pages, by a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each has features of its ancestor elements,
of its text, and of its place: where it stands to the element that holds most of
the page's prose, whether it is one of several alike, and what its neighbours are.
The field weighs them together with which label follows which, and Viterbi
decoding gives the best labelling of the whole page.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.page_blocks import Block, labelled_pages, read_blocks
from starling.session import ship_package


def features(blocks: list[Block]) -> list[set[str]]:
    """What the field sees of each block of a page."""
    own = [_own_features(block) for block in blocks]
    seen = [mine | place for mine, place in zip(own, _places(blocks))]
    for at, now in enumerate(seen):
        for side, other in (("before", at - 1), ("after", at + 1)):
            if 0 <= other < len(own):
                now |= {f"{side}: {f}" for f in own[other] & {"mostly links", "ends a sentence"}}
            else:
                now.add(f"{side}: nothing")
    return seen


def _places(blocks: list[Block]) -> list[set[str]]:
    """Where each block stands in the page's structure, whatever its parts are called.

    The core is the innermost element that holds most of the page's prose, that
    is, of its sentences outside links.
    """
    prose, alike = Counter(), defaultdict(set)
    for block in blocks:
        weight = len(block.text) - block.linked if block.text[-1] in ".!?" else 0
        for depth, element in enumerate(block.elements[:-1]):
            prose[element] += weight
            if depth:
                alike[block.elements[depth - 1], block.path[depth]].add(element)
    whole = max(prose.values(), default=0)
    core = max((element for element, held in prose.items() if 2 * held > whole), default=0)
    found, reached = [], False
    for block in blocks:
        inside = core in block.elements
        reached |= inside
        depth = len(block.elements) - 1 - block.elements.index(core) if inside else 0
        place = {f"{min(depth, 4)} below the core" if inside else "behind the core" if reached else "ahead of the core"}
        if any(len(alike[block.elements[d - 1], block.path[d]]) > 1 for d in range(1, len(block.path) - 1)):
            place.add("one of several alike")
        found.append(place)
    return found


def _own_features(block: Block) -> set[str]:
    words = block.text.count(" ") + 1
    seen = {"any", f"length {min(words.bit_length(), 7)}", f"in {block.path[-1][0] if block.path else ''}"}
    seen |= {f"below {tag}" for tag, _ in block.path} | {f"named {name}" for _, names in block.path for name in names}
    if 2 * block.linked > len(block.text):
        seen.add("mostly links")
    if block.text[-1] in ".!?:;\"'":
        seen.add("ends a sentence")
    if "\N{COPYRIGHT SIGN}" in block.text:
        seen.add("copyright")
    return seen


@dataclass
class Field:
    """Weights of each feature for both labels, and of each label pair in turn."""

    index: dict[str, int]
    weights: np.ndarray
    turns: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        known = [[self.index[f] for f in sorted(seen) if f in self.index] for seen in features(blocks)]
        return np.array([self.weights[row].sum(0) for row in known])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi's algorithm."""
        if not blocks:
            return []
        scores, turns, back = self.scores(blocks).tolist(), self.turns.tolist(), []
        best = scores[0]
        for own in scores[1:]:
            steps = [max((best[a] + turns[a][b], a) for a in (0, 1)) for b in (0, 1)]
            back.append([a for _, a in steps])
            best = [step + mine for (step, _), mine in zip(steps, own)]
        labels = [int(best[1] > best[0])]
        for row in reversed(back):
            labels.append(row[labels[-1]])
        return labels[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis)
    return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis))


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 150, rate: float = 0.1, decay: float = 0.0005) -> Field:
    """Fit a field to labelled pages by the gradient of their log-likelihood.

    All pages are handled at once: position t of every page that is long enough.
    Features that fewer than three pages have are left out.
    """
    pages = sorted(((b, y) for b, y in pages if b), key=lambda page: -len(page[0]))
    known = [features(blocks) for blocks, _ in pages]
    spread = Counter(f for page in known for f in set().union(*page))
    names = sorted(f for f, count in spread.items() if count > 2)
    index = {name: k for k, name in enumerate(names)}
    longest = len(pages[0][0])
    seen = np.zeros((longest, len(pages), len(names)), np.float32)
    truth = np.zeros((longest, len(pages)), int)
    for p, (_, labels) in enumerate(pages):
        for t, held in enumerate(known[p]):
            seen[t, p, [index[f] for f in held if f in index]] = 1
        truth[: len(labels), p] = labels
    alive = [sum(len(blocks) > t for blocks, _ in pages) for t in range(longest)]  # pages are sorted by length
    weights, turns = np.zeros((len(names), 2)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(turns)]
    for _ in range(rounds):
        scores = seen @ weights
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, longest):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + turns, 1) + scores[t]
        for t in range(longest - 2, -1, -1):
            n = alive[t + 1]
            behind[t, :n] = _log_sum(turns + (scores[t + 1, :n] + behind[t + 1, :n])[:, None, :], 2)
        total = _log_sum(ahead[0] + behind[0], 1)
        steps = [np.zeros_like(weights), np.zeros_like(turns)]
        for t, n in enumerate(alive):
            chance = np.exp(ahead[t, :n] + behind[t, :n] - total[:n, None])
            steps[0] += seen[t, :n].T @ (np.eye(2)[truth[t, :n]] - chance)
            if t:
                pairs = ahead[t - 1, :n, :, None] + turns + (scores[t, :n] + behind[t, :n])[:, None, :] - total[:n, None, None]
                np.add.at(steps[1], (truth[t - 1, :n], truth[t, :n]), 1)
                steps[1] -= np.exp(pairs).sum(0)
        for w, step, moment in zip((weights, turns), steps, moments):
            step = step / len(pages) - decay * w
            moment += step**2
            w += rate * step / (np.sqrt(moment) + 1e-6) * 3
    return Field(index, weights, turns)


def usual_field() -> Field:
    """A field for any site: half of its sample pages have telling names, half have not."""
    return train(labelled_pages() + labelled_pages(seed=6, renamed=True))


def extract(html: str, field: Field) -> str:
    """The main text of one page: its blocks in order, a line each."""
    blocks = read_blocks(html)
    return "\n".join(block.text for block, main in zip(blocks, field.decode(blocks)) if main)


def main_text(html: Column, field: Field) -> Column:
    """The main text of ``html``; empty for a null, empty or purely marginal page."""

    @F.pandas_udf("string")
    def read(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(page or "", field) for page in pages], dtype=object)

    ship_package(SparkSession.active())
    return read.asNondeterministic()(html)


def extract_pages(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``page_id``, ``url``, main text and its length for every row of ``pages``.

    Whole pages are read. Without a ``field`` one is trained on the sample pages.
    Other columns are ignored, so none can clash; repeated rows stay repeated.
    """
    texts = pages.select("page_id", "url", main_text(F.col("html"), field or usual_field()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
