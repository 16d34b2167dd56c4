import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from starling.llm import target_sampling as ts

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_buckets(text, longest):
    words = plain_words(text)
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return Counter(zlib.crc32(run.encode()) % 10000 for run in runs)


def test_counts_are_the_same_in_parts(monkeypatch):
    pick = random.Random(3)
    text = "".join(pick.choice("aBé9_ .\n漢") for _ in range(3000))
    for part in (1, 50, 10**6):
        monkeypatch.setattr(ts, "PART", part)
        for longest in (1, 2, 4):
            n_words, counts = ts.bucket_counts(text, longest)
            assert n_words == len(plain_words(text))
            assert {int(k): int(counts[k]) for k in np.flatnonzero(counts)} == plain_buckets(text, longest)
    assert ts.bucket_counts(None)[0] == 0


def test_weights_from_bit_planes_are_exact():
    pick = np.random.default_rng(5)
    gains = pick.integers(-9000, 20000, ts.BUCKETS)
    weigher = ts.Weigher(gains)
    for top in (1, 2, 7, 10**6):
        counts = np.pad(pick.integers(0, top, ts.BUCKETS), (0, ts.WIDTH - ts.BUCKETS))
        assert weigher.weight(counts) == int(counts[: ts.BUCKETS] @ gains)
    assert ts.Weigher(np.zeros(ts.BUCKETS, int)).weight(counts) == 0


def test_draw_equals_one_by_hand(spark, docs):
    pick = random.Random(6)
    texts = [" ".join(pick.choices(["Apple", "pear", "fig-tree", "über", "9"], k=pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "pear " * 300_000]
    wanted = ["apple pie", "Über apple", None]
    table, target = docs(texts), docs(wanted)
    own, goal = [sum((plain_buckets(t, 1) for t in ts_), Counter()) for ts_ in (texts, wanted)]
    s, t = own.total(), goal.total()
    expected = {}
    for k, text in enumerate(texts):
        weight = sum(n * math.floor(1000 * math.log((goal[b] + 1) * (s + 10000) / ((own[b] + 1) * (t + 10000)))) for b, n in plain_buckets(text, 1).items())
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = (weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long = sorted((k for k in expected if len(plain_words(texts[k])) >= 20), key=lambda k: (-expected[k][1], k))
    ranks = {k: n for n, k in enumerate(long[: 10 * len(long) // 100], 1)}
    rows = ts.rank_documents(table, target).collect()
    assert {r.doc_id: (r.weight, r.score) for r in rows} == expected
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == ranks and len(rows) == 303
    drawn = ts.draw_like(table, target)
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == ranks.keys()


def test_no_documents_and_no_target(docs):
    table = docs(["some words " * 20] * 10)
    assert ts.rank_documents(table.limit(0), table).count() == 0
    assert [r.doc_id for r in ts.draw_like(table.unionAll(table), table.limit(0), percent=100).collect()].count(3) == 2
