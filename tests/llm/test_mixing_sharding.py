import bisect
import itertools
import random
import zlib

import pytest

from starling.llm import mixing, sharding


def test_targets_follow_weights_up_to_twice_a_source():
    assert mixing.targets([1000, 1000, 1000]) == pytest.approx([2000, 2500 / 3 * 2, 2500 / 3])
    assert sum(mixing.targets([10, 5000, 70, 800, 0])) == pytest.approx(1.5 * 5880)
    assert mixing.targets([]) == []


def test_sources_come_near_their_targets(docs):
    pick = random.Random(4)
    texts = [" ".join(["w"] * pick.randint(0, 900)) for _ in range(400)] + [None, ""]
    sources = {k: [None, "a", "b", "c"][k % 4] if k % 3 else "a" for k in range(402)}
    rows = mixing.words_taken(docs(texts, sources)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(402))
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and all(r.size == len((texts[r.doc_id] or "").split()) for r in rows)
    for name in (None, "a", "b", "c"):
        own = [r for r in rows if sources[r.doc_id] == name]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sorted(rows) == sorted(mixing.words_taken(docs(texts, sources)).collect())


def test_small_sources_give_their_share(docs):
    sizes = [15000] + [100] * 60 + [300] * 60
    sources = {k: f"s{k:03}" for k in range(len(sizes))}
    table = docs([" ".join(["w"] * size) for size in sizes], sources)
    rows = mixing.words_taken(table).collect()
    assert len(rows) == len(sizes) and all(r.taken == round(r.target) > 0 for r in rows)
    assert {r.source for r in mixing.mixed_documents(table).collect()} == set(sources.values())


def test_slots_equal_a_schedule_made_one_by_one(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 16)
    sizes = [9000, 30, 2500, 700, 0, 5000]
    mixed = mixing.mix(docs([" ".join(["w"] * size) for size in sizes], dict(enumerate("abcdef"))))
    blocks = [-(-r.due // mixing.BLOCK) for r in mixed.sources.orderBy("number").collect()]
    ends = [mixing.CIRCLE * end // sum(blocks) for end in itertools.accumulate(blocks)]
    ranks, expected = [0] * len(blocks), []
    for place in range(2 * sum(blocks)):
        number = sum(end <= place * mixing.STEP % mixing.CIRCLE for end in ends)
        expected.append((number, ranks[number], place))
        ranks[number] += 1
    assert sorted(mixed.schedule.select("number", "turn", "place").collect()) == sorted(expected)
    assert all(rank >= n for rank, n in zip(ranks, blocks))


def test_every_source_gets_its_slots_however_small():
    pick = random.Random(8)
    for _ in range(300):
        blocks = [pick.choice([1, 1, 2, 3, 50, 2000]) for _ in range(pick.randint(1, 60))]
        total = sum(blocks)
        ends = [mixing.CIRCLE * end // total for end in itertools.accumulate(blocks)]
        slots = [0] * len(blocks)
        for place in range(2 * total):
            slots[bisect.bisect_right(ends, place * mixing.STEP % mixing.CIRCLE)] += 1
        assert all(slot >= n for slot, n in zip(slots, blocks))


def test_documents_come_in_the_order_of_the_mix(docs):
    texts = [f"{k} " * 256 for k in range(40)]
    found = mixing.mixed_documents(docs(texts, {k: "ab"[k // 20] for k in range(40)})).collect()
    shares = [sum(r.source == "a" for r in found[at : at + 12]) for at in range(0, 48, 12)]
    assert len(found) == 60 and all(6 <= share <= 9 for share in shares[:3])


def test_too_many_sources_are_an_error(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCES", 2)
    assert mixing.words_taken(docs(["a", "b"], {0: "x", 1: "y"})).count() == 2
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.mix(docs(["a", "b", "c"], {0: "x", 1: "y", 2: "z"}))


def test_any_stretch_of_the_mix_is_close_to_the_weights(docs):
    mixed = mixing.mix(docs([" ".join(["w"] * 9000)] * 9, {k: "abc"[k % 3] for k in range(9)}))
    pieces = mixing.taken_pieces(mixed).orderBy("place", "number", "at").collect()
    due = {r.number: r.due for r in mixed.sources.collect()}
    given = dict.fromkeys(due, 0)
    for piece in pieces:
        given[piece.number] += piece.words
        so_far = sum(given.values()) / sum(due.values())
        assert all(abs(given[k] - so_far * due[k]) <= 3 * mixing.BLOCK for k in due)
    assert given == due


def test_mixed_documents_keep_their_columns(docs):
    table = docs(["some words here", None, "more words"])
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and set(mixed.collect()) <= set(table.collect())
    assert mixing.mixed_documents(table.limit(0)).count() == 0


def test_cuts_are_the_best_there_are():
    pick = random.Random(5)
    for _ in range(200):
        sizes = [pick.randint(1, 30) for _ in range(pick.randint(1, 9))]
        runs = lambda cuts: [sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)])]
        best = min(max(runs(cuts)) for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), 2))
        assert max(runs(sharding.even_cuts(sizes, 3))) == best


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(docs):
    texts = [f"text number {k % 150} é" for k in range(600)] + [None, "", None]
    rows = sharding.assign_shards(docs(texts), 4).collect()
    assert len(rows) == 603
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert len({(r.text_crc32, r.shard) for r in rows}) == 151
    sizes = []
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes.append(sum(r.size for r in own))
    assert max(sizes) < 1.1 * min(sizes)
    assert sharding.assign_shards(docs([]), 4).count() == 0
