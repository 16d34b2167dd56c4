import random

from starling.llm import jaccard_groups
from starling.llm.components import components


def _shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(1, len(words)))))


def _classes(texts):
    """The smallest index that links lead to, by comparing all pairs."""
    sets, found = list(map(_shingles, texts)), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = [low if c == high else c for c in found]
    return found


def test_components_equal_those_of_all_pairs(docs, monkeypatch):
    pick = random.Random(6)
    passage = [f"p{k}" for k in range(60)]
    texts = [None, "", " \n", "Same few words", "same FEW words", "same few"]
    for family in range(12):
        base = [f"f{family}w{k}" for k in range(pick.choice([8, 40, 200]))] + passage * (family % 2)
        for _ in range(pick.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 60))):
                copy[pick.randrange(len(copy))] = f"x{pick.random()}"
            texts.append(" ".join(copy))
    texts += texts[6:30]
    monkeypatch.setattr(jaccard_groups, "GROUP", 8)  # so that families are split over groups
    rows = jaccard_groups.link_documents(docs(texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(_shingles(text)) for text in texts]
    assert [r.component_id for r in rows] == _classes(texts)


def test_a_text_inside_a_longer_one_is_linked_at_the_threshold(docs):
    # 64 of 80 shingles: one text is sampled whole, the other is not.
    texts = [" ".join(f"d{k}w{i}" for i in range(n)) for k in range(12) for n in (84, 68)]
    found = jaccard_groups.link_documents(docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(24)}


def test_one_document_of_each_group_stays(docs):
    text = " ".join(f"w{k}" for k in range(30))
    table = docs([text, None, text.upper(), "other", None])
    kept = jaccard_groups.drop_near_duplicates(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert jaccard_groups.link_documents(table.limit(0)).count() == 0


def test_long_chains_settle(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {80: 80, 90: 80}
