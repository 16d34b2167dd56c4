import random

from starling.llm import repetition


def _inside_repeats(words, n):
    """Words inside n-grams that occur twice or more, by comparing all of them."""
    grams = [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]
    return {k + j for k, gram in enumerate(grams) if grams.count(gram) > 1 for j in range(n)}


def test_measures_equal_a_direct_count():
    pick = random.Random(1)
    for _ in range(60):
        words = [pick.choice("abcdef") * pick.randint(1, 3) for _ in range(pick.randint(0, 60))]
        words += words[: pick.randint(0, 20)]
        row = repetition.measure(" ".join(words))
        assert row[0] == len(words)
        assert row[4] == len(_inside_repeats(words, 8))
        for n, chars in zip(repetition.GRAM_LIMITS, row[8:]):
            assert chars == sum(len(words[k]) for k in _inside_repeats(words, n))


def test_odd_texts_and_verdicts(docs):
    sound = " ".join(f"word{k}" for k in range(40))
    lines = "\n".join(["the same line"] * 12 + [f"other {k}" for k in range(9)])
    found = {r.doc_id: r for r in repetition.measure_documents(docs([sound, None, "", "a b #$", lines, sound])).collect()}
    assert [found[k].kept for k in range(6)] == [True, False, False, False, False, True]
    assert found[1].n_words == found[2].n_words == 0 and found[3].n_symbols == 2
    assert found[4].n_dup_lines == 11


def test_filter_keeps_rows_whole(docs):
    sound = " ".join(f"word{k}" for k in range(40))
    table = docs([sound, None])
    assert repetition.drop_repetitive(table).collect() == table.filter("doc_id = 0").collect()
    assert repetition.drop_repetitive(table.limit(0)).count() == 0
