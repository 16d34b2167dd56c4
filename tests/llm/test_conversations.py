import hashlib
import random
import re
from itertools import product

from starling.llm import conversations as chat

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def every_repair(messages):
    """(cost, edits, repaired messages) of all repairs with up to three insertions."""

    def grow(at, inserted, cost, edits, kept):
        if at == len(messages):
            if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[:1] or " " for role, _ in kept)):
                yield cost, edits, kept
        else:
            role, text, fault = messages[at]
            yield from grow(at + 1, inserted, cost + 2, edits + "D", kept)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                yield from grow(at + 1, inserted, cost + extra, edits + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    yield from grow(at + 1, inserted, cost + 1 + extra, edits + "R", [*kept, (new, text)])
        if inserted < 3:
            for new in ("user", "assistant"):
                yield from grow(at, inserted + 1, cost + 5, edits + "I", [*kept, (new, "")])

    return grow(0, 0, 0, "", [])


def faults(rows):
    seen = set()
    for role, text in rows:
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield role, text, fault


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    # Chat turns made up for the test.
    pick = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Well. "]
    talks = {
        k: [(pick.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""]), pick.choice(texts[:3] * 2 + texts)) for _ in range(pick.randint(1, 5))]
        for k in range(250)
    }
    rows = [(k, turn, role, text, "x") for k, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(k, 1) for k in [*talks, 900]], "conv_id long, step int")
    found = {r.conv_id: r for r in chat.structure_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert found.keys() == talks.keys() | {900}
    for k, talk in talks.items():
        messages = list(faults(talk))
        cost, edits, kept = min(every_repair(messages), key=lambda way: way[:2])
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        r = found[k]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, digest), (talk, r)
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated"))
        firsts = [(role or "")[:1] for role, _ in talk]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
    assert found[900][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_final_edits_leave_memory_while_the_talk_goes_on():
    held = []

    def talk():
        for k in range(4000):
            held.append(k)
            yield ("user", "assistant")[k % 2], None, k

    for edit, message, _ in chat.cheapest_edits(talk()):
        assert edit == "K" and len(held) - message[2] < 6


def test_edits_that_depend_on_the_end_wait_for_it():
    # Only the end shows whether the first of all these user turns has to go.
    for n in (6, 7):
        letters = "".join(edit for edit, *_ in chat.cheapest_edits(("user", None) for _ in range(n)))
        ways = ("".join(way) for way in product("DKR", repeat=n))
        costs = {way: way.count("R") + 2 * way.count("D") for way in ways if fits(way)}
        assert letters == min(costs, key=lambda way: (costs[way], way))


def fits(way):
    kept = [edit for edit in way if edit != "D"]
    return len(kept) % 2 == 0 and all(edit == "R" for edit in kept[1::2]) and all(edit == "K" for edit in kept[::2])


def test_edit_log_holds_the_repaired_talk(spark):
    # Chat turns made up for the test; the last ones lack a turn or a conversation.
    rows = [(1, 0, "user", "Hi.", ""), (1, 2, "user", "Hm?", ""), (1, None, "system", "Be kind.", ""), (None, 1, "user", "Oh.", ""), (None, 2, "assistant", "x" * 2_000_000 + ".", "")]
    log = chat.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.step, r.edit, r.turn, r.role, (r.text or "")[:8]) for r in log] == [
        (None, 0, "K", 1, "user", "Oh."),
        (None, 1, "K", 2, "assistant", "xxxxxxxx"),
        (1, 0, "K", None, "system", "Be kind."),
        (1, 1, "K", 0, "user", "Hi."),
        (1, 2, "R", 2, "assistant", "Hm?"),
    ]
    report = chat.structure_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,)], "conv_id long")).collect()
    assert [(r.conv_id, r.gaps, r.cost) for r in report] == [(1, 1, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat.repair(none).count() == chat.structure_report(none, none).count() == 0
