"""Conversation repair against a search through all repairs, on small made-up conversations."""

import hashlib
import random

from stormlake.llm.conversation_repair import Turn, repair, repair_conversations, repair_report

NEXT = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
SCHEMA = "conv_id long, turn long, role string, text string, repeat int"


def cheapest(turns):
    """Cost and letters of the best of all repairs, by trying each."""
    best = (3 * len(turns), "D" * len(turns))

    def go(at, last, cost, letters):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and last in ("", "a"):
            best = min(best, (cost, letters))
        others = NEXT[last] - {"s"}
        for role in others:
            go(at, role, cost + 2, letters + "I")
        if at < len(turns):
            turn, fault = turns[at], turns[at].fault
            go(at + 1, last, cost + 3, letters + "D")
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if turn.role[:1] in NEXT[last]:
                    go(at + 1, turn.role[:1], cost + cut, letters + "K")
                for role in others:
                    go(at + 1, role, cost + 2 + cut, letters + "R")

    go(0, "", 0, "")
    return best


def test_cheapest_repair_with_ties():
    r = random.Random(1)
    for _ in range(2000):
        roles = r.choice([["user"], ["user", "assistant"], ["user", "assistant", "system", "tool", ""]])
        turns = [Turn(i, r.choice(roles), r.choice(["a.", "b", " ", "c!"]), r.random() < 0.1) for i in range(r.randint(0, 6))]
        edits = list(repair(turns))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest(turns)


def test_edits_come_while_the_conversation_is_read():
    read = 0

    def turns():
        nonlocal read
        for i in range(100_000):
            read += 1
            yield Turn(i, ["user", "assistant"][i % 2], f"{i}.", False)

    edits = repair(turns())
    for place in range(1000):
        assert next(edits).letter == "K"
        assert read <= place + 5


def test_undecided_stretches_are_compared_quickly():
    # Two ways stay equally cheap along the whole conversation.
    assert "".join(e.letter for e in repair(Turn(i, "user", f"{i}.", False) for i in range(50_001))) == "KI" + "KR" * 25_000


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "Hi."), (1, 6, "user", "So?"), (1, 7, "assistant", "No"),
        (2, None, "system", "x."), (2, None, None, None), (3, 1, "user", "Hello!"), (None, 1, "user", "lost."),
    ]
    turns = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r) for r in repair_report(turns, ids).collect()) == [
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        (1, 3, 0, 2, 1, 2, 7, "KKDDKK", sha("user:Hi.\nassistant:Yes.\nuser:So?\nassistant:No")),
        (2, 0, 1, 0, 0, 1, 6, "DD", sha("")),
        (3, 0, 0, 0, 0, 0, 2, "KI", sha("user:Hello!\nassistant:")),
        (4, 0, 0, 0, 0, 0, 0, "", sha("")),
    ]
    kept = repair_conversations(turns).where("edit <> 'delete' AND conv_id = 3").orderBy("place")
    assert [tuple(r) for r in kept.select("edit", "role", "text", "turn").collect()] == [("keep", "user", "Hello!", 1), ("insert", "assistant", "", None)]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
