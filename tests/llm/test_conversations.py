"""Conversation repair against exhaustive search.  All turns are made up for the tests."""

import itertools
import random
from hashlib import sha256

from verlake.llm.conversations import conversation_digests, repair, repair_conversations, steps


def cheapest(turns):
    """Every list of edits by dynamic programming over (turns read, roles written so far): cost and initials."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(0, ""): (0, "")}
    for i in range(len(turns) + 1):
        for _ in range(3):  # inserts before turn i; more than a pair never pays
            for (at, last), (cost, path) in list(best.items()):
                if at == i:
                    for role in set(following[last]) - {"s"}:
                        way = (cost + 2, path + "I")
                        best[at, role] = min(best.get((at, role), way), way)
        if i == len(turns):
            break
        turn = turns[i]
        for (at, last), (cost, path) in list(best.items()):
            if at != i:
                continue
            ways = [(last, 3, "D")]
            if turn != "-":
                more = turn.isupper()
                ways += [(role, 2 + more, "R") for role in set(following[last]) - {"s"}]
                ways += [(turn.lower(), more, "K")] if turn.lower() in following[last] else []
            for role, extra, edit in ways:
                way = (cost + extra, path + edit)
                best[i + 1, role] = min(best.get((i + 1, role), way), way)
    return min(v for (at, last), v in best.items() if at == len(turns) and last in ("", "a"))


def test_search_equals_exhaustive_search():
    random.seed(3)
    short = ["".join(x) for n in range(5) for x in itertools.product("suaUx-", repeat=n)]
    for turns in [*short, *("".join(random.choices("suaSUAx-", k=random.randint(30, 150))) for _ in range(25))]:
        assert repair(turns) == cheapest(turns), turns


def test_each_turn_gets_its_edits():
    assert list(steps("uu", "KIKI")) == [("K", "u"), ("IKI", "aua")]
    assert list(steps("-s", "DD")) == [("", ""), ("", "")]
    assert list(steps("", "")) == []


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "One?", "x"), (2, 1, "user", "Two?", "x"), (2, 4, "assistant", "cut of", "x"),
        (3, 0, None, None, "x"), (3, None, "user", " \t", "x"),
        (4, 0, "user", "Again.", "x"), (4, 0, "user", "Again.", "x"), (4, 1, "tool", "Found it.", "x"),
        (None, 5, "user", "Who?", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    summary, repaired = repair_conversations(table)
    got = {r[0]: tuple(r)[1:] for r in summary.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 1, 1, 3, "KIKK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 1, 0, 2, 5, "KDR"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert turns[2] == ["user:One?", "assistant:", "user:Two?", "assistant:cut of"]
    assert turns[4] == ["user:Again.", "assistant:Found it."] and turns[None] == ["user:Who?", "assistant:"] and 3 not in turns
    assert {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()} == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in turns.items()}
    assert [df.count() for df in repair_conversations(table.where("false"))] == [0, 0]
