"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import itertools
import random

from marketlens.llm import conversations
from marketlens.llm.conversations import Repair


def brute_force(turns):
    """The cheapest edits, and of these the first in the alphabet, by Dijkstra's search."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, before = heapq.heappop(heap)
        if (i, before) in done:
            continue
        done.add((i, before))
        if i == len(turns) and before in ("", "a"):
            return cost, audit
        turn = turns[i] if i < len(turns) else "-"
        broken = turn.isupper()
        role = "a" if before == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role))
        if turn != "-":
            heapq.heappush(heap, (cost + 2 + broken, audit + "R", i + 1, role))
            if turn.lower() == role or (turn.lower() == "s" and before == ""):
                heapq.heappush(heap, (cost + broken, audit + "K", i + 1, turn.lower()))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, before))


def test_cheapest_edits():
    short = ("".join(t) for n in range(4) for t in itertools.product("suaxSUAX-", repeat=n))
    rng = random.Random(1)
    long = ("".join(rng.choices("suauauauaxUA-", k=rng.randrange(4, 60))) for _ in range(60))
    for turns in itertools.chain(short, long):
        assert conversations.cheapest_edits(turns) == brute_force(turns), turns


SCHEMA = "conv_id long, turn long, role string, text string, conversation int, `a.b` int"


def repaired(rows, every=None, spark=None):
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(3)
    every = spark.createDataFrame([(c,) for c in every], "conv_id long") if every else None
    repair = Repair(df, every=every)
    turns = {}
    for r in sorted(repair.turns.collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    return {r.conv_id: r for r in repair.digests().collect()}, turns


def test_faults_and_repaired_turns(spark):
    # Made-up turns with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello. \n"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 1, "assistant", " \t"), (2, 5, "user", "and"),
        (3, None, None, None), (3, None, "user", "A."),
        (None, 1, "assistant", "No id."),
        (5, 2, "tool", "Ran."), (5, 3, "user", "Thanks."), (5, 4, "assistant", "Sure."),
    ]
    got, turns = repaired(rows, every=[1, 2, 4], spark=spark)
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert tuple(got[1])[1:8] == (1, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:8] == (3, 1, 1, 1, 1, 9, "KDDR")
    assert turns[2] == [("user", "One?", "K"), ("assistant", "and", "R")]
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 1, 5, "DKI")
    assert turns[3] == [("user", "A.", "K"), ("assistant", "", "I")]
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 0, 0, "") and 4 not in turns
    assert got[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    for conv, lines in turns.items():
        text = "\n".join(f"{role}:{text}" for role, text, _ in lines)
        assert got[conv].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    empty = Repair(spark.createDataFrame([], SCHEMA))
    assert empty.digests().isEmpty() and empty.turns.isEmpty()


def test_one_long_conversation(spark):
    rng = random.Random(7)
    text = "word " * 3000 + "."
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), f"{i} {text if i % 500 == 0 else 'Yes.'}") for i in range(2000)]
    got, turns = repaired(rows, spark=spark)
    assert (got[1].cost, got[1].audit) == brute_force("".join(r[2][0] for r in rows))
    assert [r[0] for r in turns[1]] == ["user", "assistant"] * (len(turns[1]) // 2)
