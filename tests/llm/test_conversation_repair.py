"""Repair of conversations against a search over all edits. The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tagflow.llm import conversation_repair
from tagflow.llm.turn_alignment import align_segment, join_segments

NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Edits in order of their cost, then of their audit, until they give a valid conversation."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(ways)
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        if (cost, audit, i, last) in seen:
            continue
        seen.add((cost, audit, i, last))
        heapq.heappush(ways, (cost + 5, audit + "I", i, NEXT[last]))
        if i == len(initials):
            continue
        heapq.heappush(ways, (cost + 2, audit + "D", i + 1, last))
        if faults[i] in ".t":
            extra = 5 if faults[i] == "t" else 0
            heapq.heappush(ways, (cost + 1 + extra, audit + "R", i + 1, NEXT[last]))
            if initials[i] == NEXT[last] or (initials[i], last) == ("s", ""):
                heapq.heappush(ways, (cost + extra, audit + "K", i + 1, initials[i]))


def test_audits_are_the_cheapest_and_least_however_turns_are_cut_into_segments():
    rng = random.Random(5)
    for _ in range(400):
        n, length = rng.randrange(8), rng.randrange(1, 5)
        initials, faults = "".join(rng.choices("suuaa-", k=n)), "".join(rng.choices("....bdt", k=n))
        parts = [align_segment(initials[i : i + length], faults[i : i + length]) for i in range(0, n, length)]
        assert join_segments(parts) == cheapest_edits(initials, faults), (initials, faults)


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", "I can"), (4, "user", " \n"), (5, "user", "Go on.")],
    3: [(None, "user", None), (None, None, "Who?"), (7, "", "Me.")],
    4: [(0, "assistant", "x" * 100_000 + ".")],
    None: [(0, "user", "One."), (1, "assistant", "Two.")],
}


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(conv_id, *turn, "x", 1) for conv_id, turns in CHATS.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, cost long").repartition(3)


def test_faults_and_edits_of_small_conversations(chats):
    repairs = conversation_repair.plan_repairs(chats)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK") and got[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2] == (2, 1, 1, 1, 2, *cheapest_edits("uuauu", ".dtb."))
    assert got[3] == (0, 1, 0, 0, 2, *cheapest_edits("-u-", ".b."))
    assert got[4] == (0, 0, 0, 0, 0, *cheapest_edits("a", "."))
    turns = conversation_repair.repaired_turns(chats, repairs)
    by_chat = {}
    for r in turns.orderBy("conv_id", "position").collect():
        by_chat.setdefault(r.conv_id, []).append((r.role, r.text))
    assert by_chat[1] == [turn[1:] for turn in CHATS[1]]
    assert by_chat[3] == [("user", "Who?"), ("assistant", "Me.")] and 4 not in by_chat
    digests = {r.conv_id: r.sha256 for r in conversation_repair.conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for c, t in by_chat.items()}


def test_a_long_conversation_is_repaired_over_several_segments(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1500) if i % 97]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversation_repair.plan_repairs(turns).first()
    one = align_segment("".join(r[2][0] for r in rows), "." * len(rows))
    assert (row.cost, row.audit) == join_segments([one]) and row.gaps == 15 and row.illegal == 15
    roles = [r.role for r in conversation_repair.repaired_turns(turns, conversation_repair.plan_repairs(turns)).orderBy("position").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(chats):
    repairs = conversation_repair.plan_repairs(chats.limit(0))
    assert repairs.count() == 0 and conversation_repair.repaired_turns(chats.limit(0), repairs).count() == 0
