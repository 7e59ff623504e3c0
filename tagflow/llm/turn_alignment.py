"""Align the turns of a conversation with the roles that a conversation may have, at the least cost.

A conversation is valid if the initials of its roles read as ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turn. Turns are kept (K), given the other role (R) or deleted (D), and empty turns are inserted (I). An audit
is the initials of these edits in order; of the cheapest audits the least in ASCII counts.

Long conversations are aligned in segments. A segment's cheapest edits are found for every state in which it can be
entered and left, which is all that its neighbours can change about it. The edits of a segment end with those of its last
turn, and insertions belong to the turn they precede. Of two audits of a segment none is then the start of the other, so
the least audit of a whole conversation is made of least audits of its segments.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The last role given out, by its initial; ``-`` before the first.
START = "-"
_OTHER = {"u": "a", "a": "u"}
#: What it takes to end a conversation in each state.
_CLOSING = {START: (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}

Edits = tuple[int, str]


class _Alignment:
    """Costs of aligning the last turns with the last roles of an alternating string that ends with ``last``.

    The targets of all lengths share their ends, so one table serves every feasible length. Only cells are filled through
    which a path of at most ``limit`` can pass: such a path is never more than ``limit / DELETE`` roles behind the diagonal,
    nor ``limit / INSERT`` ahead of it.
    """

    def __init__(self, turns: list[tuple[str, int]], last: str, limit: int):
        self.turns, self.last, self.limit, n = turns, last, limit, len(turns)
        self.rows: list[dict[int, int]] = [{} for _ in range(n)] + [{0: 0}]
        behind, ahead = limit // DELETE, limit // INSERT
        for i in range(n - 1, -1, -1):
            below, row = self.rows[i + 1], self.rows[i]
            far, costs = limit + 1, (self.cost(i, 0), self.cost(i, 1))
            for r in range(max(0, n - i - behind), n - i + ahead + 1):
                best = min(below.get(r, far) + DELETE, row.get(r - 1, far) + INSERT, below.get(r - 1, far) + costs[r % 2])
                if best <= limit:
                    row[r] = best

    def cost(self, turn: int, r: int) -> int:
        """Cost of giving ``turn`` the role that is ``r``-th from the end."""
        role, extra = self.turns[turn]
        return extra + (KEEP if role == (self.last if r % 2 else _OTHER[self.last]) else REROLE)

    def trace(self, i: int, r: int) -> str:
        """The least audit of the turns from ``i`` on for a target of ``r`` roles."""
        audit = []
        while i < len(self.turns):
            left, below = self.rows[i][r], self.rows[i + 1]
            if below.get(r, self.limit) + DELETE == left:
                audit.append("D")
                i += 1
            elif self.rows[i].get(r - 1, self.limit) + INSERT == left:
                audit.append("I")
                r -= 1
            else:
                audit.append("K" if self.cost(i, r) == self.turns[i][1] else "R")
                i, r = i + 1, r - 1
        return "".join(audit)


def _least(found: list[tuple[int, int, int, str]], table: _Alignment) -> Edits | None:
    """The cheapest of ``(cost, turn, length, audit so far)``, ties by their backtraced audits."""
    if not found:
        return None
    lowest = min(f[0] for f in found)
    return lowest, min(before + table.trace(i, r) for cost, i, r, before in found if cost == lowest)


def _with_deletions(edits: Edits | None, faults: str) -> Edits | None:
    """Put the deletions of turns that can't stay back in their places, before insertions that follow them."""
    if edits is None:
        return None
    steps, audit = iter(edits[1]), []
    pending = next(steps, None)
    for fault in faults:
        if fault in "bd":
            audit.append("D")
            continue
        while pending == "I":
            audit.append(pending)
            pending = next(steps)
        audit.append(pending)
        pending = next(steps, None)
    return edits[0] + DELETE * (faults.count("b") + faults.count("d")), "".join(audit)


def align_segment(initials: str, faults: str) -> dict[tuple[str, str], Edits]:
    """Cost and audit of a segment for every pair of states before and after it.

    ``initials`` has the initial of each turn's role, ``faults`` ``b`` (blank) or ``d`` (duplicate) for turns that must go, ``t``
    for truncated ones and ``.`` for the rest.
    """
    turns = [(role, TRUNCATED if fault == "t" else 0) for role, fault in zip(initials, faults, strict=True) if fault not in "bd"]
    n, ends = len(turns), {}
    for last in "ua" if turns else "":
        # Giving every turn the role at its place is one way; others are looked for within its cost.
        limit = sum(extra + (role != (last if (n - i) % 2 else _OTHER[last])) for i, (role, extra) in enumerate(turns)) + DELETE
        while True:
            table = _Alignment(turns, last, limit)
            whole = [(cost, 0, r, "") for r, cost in table.rows[0].items() if r > 0]
            same, other = ([w for w in whole if w[2] % 2 == odd] for odd in (1, 0))
            if same and other:
                break
            limit *= 2
        ends[last, last], ends[_OTHER[last], last] = _least(same, table), _least(other, table)
        # A system turn that is kept comes first; what follows it starts with a user.
        after = [(DELETE * i + extra + cost, i + 1, r, "D" * i + "K") for i, (role, extra) in enumerate(turns) if role == "s"
                 for r, cost in table.rows[i + 1].items() if r > 0 and r % 2 == (last == "u")]
        ends["s", last] = _least(after, table)
    alone = [(DELETE * (n - 1) + extra, "D" * i + "K" + "D" * (n - 1 - i)) for i, (role, extra) in enumerate(turns) if role == "s"]
    ends = {pair: _with_deletions(edits, faults) for pair, edits in ends.items()}
    nothing = DELETE * len(faults), "D" * len(faults)
    options = {
        (START, START): [nothing], (START, "s"): [_with_deletions(min(alone, default=None), faults)],
        (START, "u"): [ends.get(("u", "u")), ends.get(("s", "u"))], (START, "a"): [ends.get(("u", "a")), ends.get(("s", "a"))],
        ("s", "s"): [nothing], ("s", "u"): [ends.get(("u", "u"))], ("s", "a"): [ends.get(("u", "a"))],
        ("a", "a"): [nothing, ends.get(("u", "a"))], ("a", "u"): [ends.get(("u", "u"))],
        ("u", "u"): [nothing, ends.get(("a", "u"))], ("u", "a"): [ends.get(("a", "a"))],
    }
    return {pair: min(e for e in edits if e) for pair, edits in options.items() if any(edits)}


#: Short conversations are alike: most of them are looked up.
align_short_segment = lru_cache(maxsize=4096)(align_segment)


def join_segments(segments: Iterable[dict[tuple[str, str], Edits]]) -> Edits:
    """Cost and audit of a conversation from those of its segments, in order."""
    best: dict[str, Edits] = {START: (0, "")}
    for options in segments:
        after: dict[str, Edits] = {}
        for (before, state), (cost, audit) in options.items():
            if before in best:
                edits = best[before][0] + cost, best[before][1] + audit
                after[state] = min(after.get(state, edits), edits)
        best = after
    return min((cost + _CLOSING[state][0], audit + _CLOSING[state][1]) for state, (cost, audit) in best.items())
