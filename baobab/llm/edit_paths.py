"""The cheapest edits that turn a list of chat turns into a well-formed conversation.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Edits are written as letters: K keeps a
turn, R gives it another role, D deletes it, I inserts an empty one. Of equally
cheap edits, those that come first in the alphabet are taken.

The search goes through the turns once and holds one path of edits per role
that the next turn may follow. Paths share their beginnings: a path is its last
edit and a link to the path before it. To compare two paths that cost the same,
their common beginning is found by jumping back in powers of two and comparing
hashes; that it is really common is then verified edit by edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, CHANGE_ROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED_COST = 1

#: What stands before the next turn: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow, by initial.
FOLLOWS = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that a changed or inserted turn gets.
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}

MODULUS, FACTOR = (1 << 61) - 1, 1_000_003


class Turn(NamedTuple):
    initial: str
    must_go: bool
    truncated: bool


class Path:
    """A sequence of edits, as its last edit and the path before it."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, edit: str, before: Path | None):
        self.edit = edit
        if before is None:
            self.length, self.hash, self.back = 0, 0, []
            return
        self.length = before.length + 1
        self.hash = (before.hash * FACTOR + ord(edit)) % MODULUS
        # back[k] is the path without its last 2**k edits.
        self.back = [before]
        while len(self.back[-1].back) >= len(self.back):
            self.back.append(self.back[-1].back[len(self.back) - 1])

    def first(self, length: int) -> Path:
        """The path of the first ``length`` edits."""
        path = self
        while path.length > length:
            path = path.back[(path.length - length).bit_length() - 1]
        return path

    def edits(self) -> str:
        letters, path = [], self
        while path.length:
            letters.append(path.edit)
            path = path.back[0]
        return "".join(reversed(letters))


def really_equal(a: Path, b: Path) -> bool:
    """Whether two paths of one length have the same edits; stops where they share their beginning."""
    while a is not b and a.length:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Path, b: Path) -> bool:
    """Whether the edits of ``a`` stand before those of ``b`` in the alphabet."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash == y.hash:
        return a.length < b.length if really_equal(x, y) else a.edits() < b.edits()
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and x.back[k].hash != y.back[k].hash:
            x, y = x.back[k], y.back[k]
    # Now the hashes differ, and those of the paths before agree.
    return x.edit < y.edit if really_equal(x.back[0], y.back[0]) else a.edits() < b.edits()


class Best(dict):
    """The best (cost, path) for each thing that the next turn may follow."""

    def offer(self, place: int, cost: int, edit: str, before: Path) -> None:
        held = self.get(place)
        if held is None or cost < held[0]:
            self[place] = cost, Path(edit, before)
        elif cost == held[0]:
            path = Path(edit, before)
            if comes_first(path, held[1]):
                self[place] = cost, path

    def with_insertions(self) -> Best:
        """Also what can be reached by inserting turns; more than two in a row never pay."""
        for place in (NOTHING, SYSTEM, USER, ASSISTANT):
            if place in self:
                cost, path = self[place]
                self.offer(AFTER[NEXT_ROLE[place][0]], cost + COST[INSERT], INSERT, path)
        return self


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and letters of the best edits of ``turns``."""
    best = Best({NOTHING: (0, Path("", None))})
    for turn in turns:
        reached = Best()
        extra = TRUNCATED_COST if turn.truncated else 0
        for place, (cost, path) in best.with_insertions().items():
            reached.offer(place, cost + COST[DELETE], DELETE, path)
            if not turn.must_go:
                if place in FOLLOWS.get(turn.initial, ()):
                    reached.offer(AFTER[turn.initial], cost + extra + COST[KEEP], KEEP, path)
                reached.offer(AFTER[NEXT_ROLE[place][0]], cost + extra + COST[CHANGE_ROLE], CHANGE_ROLE, path)
        best = reached
    ends = [found for place, found in best.with_insertions().items() if place in (NOTHING, ASSISTANT)]
    cost, path = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and comes_first(other, path):
            cost, path = other_cost, other
    return cost, path.edits()


def apply_edits(edits: str, turns: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """(role, text) of the conversation that ``edits`` make of ``turns``."""
    repaired, place, rows = [], NOTHING, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NEXT_ROLE[place]
        repaired.append((role, text))
        place = AFTER[role[0]]
    return repaired
