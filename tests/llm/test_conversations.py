"""Repair of chat transcripts and the prefix trie, against plain versions. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from functools import cache

from baobab.llm import edit_paths
from baobab.llm.conversation_repair import repair_conversations
from baobab.llm.conversation_trie import PRIMES, prefix_trie
from baobab.llm.edit_paths import Path, Turn, cheapest_edits, comes_first

CHAT = "conv_id long, turn long, role string, text string, cost string, depth string"


def chat(spark, rows):
    return spark.createDataFrame([(*row, "x", None) for row in rows], CHAT)


def plain_edits(turns: list[Turn]) -> tuple[int, str]:
    """The same search with whole strings, from the last turn to the first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i: int, place: str, inserted: int = 0) -> tuple[float, str]:
        found = [(0, "")] if i == len(turns) and place in ("", "a") else []
        add = lambda cost, edit, tail: found.append((cost + tail[0], edit + tail[1]))
        spoken = "a" if place == "u" else "u"
        if inserted < 3:
            add(2, "I", rest(i, spoken, inserted + 1))
        if i < len(turns):
            turn = turns[i]
            add(3, "D", rest(i + 1, place))
            if not turn.must_go:
                if turn.initial and turn.initial in follows[place]:
                    add(turn.truncated, "K", rest(i + 1, turn.initial))
                add(2 + turn.truncated, "R", rest(i + 1, spoken))
        return min(found, default=(float("inf"), ""))

    return rest(0, "")


def test_cheapest_edits_equal_plain_search():
    rng = random.Random(4)
    for n in list(range(9)) * 150:
        turns = [Turn(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n)]
        assert cheapest_edits(turns) == plain_edits(turns), turns


def path_of(edits: str, start: Path | None = None) -> Path:
    path = start or Path("", None)
    for edit in edits:
        path = Path(edit, path)
    return path


def test_paths_compare_like_strings(monkeypatch):
    rng = random.Random(5)
    for modulus in (edit_paths.MODULUS, 3):  # With 3, most hashes collide.
        monkeypatch.setattr(edit_paths, "MODULUS", modulus)
        for _ in range(500):
            common, a, b = ("".join(rng.choices("DIKR", k=rng.randint(0, n))) for n in (40, 6, 6))
            start = path_of(common)
            first, second = path_of(a, start), path_of(b, start if rng.random() < 0.5 else path_of(common))
            assert first.edits() == common + a
            assert comes_first(first, second) == (common + a < common + b)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"), (1, 5, "user", "And now"),
        (2, None, None, None), (2, 3, "system", " \t\n"),
        (None, 0, "user", "Who am I?"), (None, 0, "user", "Who am I?"),
        (3, 2, "assistant", "Yes."), (3, 1, "user", "word " * 50_000 + "?"),
    ]
    found = {r.conv_id: r for r in repair_conversations(chat(spark, rows)).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 6, "KKDD")
    assert tuple(found[2])[1:8] == (0, 2, 0, 0, 1, 6, "DD") and found[2].repaired == []
    assert tuple(found[None])[1:8] == (0, 0, 1, 0, 1, 5, "KDI")
    assert [t.role for t in found[None].repaired] == ["user", "assistant"]
    assert found[3].cost == 0 and len(found[3].repaired[0].text) == 250_001
    assert repair_conversations(chat(spark, [])).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for n in range(len(node) + 1):
            leaves[node[:n]] += not children[node]
            saved[node[:n]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items()}


def test_trie_equals_plain_trie(spark):
    rng = random.Random(6)
    own = {c * 1000: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "", "ccc"])) for _ in range(rng.randint(1, 12))] for c in range(60)}
    own |= {70_000 + i: own[0] for i in range(40)}
    own[80_000] = [("user", f"{i}") for i in range(300)]
    branches = [(c, rng.choice([*own, 5]), rng.randint(0, 14)) for c in own if rng.random() < 0.6]
    rows = [(c, i, *turn) for c, turns in own.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    built = own | {c: own.get(base, [])[:n] + own[c][n:] for c, base, n in branches}
    found = prefix_trie(chat(spark, rows), spark.createDataFrame(branches, "conv_id long, base_id long, n_head long"))
    assert set(map(tuple, found.collect())) == plain_trie(built)
    assert found.count() == len(plain_trie(built))
    assert set(map(tuple, prefix_trie(chat(spark, rows)).collect())) == plain_trie(own)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (2, 3, "", ""), (2, 4, "user", "Hi."), (2, 4, "user", "Hi."), (None, 1, "user", "Hi.")]
    assert set(map(tuple, prefix_trie(chat(spark, rows)).collect())) == plain_trie({1: [("", ""), ("user", "Hi.")], 2: [("", ""), ("user", "Hi."), ("user", "Hi.")]})
    assert prefix_trie(chat(spark, [])).count() == 0


def test_primes():
    assert all(pow(a, p - 1, p) == 1 for p in PRIMES for a in (2, 3, 5, 7))
