"""The prefix tree of conversations against brute force. The chat turns are made up."""

from __future__ import annotations

import random

import pytest

from strata.llm import conversation_trie
from strata.llm.conversation_trie import conversation_paths, prefix_trie
from strata.llm.zfast_trie import ZFastTrie, fattest

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def expected(conversations: dict[int, list]) -> dict:
    """(smallest member, depth) -> the other columns, from plain sets."""
    members: dict[tuple, set] = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(name)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def below(p):
        return [p, *[x for q in children[p] for x in below(q)]]

    return {
        (min(members[p]), len(p)): (
            min(members[p[:-1]]) if p else None,
            len(members[p]),
            len(children[p]),
            sum(not children[q] for q in below(p)),
            sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q),
        )
        for p in members
    }


@pytest.mark.parametrize("held", [300_000, 5])
def test_trie_matches_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(conversation_trie, "HELD_PREFIXES", held)
    rng = random.Random(held)
    kinds = [("user", "hé"), ("user", "b"), ("assistant", "b"), ("", ""), ("user", "long " * 20_000)]
    conversations: dict[int, list] = {0: [], 7: []}
    for i in range(1, 150):
        old = conversations[rng.choice(list(conversations))]
        conversations[i] = old[: rng.randint(0, len(old))] + rng.choices(kinds, k=rng.choice([0, 1, 1, 3, 12]))
    rows = [(i, turn, role or None, text or None, "x", 1) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x", 1)], TURNS).repartition(5)
    ids = spark.createDataFrame([(i, "x") for i in [*conversations, None]], "conv_id long, sizes string")
    paths = conversation_paths(turns, ids)
    assert {r.conv_id: len(r.path) for r in paths.collect()} == {i: len(t) for i, t in conversations.items()}
    got = prefix_trie(paths).drop("node").collect()
    wanted = expected(conversations)
    assert len(got) == len(wanted)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in got} == wanted


def test_turns_without_numbers_come_first(spark):
    rows = [(1, None, "user", "a", "", 0), (1, 0, "user", "b", "", 0), (2, 1, "user", "a", "", 0), (2, 2, "user", "b", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    assert prefix_trie(conversation_paths(turns, turns.select("conv_id"))).where("n_convs = 2").count() == 3
    assert prefix_trie(conversation_paths(turns.limit(0), turns.select("conv_id").limit(0))).count() == 0


def test_search_tries_few_handles():
    assert [fattest(a, b) for a, b in [(0, 1), (0, 9), (8, 9), (4, 7), (5, 6)]] == [1, 8, 9, 6, 6]
    trie = ZFastTrie("")
    path = [str(i) for i in range(1, 1001)]
    trie.insert(1, path, [1] * 1000)
    trie.insert(2, [*path[:700], *(f"other {i}" for i in range(300))], [1] * 1000)
    tried = []

    class Counted(dict):
        def get(self, key):
            tried.append(key)
            return super().get(key)

    trie.handles = Counted(trie.handles)
    branch, agreed = trie.exit_of([*path[:900], "new"])
    assert (branch.low, branch.high, agreed) == (700, 1000, 900)
    assert len(tried) <= 11
