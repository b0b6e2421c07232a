"""The conversation trie against one built in memory. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from eventide.llm.conversations import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, `first` string"


def trie_of(told: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(told):
        for depth in range(len(told[c]) + 1):
            members[told[c][:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             sha256(",".join(str(c) for c in m if len(told[c]) == len(p)).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("block", [1, 2, 3, 50_000])
def test_equals_a_trie_in_memory(spark, block):
    pick = random.Random(block)
    told = {c: tuple((pick.choice(["user", ""]), pick.choice(["", "hé", "no"])) for _ in range(pick.choice([0, 1, 2, 2, 3, 5])))
            for c in range(-5, 150)}
    told |= {c: (("user", "same"), ("assistant", "again")) for c in range(1000, 1060)}
    rows = [(c, None if i == 0 else i, role or None, text or None, 7, "clash") for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in told] + [(None,)], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 1, "user", "left out", 7, "clash")], TURNS).repartition(5)
    rows = prefix_trie(turns, ids, block).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == trie_of(told)


def test_long_conversation_and_repeated_turns(spark):
    told = {1: tuple(("user", str(i // 2)) for i in range(2000)), 2: tuple(("user", str(i // 2)) for i in range(1999))}
    rows = [(c, i // 2, role, text, 0, None) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()} == trie_of(told)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
