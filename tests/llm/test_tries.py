"""Prefix trie of conversations against a plain one. All turns are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from cartwright.llm.tries import prefix_trie, turn_keys

TURNS = "conv_id long, turn long, role string, text string, depth int, keys string"


def plain_trie(convs: dict[int, tuple]) -> Counter:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return Counter(
        (min(convs_in), len(node), min(members[node[:-1]]) if node else None, len(convs_in),
         len(children[node]), leaves[node], saved[node],
         sha256(",".join(str(c) for c in sorted(convs_in) if convs[c] == node).encode()).hexdigest())
        for node, convs_in in members.items())


def conversations() -> dict[int, tuple]:
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["hi", "né", "", "a" * 9]))
    convs = {i: tuple(turn() for _ in range(draw.randrange(1, 7))) for i in range(300)}
    convs |= {i: convs[3] for i in range(1000, 1150)}  # many copies of one conversation
    convs |= {i: convs[3][:1] + (("user", f"only {i}"),) for i in range(2000, 2060)}
    convs[5000] = tuple(("user", str(i % 3)) for i in range(250))
    convs[5001] = convs[5000][:200] + (("user", "other"),)
    return convs


@pytest.mark.parametrize("block, joined", [(10, 2), (60, 64), (10**6, 64)])
def test_trie_equals_a_plain_one(spark, block, joined):
    convs = conversations()
    rows = [(conv, turn, role or None, text or None, 1, "x")
            for conv, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    keyed = turn_keys(spark.createDataFrame(rows, TURNS))
    empty = spark.createDataFrame([(-7, [], []), (9000, [], [])], keyed.schema)
    convs |= {-7: (), 9000: ()}
    got = prefix_trie(keyed.unionByName(empty), block, joined).collect()
    assert Counter(map(tuple, got)) == plain_trie(convs)


def test_turns_are_ordered_and_repeated_rows_kept(spark):
    rows = [(1, 2, "user", "b", 0, ""), (1, None, "user", "first", 0, ""), (1, 1, "user", "a", 0, ""),
            (1, 2, "user", "b", 0, ""), (None, 1, "user", "nobody's", 0, "")]
    keyed = turn_keys(spark.createDataFrame(rows, TURNS)).collect()
    assert [r["sizes"] for r in keyed] == [[5, 1, 1, 1]]
    assert keyed[0]["keys"][2] == keyed[0]["keys"][3]


def test_no_conversations(spark):
    none = turn_keys(spark.createDataFrame([], TURNS))
    assert prefix_trie(none).count() == 0
