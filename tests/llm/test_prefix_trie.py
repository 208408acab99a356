"""The prefix tree of conversations against a plain dictionary of prefixes. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cuelink.llm.prefix_trie import DoubleArrayTrie, conversations_of, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_tree(conversations):
    """``conversations``: (conv_id, list of (role, text)) pairs."""
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, depth == len(turns)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, who in members.items():
        ends = ",".join(map(str, sorted(conv for conv, last in who if last)))
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(who)[0], len(node), parent, len(who), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", None), (None, "é" * 50), ("user", "")]
    out = [(i, [rng.choice(turns) for _ in range(rng.randint(0, 6))]) for i in range(300)]
    out += [(1000 + i, [("system", "be brief"), ("user", "hot")]) for i in range(400)]
    out += [(2000 + i, [("system", "be brief"), ("user", f"question {i}")]) for i in range(200)]
    return out + [(5000, [("user", "on and on")] * 300), (5001, []), (7, [("user", "the id again")]), (-3, None)]


def test_nodes_equal_a_plain_dictionary_of_prefixes(spark, conversations):
    df = spark.createDataFrame(conversations, "conv_id bigint, turns array<struct<role: string, text: string>>").repartition(3)
    got = prefix_trie(df)
    assert got.columns == COLUMNS
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_tree([(c, t or []) for c, t in conversations])


def test_no_conversations_give_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id int, turns array<struct<role: string, text: string>>")
    assert prefix_trie(df).count() == 0


def test_turns_are_ordered_with_nulls_first(spark):
    rows = [(1, 2, "user", "c", "x"), (1, 1, "user", "b", "x"), (1, None, None, "a", "x"), (1, 1, "user", "b", "x"), (2, 0, "user", None, "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, turns string")
    got = {r.conv_id: [t.text for t in r.turns] for r in conversations_of(df).collect()}
    assert got == {1: ["a", "b", "b", "c"], 2: [None]}


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(1)
    for width in (2, 40):
        known = sorted({tuple(rng.randrange(width) for _ in range(rng.randint(0, 5))) for _ in range(200)})
        sizes = np.array([len(s) for s in known])
        trie = DoubleArrayTrie(np.array([n for s in known for n in s], np.int64), np.cumsum(sizes) - sizes, sizes)
        prefixes = {s[:k] for s in known for k in range(len(s) + 1)}
        slots = {}
        for word in prefixes | {tuple(rng.randrange(width) for _ in range(rng.randint(1, 5))) for _ in range(200)}:
            slot = 0
            for number in word:
                slot = int(trie.step(np.array([slot]), np.array([number]))[0]) if slot >= 0 else -1
            assert (slot >= 0) == (word in prefixes)
            slots[word] = slot
        assert len({slots[p] for p in prefixes}) == len(prefixes)
