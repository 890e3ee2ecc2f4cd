"""The conversation trie against one built turn by turn; all conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfmart.llm.conversation_trie import NODES, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"  # the last clashes with a result's name


def brute_force(turns, silent=()):
    """All nodes by walking every conversation: {(conv_id, depth): the other columns}."""
    said = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            said[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(said[c], key=lambda t: t[0])) for c in {*said, *silent}}
    members = defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    children, below = defaultdict(set), defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].add(node)
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    cost = lambda node: (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if paths[c] == node)
    return {(min(who), len(node)): (min(members[node[:-1]]) if node else None, len(who), len(children[node]), sum(not children[b] for b in below[node]),
                                    sum(map(cost, below[node])), hashlib.sha256(ends(node).encode()).hexdigest()) for node, who in members.items()}


def nodes(df):
    rows = df.select(*NODES).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def conversations(seed, count):
    pick = random.Random(seed)
    rows = []
    for c in range(count):
        # A third of all conversations are copies of one; a few are much longer than the others.
        length = 3 if c % 3 == 0 else pick.choice([1, 2, 3, 9, 17]) if c % 50 else 70
        for turn in range(length):
            text = f"hello there {turn}" if c % 3 == 0 else "a b c" if c % 50 == 0 else " ".join(pick.choices("xyz", k=pick.randrange(3)))
            rows.append((c * 7, turn, "user" if turn % 2 else "assistant", text, "clash"))
    return rows


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_nodes_equal_brute_force_over_any_ranges(spark, partitions):
    rows = conversations(partitions, 400)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert nodes(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(5, None, "user", "first", ""), (5, 0, None, None, None), (6, None, "user", "first", ""), (6, 0, "", "", ""), (None, 0, "user", "lost", ""),
            (7, 1, "user", "said twice", ""), (7, 1, "user", "said twice", ""), (8, 2, "user", "a " * 30_000, "")]
    silent = spark.createDataFrame([(5,), (9,), (9,), (None,)], "conv_id long")
    table = spark.createDataFrame(rows, SCHEMA)
    assert nodes(prefix_trie(table, silent)) == brute_force(rows, [5, 9])
    assert prefix_trie(table.limit(0)).count() == 0
    assert nodes(prefix_trie(table.limit(0), silent)) == brute_force([], [5, 9])
