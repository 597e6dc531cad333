"""The prefix tree of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerlens.llm.conversations import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string"


def expected_nodes(conversations: dict[int, list]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ends[tuple(turns)].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        words = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0 if node in children else 1
            saved[node[:depth]] += words
    return sorted((found[0], len(node), members[node[:-1]][0] if node else -1, len(found), children.get(node, 0), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, found in list(members.items()))


def test_tree_equals_one_in_memory(spark):
    draw = random.Random(8)
    base = [("user" if i % 2 == 0 else "assistant", f"made up turn {draw.randrange(3)}") for i in range(300)]
    conversations = {c: base[:draw.choice([1, 2, 15, 16, 17, 40])] + [("user", f"{draw.randrange(3)}")] * draw.randrange(3) for c in range(60)}
    conversations |= {100: base, 101: base[:257], 102: [("", ""), ("user", "")], 103: [], 104: []}
    rows = [(c, turn, role or None, text or None) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [103, 104, 5, None]], "conv_id bigint")
    found = [tuple(-1 if x is None else x for x in row) for row in prefix_tree(table, ids).collect()]
    assert sorted(found) == expected_nodes(conversations)


def test_order_of_turns_repeated_rows_and_no_rows(spark):
    rows = [(1, 2, "user", "last"), (1, None, "user", "first"), (1, 2, "user", "last")]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(row["depth"] for row in found) == [0, 1, 2, 3]
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
