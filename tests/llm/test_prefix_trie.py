"""The tree of shared turns against a plain dictionary of prefixes."""

import hashlib
import random

import numpy as np
import pytest

from voltgrid.llm.parentheses import Parentheses
from voltgrid.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """``conversations``: id to list of (role, text)."""
    nodes = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(i)
    rows = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in nodes)]
        ends = sorted(i for i in members if len(conversations[i]) == len(prefix))
        rows.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), len(children), len(leaves),
                     sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("tree_nodes", [3, 40, 10_000])
def test_tree_equals_plain_prefixes(spark, tree_nodes):
    make = random.Random(tree_nodes)
    # Made-up turns of few different texts, so that many conversations begin alike.
    conversations = {i: [(make.choice(["user", "assistant"]), "ab€"[:make.randint(0, 3)]) for _ in range(make.choice([0, 1, 2, 3, 3, 9]))]
                     for i in range(150)}
    conversations |= {i: [("user", "same"), ("assistant", "same")] for i in range(5000, 5060)}
    conversations |= {7000: [("user", "long")] * 130, 7001: [("user", "long")] * 70}
    turns = [(i, d, role or None, text or None, "x") for i, c in conversations.items() for d, (role, text) in enumerate(c)]
    make.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    found = prefix_trie(frame, ids, tree_nodes)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_odd_rows_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(None, 1, "user", "b"), (None, None, None, None), (3, None, "", ""), (3, 1, "user", "b"), (3, 1, "user", "b")]
    found = prefix_trie(spark.createDataFrame(rows, schema), spark.createDataFrame([], "conv_id bigint")).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in found] == [(None, 0, 2, 1), (None, 1, 2, 1), (None, 2, 2, 1), (3, 3, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([], "conv_id bigint")).count() == 0


def test_closing_parentheses():
    make = random.Random(2)
    for _ in range(20):
        opens, depth = [True], 1
        while depth:
            opens.append(depth == 0 or (len(opens) < 3000 and make.random() < 0.52))
            depth += 1 if opens[-1] else -1
        stack, pairs = [], {}
        for place, opening in enumerate(opens):
            if opening:
                stack.append(place)
            else:
                pairs[stack.pop()] = place
        places = np.array(sorted(pairs))
        tree = Parentheses(np.array(opens))
        assert tree.find_close(places).tolist() == [pairs[p] for p in places]
        leaves = [sum(pairs[q] == q + 1 for q in places if p <= q < pairs[p]) for p in places[:50]]
        assert tree.count_leaves(places, tree.find_close(places))[:50].tolist() == leaves
