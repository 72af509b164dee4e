"""The conversation tree against one that keeps every beginning in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from larder.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int"


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                    len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def tree_of(spark, conversations, **sizes):
    rows = [(c, n, role, text, 7) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted((tuple(r) for r in prefix_tree(turns, members, **sizes).collect()), key=str)


@pytest.mark.parametrize("sizes", [{}, {"turns_per_shard": 40, "cells": 50}, {"turns_per_shard": 7, "cells": 1}])
def test_tree_equals_a_plain_one_however_it_is_cut(spark, sizes):
    rng = random.Random(2)
    # Made-up turns: few different ones, many equal conversations, some without turns, two very long ones.
    conversations = {c: [("user", rng.choice(["a b", "c", ""])) for _ in range(rng.choice([0, 1, 2, 3, 8]))]
                     for c in range(60)}
    conversations |= {c: [("user", "a b")] * 3 for c in range(100, 140)}
    conversations |= {c: [("user", "c")] * 50 + [("assistant", "c")] * (c % 2) for c in (200, 201)}
    assert tree_of(spark, conversations, **sizes) == plain_tree(conversations)


def test_nulls_are_empty_and_turns_follow_their_numbers(spark):
    rows = [(1, 1, None, "b", 7), (1, None, "user", None, 7), (2, 0, "user", "", 7), (2, 3, "", "b", 7),
            (None, 0, "user", "x", 7)]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in got) == [(0, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
