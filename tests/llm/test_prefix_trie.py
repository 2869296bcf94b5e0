"""Prefix tries of conversations made up for the test, against a plain walk over every beginning."""

import hashlib
import random
import re
from collections import defaultdict

from gwasframe.llm.prefix_trie import prefix_trie, turn_sequences

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(conversations):
    """The rows of ``prefix_trie`` for lists of (role, text) by conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(WORDS.findall(n[-1][1])) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string, path int")
    listed = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie(turn_sequences(turns, conversations=listed)).collect()), key=str)


def test_trie_matches_every_beginning(spark):
    """Random conversations of up to 19 turns from few texts, so that many begin alike; some have no turn."""
    rng = random.Random(1)
    conversations = {c: [(rng.choice("ua"), rng.choice(["yes", "no  then", ""])) for _ in range(rng.choice([1, 2, 4, 7, 8, 16, 19]))]
                     for c in range(-20, 180)}
    conversations |= {c: conversations[0][:8] for c in range(5000, 5300)} | {7000: [], 7001: []}
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert trie(spark, rows, [*conversations, 0]) == plain(conversations)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, None), (2, 0, "user", "first"), (2, 0, "user", "first"), (3, 9, "user", "first"), (3, 10, "", "")]
    expected = {1: [("user", "first"), ("", "")], 2: [("user", "first")] * 2, 3: [("user", "first"), ("", "")]}
    assert trie(spark, [(*r, "x", 1) for r in rows]) == plain(expected)


def test_no_conversations(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [4, 2]) == plain({2: [], 4: []})


def test_longer_conversations_take_no_more_joins(spark, capsys):
    """A plan that grows with the depth fills the memory of the process that plans it."""
    joins = []
    for turns in (2, 100):
        rows = [(c, i, "user", f"{min(i, c)}", "x", 1) for c in range(3) for i in range(turns)]
        prefix_trie(turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string, path int"))).explain()
        joins.append(capsys.readouterr().out.count("Join"))
    assert joins[0] == joins[1] > 0
