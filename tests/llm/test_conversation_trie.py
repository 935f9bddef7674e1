"""The trie equals one built from every prefix of every conversation, however it is cut into shards."""

import random
from hashlib import sha256

import pytest

from barsmith.llm.conversation_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def brute(rows):
    members, ends = {}, {}
    for conv_id, turns, *_ in rows:
        if conv_id is None:
            continue
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends.setdefault(path, []).append(conv_id)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[: len(node)] == node] for node in members}

    def totals(node):
        below = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    return sorted(
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *totals(n),
            sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest(),
        )
        for n in members
    )


def found(conversations, **settings):
    rows = prefix_trie(conversations, **settings).collect()
    names = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
    return sorted(tuple(-1 if r[n] is None else r[n] for n in names) for r in rows)


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 100_000])
def test_nodes_equal_every_prefix(spark, shard_turns):
    # Made-up turns from few words, so that openings repeat; a third of the conversations are the same.
    rng = random.Random(shard_turns)
    rows = [(i, [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(6))], "") for i in range(200)]
    rows += [(i, [("u", "hello")] * 3, "") for i in range(300, 400)]
    rng.shuffle(rows)
    assert found(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns) == brute(rows)


def test_odd_rows(spark):
    rows = [
        (4, None, "x"), (7, [], None), (7, [], None), (None, [("u", "lost")], ""), (1, [(None, "a"), ("b", None)], ""), (2, [("", "a"), ("b", "")], ""),
        (3, [("", "a")], ""), (5, [("u", "long " * 100_000)], ""), (6, [("u", "long " * 100_000), ("a", "x")], ""), (9, [("u", str(i % 3)) for i in range(3000)], ""),
        (10, [("u:", "x")], ""), (11, [("u", ":x")], ""),
    ]
    small = [row for row in rows if row[0] != 9]
    assert found(spark.createDataFrame(small, SCHEMA), shard_turns=4) == brute(small)
    assert len(found(spark.createDataFrame(rows, SCHEMA))) == len(brute(small)) + 3000
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "third"), (1, None, None, "first"), (1, 1, "u", None), (2, 1, "u", "x"), (2, 1, "u", "x")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("u", ""), ("a", "third")], 2: [("u", "x"), ("u", "x")]}
