"""Nodes of the prefix trie against a plain version over all prefixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wxframe.llm import prefixes


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    leaf = {p: len(below[p]) == 1 for p in members}
    out = set()
    for p, who in members.items():
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q)
        ends = ",".join(map(str, sorted(c for c in who if len(conversations[c]) == len(p))))
        parent = min(members[p[:-1]]) if p else None
        out.add((min(who), len(p), parent, len(who), sum(len(q) == len(p) + 1 for q in below[p]), sum(leaf[q] for q in below[p]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most", [1, 4, 1000])
def test_equals_plain_version(spark, most, monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE", 3)
    rng = random.Random(most)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["ok", "", "no", "é🙂", "why?"]))
    start = [turn() for _ in range(9)]
    conversations = {c: start[: rng.choice([0, 1, 5, 9])] + [turn() for _ in range(rng.randrange(5))] for c in rng.sample(range(-50, 4000), 150)}
    conversations |= {5000 + c: start[:3] for c in range(40)}  # many copies
    conversations[9000] = [("user", "a" * 40_000)] + [("user", str(k % 7)) for k in range(60)]
    rows = [(c, None if k == 0 else k, r if r != "user" or k else r, t if t else None, c) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no id", 0)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn int, role string, text string, n_convs int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_nodes(df, ids, most=most)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(conversations)


def test_double_array_finds_every_child():
    rng = np.random.default_rng(2)
    pairs = np.unique(np.stack([rng.integers(0, 40, 300), rng.integers(0, 90, 300)], axis=1), axis=0)
    # Nodes 1.. in order; a node's parent comes before it.
    pairs = pairs[pairs[:, 0] <= np.arange(len(pairs))]
    base, check, slot = prefixes.double_array(pairs[:, 0], pairs[:, 1])
    assert len(set(slot.tolist())) == len(slot)
    for k, (parent, code) in enumerate(pairs.tolist()):
        assert base[slot[parent]] + code == slot[k + 1] and check[slot[k + 1]] == slot[parent]


def test_empty_and_ties(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefixes.prefix_nodes(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)], schema)
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in prefixes.prefix_nodes(twice).collect()} == {(1, 0, 2, 2), (1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 1, 1)}
