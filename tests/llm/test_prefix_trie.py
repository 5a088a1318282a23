"""The tree of conversations' beginnings against one made of tuples; the turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from shardfit.llm.prefix_trie import WIDTH, prefix_trie, radix_tree, turn_nodes


def _expected(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = defaultdict(list)
    for p in members:
        for d in range(len(p) + 1):
            below[p[:d]].append(p)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    size = lambda p: len(p[-1][1].encode()) if p else 0
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], sum(not children[q] for q in below[p]),
                    sum((len(members[q]) - 1) * size(q) for q in below[p]), sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                   for p, m in members.items()), key=str)


def _rows(convs, rng):
    rows = [(c, t, *turn, "x") for c, turns in convs.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    return rows


SCHEMA = "conv_id long, turn int, role string, text string, key string"


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_matches_tuples(spark, at_once):
    rng = random.Random(3)
    said = [(r, t) for r in ("user", "assistant", "") for t in ("", "hé", "hello there", "ok", "a:b")] + [("user", f"u{i}") for i in range(70)]
    convs = {i: tuple(rng.choice(said[:4] if rng.random() < 0.7 else said) for _ in range(rng.randrange(0, 7))) for i in range(500)}
    convs |= {1000 + i: (said[0], said[2], said[1]) for i in range(300)} | {-7: tuple(said * 12), 2**40: tuple(said * 11)}
    frame = spark.createDataFrame(_rows(convs, rng), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(frame, ids, at_once).collect()), key=str) == _expected(convs)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (None, 0, "user", "a", "x"),
            (2, 5, "", "", "x"), (3, 5, "user", "word " * 300_000, "x")]
    tied = sorted([("user", "b"), ("user", "a"), ("user", "a")], key=lambda t: md5(f"{len(t[0])}:{t[0]}:{t[1]}".encode()).hexdigest())
    convs = {1: (("", ""), *tied), 2: (("", ""),), 3: (("user", "word " * 300_000),)}
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == _expected(convs)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(4, 0, None, 1, 0, 1, 0)]


def test_trees_of_ids_that_differ_anywhere():
    rng = random.Random(1)
    ids = [bytes(WIDTH - 1) + bytes([b]) for b in range(70)] + [bytes([b]) + bytes(WIDTH - 1) for b in range(200)] + [bytes(7) + b"x" + bytes(8)]
    keys = [b"".join(rng.choices(ids, k=rng.randrange(4))) for _ in range(2000)]
    parent, depth, end_node, end_key = turn_nodes(radix_tree(keys))
    assert sorted(end_key) == list(range(len(keys)))
    spelled = {int(n): keys[k] for n, k in zip(end_node, end_key)}
    assert all(len(key) == WIDTH * depth[n] for n, key in spelled.items())
    assert len(depth) == len({k[:at] for k in keys for at in range(0, len(k) + 1, WIDTH)})
    assert (depth[1:] == depth[parent[1:]] + 1).all()
