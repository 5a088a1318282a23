"""The n-gram join against all pairs, on made-up texts and on a given table."""

import os
import random
import re

from shardfit.llm.ngram_join import near_documents


def _brute(rows):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    by, root = {}, {d: d for d in sets}
    for d, s in sets.items():
        for x in s:
            by.setdefault(x, []).append(d)

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for pair in {(a, b) for ds in by.values() for i, a in enumerate(ds) for b in ds[i + 1:]}:
        s, t = sets[pair[0]], sets[pair[1]]
        if 100 * len(s & t) >= 75 * len(s | t):
            a, b = sorted(map(find, pair))
            root[b] = a
    return {d: (len(s), find(d)) for d, s in sets.items()}


def _changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = make(60), []
    for _ in range(12):
        base = make(rng.randrange(20, 200))
        texts += [_changed(rng, base, rng.randrange(0, 9)) for _ in range(12)]
    texts += [make(40) + passage + make(rng.randrange(1, 30)) for _ in range(60)] + [make(rng.randrange(1, 7)) for _ in range(20)]
    rows = [(i, rng.choice(["  ", "\n", " "]).join(t)) for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None), (n + 1, " \n"), (n + 2, "one two"), (n + 3, "ONE\ttwo"), (n + 4, "one two three"), (n + 5, "É é é a b c"),
             (n + 6, "é É é a b c"), (n + 7, "word " * 200_000), (n + 8, "WORD " * 7)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:4]], "doc_id long, text string, tokens string").repartition(5)
    got = near_documents(frame).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute(rows)


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = near_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table_and_null_ids(spark):
    assert near_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = near_documents(spark.createDataFrame([(None, "a b c d e f")] * 2, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [None]
