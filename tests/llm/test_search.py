"""BM25 search against scores of all documents, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shardfit.llm import search
from shardfit.llm.search import search_documents


def test_matches_scoring_of_all_documents(spark):
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(900)] + [(900, None), (901, ""), (902, "W1 " * 50_000)]
    asked = docs[:40] + [(2000, None), (2001, "unknownword"), (2002, "w1 W1 w2")]
    got = {}
    for r in search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                              spark.createDataFrame(asked, "query_id long, text string"), k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.doc_id, r.score)
    counts = {d: Counter((t or "").lower().split()) for d, t in docs}
    df, n = Counter(w for c in counts.values() for w in c), len(docs)
    mean = sum(sum(c.values()) for c in counts.values()) / n
    for q, text in asked:
        scores = []
        for d, c in counts.items():
            size = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            s = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + size)
                    for w in set((text or "").lower().split()) if w in c)
            if s > 0:
                scores.append((-round(s, 9), d))
        want = sorted(scores)[:5]
        mine = [(-s, d) for _, (d, s) in sorted(got.get(q, {}).items())]
        assert [d for _, d in mine] == [d for _, d in want] and all(abs(a - b) < 1e-6 for (a, _), (b, _) in zip(mine, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search_documents(none, none.withColumnRenamed("doc_id", "query_id")).count() == 0


def test_few_documents_are_scored_in_full():
    """Frequent words alone make no candidates, and of many copies only those of smallest id are looked at."""
    rng = np.random.default_rng(5)
    texts = [" ".join([f"often{j}" for j in rng.choice(300, 60)] + [f"rare{j}" for j in rng.choice(5_000, 30)]) for _ in range(3_000)]
    texts += [texts[0]] * 1_000
    docs = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    index = list(search._index(iter([docs])))
    number, term, _, _ = search._terms(docs["text"].slice(0, 100))
    vocabulary, at = np.unique(term, return_inverse=True)
    terms = np.split(at, np.searchsorted(number, np.arange(1, 100)))
    run = lambda least: list(search._search(terms, np.arange(100), least, np.ones(len(vocabulary)), vocabulary, 90.0, 10)(iter(index)))[0].to_pandas()
    best = run(np.zeros(100))
    assert best[best["query_id"] == 0]["doc_id"].tolist() == [0, *range(3_000, 3_009)]
    least = best.groupby("query_id")["score"].min().to_numpy()
    assert run(least).equals(best)
    shard = search._Shard(pa.concat_batches(index), np.ones(len(vocabulary)), vocabulary, 90.0, 10)
    pairs, _ = shard.reached(np.repeat(np.arange(100), [len(t) for t in terms]), np.concatenate(terms), least, 10)
    assert 1_000 <= len(pairs) < 1_200  # ten for each query, and ties
