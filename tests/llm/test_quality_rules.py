"""Rules and host rates against plain Python, on made-up texts and given documents."""

import os
import re
from collections import Counter

import pytest

from shardfit.llm.quality_rules import judge_documents, shrunk_rates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text):
    w = WORDS.findall(text or "")
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            len(w) < 50 or 100 * len(again) > 50 * len(w))


def _clean(k):
    return "\n".join(" ".join(f"word{k * 7 + i * 31 + j}x" for j in range(10)) for i in range(8))


def _checked(docs):
    got = judge_documents(docs).collect()
    texts = Counter((r.doc_id, *_expected(r.text)) for r in docs.select("doc_id", "text").collect())
    assert Counter(tuple(r)[:7] for r in got) == texts
    return got


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a b", "a b c", "a b c a b c", "x " * 100, "a b a b a b c", "é é é é\né é é é\n\n \n\r\nü <b> | $5 #1", "a\x0bb\x0cc\rd\x85e f",
             "word " * 200_000, _clean(1) + "\n" + _clean(1), "🤖 🤖 🤖 🤖 ok", *map(_clean, range(20))]
    rows = [(i, t, ["h", None, "other"][i % 3], "w", 1) for i, t in enumerate(texts)]
    _checked(spark.createDataFrame([*rows, rows[3], (None, "a b", None, None, None)], "doc_id long, text string, source string, words string, rate int"))
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_hosts_decide_about_single_failures(spark):
    noisy = lambda k: _clean(k).replace("x", "$")
    rows = [("good", _clean(k)) for k in range(3000)] + [("good", noisy(1))] + [("mixed", _clean(k)) for k in range(200)] + [("mixed", noisy(k)) for k in range(50)]
    rows += [("bad", noisy(k)) for k in range(400)] + [("bad", _clean(3))]
    got = judge_documents(spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")).toPandas()
    kept = got.groupby("source").kept.sum()
    assert kept["good"] == 3001 and kept["mixed"] == 200 and kept["bad"] == 0


def test_small_hosts_are_drawn_to_the_mean(spark):
    hosts = spark.createDataFrame([(1, 1), (1, 0), (1000, 500), (1000, 10), (1000, 100), (0, 0)][:5], "n long, failed long")
    rate = [r.rate for r in shrunk_rates(hosts).collect()]
    assert 0.1 < rate[1] < rate[0] < 0.7 and rate[2:] == pytest.approx([0.5, 0.01, 0.1], abs=0.01)


def test_given_documents(spark, sf001):
    got = _checked(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    good = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    long = [r for r in got if r.doc_id in good and not r.base_failed]
    right = lambda q: [r.kept == bool(q) for r in long if good[r.doc_id] == q]
    assert sum(right(1)) >= 0.98 * len(right(1)) and sum(right(0)) >= 0.95 * len(right(0))
