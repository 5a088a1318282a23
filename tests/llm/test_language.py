"""Language identification: held-out accuracy, and evidence beyond the text.  All texts here are made up."""

import os
import random

from shardfit.llm.language import identify_languages, train_text_model
from shardfit.llm.queries import row_languages

SYLLABLES = {"aa": ["the", "ing", "wha", "son"], "bb": ["ung", "sch", "eit", "ver"], "cc": ["eau", "que", "oir", "les"]}
ROWS = "id long, text string, markup boolean, declared string, host string, language string"


def _texts(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choices(SYLLABLES[k], k=2)) for _ in range(30)), False, None, None, k)
            for i, k in enumerate(rng.choices(list(SYLLABLES), k=n))]


def test_held_out_accuracy_and_evidence(spark):
    names, model = train_text_model(spark.createDataFrame(_texts(200, 1), ROWS))
    rows = _texts(200, 2)
    odd = [(1000 + i, text, markup, declared, host, want) for i, (text, markup, declared, host, want) in enumerate([
        ("zz", False, "bb-BB", None, "bb"), (None, None, " CC", None, "cc"), ("", False, None, "www.site.xb", "bb"),
        ("<script>" + "the " * 500 + "</script><p>eauque oirles eauque lesque</p>", True, None, None, "cc"),
        ("the" * 300_000, False, None, "one", "aa")])]
    hosts = [(i, t, m, k, f"www.site.x{k[0]}", k) for i, t, m, _, _, k in rows]
    got = identify_languages(spark.createDataFrame(hosts + odd, ROWS), names, model).collect()
    assert len(got) == len(rows) + len(odd)
    wrong = [r for r in got if r.language != {x[0]: x[5] for x in hosts + odd}[r.id]]
    assert not wrong, wrong


def test_empty_and_real_tables(spark, sf0001):
    names, model = train_text_model(spark.createDataFrame(_texts(50, 3), ROWS))
    assert identify_languages(spark.createDataFrame([], ROWS).drop("language"), names, model).count() == 0
    got = row_languages(spark, sf0001)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "lang")
    both = got.join(docs, "doc_id").toPandas()
    assert len(both) == docs.count() and (both.language == both.lang).mean() > 0.99 and both.kept.all()


def test_unknown_languages_and_gibberish_are_not_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    names, model = train_text_model(docs.selectExpr("text", "lang AS language"))
    rng = random.Random(4)
    texts = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)), "".join(rng.choices("0123456789 ", k=400)), "", None]
    rows = [(i, t, False, None, None, None) for i, t in enumerate(texts)]
    got = {r.id: r for r in identify_languages(spark.createDataFrame(rows, ROWS), names, model).collect()}
    assert not any(r.kept for r in got.values())
    assert got[4].language is None and got[5].language is None and got[5].probability is None


def test_no_documents_and_no_languages(spark):
    rows = spark.createDataFrame([], "doc_id long, text string, language string, markup boolean, declared string, host string")
    languages, model = train_text_model(rows)
    some = spark.createDataFrame([(1, "some text", False, None, "h")], "doc_id long, text string, markup boolean, declared string, host string")
    assert identify_languages(rows.drop("language"), languages, model).count() == 0
    assert [(r.language, r.kept) for r in identify_languages(some, languages, model).collect()] == [(None, False)]
