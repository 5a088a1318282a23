"""Quality rules for documents, judged together with the hosts that they come from.

A document that breaks a rule may be a rare accident or one of many.  So failures are summed by host, and each host's rate
is drawn towards that of all hosts, the more so the fewer documents it has.  The host's verdict then says how many
broken rules its documents may have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# A document breaks a rule above these percentages: symbols and capitals of all letters, repeated lines of all lines,
# words in repeated runs of all words.  Its mean word length lies between the last two.
SYMBOLS, CAPITALS, DUP_LINES, REPEAT_WORDS, SHORTEST, LONGEST = 5, 25, 30, 30, 3, 10
LEAST_WORDS, MOST_REPEATED = 50, 50


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` repeats it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that the text has twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")))

    def again(s: Column) -> Column:
        run = lambda i: F.get(s, i)["run"]
        return F.sort_array(F.transform(F.filter(s, lambda x, i: (x["run"] == run(i - 1)) | (x["run"] == run(i + 1))), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(_let(words, lambda w: F.sort_array(windows(w))), again), covered)


def count_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the counts of ``BASE``, ``base_failed`` and ``n_broken``, the number of rules that a text breaks."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = docs.select("doc_id", "source", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines")).select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"))
    above = lambda part, percent, whole: 100 * F.col(part) > percent * F.col(whole)
    rules = [above("n_symbols", SYMBOLS, "word_chars"), above("n_capitals", CAPITALS, "word_chars"), above("n_dup_lines", DUP_LINES, "n_lines"),
             above("n_repeat_words", REPEAT_WORDS, "n_words"), ~F.col("word_chars").between(SHORTEST * F.col("n_words"), LONGEST * F.col("n_words"))]
    failed = (F.col("n_words") < LEAST_WORDS) | above("n_repeat_words", MOST_REPEATED, "n_words")
    return counts.select("doc_id", "source", *BASE, failed.alias("base_failed"), sum(r.cast("int") for r in rules).alias("n_broken"))


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """Adds ``rate``, the expected share of failures of each host, to its documents ``n`` and failures ``failed``.

    The prior is the beta distribution with the mean of all documents and the variance between hosts that chance leaves over.
    """
    totals = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    if not totals.n:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = (totals.failed + 0.5) / (totals.n + 1)
    spread = hosts.agg(F.sum(F.col("n") * (F.col("failed") / F.col("n") - mean) ** 2)).first()[0] / totals.n
    between = spread - mean * (1 - mean) * totals.hosts / totals.n
    weight = min(1000.0, max(2.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, trusted: float = 0.02, blocked: float = 0.95) -> DataFrame:
    """What the rules count in each document, and whether it is kept.

    Takes ``doc_id``, ``text`` and ``source`` (the host; null is a host too); other columns are ignored.  Texts of fewer than 50
    words, or with more than half of their words in repeated runs, are never kept.  Others are kept if they break no rule.  A
    single broken rule is forgiven where less than ``trusted`` of a host's documents are expected to fail; where ``blocked`` or more
    are, none is kept.  A null text is an empty one.  Repeated rows are judged each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = count_text(docs).withColumn("failed", F.col("base_failed") | (F.col("n_broken") > 0)).checkpoint()
    hosts = shrunk_rates(rows.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")))
    hosts = hosts.select(F.col("source").alias("host"), F.col("rate").alias("host_rate"))
    allowed = F.when(F.col("host_rate") >= blocked, -1).when(F.col("host_rate") < trusted, 1).otherwise(0)
    return rows.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").select(
        "doc_id", *BASE, "base_failed", (~F.col("base_failed") & (F.col("n_broken") <= allowed)).alias("kept"), "source", "n_broken", "host_rate")
