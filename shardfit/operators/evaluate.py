"""Scoring and evaluation: margins, probabilities, classes, accuracy, ROC area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.functions.columns import dot, predicted_class, sigmoid
from shardfit.operators.ranking import order_buckets
from shardfit.session import ensure_checkpoint_dir


def score(rows: DataFrame, models: DataFrame, on: list[str], coefs: str = "coefs", intercept: str | None = None,
          out: str = "score") -> DataFrame:
    """Joins each row to its model(s) and adds ``out = x.b (+ intercept)``.

    ``models`` has one row per model (a registry or fitted coefficients): its
    size is set by the registry and the job's parameters, never by the rows,
    so it is broadcast and the rows are never shuffled.
    """
    j = rows.join(F.broadcast(models), on)
    m = dot("features", coefs)
    if intercept is not None:
        m = m + F.coalesce(F.col(intercept), F.lit(0.0))
    return j.withColumn(out, m)


def add_probability_and_class(df: DataFrame, margin: str = "margin") -> DataFrame:
    return (df.withColumn("probability", sigmoid(F.col(margin)))
              .withColumn("predicted", predicted_class(F.col(margin))))


def accuracy(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label") -> DataFrame:
    """``n_test``, ``n_correct`` and ``accuracy`` per key (class 1 when the score is above 0)."""
    correct = (predicted_class(F.col(score_col)) == F.col(label)).cast("long")
    return (scored.groupBy(*keys)
            .agg(F.count("*").alias("n_test"), F.sum(correct).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def score_counts(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label") -> DataFrame:
    """Per key and distinct score ``_s``: rows of either class (``_pos``, ``_neg``), and those scored below it.

    Rows are first collapsed to one row per distinct score (partial
    aggregation: a score shared by many rows costs one row per task).  That
    narrow table is written down, so the rows are scored once only.
    Distinct scores are then cut into ordered buckets; the rows below each
    score are those of earlier buckets (a small offsets table) plus those
    earlier in its own bucket (a window per bucket).
    """
    ensure_checkpoint_dir(scored.sparkSession)
    pos = (F.col(label) == 1.0).cast("long")
    counts = (scored.groupBy(*keys, F.col(score_col).alias("_s"))
              .agg(F.sum(pos).alias("_pos"), F.sum(1 - pos).alias("_neg"))).checkpoint()
    b = order_buckets(counts, keys, "_s", name="_bk")
    totals = b.groupBy(*keys, "_bk").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, "_bk").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    offsets = totals.select(*keys, "_bk", before("_pos", earlier).alias("_p0"), before("_neg", earlier).alias("_n0"))
    below = b.withColumn("_p1", before("_pos", within)).withColumn("_n1", before("_neg", within))
    return below.join(F.broadcast(offsets), keys + ["_bk"]).select(
        *keys, "_s", "_pos", "_neg", (F.col("_p0") + F.col("_p1")).alias("_pos_below"),
        (F.col("_n0") + F.col("_n1")).alias("_neg_below"))


def ranking_metrics(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label") -> DataFrame:
    """``n_test``, ``n_pos``, exact ROC area ``auc`` and ``accuracy`` (class 1 above 0) per key, from one look at the rows.

    The area is ``P(score_pos > score_neg) + 0.5 P(tie)``: NULL when a key has
    only one class, 0.5 when all scores tie.
    """
    contrib = F.col("_pos").cast("double") * (F.col("_neg_below") + 0.5 * F.col("_neg"))
    right = F.when(predicted_class(F.col("_s")) == 1.0, F.col("_pos")).otherwise(F.col("_neg"))
    res = score_counts(scored, keys, score_col, label).groupBy(*keys).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_test"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("_n_neg"),
        F.sum(contrib).alias("_c"), F.sum(right).alias("_right"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_c") / (F.col("n_pos").cast("double") * F.col("_n_neg").cast("double")))
    return res.select(*keys, "n_test", "n_pos", auc.alias("auc"), (F.col("_right") / F.col("n_test")).alias("accuracy"))


def roc_auc(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC area per key (see ``ranking_metrics``): ``keys, n_test, n_pos, auc``."""
    return ranking_metrics(scored, keys, score_col, label).drop("accuracy")


def placements(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label") -> DataFrame:
    """Adds ``placement``: the share of the other class that a row is ranked right against, ties half.

    For a positive row that is the share of negative rows scored below it, for a negative row the share of positive rows
    scored above it.  NULL when a key has only one class.
    """
    counts = score_counts(scored, keys, score_col, label)
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_n_pos"), F.sum("_neg").alias("_n_neg"))
    # One row a key, that is a model.
    counts = counts.join(F.broadcast(totals), keys).select(
        *keys, F.col("_s").alias(score_col),
        F.try_divide(F.col("_neg_below") + 0.5 * F.col("_neg"), "_n_neg").alias("_above"),
        F.try_divide(F.col("_n_pos") - F.col("_pos_below") - 0.5 * F.col("_pos"), "_n_pos").alias("_under"))
    placed = F.when(F.col(label) == 1.0, F.col("_above")).otherwise(F.col("_under"))
    return scored.join(counts, [*keys, score_col]).withColumn("placement", placed).drop("_above", "_under")


MAX_BINS = 1000


def roc_auc_binned(scored: DataFrame, keys: list[str], score_col: str = "score", label: str = "label",
                   coarse: int = 32, fine: int = 31) -> DataFrame:
    """ROC area per key from at most ``coarse * fine`` (<= 1000) bins of consecutive scores.

    Keys with at most 1000 rows use one bin per distinct score (exact).
    Larger keys use row-quantile bins, so each bin holds about 1/992 of the
    key's rows and tied scores never straddle two bins; the trapezoid area
    of the binned curve then differs from the exact one by at most
    ``n / (1000 * min(n_pos, n_neg))``.
    """
    assert coarse * fine <= MAX_BINS
    pos = (F.col(label) == 1.0).cast("long")
    sizes = scored.groupBy(*keys).agg(F.count("*").alias("_n"))
    b = order_buckets(scored, keys, score_col, coarse, fine, name="_bk")
    b = b.join(F.broadcast(sizes), keys)
    bin_key = F.when(F.col("_n") <= MAX_BINS, F.col(score_col).cast("double")).otherwise(F.col("_bk").cast("double"))
    bins = (b.groupBy(*keys, bin_key.alias("_bin"))
            .agg(F.min(score_col).alias("_lo"), F.sum(pos).alias("_pos"), F.sum(1 - pos).alias("_neg")))
    w = Window.partitionBy(*keys).orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    contrib = F.col("_pos").cast("double") * (F.col("_below") + 0.5 * F.col("_neg"))
    res = bins.groupBy(*keys).agg(F.sum(F.col("_pos") + F.col("_neg")).alias("n_test"),
                                  F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("_n_neg"),
                                  F.sum(contrib).alias("_c"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_c") / (F.col("n_pos").cast("double") * F.col("_n_neg").cast("double")))
    return res.select(*keys, "n_test", "n_pos", auc.alias("auc"))
