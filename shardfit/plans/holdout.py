"""Held-out evaluation jobs on the clean observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform
from shardfit.operators.evaluate import roc_auc, score
from shardfit.operators.fitting import CellModel
from shardfit.operators.ranking import shard_columns
from shardfit.plans.common import as_arrays, average_coefficients, evaluate_models, fit_keyed, fit_shared, fit_sharded, load_clean
from shardfit.plans.fits import fit_bias_penalised, shard_fits
from shardfit.session import JobScope, work_dir
from shardfit.sources.observations import append_bias, random_split, test_rows, training_rows
from shardfit.sources.sinks import publish


def sharded_ridge_holdout(spark: SparkSession, data_dir: str, shards: int = 4, lam: float = 1.0) -> DataFrame:
    """How well does a ``shards``-shard averaged ridge model classify held-out rows?

    Clean rows are split 60/40 by a keyed uniform (stored split ignored); the
    training part of each dataset is shuffled by a seeded key and cut into
    ``shards`` shards; ridge (summed loss, penalty ``lam``, no intercept) is
    fitted on every shard in the same distributed passes; the shard models
    are averaged unweighted and scored on the held-out part.
    Output: ``dataset_id, n_train, n_test, accuracy, auc``.
    """
    with JobScope(spark) as job:
        rows = job.keep(random_split(load_clean(spark, data_dir)))
        train = rows.filter(F.col("part") == "train")
        test = rows.filter(F.col("part") == "test")
        per_shard = fit_sharded(train, shards, l2=lam)
        model = average_coefficients(per_shard, ["dataset_id"])
        n_train = train.groupBy("dataset_id").agg(F.count("*").alias("n_train"))
        metrics = evaluate_models(test, model, ["dataset_id"])
        return job.finish(metrics.join(n_train, "dataset_id")
                          .select("dataset_id", "n_train", "n_test", "accuracy", "auc"))


def holdout_evaluation(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Seeded 60/40 split, L1 fit with a penalised bias on the mean loss, held-out ROC area.

    ``w`` minimises ``mean log-loss + reg * ||w||_1`` over training rows with a
    trailing 1.0 feature (the bias weight is penalised like the others).
    Output: ``dataset_id, n_train, n_test, n_nonzero, auc``.
    """
    with JobScope(spark) as job:
        return job.finish(_holdout_l1(job, spark, data_dir, reg))


def _holdout_l1(job, spark, data_dir, reg):
    rows = job.keep(random_split(load_clean(spark, data_dir)))
    train = append_bias(rows.filter(F.col("part") == "train"))
    test = rows.filter(F.col("part") == "test")
    coefs = fit_keyed(train.select("dataset_id", "label", "features"), ["dataset_id"], "dataset_id bigint",
                      l1=reg, mean_loss=True)
    counts = rows.groupBy("dataset_id").agg(F.sum((F.col("part") == "train").cast("long")).alias("n_train"),
                                            F.sum((F.col("part") == "test").cast("long")).alias("_nt"))
    width = coefs.groupBy("dataset_id").agg(F.max("feature").alias("_pb"))
    nnz = (coefs.join(width, "dataset_id").filter(F.col("feature") < F.col("_pb"))
           .groupBy("dataset_id").agg(F.sum((F.col("coef") != 0).cast("int")).cast("int").alias("n_nonzero")))
    auc = evaluate_models(test, coefs, ["dataset_id"], with_accuracy=False, bias=True)
    return (auc.join(counts, "dataset_id").join(nnz, "dataset_id").filter(F.col("_nt") > 0)
            .select("dataset_id", "n_train", "n_test", "n_nonzero", "auc"))


def compare_models(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0, reg: float = 1.0,
                   output_root: str | None = None) -> DataFrame:
    """Sharded ridge, sharded lasso and a global L2 fit with bias, compared on held-out rows.

    Uses the stored split.  The three coefficient tables and the metrics are
    published.  ``accuracy`` is reported for the sharded models only.
    Output: ``dataset_id, model, n_test, accuracy, auc``.
    """
    root = output_root or f"{work_dir(spark)}/tables"
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        train = training_rows(clean)
        test = test_rows(clean)
        sharded = average_coefficients(shard_fits(train, k, lam), ["dataset_id", "model"])
        glob = fit_bias_penalised(train, reg, "l2")
        publish(sharded.filter(F.col("model") == "ridge").drop("model"), root, "compare_ridge_coefficients")
        publish(sharded.filter(F.col("model") == "lasso").drop("model"), root, "compare_lasso_coefficients")
        publish(glob, root, "compare_global_coefficients")
        # One scoring and ranking pass for all three models: every test row gets
        # the trailing 1.0 of the global fit, and the sharded models a zero bias.
        width = glob.groupBy("dataset_id").agg(F.max("feature").alias("_pb"))
        bias0 = width.select("dataset_id", F.col("_pb").alias("feature"), F.lit(0.0).alias("coef"))
        fanned = (sharded.join(bias0.select("dataset_id").distinct(), "dataset_id")
                  .unionByName(bias0.join(sharded.select("dataset_id", "model").distinct(), "dataset_id")
                               .select("dataset_id", "model", "feature", "coef"))
                  .unionByName(glob.join(sharded.select("dataset_id").distinct(), "dataset_id")
                               .withColumn("model", F.lit("global")).select("dataset_id", "model", "feature", "coef")))
        m = evaluate_models(append_bias(test), fanned, ["dataset_id"], ["model"])
        m = m.withColumn("accuracy", F.when(F.col("model") == "global", F.lit(None).cast("double"))
                         .otherwise(F.col("accuracy")))
        cols = ["dataset_id", "model", "n_test", "accuracy", "auc"]
        out = job.finish(m.select(*cols))
    publish(out, root, "compare_metrics")
    return out


SHARD_COUNTS = (1, 2, 4, 10, 20)


def shard_count_sensitivity(spark: SparkSession, data_dir: str, counts=SHARD_COUNTS, lam: float = 1.0) -> DataFrame:
    """Averaged ridge model and its held-out ROC area for several shard counts (K = 1 is the global fit).

    Rows are put in one shuffled order; each belongs to one shard per K, and
    all K x shard fits run in the same passes.
    Output: ``dataset_id, shards, auc, max_gap`` (largest coefficient gap to K = 1).
    """
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        train = training_rows(clean)
        # Rows in the same shard for every K form a cell; a shard is a few cells.
        names = [f"of_{c}" for c in counts]
        cells = shard_columns(train, ["dataset_id"], "obs_id", dict(zip(names, counts)))

        def shards(gr):
            out: dict[tuple, list[int]] = {}
            for g, (dataset, *of) in enumerate(gr.groups):
                for c, shard in zip(counts, of):
                    out.setdefault((dataset, c, shard), []).append(g)
            return [CellModel(key, gids, l2=lam) for key, gids in out.items()]

        per_shard = fit_shared(cells, ["dataset_id", *names], shards, "dataset_id bigint, shards int, shard int")
        avg = average_coefficients(per_shard, ["dataset_id", "shards"])
        base = avg.filter(F.col("shards") == 1).select("dataset_id", "feature", F.col("coef").alias("_c1"))
        gap = (avg.join(base, ["dataset_id", "feature"])
               .groupBy("dataset_id", "shards").agg(F.max(F.abs(F.col("coef") - F.col("_c1"))).alias("max_gap")))
        auc = evaluate_models(test_rows(clean), avg, ["dataset_id"], ["shards"], with_accuracy=False)
        return job.finish(auc.join(gap, ["dataset_id", "shards"]).select("dataset_id", "shards", "auc", "max_gap"))


LASSO_PATH = (0.1, 1.0, 10.0, 100.0, 1000.0)


def lasso_lambda_path(spark: SparkSession, data_dir: str, lams=LASSO_PATH) -> DataFrame:
    """Global lasso along a penalty grid: non-zeros, L1 norm and held-out ROC area per penalty.

    The whole path is fitted in the same proximal-Newton passes.
    Output: ``dataset_id, lam, n_nonzero, l1_norm, auc``.
    """
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        coefs = fit_shared(training_rows(clean), ["dataset_id"],
                           lambda gr: [CellModel((*key, float(v)), [g], l1=v) for g, key in enumerate(gr.groups) for v in lams],
                           "dataset_id bigint, lam double")
        summary = coefs.groupBy("dataset_id", "lam").agg(F.sum((F.col("coef") != 0).cast("int")).cast("int")
                                                         .alias("n_nonzero"),
                                                         F.sum(F.abs("coef")).alias("l1_norm"))
        auc = evaluate_models(test_rows(clean), coefs, ["dataset_id"], ["lam"], with_accuracy=False)
        out = summary.join(auc.select("dataset_id", "lam", "auc"), ["dataset_id", "lam"], "left")
        return job.finish(out.select("dataset_id", "lam", "n_nonzero", "l1_norm", "auc"))


RIDGE_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)
FOLD_SEED = 13


def ridge_lambda_cv(spark: SparkSession, data_dir: str, lams=RIDGE_GRID, folds: int = 5) -> DataFrame:
    """Choose the ridge penalty per dataset by ``folds``-fold cross-validated ROC area.

    ``fold = 1 + floor(folds * u(13, obs_id))``.  Every (penalty, held-out
    fold) model is fitted in the same Newton passes, from the rows of the
    other folds.  Folds with one class (or
    none) are skipped.  Output: ``dataset_id, lam, folds_used, mean_auc, chosen``.
    """
    with JobScope(spark) as job:
        train = job.keep(load_clean(spark, data_dir, "train").withColumn(
            "fold", (F.lit(1) + F.floor(F.lit(folds) * keyed_uniform(FOLD_SEED, "obs_id"))).cast("int")))

        def held_out(gr):
            out: dict[tuple, list[int]] = {}
            for g, (dataset, fold) in enumerate(gr.groups):
                for f in range(1, folds + 1):
                    if f != fold:
                        out.setdefault((dataset, f), []).append(g)
            return [CellModel((dataset, float(v), f), gids, l2=v) for (dataset, f), gids in out.items() for v in lams]

        coefs = fit_shared(train, ["dataset_id", "fold"], held_out, "dataset_id bigint, lam double, held_out int")
        arr = as_arrays(coefs, ["dataset_id", "lam", "held_out"])
        scored = score(train.withColumnRenamed("fold", "held_out"), arr, ["dataset_id", "held_out"])
        auc = roc_auc(scored, ["dataset_id", "lam", "held_out"])
        per_lam = auc.groupBy("dataset_id", "lam").agg(F.count("auc").cast("int").alias("folds_used"),
                                                       F.avg("auc").alias("mean_auc"))
        grid = train.select("dataset_id").distinct().select(
            "dataset_id", F.explode(F.array(*[F.lit(float(v)) for v in lams])).alias("lam"))
        out = grid.join(per_lam, ["dataset_id", "lam"], "left").withColumn(
            "folds_used", F.coalesce("folds_used", F.lit(0)))
        w = Window.partitionBy("dataset_id").orderBy(F.col("mean_auc").desc_nulls_last(), F.col("lam").desc())
        out = out.withColumn("chosen", (F.row_number().over(w) == 1) & F.col("mean_auc").isNotNull())
        return job.finish(out.select("dataset_id", "lam", "folds_used", "mean_auc", "chosen"))


def _consensus_gap(spark: SparkSession, data_dir: str, k: int, lam: float, model: str) -> DataFrame:
    """Averaged ``k``-shard fit against the global fit of one penalty, per dataset.

    Output: ``dataset_id, max_gap, l2_gap, support_global, support_sharded,
    support_both, auc_global, auc_sharded``.
    """
    penalty = {"l2": lam} if model == "ridge" else {"l1": lam}
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        train = job.keep(training_rows(clean))
        sharded = average_coefficients(shard_fits(train, k, lam, (model,)), ["dataset_id"])
        glob = fit_keyed(train.select("dataset_id", "label", "features"), ["dataset_id"], "dataset_id bigint",
                         **penalty)
        both = (sharded.withColumn("model", F.lit("sharded"))
                .unionByName(glob.join(sharded.select("dataset_id").distinct(), "dataset_id")
                             .withColumn("model", F.lit("global"))))
        s_nz, g_nz = F.col("_s") != 0, F.col("_g") != 0
        diff = (sharded.withColumnRenamed("coef", "_s").join(glob.withColumnRenamed("coef", "_g"),
                                                             ["dataset_id", "feature"])
                .groupBy("dataset_id").agg(F.max(F.abs(F.col("_s") - F.col("_g"))).alias("max_gap"),
                                           F.sqrt(F.sum((F.col("_s") - F.col("_g")) ** 2)).alias("l2_gap"),
                                           F.count_if(g_nz).cast("int").alias("support_global"),
                                           F.count_if(s_nz).cast("int").alias("support_sharded"),
                                           F.count_if(s_nz & g_nz).cast("int").alias("support_both")))
        auc = evaluate_models(test_rows(clean), both, ["dataset_id"], ["model"], with_accuracy=False)
        piv = auc.groupBy("dataset_id").agg(F.max(F.when(F.col("model") == "global", F.col("auc"))).alias("auc_global"),
                                            F.max(F.when(F.col("model") == "sharded", F.col("auc"))).alias("auc_sharded"))
        return job.finish(diff.join(piv, "dataset_id").select(
            "dataset_id", "max_gap", "l2_gap", "support_global", "support_sharded", "support_both",
            "auc_global", "auc_sharded"))


def sharded_vs_global_gap(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Distance of the ``k``-shard averaged ridge model from the global optimum, in weights and ROC area.

    Output: ``dataset_id, max_gap, l2_gap, auc_global, auc_sharded``.
    """
    return _consensus_gap(spark, data_dir, k, lam, "ridge").select("dataset_id", "max_gap", "l2_gap", "auc_global",
                                                                   "auc_sharded")


def sharded_lasso_consensus_gap(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Distance of the ``k``-shard averaged lasso model from the global lasso optimum.

    Each shard's lasso fit has exact zeros, but the average is nonzero
    wherever any shard kept a feature, so averaging loses sparsity as well as
    moving the weights.  Per dataset this reports the weight gap (largest
    absolute and Euclidean), the support sizes of both models and of their
    overlap, and the exact ROC area of both on the clean test rows (scored
    ``x.b``, ties half, null for one class).
    Output: ``dataset_id, max_gap, l2_gap, support_global, support_sharded,
    support_both, auc_global, auc_sharded``.
    """
    return _consensus_gap(spark, data_dir, k, lam, "lasso")


def sharded_weighted_average(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Shard ridge models averaged by shard row counts, against the unweighted mean and the global fit.

    Shards are contiguous cuts of the seeded shuffled order: all but the last
    hold ``floor(n/k)`` rows and the last holds the rest (up to ``k - 1`` more),
    which in a small dataset is a large share.  The weights follow from each
    dataset's row count alone, without another pass over the rows.
    Per dataset: the Euclidean distance of both averages from the global
    ridge optimum, and the exact ROC area of all three models on the clean
    test rows (scored ``x.b``, ties half, null for one class).
    Output: ``dataset_id, l2_gap_weighted, l2_gap_unweighted, auc_global,
    auc_weighted, auc_unweighted``.
    """
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        train = job.keep(training_rows(clean))
        per = shard_fits(train, k, lam, ("ridge",))
        n = train.groupBy("dataset_id").agg(F.count("*").alias("_n"))
        base = F.floor(F.col("_n") / F.lit(k))
        size = F.when(F.col("shard") == k - 1, F.col("_n") - (k - 1) * base).otherwise(base)
        weighted = (per.join(n, "dataset_id").withColumn("_w", size).groupBy("dataset_id", "feature")
                    .agg((F.sum(F.col("coef") * F.col("_w")) / F.sum("_w") + F.lit(0.0)).alias("coef")))
        unweighted = average_coefficients(per, ["dataset_id"])
        glob = (fit_keyed(train.select("dataset_id", "label", "features"), ["dataset_id"], "dataset_id bigint", l2=lam)
                .join(unweighted.select("dataset_id").distinct(), "dataset_id"))
        models = (weighted.withColumn("model", F.lit("weighted"))
                  .unionByName(unweighted.withColumn("model", F.lit("unweighted")))
                  .unionByName(glob.withColumn("model", F.lit("global"))))
        gap = (models.filter(F.col("model") != "global")
               .join(glob.withColumnRenamed("coef", "_g"), ["dataset_id", "feature"])
               .groupBy("dataset_id").agg(
                   *[F.sqrt(F.sum(F.when(F.col("model") == m, (F.col("coef") - F.col("_g")) ** 2))).alias(f"l2_gap_{m}")
                     for m in ("weighted", "unweighted")]))
        auc = evaluate_models(test_rows(clean), models, ["dataset_id"], ["model"], with_accuracy=False)
        piv = auc.groupBy("dataset_id").agg(*[F.max(F.when(F.col("model") == m, F.col("auc"))).alias(f"auc_{m}")
                                              for m in ("global", "weighted", "unweighted")])
        return job.finish(gap.join(piv, "dataset_id").select(
            "dataset_id", "l2_gap_weighted", "l2_gap_unweighted", "auc_global", "auc_weighted", "auc_unweighted"))
