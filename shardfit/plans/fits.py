"""Model-fitting jobs: global, centred, sharded, bias-penalised, gradient descent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators.fitting import CellModel, Problem, coefficient_frame, descend_groups, fit_groups, group_rows
from shardfit.operators.ranking import shard_shuffled
from shardfit.plans.common import average_coefficients, fit_keyed, fit_shared, load_clean, load_current_models
from shardfit.session import JobScope, work_dir
from shardfit.sources.observations import append_bias
from shardfit.sources.sinks import publish

DS = "dataset_id bigint"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean(spark, data_dir, "train").select("dataset_id", "obs_id", "label", "features")


def _published(df: DataFrame, spark: SparkSession, name: str, output_root: str | None) -> DataFrame:
    """Publish a (small) result table and return it."""
    root = output_root or f"{work_dir(spark)}/tables"
    publish(df, root, name)
    return df


def fit_ridge_global(spark: SparkSession, data_dir: str, lam: float = 1.0, output_root: str | None = None) -> DataFrame:
    """One ridge model per dense dataset on all clean training rows (summed loss, no intercept).

    Every dataset is fitted in the same Newton passes; the driver only ever
    holds each dataset's p x p Hessian.  Publishes ``coefficients_ridge_global``.
    """
    coefs = fit_keyed(_train(spark, data_dir), ["dataset_id"], DS, l2=lam)
    return _published(coefs, spark, "coefficients_ridge_global", output_root)


def fit_ridge_centered(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Ridge shrinking towards each dataset's current registered weights instead of zero."""
    centers = {r.dataset_id: list(r.coefs) for r in load_current_models(spark, data_dir).collect()}
    return fit_keyed(_train(spark, data_dir), ["dataset_id"], DS, l2=lam, centers=centers)


def fit_lasso_global(spark: SparkSession, data_dir: str, lam: float = 1.0, output_root: str | None = None) -> DataFrame:
    """One lasso model per dense dataset (summed loss, no intercept) by proximal Newton; exact zeros."""
    coefs = fit_keyed(_train(spark, data_dir), ["dataset_id"], DS, l1=lam)
    return _published(coefs, spark, "coefficients_lasso_global", output_root)


MODELS = ("ridge", "lasso")


def shard_fits(train: DataFrame, k: int = 10, lam: float = 1.0, models=MODELS,
               id_col: str = "obs_id") -> DataFrame:
    """Per-shard ridge and/or lasso fits: ``(dataset_id, shard, model, feature, coef)``.

    Every pass visits each shard once and advances all its models together.
    """
    penalty = {"ridge": {"l2": lam}, "lasso": {"l1": lam}}
    sh = shard_shuffled(train, ["dataset_id"], id_col, k).select("dataset_id", "shard", "label", "features")
    return fit_shared(sh, ["dataset_id", "shard"],
                      lambda gr: [CellModel((*key, m), [g], **penalty[m]) for g, key in enumerate(gr.groups) for m in models],
                      f"{DS}, shard int, model string")


def _averaged(spark, data_dir, models, k, lam):
    with JobScope(spark) as job:
        train = job.keep(_train(spark, data_dir))
        per_shard = shard_fits(train, k, lam, models)
        return average_coefficients(per_shard, ["dataset_id", "model"])


def fit_sharded_ridge(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0,
                      output_root: str | None = None) -> DataFrame:
    """Divide and conquer: ridge on each of ``k`` shuffled shards, then the unweighted mean."""
    avg = _averaged(spark, data_dir, ("ridge",), k, lam).select("dataset_id", "feature", "coef")
    return _published(avg, spark, "coefficients_sharded_ridge", output_root)


def fit_sharded_lasso(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0,
                      output_root: str | None = None) -> DataFrame:
    """Divide and conquer: lasso on each of ``k`` shuffled shards, then the mean (zeros included)."""
    avg = _averaged(spark, data_dir, ("lasso",), k, lam).select("dataset_id", "feature", "coef")
    return _published(avg, spark, "coefficients_sharded_lasso", output_root)


def fit_sharded_ridge_lasso(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Both sharded models in one visit to each shard: ``(dataset_id, model, feature, coef)``."""
    return _averaged(spark, data_dir, MODELS, k, lam).select("dataset_id", "model", "feature", "coef")


def shard_coefficients(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Ridge and lasso coefficients of every shard before averaging."""
    with JobScope(spark) as job:
        train = job.keep(_train(spark, data_dir))
        return shard_fits(train, k, lam).select("dataset_id", "shard", "model", "feature", "coef")


def fit_bias_penalised(train: DataFrame, reg: float, penalty: str) -> DataFrame:
    """Mean-loss fit with a trailing 1.0 feature whose weight is penalised like the others.

    ``penalty`` is ``l2`` (``reg/2 ||w||^2``) or ``l1`` (``reg ||w||_1``).  The
    last coefficient (feature ``p + 1``) is the bias.
    """
    rows = append_bias(train).select("dataset_id", "label", "features")
    if penalty == "l2":
        return fit_keyed(rows, ["dataset_id"], DS, l2=reg, mean_loss=True)
    return fit_keyed(rows, ["dataset_id"], DS, l1=reg, mean_loss=True)


def fit_lbfgs_l2(spark: SparkSession, data_dir: str, reg: float = 1.0) -> DataFrame:
    """L2-penalised mean-loss fit per dense dataset with a penalised bias as weight ``p + 1``."""
    return fit_bias_penalised(_train(spark, data_dir), reg, "l2")


def fit_lbfgs_l1(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """L1-penalised mean-loss fit per dense dataset with a penalised bias; exact zeros."""
    return fit_bias_penalised(_train(spark, data_dir), reg, "l1")


# ---------------------------------------------------------------------------
# Gradient descent: one pass per step, every dataset advanced together.
# ---------------------------------------------------------------------------

MINIBATCH_SEED = 10000


def descend(train: DataFrame, batch_share: float | None = None, step: float = 0.1, reg: float = 1.0,
            max_iter: int = 1000, tol: float = 1e-3, keys: list[str] | None = None, key_types: str = DS,
            id_col: str = "obs_id"):
    """Run decaying-step descent per key group; returns ``(coefficients, history)`` DataFrames.

    With ``batch_share`` the rows of step ``t`` are those with
    ``u(10000 + t, id) < batch_share`` (a keyed, partition-independent batch).
    """
    spark = train.sparkSession
    keys = keys or ["dataset_id"]
    gr = group_rows(train, keys, keep=(id_col,))
    try:
        fits = descend_groups(gr, step=step, reg=reg, max_iter=max_iter, tol=tol, batch_share=batch_share,
                              batch_seed=MINIBATCH_SEED, id_col=id_col)
        coefs = coefficient_frame(spark, gr, fits, key_types, extra=True)
        hist = [(*gr.groups[g], t, float(v)) for g, f in sorted(fits.items())
                for t, v in enumerate(f.history, start=1)]
        history = spark.createDataFrame(hist, f"{key_types}, iteration int, loss double")
        return coefs, history
    finally:
        gr.unpersist()


def fit_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch descent on the mean loss + ``(1/2)||b||^2`` per dataset, step ``0.1/sqrt(t)``, early stop."""
    coefs, _ = descend(_train(spark, data_dir))
    return coefs


def fit_minibatch_gradient_descent(spark: SparkSession, data_dir: str, batch_share: float = 0.1) -> DataFrame:
    """As the full-batch descent, but step ``t`` uses the rows with ``u(10000 + t, obs_id) < 0.1``."""
    coefs, _ = descend(_train(spark, data_dir), batch_share=batch_share)
    return coefs


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective before every update of each dataset's full-batch descent (the first is ln 2)."""
    _, history = descend(_train(spark, data_dir))
    return history


def admm_trace(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0, max_iter: int = 1000) -> DataFrame:
    """Per-shard ADMM lasso history: residuals, tolerances, penalty and (every 10th) objective.

    Shards are the ``k`` shuffled shards of each dataset's clean training
    rows.  Output: ``dataset_id, shard, iteration, r_primal, r_dual,
    eps_primal, eps_dual, rho, objective, converged, coefs``.
    """
    from shardfit.operators.admm import admm_traces

    with JobScope(spark) as job:
        train = job.keep(_train(spark, data_dir))
        sh = shard_shuffled(train, ["dataset_id"], "obs_id", k)
        gr = group_rows(sh.select("dataset_id", "shard", "label", "features"), ["dataset_id", "shard"])
        try:
            trace = admm_traces(gr, lam, max_iter)
            keys = spark.createDataFrame([(*grp, i) for i, grp in enumerate(gr.groups)],
                                         "dataset_id bigint, shard int, gid int")
            out = trace.join(F.broadcast(keys), "gid").drop("gid")
            return job.finish(out.select("dataset_id", "shard", "iteration", "r_primal", "r_dual", "eps_primal",
                                         "eps_dual", "rho", "objective", "converged", "coefs"))
        finally:
            gr.unpersist()


RIDGE_PATH = (100.0, 10.0, 1.0, 0.1, 0.01)


def ridge_path_warm_start(spark: SparkSession, data_dir: str, lams=RIDGE_PATH) -> DataFrame:
    """Ridge penalty path per dataset, each fit warm-started from the previous penalty's optimum.

    Penalties are taken in the given order (heaviest first, so the first fit
    starts at zero next to its near-zero optimum); at each penalty all
    datasets advance together over training rows cached once.  The objective
    is the summed logistic loss plus ``(lam/2) |b|^2``, no intercept.  Each row
    also carries the Newton passes a cold start from zero needed -- every
    penalty fitted at once in one grouped run -- so the path's saving shows.
    Output: ``dataset_id, lam, iterations, cold_iterations, converged, coefs``.
    """
    with JobScope(spark) as job:
        train = job.keep(_train(spark, data_dir))
        gr = group_rows(train, ["dataset_id"])
        recs, prev = [], {}
        try:
            for lam in lams:
                probs = {g: Problem(p=gr.widths[g], n=gr.sizes[g], l2=float(lam), start=prev.get(g))
                         for g in range(len(gr.groups))}
                for g, f in fit_groups(gr.rows, probs, partitions=gr.partitions).items():
                    prev[g] = f.coef
                    recs.append((gr.groups[g][0], float(lam), int(f.iterations), bool(f.converged),
                                 [float(c) + 0.0 for c in f.coef]))
        finally:
            gr.unpersist()
        warm = spark.createDataFrame(recs, f"{DS}, lam double, iterations int, converged boolean, "
                                           "coefs array<double>")
        cold = (fit_shared(train, ["dataset_id"], lambda gr: [CellModel((*key, float(v)), [g], l2=v) for g, key in enumerate(gr.groups) for v in lams],
                           f"{DS}, lam double", extra=True)
                .select("dataset_id", "lam", F.col("iterations").alias("cold_iterations")).distinct())
        return job.finish(warm.join(cold, ["dataset_id", "lam"], "left")
                          .select("dataset_id", "lam", "iterations", "cold_iterations", "converged", "coefs"))
