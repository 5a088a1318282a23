"""What can be said about models beyond their fit: chance, uncertainty, calibration and convergence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import dot, logistic_loss, sigmoid
from shardfit.operators.evaluate import placements, score
from shardfit.operators.fitting import CellModel, Problem, fit_cell_models, fit_groups, group_rows
from shardfit.operators.moments import logistic_moments
from shardfit.plans.common import load_clean, load_current_models
from shardfit.session import JobScope, table
from shardfit.sources.models import valid_models


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the ROC area of each dataset's current model really different from that of its other valid models?

    The paired test of DeLong, DeLong and Clarke-Pearson (1988), on the clean test rows: a row's placement is the share of
    the other class that it is ranked right against, and the difference of two areas is the mean difference of the placements of
    either class.  Models need two test rows of each class.
    Output: ``dataset_id, model_id, current_model_id, auc_diff, std_error, z`` (``z`` is NULL without any variance).
    """
    with JobScope(spark) as job:
        models = valid_models(table(spark, data_dir, "models"), table(spark, data_dir, "datasets"))
        scored = job.keep(score(load_clean(spark, data_dir, "test"), models.select("dataset_id", "model_id", "intercept", "coefs", "is_current"),
                                ["dataset_id"], intercept="intercept")
                          .select("dataset_id", "model_id", "is_current", "obs_id", "label", "score"))
        placed = job.keep(placements(scored, ["dataset_id", "model_id"]))
        current = placed.where("is_current").select("obs_id", F.col("model_id").alias("current_model_id"), F.col("placement").alias("_c"))
        d = F.col("placement") - F.col("_c")
        of = lambda label: F.when(F.col("label") == label, d)
        sums = placed.where("not is_current").join(current, "obs_id").groupBy("dataset_id", "model_id", "current_model_id").agg(
            F.avg(of(1.0)).alias("auc_diff"), F.var_samp(of(1.0)).alias("v1"), F.var_samp(of(0.0)).alias("v0"),
            F.count(of(1.0)).alias("n1"), F.count(of(0.0)).alias("n0"))
        error = F.sqrt(F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0"))
        return job.finish(sums.where("n1 >= 2 and n0 >= 2").withColumn("std_error", error).select(
            "dataset_id", "model_id", "current_model_id", "auc_diff", "std_error",
            F.try_divide("auc_diff", "std_error").alias("z")))


def coefficient_inference(spark: SparkSession, data_dir: str, lam: float = 1.0, width: float = 1.96) -> DataFrame:
    """Standard errors and intervals for each weight of the global ridge model.

    The errors come from the inverse of the penalised Hessian at the optimum, one distributed pass after the fit.
    Output: ``dataset_id, feature, coef, std_error, lower, upper``.
    """
    gr = group_rows(load_clean(spark, data_dir, "train"), ["dataset_id"])
    try:
        fits = fit_groups(gr.rows, {g: Problem(p=gr.widths[g], n=gr.sizes[g], l2=lam) for g in range(len(gr.groups))}, partitions=gr.partitions)
        at = logistic_moments(gr.rows, {g: (f.coef, 0.0) for g, f in fits.items()}, partitions=gr.partitions)
    finally:
        gr.unpersist()
    rows = []
    for g, f in sorted(fits.items()):
        errors = np.sqrt(np.diag(np.linalg.inv(at[g].hess + lam * np.eye(len(f.coef)))))
        rows += [(gr.groups[g][0], j, float(b) + 0.0, float(e), float(b - width * e), float(b + width * e))
                 for j, (b, e) in enumerate(zip(f.coef, errors), start=1)]
    return spark.createDataFrame(rows, "dataset_id bigint, feature int, coef double, std_error double, lower double, upper double")


def fit_convergence_report(spark: SparkSession, data_dir: str, lam: float = 1.0, max_iter: dict[str, int] | None = None,
                           eps_abs: float = 1e-6, eps_rel: float = 1e-6) -> DataFrame:
    """Global ridge and lasso fits under the caller's caps and tolerances, and whether each converged.

    ``max_iter`` caps the steps of either model (default: 100 for ridge, 1000 for lasso).  A fit that its cap ends is reported
    as not converged, with the objective of the best weights that it reached.
    Output: ``dataset_id, model, n_rows, iterations, converged, objective``.
    """
    caps = {"ridge": 100, "lasso": 1000} | (max_iter or {})
    gr = group_rows(load_clean(spark, data_dir, "train"), ["dataset_id"])
    try:
        found = []
        for model, penalty in (("ridge", {"l2": lam}), ("lasso", {"l1": lam})):
            models = [CellModel((*key, model), [g], **penalty) for g, key in enumerate(gr.groups)]
            fits = fit_cell_models(gr, models, max_iter=caps[model], tol=(eps_abs, eps_rel))
            found += [(g, *m.key, gr.sizes[g], f.iterations, f.converged, [float(b) for b in f.coef],
                       lam * float(f.coef @ f.coef / 2 if model == "ridge" else np.abs(f.coef).sum())) for g, (m, f) in enumerate(zip(models, fits))]
        report = F.broadcast(spark.createDataFrame(found, "gid int, dataset_id bigint, model string, n_rows bigint, iterations int, "
                                                          "converged boolean, coefs array<double>, penalty double"))
        loss = gr.rows.join(report.select("gid", "model", "coefs"), "gid").groupBy("gid", "model").agg(
            F.sum(logistic_loss(dot("features", "coefs"), F.col("label"))).alias("loss"))
        with JobScope(spark) as job:
            return job.finish(loss.join(report, ["gid", "model"]).select(
                "dataset_id", "model", "n_rows", "iterations", "converged", (F.col("loss") + F.col("penalty")).alias("objective")))
    finally:
        gr.unpersist()


def probability_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Predicted probabilities of each current model against observed label rates, in equally wide bands.

    Output: ``dataset_id, model_id, band, n_rows, mean_probability, observed_rate``, for bands that have test rows.
    """
    scored = score(load_clean(spark, data_dir, "test"), load_current_models(spark, data_dir), ["dataset_id"], intercept="intercept")
    p = scored.select("dataset_id", "model_id", "label", sigmoid(F.col("score")).alias("p"))
    band = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int")
    return p.groupBy("dataset_id", "model_id", band.alias("band")).agg(
        F.count("*").alias("n_rows"), F.avg("p").alias("mean_probability"), F.avg("label").alias("observed_rate"))
