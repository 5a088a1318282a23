"""Backtests: models trained on what was known at a date, judged on what came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators.evaluate import ranking_metrics, score
from shardfit.operators.fitting import CellModel
from shardfit.plans.common import as_arrays, fit_shared, load_clean
from shardfit.session import JobScope, work_dir
from shardfit.sources.sinks import publish


def utc_month(time: str | F.Column) -> F.Column:
    """Months since year 0 of a timestamp's UTC calendar month, in any session time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month: str) -> F.Column:
    """The first instant of a month numbered by ``utc_month``."""
    day = F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def monthly_backtest(spark: SparkSession, data_dir: str, lam: float = 1.0, output_root: str | None = None) -> DataFrame:
    """For each dataset and month: how well does a ridge model of all that was known before predict the month's rows?

    A row is known from the later of its observation and its arrival.  The rows that became known in one month are a
    cell, cached once, and each month's model learns from all earlier cells.  Models have no intercept.  The stored split
    plays no part.  Publishes ``monthly_backtest``.
    Output: ``dataset_id, month_start, n_train, n_test, accuracy, auc``.
    """
    with JobScope(spark) as job:
        rows = job.keep(load_clean(spark, data_dir).select(
            "dataset_id", "label", "features", utc_month("observed_at").alias("month"),
            utc_month(F.greatest("observed_at", "loaded_at")).alias("known")))
        tested = {(r.dataset_id, r.month) for r in rows.select("dataset_id", "month").distinct().collect()}  # datasets x months
        n_train: list[tuple] = []

        def models(gr) -> list[CellModel]:
            out = []
            for dataset, month in sorted(tested):
                cells = [g for g, (d, known) in enumerate(gr.groups) if d == dataset and known < month]
                if cells:
                    out.append(CellModel((dataset, month), cells, l2=lam))
                    n_train.append((dataset, month, sum(gr.sizes[g] for g in cells)))
            return out

        keys = ["dataset_id", "month"]
        coefs = fit_shared(rows, ["dataset_id", "known"], models, "dataset_id bigint, month int")
        metrics = ranking_metrics(score(rows, as_arrays(coefs, keys), keys), keys)
        sizes = F.broadcast(spark.createDataFrame(n_train, "dataset_id bigint, month int, n_train bigint"))
        out = job.finish(metrics.join(sizes, keys).select("dataset_id", month_start("month").alias("month_start"), "n_train", "n_test",
                                                          "accuracy", "auc"))
    publish(out, output_root or f"{work_dir(spark)}/tables", "monthly_backtest")
    return out
