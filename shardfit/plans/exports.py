"""Jobs that start from raw export lines (headerless CSV and LIBSVM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform, sigmoid, vector_key
from shardfit.operators.evaluate import roc_auc
from shardfit.operators.fitting import PARTITION_BYTES
from shardfit.operators.sparse import fit_sparse_logistic, lbfgs_l2_groups, sparse_margin
from shardfit.plans.common import average_coefficients, evaluate_models
from shardfit.plans.fits import shard_fits
from shardfit.session import JobScope, join_small, table, work_dir
from shardfit.sources import text_formats as tf
from shardfit.sources.files import export_folder_lines
from shardfit.sources.sinks import publish


def _root(spark, output_root):
    return output_root or f"{work_dir(spark)}/tables"


def read_labeled_csv(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Parse CSV export lines; publish parsed rows and a quarantine of malformed lines.

    Returns ``line_id, dataset_id, split, label, features``.
    """
    with JobScope(spark) as job:
        parsed = job.keep(tf.parse_csv_lines(table(spark, data_dir, "csv_lines"), table(spark, data_dir, "datasets")))
        good = parsed.filter(F.col("reason").isNull()).select("line_id", "dataset_id", "split", "label", "features")
        bad = parsed.filter(F.col("reason").isNotNull()).select(*tf.QUARANTINE_COLUMNS)
        root = _root(spark, output_root)
        publish(bad, root, "csv_quarantine")
        return spark.read.parquet(publish(good, root, "csv_rows"))


def read_libsvm(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Parse LIBSVM export lines; publish parsed rows and a quarantine of malformed lines.

    Returns ``line_id, dataset_id, split, label, indices, values``.
    """
    with JobScope(spark) as job:
        parsed = job.keep(tf.parse_libsvm_lines(table(spark, data_dir, "libsvm_lines"),
                                                table(spark, data_dir, "datasets")))
        good = parsed.filter(F.col("reason").isNull()).select("line_id", "dataset_id", "split", "label", "indices",
                                                              "values")
        bad = parsed.filter(F.col("reason").isNotNull()).select(*tf.QUARANTINE_COLUMNS)
        root = _root(spark, output_root)
        publish(bad, root, "libsvm_quarantine")
        return spark.read.parquet(publish(good, root, "libsvm_rows"))


def _libsvm_rows(spark, data_dir):
    return tf.parse_libsvm_lines(table(spark, data_dir, "libsvm_lines"), table(spark, data_dir, "datasets")).filter(
        F.col("reason").isNull())


def libsvm_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sparse dataset: parsed rows by split, positives, highest index used, declared width, non-zeros."""
    r = _libsvm_rows(spark, data_dir)
    return (r.groupBy("dataset_id")
            .agg(F.count("*").alias("n_rows"),
                 F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
                 F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
                 F.sum((F.col("label") == 1.0).cast("long")).alias("n_positive"),
                 F.max(F.array_max("indices")).cast("int").alias("max_index"),
                 F.first("n_features").cast("int").alias("declared_width"),
                 F.avg(F.size("indices")).alias("mean_nnz"),
                 F.max(F.size("indices")).cast("int").alias("max_nnz")))


def csv_sharded_ridge_lasso_eval(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 1.0,
                                 output_root: str | None = None) -> DataFrame:
    """From CSV exports: ridge and lasso per shuffled shard, averaged, evaluated on the test files.

    Publishes the averaged coefficients, the metrics and a quarantine of malformed lines.  Output:
    ``dataset_id, model, n_train, n_test, accuracy, auc``.
    """
    with JobScope(spark) as job:
        parsed = job.keep(tf.parse_csv_lines(table(spark, data_dir, "csv_lines"), table(spark, data_dir, "datasets")))
        root = _root(spark, output_root)
        publish(parsed.filter(F.col("reason").isNotNull()).select(*tf.QUARANTINE_COLUMNS), root, "csv_quarantine")
        good = parsed.filter(F.col("reason").isNull()).select("line_id", "dataset_id", "split", "label", "features")
        train = good.filter(F.col("split") == "train")
        test = good.filter(F.col("split") == "test")
        per_shard = shard_fits(train, k, lam, id_col="line_id")
        model = average_coefficients(per_shard, ["dataset_id", "model"])
        publish(model, root, "csv_sharded_coefficients")
        n_train = train.groupBy("dataset_id").agg(F.count("*").alias("n_train"))
        metrics = evaluate_models(test, model, ["dataset_id"], ["model"]).join(n_train, "dataset_id")
        out = job.finish(metrics.select("dataset_id", "model", "n_train", "n_test", "accuracy", "auc"))
        publish(out, root, "csv_sharded_metrics")
        return out


def _sparse_fit_per_dataset(spark, rows: DataFrame, reg: float, l1: bool, max_iter: int, tol: float):
    """One Spark ML fit per sparse dataset (the registry fixes how many there are)."""
    widths = {r.dataset_id: r.n_features for r in
              rows.select("dataset_id", "n_features").distinct().collect()}
    fits = {}
    for ds, p in sorted(widths.items()):
        fits[ds] = (p, fit_sparse_logistic(rows.filter(F.col("dataset_id") == ds), p, reg, l1, max_iter, tol))
    return fits


def _l2_per_dataset(spark, rows: DataFrame, reg: float, max_iter: int, tol: float):
    """All sparse datasets fitted together by L-BFGS on the unscaled L2 problem.

    Rows are cached in partitions of a bounded volume, so the tasks of a pass grow with the data.
    """
    stats = rows.groupBy("dataset_id", "n_features").agg(F.sum(F.size("indices") * 12 + 16).alias("volume")).collect()
    widths = {r.dataset_id: r.n_features for r in stats}
    order = sorted(widths)
    ids = spark.createDataFrame([(ds, i) for i, ds in enumerate(order)], "dataset_id bigint, gid int")
    parts = max(1, len(order), -(-sum(r.volume for r in stats) // PARTITION_BYTES))
    tagged = join_small(rows, ids, "dataset_id", small_rows=len(order)).select(
        "gid", "label", "indices", "values").repartition(parts)
    tagged = tagged.persist()
    try:
        fits = lbfgs_l2_groups(tagged, {i: widths[ds] for i, ds in enumerate(order)}, reg, max_iter=max_iter, tol=tol)
    finally:
        tagged.unpersist()
    return {ds: (widths[ds], fits[i]) for i, ds in enumerate(order)}


def _weights_frame(spark, fits):
    return spark.createDataFrame([(ds, [float(v) + 0.0 for v in f.weights]) for ds, (p, f) in fits.items()],
                                 "dataset_id bigint, w array<double>")


def _sparse_auc(test: DataFrame, weights: DataFrame) -> DataFrame:
    scored = test.join(F.broadcast(weights), "dataset_id").withColumn("score", sigmoid(sparse_margin("w")))
    return roc_auc(scored, ["dataset_id"])


def libsvm_lbfgs_l2_eval(spark: SparkSession, data_dir: str, reg: float = 1.0, output_root: str | None = None
                         ) -> DataFrame:
    """From LIBSVM exports: L2 fit with a penalised bias on the train files, ROC area on the test files.

    Both files use the dataset's declared width, so weights line up even when
    the test file never uses the last index.  Publishes the weights (bias
    last).  Output: ``dataset_id, n_train, n_test, auc``.
    """
    with JobScope(spark) as job:
        rows = job.keep(_libsvm_rows(spark, data_dir))
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        fits = _l2_per_dataset(spark, train, reg, 200, 1e-12)
        weights = _weights_frame(spark, fits)
        publish(weights, _root(spark, output_root), "libsvm_l2_weights")
        n_train = train.groupBy("dataset_id").agg(F.count("*").alias("n_train"))
        auc = _sparse_auc(test, weights).join(n_train, "dataset_id")
        return job.finish(auc.select("dataset_id", "n_train", "n_test", "auc"))


def libsvm_holdout_l1_eval(spark: SparkSession, data_dir: str, reg: float = 0.1, output_root: str | None = None
                           ) -> DataFrame:
    """From pooled LIBSVM lines: seeded 60/40 split, L1 fit with a penalised bias, held-out ROC area.

    Output: ``dataset_id, n_train, n_test, n_nonzero, auc``.
    """
    with JobScope(spark) as job:
        rows = job.keep(_libsvm_rows(spark, data_dir).withColumn(
            "part", F.when(keyed_uniform(11, "line_id") < 0.6, "train").otherwise("test")))
        train = rows.filter(F.col("part") == "train")
        test = rows.filter(F.col("part") == "test")
        fits = _sparse_fit_per_dataset(spark, train, reg, True, 500, 1e-10)
        weights = _weights_frame(spark, fits)
        publish(weights, _root(spark, output_root), "libsvm_l1_weights")
        nnz = spark.createDataFrame([(ds, int((f.weights[:-1] != 0).sum())) for ds, (p, f) in fits.items()],
                                    "dataset_id bigint, n_nonzero int")
        n_train = train.groupBy("dataset_id").agg(F.count("*").alias("n_train"))
        auc = _sparse_auc(test, weights).join(n_train, "dataset_id").join(nnz, "dataset_id")
        return job.finish(auc.select("dataset_id", "n_train", "n_test", "n_nonzero", "auc"))


def lbfgs_loss_history(spark: SparkSession, data_dir: str, reg: float = 1.0, max_iter: int = 20,
                       tol: float = 1e-4) -> DataFrame:
    """Objective at each iteration of the capped quasi-Newton L2 fit with bias on LIBSVM train files.

    L-BFGS on the unscaled problem, from zero (objective ln 2), keeping 10
    corrections; it stops after ``max_iter`` iterations or once the relative
    decrease falls below ``tol``.
    """
    with JobScope(spark) as job:
        train = job.keep(_libsvm_rows(spark, data_dir).filter(F.col("split") == "train"))
        fits = _l2_per_dataset(spark, train, reg, max_iter, tol)
        rows = [(ds, i, float(v)) for ds, (p, f) in fits.items() for i, v in enumerate(f.objective_history)]
        return spark.createDataFrame(rows, "dataset_id bigint, iteration int, objective double")


def load_export_files(spark: SparkSession, folder: str, datasets: DataFrame, output_root: str | None = None) -> DataFrame:
    """Loads a folder of CSV and LIBSVM exports (laid out as for ``export_folder_lines``) and reports on each file.

    Publishes accepted lines as ``export_dense_rows`` and ``export_sparse_rows``, and rejected ones with file name, line
    number and reason as ``export_quarantine``.  ``datasets`` says how wide each dataset's rows are.
    Output: ``dataset_id, file_name, format, n_rows, n_positive, n_rejected, n_skipped``; header lines and lines without
    content are skipped.
    """
    root = _root(spark, output_root)
    with JobScope(spark) as job:
        lines = job.keep(export_folder_lines(spark, folder))
        dense = job.keep(tf.parse_csv_lines(lines.where("format = 'csv'"), datasets))
        sparse = job.keep(tf.parse_libsvm_lines(lines.where("format = 'libsvm'"), datasets))
        where = ["dataset_id", "split", "file_name", "line_no", "label"]
        publish(dense.where("reason is null").select(*where, "features"), root, "export_dense_rows")
        publish(sparse.where("reason is null").select(*where, "indices", "values"), root, "export_sparse_rows")
        columns = ["dataset_id", "file_name", "format", "line_no", "label", "reason"]
        parsed = dense.withColumn("format", F.lit("csv")).select(columns).unionByName(sparse.withColumn("format", F.lit("libsvm")).select(columns))
        publish(parsed.where("reason is not null").drop("label"), root, "export_quarantine")
        file = ["dataset_id", "file_name", "format"]
        counts = parsed.groupBy(file).agg(F.count_if(F.col("reason").isNull()).alias("n_rows"),
                                          F.count_if(F.col("reason").isNull() & (F.col("label") == 1.0)).alias("n_positive"),
                                          F.count("reason").alias("n_rejected"))
        every = lines.groupBy(file).agg(F.count("*").alias("n_lines")).join(counts, file, "left").fillna(0, ["n_rows", "n_positive", "n_rejected"])
        return job.finish(every.select(*file, "n_rows", "n_positive", "n_rejected",
                                       (F.col("n_lines") - F.col("n_rows") - F.col("n_rejected")).alias("n_skipped")))


def split_leakage_check(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """How many test lines of each dataset's exports have the features of one of its training lines?

    Such lines flatter held-out metrics.  Vectors are compared as numbers, and labels play no part, except that a leaked line
    conflicts when a matching training line has the other label.  Publishes the leaked lines as ``leaked_test_lines``.
    Output: ``dataset_id, n_test, n_leaked, n_conflicting``.
    """
    with JobScope(spark) as job:
        datasets = table(spark, data_dir, "datasets")
        dense = tf.parse_csv_lines(table(spark, data_dir, "csv_lines"), datasets).withColumn("indices", F.sequence(F.lit(1), F.size("features")))
        parts = [(dense, "features"), (tf.parse_libsvm_lines(table(spark, data_dir, "libsvm_lines"), datasets), "values")]
        where = ["dataset_id", "split", "file_name", "line_no", "label"]
        dense, sparse = (p.where("reason is null").select(*where, vector_key(F.col("indices"), F.col(v)).alias("key")) for p, v in parts)
        lines = job.keep(dense.unionByName(sparse))
        known = lines.where("split = 'train'").groupBy("dataset_id", "key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        tested = job.keep(lines.where("split = 'test'").join(known, ["dataset_id", "key"], "left").select(
            *where, F.col("low").isNotNull().alias("leaked"), ((F.col("low") != F.col("label")) | (F.col("high") != F.col("label"))).alias("conflicting")))
        publish(tested.where("leaked").drop("leaked", "split"), _root(spark, output_root), "leaked_test_lines")
        return job.finish(tested.groupBy("dataset_id").agg(F.count("*").alias("n_test"), F.count_if("leaked").alias("n_leaked"),
                                                           F.count_if("conflicting").alias("n_conflicting")))
