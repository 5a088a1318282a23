"""Jobs on export lines: files read by path, the quarantine, and the optimality of the sparse fits."""

import numpy as np
import pytest

from shardfit.functions.columns import keyed_uniform
from shardfit.plans import exports
from shardfit.session import table
from shardfit.sources import text_formats as tf
from shardfit.sources.files import export_lines
from shardfit.sources.sinks import read_published


def test_lines_of_files_keep_their_numbers_over_blocks(spark, out_dir):
    # Made-up CSV files; the second is cut into many blocks.
    texts = {"train-0.csv": ["label,x1,x2", "1,0.5,2", "", "0,x,1"], "test-0.csv": [f"{i % 2},{i},{i / 4}" for i in range(500)]}
    for name, lines in texts.items():
        with open(f"{out_dir}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = export_lines(spark, out_dir, 1)
        rows = lines.collect()
        datasets = spark.createDataFrame([(1, "a", "dense", 2)], "dataset_id bigint, name string, layout string, n_features int")
        good, bad = tf.read_labeled_csv(lines, datasets).collect(), tf.csv_quarantine(lines, datasets).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.line_id for r in rows}) == len(rows) == 504
    for r in rows:
        assert texts[r.file_name.rsplit("/", 1)[1]][r.line_no - 1] == r.line
    assert len(good) == 501 and sum(r.split == "train" for r in good) == 1
    assert [(r.file_name.rsplit("/", 1)[1], r.line_no, r.reason) for r in bad] == [("train-0.csv", 4, "bad_value")]


def test_csv_evaluation_publishes_malformed_lines(spark, sf0001, out_dir):
    got = exports.csv_sharded_ridge_lasso_eval(spark, sf0001, output_root=out_dir).toPandas()
    bad = read_published(spark, out_dir, "csv_quarantine").toPandas()
    want = tf.csv_quarantine(table(spark, sf0001, "csv_lines"), table(spark, sf0001, "datasets")).toPandas()
    assert set(bad.line_id) == set(want.line_id) and bad[["file_name", "line_no", "reason"]].notna().all().all()
    assert set(got.model) == {"ridge", "lasso"} and got.auc.between(0, 1).all() and got.accuracy.between(0, 1).all()


@pytest.fixture(scope="module")
def sparse_tables(spark, tmp_path_factory):
    """Made-up sparse lines whose label depends on two of six features."""
    d = str(tmp_path_factory.mktemp("sparse"))
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 6)).round(3) * (rng.random((600, 6)) < 0.6)
    y = (2 * x[:, 0] - 3 * x[:, 3] + rng.normal(size=600) > 0).astype(int)
    lines = [(i, 7, f"svm/s/{'train' if i < 400 else 'test'}-0.svm", i + 1,
              " ".join([str(y[i])] + [f"{j + 1}:{v}" for j, v in enumerate(x[i]) if v])) for i in range(600)]
    spark.createDataFrame(lines, "line_id bigint, dataset_id bigint, file_name string, line_no bigint, line string").write.parquet(f"{d}/libsvm_lines.parquet")
    spark.createDataFrame([(7, "s", "sparse", 6)], "dataset_id bigint, name string, layout string, n_features int").write.parquet(f"{d}/datasets.parquet")
    return d, np.hstack([x, np.ones((600, 1))]), y


def _mean_gradient(x, y, w):
    return x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(y)


def test_sparse_ridge_fit_is_optimal(spark, sparse_tables, out_dir):
    d, x, y = sparse_tables
    got = exports.libsvm_lbfgs_l2_eval(spark, d, reg=0.01, output_root=out_dir).first()
    w = np.array(read_published(spark, out_dir, "libsvm_l2_weights").first().w)
    assert np.abs(_mean_gradient(x[:400], y[:400], w) + 0.01 * w).max() < 1e-5
    s, t = x[400:] @ w, y[400:] == 1
    pairs = s[t][:, None] - s[~t][None, :]
    assert (got.n_train, got.n_test) == (400, 200)
    assert abs(got.auc - ((pairs > 0).mean() + (pairs == 0).mean() / 2)) < 1e-9


def test_sparse_lasso_fit_is_optimal_and_keeps_some_features(spark, sparse_tables, out_dir):
    d, x, y = sparse_tables
    got = exports.libsvm_holdout_l1_eval(spark, d, reg=0.05, output_root=out_dir).first()
    w = np.array(read_published(spark, out_dir, "libsvm_l1_weights").first().w)
    ids = [r.line_id for r in table(spark, d, "libsvm_lines").where(keyed_uniform(11, "line_id") < 0.6).select("line_id").collect()]
    g = _mean_gradient(x[ids], y[ids], w)
    on = w != 0
    assert 0 < got.n_nonzero == on[:-1].sum() < 6 and got.auc > 0.8
    assert np.abs(g[on] + 0.05 * np.sign(w[on])).max() < 1e-4 and np.abs(g[~on]).max() <= 0.05 + 1e-4


def test_loss_history_never_rises_from_ln_2(spark, sparse_tables):
    h = exports.lbfgs_loss_history(spark, sparse_tables[0]).toPandas().sort_values("iteration")
    assert abs(h.objective.iloc[0] - np.log(2)) < 1e-12 and (h.objective.diff().dropna() <= 0).all() and len(h) <= 21
