"""Loading export files by path, and test lines that leak from training files.  All lines are made up for the test."""

import os

from shardfit.plans import exports
from shardfit.sources.sinks import read_published

FILES = {
    ("csv", 1, "exports/a/train-0.csv"): "label,x1,x2\n1,0.5,2\r\n0,1,1\n0,1,1\n\n2,1,1\n1,,3\n",
    ("csv", 1, "exports/a/test-0.csv"): " 1 , 0.50 , 2.0 \n0,0.5,2\n1,9,9\r\n\r\n",
    ("csv", 9, "exports/gone/test-0.csv"): "1,1\nlabel,x\n",
    ("libsvm", 2, "svm/b/train-0.svm"): "1 1:1 3:0.5\n0 2:1 # note\n# only a note\n0 0:1\n",
    ("libsvm", 2, "svm/b/test-1 b.svm"): "0 1:1.0 2:-0 3:.5\n0 2:1\n1 4:1\nx 1:1\n1 1:1\r2:1\n",
}
DATASETS = [(1, "dense", 2), (2, "sparse", 4)]
REPORT = {
    (1, "exports/a/train-0.csv", "csv"): (3, 1, 2, 2), (1, "exports/a/test-0.csv", "csv"): (3, 2, 0, 1),
    (9, "exports/gone/test-0.csv", "csv"): (0, 0, 1, 1), (2, "svm/b/train-0.svm", "libsvm"): (2, 1, 1, 1),
    (2, "svm/b/test-1 b.svm", "libsvm"): (4, 2, 1, 0),
}


def _datasets(spark):
    return spark.createDataFrame(DATASETS, "dataset_id long, layout string, n_features int")


def test_files_are_loaded_by_path(spark, out_dir):
    for (kind, dataset, name), text in FILES.items():
        folder = os.path.join(out_dir, "in", f"format={kind}", f"dataset_id={dataset}", f"file_name={name.replace('/', '%2F')}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w", newline="") as f:
            f.write(text)
    got = exports.load_export_files(spark, os.path.join(out_dir, "in"), _datasets(spark), output_root=os.path.join(out_dir, "out")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == REPORT
    rows = lambda name: read_published(spark, os.path.join(out_dir, "out"), name).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in rows("export_quarantine")) == [
        ("exports/a/train-0.csv", 6, "label"), ("exports/a/train-0.csv", 7, "bad_value"), ("exports/gone/test-0.csv", 1, "unknown_dataset"),
        ("svm/b/test-1 b.svm", 4, "label"), ("svm/b/train-0.svm", 4, "index")]
    assert sorted((r.split, r.line_no, r.label, r.features) for r in rows("export_dense_rows"))[:2] == [("test", 1, 1.0, [0.5, 2.0]), ("test", 2, 0.0, [0.5, 2.0])]
    assert len(rows("export_dense_rows")) == len(rows("export_sparse_rows")) == 6


def test_leaks_are_found_as_numbers(spark, out_dir):
    for kind in ("csv", "libsvm"):
        lines = [(i * 100 + n, dataset, name, n, line) for i, ((k, dataset, name), text) in enumerate(FILES.items()) if k == kind
                 for n, line in enumerate(text.split("\n")[:-1], 1)]
        spark.createDataFrame(lines, "line_id long, dataset_id long, file_name string, line_no long, line string").write.parquet(f"{out_dir}/{kind}_lines.parquet")
    _datasets(spark).write.parquet(f"{out_dir}/datasets.parquet")
    got = exports.split_leakage_check(spark, out_dir, output_root=out_dir).collect()
    assert {tuple(r) for r in got} == {(1, 3, 2, 1), (2, 4, 2, 1)}
    leaked = read_published(spark, out_dir, "leaked_test_lines").collect()
    assert sorted((r.file_name, r.line_no) for r in leaked) == [
        ("exports/a/test-0.csv", 1), ("exports/a/test-0.csv", 2), ("svm/b/test-1 b.svm", 1), ("svm/b/test-1 b.svm", 2)]
