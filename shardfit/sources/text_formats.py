"""Parsers for raw export lines: headerless CSV and LIBSVM.

Lines arrive as rows of a table (one row per line, with file name and line
number), so parsing is a projection: every rule below is a column expression
and runs inside the JVM, in parallel over any number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.columns import parse_number, split_part_of_file, trim_ws
from shardfit.sources.observations import dense_datasets, sparse_datasets

QUARANTINE_COLUMNS = ["line_id", "dataset_id", "file_name", "line_no", "reason"]


def _label_ok(value: F.Column) -> F.Column:
    return value.isNotNull() & value.isin(0.0, 1.0)


def parse_csv_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """All non-skipped CSV lines with ``label``, ``features`` and ``reason`` (NULL when valid).

    A trailing carriage return is dropped; empty lines and header lines (first
    field ``label`` in any case) are skipped.  Fields are split on commas and
    trimmed; the label must equal 0 or 1, and there must be exactly
    ``n_features`` finite numeric features.
    """
    dense = dense_datasets(datasets).withColumnRenamed("dataset_id", "_ds")
    text = F.regexp_replace("line", "\r$", "")
    df = lines.withColumn("_text", text)
    df = df.filter(F.col("_text") != "")
    fields = F.transform(F.split("_text", ",", -1), lambda f: trim_ws(f))
    df = df.withColumn("_fields", fields)
    df = df.filter(F.lower(F.col("_fields")[0]) != "label")
    df = df.join(dense, df.dataset_id == dense._ds, "left")
    label = parse_number(F.col("_fields")[0])
    feats = F.transform(F.slice("_fields", 2, F.greatest(F.size("_fields") - 1, F.lit(0))),
                        lambda f: parse_number(f))
    df = df.withColumn("label", label).withColumn("features", feats)
    reason = (F.when(F.col("_ds").isNull(), "unknown_dataset")
              .when(~_label_ok(F.col("label")), "label")
              .when(F.size("features") != F.col("n_features"), "width")
              .when(F.exists("features", lambda v: v.isNull()), "bad_value"))
    return df.select("line_id", "dataset_id", "file_name", "line_no",
                     split_part_of_file(F.col("file_name")).alias("split"),
                     "label", "features", reason.alias("reason"))


def read_labeled_csv(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    p = parse_csv_lines(lines, datasets).filter(F.col("reason").isNull())
    return p.select("line_id", "dataset_id", "split", "label", "features")


def csv_quarantine(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    return parse_csv_lines(lines, datasets).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_libsvm_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """All non-empty LIBSVM lines with ``label``, ``indices``, ``values`` and ``reason``.

    Text from ``#`` on is a comment.  Tokens are separated by runs of spaces
    or tabs; the label must equal 0 or 1 (``+1`` is 1), every other token is
    ``index:value`` with 1 <= index <= n_features, a finite value, and
    strictly ascending indices.
    """
    sparse = sparse_datasets(datasets).withColumnRenamed("dataset_id", "_ds")
    body = F.regexp_replace("line", "#.*$", "")
    tokens = F.filter(F.split(body, "[ \t\r]+", -1), lambda t: t != "")
    df = lines.withColumn("_tokens", tokens).filter(F.size("_tokens") > 0)
    df = df.join(sparse, df.dataset_id == sparse._ds, "left")
    pairs = F.slice("_tokens", 2, F.greatest(F.size("_tokens") - 1, F.lit(0)))
    idx = F.transform(pairs, lambda t: F.regexp_extract(t, r"^([0-9]+):", 1).try_cast("long"))
    val = F.transform(pairs, lambda t: parse_number(F.regexp_extract(t, r"^[0-9]+:(.*)$", 1)))
    df = (df.withColumn("label", parse_number(F.col("_tokens")[0]))
            .withColumn("_idx", idx).withColumn("values", val))
    n_idx = F.size("_idx")
    prev = F.slice("_idx", 1, F.greatest(n_idx - 1, F.lit(0)))
    nxt = F.slice("_idx", 2, F.greatest(n_idx - 1, F.lit(0)))
    ascending = F.forall(F.zip_with(nxt, prev, lambda a, b: a > b), lambda ok: ok)
    reason = (F.when(F.col("_ds").isNull(), "unknown_dataset")
              .when(~_label_ok(F.col("label")), "label")
              .when(F.exists("_idx", lambda i: i.isNull()), "pair")
              .when(F.exists("_idx", lambda i: (i < 1) | (i > F.col("n_features"))), "index")
              .when(F.exists("values", lambda v: v.isNull()), "value")
              .when(~ascending, "order"))
    return df.select("line_id", "dataset_id", "file_name", "line_no",
                     split_part_of_file(F.col("file_name")).alias("split"), "label",
                     F.transform("_idx", lambda i: i.cast("int")).alias("indices"), "values",
                     "n_features", reason.alias("reason"))


def read_libsvm(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    p = parse_libsvm_lines(lines, datasets).filter(F.col("reason").isNull())
    return p.select("line_id", "dataset_id", "split", "label", "indices", "values")


def libsvm_quarantine(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    return parse_libsvm_lines(lines, datasets).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def libsvm_line(label: str, features: str) -> F.Column:
    """Dense row as LIBSVM text: label 0/1, then ``j:v`` for every non-zero feature.

    Values are written in Spark's shortest round-trip decimal form, which
    parses back to exactly the same double.
    """
    pairs = F.transform(features, lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"),
                                                                          v.cast("string"))))
    kept = F.filter(pairs, lambda s: s.isNotNull())
    head = F.when(F.col(label) == 1.0, F.lit("1")).otherwise(F.lit("0"))
    return F.concat_ws(" ", F.array_prepend(kept, head))
