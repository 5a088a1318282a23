"""Export files read by path, as the rows of lines that the parsers of ``text_formats`` take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _numbered(lines: DataFrame, *columns: str) -> DataFrame:
    """Adds ``line_no``, from 1 in each file, by adding the lines of the file's earlier blocks.

    Takes ``path``, ``block`` and an increasing ``line_id``.  Large files are read in blocks by many tasks.
    """
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return lines.join(blocks, ["path", "block"]).select(
        "line_id", *columns, (F.col("line_id") - F.col("first") + F.col("before") + 1).alias("line_no"), F.col("value").alias("line"))


def _text(reader, path: str | list[str], *columns) -> DataFrame:
    # Only line feeds separate lines; the parsers drop a carriage return before one.
    return reader.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"), *columns)


def export_lines(spark: SparkSession, path: str | list[str], dataset_id: int) -> DataFrame:
    """``line_id, dataset_id, file_name, line_no, line`` of all lines of text files.

    ``path`` may be a file, a folder, a pattern or a list of them; compressed files are read too.
    ``line_id`` is unique, and the same for the same files and reader settings.
    """
    lines = _text(spark.read, path, F.lit(dataset_id).cast("long").alias("dataset_id"), F.col("_metadata.file_path").alias("file_name"))
    return _numbered(lines, "dataset_id", "file_name")


def export_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """As ``export_lines``, with ``format``, for a folder of exports of many datasets.

    Its files lie in ``format=<csv or libsvm>/dataset_id=<id>/file_name=<name>/``, one in each.
    """
    reader = spark.read.schema("value string, format string, dataset_id long, file_name string")
    return _numbered(_text(reader, folder, "format", "dataset_id", "file_name"), "format", "dataset_id", "file_name")
