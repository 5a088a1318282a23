"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, written as Parquet and read again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shardfit.llm import queries
from shardfit.session import run_id, table, work_dir

# Python gets documents in batches of rows, 10,000 unless told otherwise.  Both sides hold several copies of a batch, so the
# batches of texts, which may be long, are bounded by their size too.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def _bound_batches(spark: SparkSession) -> bool:
    """Bounds the batches by size unless the session has a bound of its own; whether it had none."""
    free = spark.conf.get(BATCH_SETTING, None) is None
    if free:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return free


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage for use on its own, too.  Its result is computed later, so the bound stays in the session."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _bound_batches(spark)
        return stage(spark, docs, sf_dir)

    return bounded


STAGES = [(name, _in_small_batches(stage)) for name, stage in [
    ("quality", queries.keep_good_documents),
    ("language", queries.keep_known_languages),
    ("near duplicates", queries.keep_one_of_each_class),
    ("mixing", queries.mix_documents),
    ("packing", queries.pack_mixed_documents),
]]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the placed pieces of the last one."""
    bounded_here = _bound_batches(spark)
    try:
        return _run_stages(spark, sf_dir)
    finally:
        if bounded_here:
            spark.conf.unset(BATCH_SETTING)


def _run_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = f"{work_dir(spark)}/corpus-{run_id()}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
