"""Shards and order buckets without single-task windows.

A window ``partitionBy(key).orderBy(x)`` sends every row of a key to one
task, and one key may hold a third of the data.  Instead rows are cut into
order-preserving *buckets*.  Bucket totals tell in which buckets a key's shards
end, and only the ids in those are sorted, for the exact first row of each
shard.  A row then finds its shard by comparing itself with these few rows,
so rows with their features are never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform
from shardfit.session import ensure_checkpoint_dir


def _bounds(df: DataFrame, keys: list[str], col: str, n: int, accuracy: int) -> DataFrame:
    pct = [i / n for i in range(1, n)]
    return df.groupBy(*keys).agg(F.percentile_approx(F.col(col).cast("double"), pct, accuracy).alias("_b"))


def order_buckets(df: DataFrame, keys: list[str], col: str, coarse: int = 32, fine: int = 32,
                  accuracy: int = 10000, name: str = "bucket") -> DataFrame:
    """Adds ``name``: a bucket index in ``[0, coarse*fine)``, non-decreasing in ``col`` per key.

    Equal values always share a bucket.  Coarse bounds are per-key quantiles;
    fine bounds are quantiles within each coarse bucket, so buckets hold
    about ``1/(coarse*fine)`` of a key's rows each.  The bound tables have one
    row per key (and coarse bucket); keys are datasets, models or shards,
    whose number is fixed by the registry and the job's parameters, so they
    are broadcast.
    """
    x = F.col(col).cast("double")
    b1 = F.broadcast(_bounds(df, keys, col, coarse, accuracy))
    d1 = df.join(b1, keys, "left").withColumn("_c", F.size(F.filter("_b", lambda b: b < x))).drop("_b")
    b2 = F.broadcast(_bounds(d1, keys + ["_c"], col, fine, accuracy))
    d2 = d1.join(b2, keys + ["_c"], "left")
    fine_idx = F.size(F.filter("_b", lambda b: b < x))
    return d2.withColumn(name, (F.col("_c") * F.lit(fine) + fine_idx).cast("int")).drop("_b", "_c")


UNIFORM_BUCKETS = 65_536
SHUFFLE_SEED = 7


def shard_columns(rows: DataFrame, keys: list[str], id_col: str, counts: dict[str, int], seed: int | None = SHUFFLE_SEED) -> DataFrame:
    """Adds, for each name and ``K`` in ``counts``, the shard of each row among ``K`` near-equal ones of its key.

    Rows are ordered by ``(u(seed, id), id)``, or by id without a seed; a shard has ``n div K`` rows, and the last one the
    rest too.  Keys with fewer rows than the largest ``K`` are dropped.  Keys are datasets, few enough to broadcast a row of each.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    place = F.struct(F.lit(0.0).alias("u") if seed is None else keyed_uniform(seed, id_col).alias("u"), F.col(id_col).alias("id"))
    ids = rows.select(*keys, place.alias("_at")).checkpoint()
    if seed is None:
        ids = order_buckets(ids.withColumn("_id", F.col("_at.id")), keys, "_id", name="_bk")
    else:
        ids = ids.withColumn("_bk", F.floor(F.col("_at.u") * UNIFORM_BUCKETS))
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (ids.groupBy(*keys, "_bk").agg(F.count("*").alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    sizes = buckets.groupBy(*keys).agg(F.sum("_rows").alias("_n")).where(F.col("_n") >= max(counts.values()))
    starts = [F.struct(F.lit(name).alias("name"), (s * F.floor(F.col("_n") / k)).alias("rank"))
              for name, k in counts.items() for s in range(1, k)]
    if starts:
        cuts = sizes.select(*keys, F.explode(F.array(*starts)).alias("_c")).select(*keys, "_c.name", "_c.rank")
        inside = (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_rows"))
        cuts = buckets.join(F.broadcast(cuts), keys).where(inside).select(*keys, "_bk", "name", (F.col("rank") - F.col("_before")).alias("_r")).checkpoint()
        within = Window.partitionBy(*keys, "_bk").orderBy("_at")
        ranked = (ids.join(F.broadcast(cuts.select(*keys, "_bk").distinct()), [*keys, "_bk"])
                  .select(*keys, "_bk", "_at", (F.row_number().over(within) - 1).cast("long").alias("_r")))
        firsts = ranked.join(F.broadcast(cuts), [*keys, "_bk", "_r"])
    else:
        firsts = ids.limit(0).withColumn("name", F.lit(""))
    points = firsts.groupBy(*keys).agg(*[F.collect_list(F.when(F.col("name") == name, F.col("_at"))).alias(f"_of_{name}") for name in counts])
    table = sizes.join(points, keys, "left")
    out = rows.join(F.broadcast(table), keys).withColumn("_at", place)
    for name in counts:
        out = out.withColumn(name, F.size(F.filter(F.coalesce(f"_of_{name}", F.array().cast(table.schema[f"_of_{name}"].dataType)),
                                                   lambda c: c <= F.col("_at"))))
    return out.select(*rows.columns, *counts)


def shard_contiguous(rows: DataFrame, keys: list[str], id_col: str, k: int) -> DataFrame:
    """Adds ``shard``: rows in id order cut into ``k`` contiguous shards; keys with fewer than ``k`` rows are dropped."""
    return shard_columns(rows, keys, id_col, {"shard": k}, seed=None)


def shard_shuffled(rows: DataFrame, keys: list[str], id_col: str, k: int, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Adds ``shard``: rows in the order of ``(u(seed, id), id)`` cut into ``k`` shards."""
    return shard_columns(rows, keys, id_col, {"shard": k}, seed)
