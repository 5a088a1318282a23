"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label lie in the order of their grid cells, of the width of the largest distance allowed, along
the leading principal axes.  The sequence is cut into blocks, and blocks into a tree of intervals.  Pairs of intervals are
followed down the tree as long as their bounding boxes are near enough, and the pairs of blocks left are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.components import connected_components, smallest_reachable
from shardfit.session import ensure_checkpoint_dir

AXES = 6
BLOCK = 1024
CHILDREN = 16
_LOW, _HIGH = [f"low{j}" for j in range(AXES)], [f"high{j}" for j in range(AXES)]
_BOX = ", ".join(f"{c} double" for c in _LOW + _HIGH)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading axes of the unit vectors, from products summed over all rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch["embedding"]))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("embedding").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for at, value in sums.collect():
        total[at] = value
    _, axes = np.linalg.eigh(total.reshape(width, width))
    return axes[:, ::-1][:, :AXES]


def _blocks(vectors: DataFrame, axes: np.ndarray, distance: float, size: int) -> DataFrame:
    """Blocks of vectors that follow each other in grid order, with their boxes and numbers."""
    value = dict(vectors.dtypes)["embedding"]
    shift = np.zeros((axes.shape[0], AXES))
    shift[:, :axes.shape[1]] = axes

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_unit(_matrix(batch["embedding"])) @ shift / distance).astype(np.int32)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(0, cells.size + 1, AXES, dtype=np.int32)), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["embedding"], rows],
                                                 ["vec_id", "label", "embedding", "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, made = None, 0

        def block(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks().to_batches()[0]
            at = _unit(_matrix(rows["embedding"])) @ shift
            box = [pa.array([v]) for v in [*at.min(axis=0), *at.max(axis=0)]]
            one = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
            return pa.RecordBatch.from_arrays(
                [rows["label"][:1], pa.array([TaskContext.get().partitionId()]), pa.array([made]), one(rows["vec_id"]),
                 one(rows["embedding"].flatten()), *box], ["label", "part", "seq", "ids", "vectors", *_LOW, *_HIGH])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            while held.num_rows:
                labels = np.asarray(held["label"])
                n = min(size, int(np.searchsorted(labels, labels[0], "right")))
                if n == held.num_rows and n < size:
                    break
                yield block(held.slice(0, n))
                held, made = held.slice(n), made + 1
        if held is not None and held.num_rows:
            yield block(held)

    placed = vectors.mapInArrow(place, f"vec_id long, label long, embedding {value}, cells array<int>")
    # The id comes last in the order so that very many vectors in one cell still spread over tasks.
    order = ["label", "cells", "vec_id"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "embedding")
    # Written down, since the range boundaries and with them the blocks may differ when made again.
    blocks = ordered.mapInArrow(cut, f"label long, part long, seq long, ids array<long>, vectors {value}, {_BOX}").checkpoint()
    counts = blocks.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [r["n"] for r in counts]).tolist()
    offsets = blocks.sparkSession.createDataFrame([(r["part"], s) for r, s in zip(counts, starts)], "part long, first long")
    return blocks.join(offsets, "part").withColumn("node", F.col("first") + F.col("seq")).drop("part", "seq", "first")


def _near(distance: float) -> Column:
    gaps = [F.greatest(F.col(f"b.{lo}") - F.col(f"a.{hi}"), F.col(f"a.{lo}") - F.col(f"b.{hi}"), F.lit(0.0))
            for lo, hi in zip(_LOW, _HIGH)]
    return sum(g * g for g in gaps) <= distance ** 2 * (1 + 1e-9) + 1e-12


def _block_pairs(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks that may hold near vectors, found by going down pairs of ever shorter intervals."""
    boxes = [F.min(c).alias(c) for c in _LOW] + [F.max(c).alias(c) for c in _HIGH]
    levels = [blocks.select("label", "node", *_LOW, *_HIGH).checkpoint()]
    width = (levels[0].agg(F.max("node")).first()[0] or 0) + 1
    while width > 1:
        parent = F.floor(F.col("node") / CHILDREN).alias("node")
        levels.append(levels[-1].groupBy("label", parent).agg(*boxes))
        width = -(-width // CHILDREN)
    pairs = levels[-1].select("label", F.col("node").alias("x"), F.col("node").alias("y"))
    for level in reversed(levels[:-1]):
        child = level.withColumns({"up": F.floor(F.col("node") / CHILDREN), "of": F.col("label")}).drop("label")
        pairs = (pairs.join(child.alias("a"), (F.col("label") == F.col("a.of")) & (F.col("x") == F.col("a.up")))
                 .join(child.alias("b"), (F.col("label") == F.col("b.of")) & (F.col("y") == F.col("b.up")))
                 .where((F.col("a.node") <= F.col("b.node")) & _near(distance))
                 .select("label", F.col("a.node").alias("x"), F.col("b.node").alias("y")))
    return pairs


def _compare(least: float, width: int):
    """For each pair of blocks, the members' numbers of links and the smallest member that each one reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids_a, ids_b = (np.asarray(batch[c][k].values) for c in ("ids_a", "ids_b"))
                a, b = (_unit(np.asarray(batch[c][k].values, dtype=np.float64).reshape(-1, width)) for c in ("vectors_a", "vectors_b"))
                near = a @ b.T >= least
                if batch["x"][k].as_py() == batch["y"][k].as_py():
                    near = np.triu(near, 1)
                i, j = np.nonzero(near)
                nodes, root = smallest_reachable(ids_a[i], ids_b[j])
                links = np.bincount(np.searchsorted(nodes, np.concatenate([ids_a[i], ids_b[j]])), minlength=len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(root)], ["vec_id", "links", "root"])

    return run


def near_vectors(embeddings: DataFrame, least: float = 0.98, block_size: int = BLOCK) -> DataFrame:
    """Links vectors of the same label whose cosine is at least ``least``, in double precision.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returns per vector ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether it
    is that one).  Vectors link with nothing that are null, empty or zero, hold a null or a value that isn't finite, lack a label or
    an id, or are not as long as most.  A ``vec_id`` that repeats is one vector, the smallest by label and values.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    rows = rows.select("vec_id", F.col("v.label").cast("long").alias("label"), "v.embedding").checkpoint()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
                       & F.exists("embedding", lambda x: x != 0))
    widths = valid.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    valid = valid.where(F.size("embedding") == width)
    distance = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    blocks = _blocks(valid, principal_axes(valid, width), distance, block_size)
    side = lambda s, node: blocks.select(F.col("node").alias(node), "label", F.col("ids").alias(f"ids_{s}"),
                                         F.col("vectors").alias(f"vectors_{s}"))
    pairs = _block_pairs(blocks, distance).join(side("a", "x"), ["label", "x"]).join(side("b", "y"), ["label", "y"])
    found = pairs.mapInArrow(_compare(least, width), "vec_id long, links long, root long").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).where("a != b"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
