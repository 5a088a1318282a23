"""Near vectors against all pairs, and components of links."""

import numpy as np
import pytest

from shardfit.llm.components import connected_components
from shardfit.llm.grid_join import near_vectors


def _brute(rows, least):
    ids = [r[0] for r in rows]
    with np.errstate(all="ignore"):
        x = np.array([[np.nan if v is None else v for v in r[1]] if r[1] and len(r[1]) == 8 else [np.nan] * 8 for r in rows], float)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        near = (x @ x.T >= least) & np.array([[a[2] is not None and a[2] == b[2] for b in rows] for a in rows])
    np.fill_diagonal(near, False)
    root = np.array(ids)
    while True:
        new = np.array([min([root[i], *root[near[i]]]) for i in range(len(ids))])
        if (new == root).all():
            return {i: (int(n), int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
        root = new


@pytest.mark.parametrize("block", [4, 1024])
def test_matches_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[rng.integers(12)] + rng.normal(size=8) * 0.12).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, centres[0].tolist(), 1) for i in range(20)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [1.0, None] * 4, 1), (403, [float("nan")] * 8, 1), (404, centres[0].tolist(), None),
             (405, [float("inf")] + [0.0] * 7, 1), (406, [1.0], 1), (407, [], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:5]], "vec_id long, embedding array<double>, label int, node string")
    got = near_vectors(frame, 0.98, block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _brute(rows, 0.98)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 4000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links[::-1], "a long, b long").repartition(7)).collect()}
    assert got == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1200)}, 4000: 4000, 5000: 4000}
