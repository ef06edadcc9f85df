import numpy as np
from pyspark.sql import functions as F

from leadlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, rank int"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 24))).astype(np.float32)
    vectors[300:600] = vectors[300]  # a third of the rows are equal
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], []]
    rows = [(i, v.tolist(), "clash", 0) for i, v in enumerate(vectors)]
    rows += [(1000 + 50 * i, v, "clash", 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    x = vectors.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 900, 50))
    for q, got in found.items():
        cosines = x @ x[q]
        best = sorted((-round(c, 9), i) for i, c in enumerate(cosines) if i != q)[:5]
        assert sorted(got) == [1, 2, 3, 4, 5]
        assert all(abs(cosines[i] - s) < 1e-9 for i, s in got.values())
        hits += len({i for _, i in best} & {i for i, _ in got.values()})
        if 300 <= q < 600:
            assert [got[r][0] for r in range(1, 6)] == [i for i in range(300, 307) if i != q][:5]
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_fewer_candidates_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "", 0), (1, [1.0, 0.1], "", 0)], SCHEMA)
    assert [r.vec_id for r in neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [1]


def test_isolated_queries_get_as_many_neighbours_as_exist(spark):
    few = np.random.default_rng(4).normal(size=(12, 64)).astype(np.float32)
    copies = np.concatenate([few[:2], np.repeat(few[2:3], 30, 0)])
    for vectors in (few, few[:4], copies):
        table = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(vectors)], SCHEMA)
        found = {}
        for r in neighbours.nearest_neighbours(table, F.col("vec_id") < 12).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        x = vectors.astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        assert set(found) == set(range(min(12, len(x))))
        for q, got in found.items():
            assert len({i for i, _ in got} - {q}) == len(got) == min(5, len(x) - 1)
            assert all(abs(x[i] @ x[q] - s) < 1e-9 for i, s in got)
            assert got == sorted(got, key=lambda g: (-g[1], g[0]))


def test_short_lists_are_replaced_by_the_nearest_of_all(spark):
    # with one table and probe, a query that is alone in its cell meets only itself
    vectors = np.random.default_rng(4).normal(size=(40, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(vectors)], SCHEMA)
    x = vectors.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = neighbours.rotations(64, 1, 5)
    cell = neighbours.signed_axes(x, signs[0], 1)[:, 0]
    alone = [q for q in range(40) if (cell == cell[q]).sum() == 1]
    found = {}
    for r in neighbours.nearest_neighbours(table, F.lit(True), tables=1, probes=1).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert alone
    for q in alone:
        assert found[q] == sorted((i for i in range(40) if i != q), key=lambda i: -(x[i] @ x[q]))[:5]
