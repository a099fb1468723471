"""Search along curves against a comparison with all vectors. All vectors are made
up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from reelmeta.llm import curve_search


def _frame(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [float(x) if x is not None else None for x in v], "x")
                                  for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")


def _truth(vectors, query, count):
    scores = [(-float(np.dot(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query]
    return [i for _, i in sorted(scores)[:count]]


def test_curve_steps_between_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = curve_search.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_recall_on_grouped_and_loose_vectors(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK_NUMBERS", 300 * 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    grouped = centres[rng.integers(0, 60, 3000)] + rng.normal(size=(3000, 16)) * 0.1
    for vectors in (grouped.astype(np.float32), rng.normal(size=(1500, 16)).astype(np.float32)):
        found = curve_search.search_nearest(_frame(spark, vectors), F.col("vec_id") % 20 == 0).toPandas()
        double = vectors.astype(np.float64)
        hits = 0
        for query, own in found.groupby("query_id"):
            own = own.sort_values("rank")
            assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own.vec_id)
            assert np.allclose(own.score, double[own.vec_id] @ double[query], atol=1e-12)
            assert own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == own.vec_id.tolist()
            hits += len(set(own.vec_id) & set(_truth(double, query, 20)))
        assert found.query_id.nunique() == -(-len(vectors) // 20)
        assert hits / len(found) >= 0.9


def test_odd_vectors_and_small_tables(spark):
    vectors = [[1, 0], [1, 0], None, [], [0, 0], [float("nan"), 1], [None, 1], [2, 1], [1, 2, 3], [3, 2, 1], [float("inf"), 1], [-1, 0]]
    found = curve_search.search_nearest(_frame(spark, vectors), F.col("vec_id") >= 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found if r.query_id in (0, 8)] == [(0, 7, 2.0), (0, 1, 1.0), (0, 11, -1.0), (8, 9, 10.0)]
    assert {r.query_id for r in found} == {0, 1, 7, 8, 9, 11}
    assert curve_search.search_nearest(_frame(spark, vectors).limit(0), F.lit(True)).count() == 0
    assert curve_search.search_nearest(_frame(spark, [None, [0.0]]), F.lit(True)).count() == 0
    same = curve_search.search_nearest(_frame(spark, [[1, 1]] * 50), F.col("vec_id") == 30).collect()
    assert sorted((r.rank, r.vec_id) for r in same) == [(i + 1, i) for i in range(20)]
