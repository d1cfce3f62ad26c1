"""Nearest neighbours against brute force."""

import numpy as np

from quotelake.llm import neighbours
from quotelake.llm.neighbours import CentroidGraph, nearest_neighbours, sample_vectors


def plain(rows, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, at in zip(ids, x):
        if i % 100 == 0:
            away = np.sqrt(((x - at) ** 2).sum(1))
            out[int(i)] = [(int(ids[j]), away[j]) for j in np.lexsort((ids, away)) if ids[j] != i][:k]
    return out


def found(spark, rows, k=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = {}
    for r in nearest_neighbours(table, "id % 100 = 0", k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_scores(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(30, 12))
    x = (centres[rnd.integers(30, size=3000)] + rnd.normal(scale=0.6, size=(3000, 12))).astype(np.float32)
    x[500:1500] = x[500]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    want, got = plain(rows, 10), found(spark, rows)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    away = dict(enumerate(x.astype(float)))
    assert all(abs(score - np.linalg.norm(away[q] - away[i])) < 1e-9 for q, own in got.items() for i, score in own)
    assert got[500] == want[500]


def test_recall_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 8)
    x = np.random.default_rng(5).normal(size=(16_000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate((x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32))]
    want, got = plain(rows, 10), found(spark, rows)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (100, [3.0, 0.0]), (100, [3.0, 0.0])]
    odd = [(3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []),
           (None, [1.0, 1.0])]
    got = found(spark, rows + odd)
    assert [i for i, _ in got[0]] == [1, 100, 2] and [i for i, _ in got[100]] == [0, 1, 2]
    assert found(spark, odd) == {}


def test_sample_covers_the_whole_table(spark):
    vectors = spark.range(40_000, numPartitions=8).selectExpr("id", "array(double(id)) AS vector")
    drawn = np.array([v[0] for v in sample_vectors(vectors, 40_000, 2_000)["vector"].to_pylist()])
    assert 1_700 < len(drawn) < 2_300
    assert np.histogram(drawn, 8, (0, 40_000))[0].min() > 150
    hot = int(sample_vectors(vectors, 40_000, 100)["vector"][0].as_py()[0])
    assert len(sample_vectors(vectors.selectExpr(f"{hot}L AS id", "vector"), 40_000, 100)) == 200
    assert len(sample_vectors(vectors, 40_000, 50_000)) == 40_000


def test_graph_finds_the_nearest_centroids():
    rnd = np.random.default_rng(1)
    centroids, at = rnd.normal(size=(600, 8)), rnd.normal(size=(50, 8))
    lists, away = CentroidGraph(centroids).search(at, 32)
    exact = np.linalg.norm(at[:, None] - centroids, axis=2)
    assert (lists[:, 0] == exact.argmin(1)).mean() > 0.95
    assert np.allclose(away, np.take_along_axis(exact, lists, 1))
