"""Neighbours against brute force on random vectors made for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def sample_rows():
    rng = np.random.default_rng(2)
    data = rng.standard_normal((900, 16)).astype(np.float32)
    data[100:300] = data[7]  # one very common vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [1.0] * 15, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return rows + [(2000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(None, data[0].tolist(), 1)], data


def test_nearest_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rows, data = sample_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for share, least in ((0.4, 0.9), (1.0, 1.0)):
        got = neighbours.nearest(df, lambda i: i % 20 == 0, k=20, share=share).collect()
        hits, wide = 0, data.astype(float)
        for q in range(0, 900, 20):
            score = wide @ wide[q]
            best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:20]
            own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
            assert [r for r, _, _ in own] == list(range(1, 21))
            assert all(abs(s - score[i]) < 1e-9 for _, i, s in own)
            hits += len({i for _, i, _ in own} & set(best))
        assert hits >= least * 45 * 20
        assert {r.query_id for r in got} == set(range(0, 900, 20))


@pytest.mark.parametrize("size", [500, 2000])
def test_recall_on_vectors_without_structure(spark, size):
    data = np.random.default_rng(size).standard_normal((size, 64)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, lambda i: i % 20 == 0, k=20).collect()}
    score = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(score, -np.inf)
    best = {(q, i) for q in range(0, size, 20) for i in np.argsort(-score[q])[:20].tolist()}
    assert len(found) == size and len(found & best) >= 0.95 * size


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 1.0], 1)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(df, lambda i: i == 0).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(df.limit(0), lambda i: F.lit(True)).count() == 0
