"""Nearest neighbours from the hash forest against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.llm import hash_forest

SCHEMA = "vec_id long, vector array<double>, id long, score string"


def searched(spark, rows, k, **how):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    got = {}
    for r in hash_forest.nearest(df, F.col("vec_id") % 10 == 0, k, **how).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(got[r.query_id])
    return got


def brute_force(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    return {int(i): [(int(ids[j]), round(float(scores[j]), 9)) for j in np.lexsort((ids, -scores.round(9))) if ids[j] != i][:k]
            for i, scores in ((ids[r], vectors @ vectors[r]) for r in range(len(ids)) if ids[r] % 10 == 0)}


@pytest.mark.parametrize("same_length", [True, False])
def test_most_neighbours_are_found(spark, monkeypatch, same_length):
    monkeypatch.setattr(hash_forest, "LEAF", 100)
    monkeypatch.setattr(hash_forest, "QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + 2 * rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)]
    if same_length:
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    wanted, got = brute_force(rows, 10), searched(spark, rows, 10)
    assert got.keys() == wanted.keys() and all(len(x) == 10 for x in got.values())
    shared = [len(set(got[i]) & set(wanted[i])) for i in wanted]
    assert np.mean(shared) >= 9


def test_repeated_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "LEAF", 20)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 4)))] + [(i, [1.0, 2.0, 0.0, 0.0]) for i in range(60, 200)]
    odd = [(200, None), (210, [0.0] * 4), (220, [1.0, None]), (230, [float("nan")]), (240, [float("inf")]), (None, [1.0]), rows[100]]
    assert searched(spark, rows + odd, 7, missed=0.0) == brute_force(rows, 7)
    assert searched(spark, [(0, [1.0]), (1, [2.0, 1.0])], 5) == {0: [(1, 2.0)]}
    assert searched(spark, [(0, [1.0])], 5) == {} and searched(spark, [], 5) == {}
