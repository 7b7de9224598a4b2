"""Vector search against brute force, and the balance and stability of shards."""

from __future__ import annotations

import operator
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.llm import vector_search
from laborlens.llm.sharding import assign_shards, fill_table

VECTORS = "vec_id long, vector array<double>, query_id string"


def brute_force(rows, asks, k):
    width = max((len(v) for _, v in rows), default=0)
    held = [(i, [int(x) for x in [*v, *[0] * (width - len(v))]]) for i, v in rows]
    out = {}
    for i, v in held:
        if asks(i):
            scores = sorted((-sum(map(operator.mul, v, w)), j) for j, w in held if j != i)
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


@pytest.mark.parametrize("scale", [3, 50, 2**24])
def test_search_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "STRIPE", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "STEP", 16)
    rng = np.random.default_rng(scale)
    lengths = rng.lognormal(0, 1, 400)[:, None]
    rows = [(i, np.floor(v).tolist()) for i, v in enumerate(rng.normal(size=(400, 12)) * lengths * scale)]
    rows += [(400, rows[5][1]), (401, [1.0]), (402, []), (403, [0.0] * 12)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS)
    got = {}
    for r in vector_search.top_inner_products(df, F.col("vec_id") % 10 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == brute_force(rows, lambda i: i % 10 == 0, 7)


def test_search_with_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x")], VECTORS)
    assert [tuple(r) for r in vector_search.top_inner_products(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_inner_products(df.limit(0), F.col("vec_id") == 0, 5).collect() == []


def test_table_is_balanced_and_stable():
    names = [f"s{i}" for i in range(11)]
    table = fill_table(names, 1009)
    counts = Counter(table)
    assert len(counts) == 11 and max(counts.values()) - min(counts.values()) <= 1
    fewer = fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 10)
    assert moved < 0.2 * 1009  # hashing by remainder would move nine in ten


@pytest.mark.parametrize("names, size", [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        fill_table(names, size)


def test_rows_are_placed_by_key(spark):
    rows = [(i % 500 if i % 3 else None, f"t{i}", "old", {"a": 1}, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, slot string, shard string, owner map<string,int>, row int")
    placed = assign_shards(df, "doc_id", [f"s{i}" for i in range(10)], 1009).collect()
    assert len(placed) == 3000 and placed[0].__fields__ == ["doc_id", "slot", "owner", "row", "shard"]
    by_key = {}
    for r in placed:
        if r.doc_id is not None:
            assert by_key.setdefault(r.doc_id, r.shard) == r.shard
    without_key = Counter(r.shard for r in placed if r.doc_id is None)
    assert len(without_key) == 10 and max(without_key.values()) < 200
    assert assign_shards(df.limit(0), "doc_id", ["a"], 7).collect() == []
