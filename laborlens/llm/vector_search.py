"""Exact top-k search by inner product.

Vectors are compared in order of descending length.  A rotation from a singular value
decomposition moves most of their weight into the first components; the inner product over those,
plus the product of the lengths of what remains (Cauchy-Schwarz), bounds the full product.  Only
pairs whose bound reaches a query's k-th best score so far are computed in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048  # queries that a task holds, on average
STRIPE = 16_384  # vectors that a task holds, on average
STEP = 1024  # vectors compared at a time
SAMPLE = 10_000  # vectors that the rotation is fitted to; any rotation gives exact results


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal directions of a bounded sample of the vectors, the heaviest first."""
    sample = vectors.select("vector").limit(SAMPLE).toArrow()
    rows = matrix(sample["vector"], width)
    return np.linalg.svd(rows.T @ rows)[0]


def search_block(query_ids, queries, ids, vectors, turn, k):
    """The k best vectors for each query of one block: positions in query_ids, vector ids and scores."""
    head = max(1, vectors.shape[1] // 4)
    order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors), kind="stable")
    ids, vectors = ids[order], vectors[order]
    q_turned, v_turned = queries @ turn, vectors @ turn
    q_rest, v_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (q_turned, v_turned))
    q_length, v_length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    whole = float(q_length.max(initial=0) * v_length.max(initial=0)) < 2**53  # else floats would round the sums
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), STEP):
        slack = 1e-6 * (1 + q_length * v_length[at])
        live = np.flatnonzero(q_length * v_length[at] + slack >= least)
        if not len(live):
            break  # every later vector is shorter still
        part = slice(at, at + STEP)
        bound = q_turned[live, :head] @ v_turned[part, :head].T + np.outer(q_rest[live], v_rest[part])
        likely = bound + slack[live, None] >= least[live, None]
        if whole and np.count_nonzero(likely) * 8 > likely.size:
            scores = queries[live] @ vectors[part].T
            least_here = least[live]
            if scores.shape[1] > k + 1:  # one of the k + 1 best can be the query itself
                least_here = np.maximum(least_here, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            q, v = np.nonzero(likely & (scores >= least_here[:, None]))
            score = scores[q, v].astype(np.int64)
            q, v = live[q], v + at
        else:
            q, v = np.nonzero(likely)
            q, v = live[q], v + at
            kind = np.float64 if whole else np.int64
            score = np.concatenate([np.zeros(0, kind), *(
                np.einsum("ij,ij->i", queries[q[i:i + 65536]].astype(kind), vectors[v[i:i + 65536]].astype(kind))
                for i in range(0, len(q), 65536))]).astype(np.int64)
        keep = (query_ids[q] != ids[v]) & (score >= least[q])
        q, v, score = q[keep], v[keep], score[keep]
        q, v, score = (np.concatenate(x) for x in zip(found, (q, ids[v], score)))
        best = np.lexsort((v, -score, q))
        q, v, score = q[best], v[best], score[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        full = rank == k - 1
        least[q[full]] = score[full]
        found = tuple(x[rank < k] for x in (q, v, score))
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own row left out.

    ``vectors`` has vec_id and vector, whole numbers stored as doubles.  ``is_query`` marks the rows to search
    for.  Ties go to the smaller vec_id; a query with fewer than k other vectors gets them all.  Unusable
    vectors and rows without vec_id take no part; a shorter vector counts as ending in zeros.
    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select("vec_id", "vector", is_query.alias("asks"))
    size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    count, asking, width = size[0], size[1], max(1, size[2] or 1)
    turn = rotation(rows, width) if count else np.eye(width)
    blocks, stripes = (max(1, math.ceil(n / most)) for n, most in ((asking, QUERY_BLOCK), (count, STRIPE)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, ids = (t["vec_id"].to_numpy() for t in (asked, held))
        q, v, score = search_block(query_ids, matrix(asked["vector"], width), ids, matrix(held["vector"], width), turn, k)
        return pa.table({"query_id": query_ids[q], "vec_id": v, "score": score})

    # Every block of queries meets every stripe of vectors in a task of its own.
    asked = rows.filter("asks").select("vec_id", "vector", part(blocks).alias("block"), every(stripes).alias("stripe"))
    held = rows.select("vec_id", "vector", part(stripes).alias("stripe"), every(blocks).alias("block"))
    best = asked.groupBy("block", "stripe").cogroup(held.groupBy("block", "stripe")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The best matches of every ``every``-th embedding among all embeddings, in steps of 1/64."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    usable_rows = rows.filter(usable(F.col("embedding"))).select("vec_id", scaled.alias("vector"))
    return top_inner_products(usable_rows, F.col("vec_id") % every == 0, k)
