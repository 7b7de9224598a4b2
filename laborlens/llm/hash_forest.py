"""Approximate nearest neighbours by inner product from a forest of hash prefixes.

Every tree turns a vector into a string of bits, one for each random plane.  Sorted, the strings form a binary
tree that is cut into leaves of bounded size, so labels are as long as their part of the space is crowded.  A query
descends each tree to the leaf with its longest matching prefix, and all vectors there are compared.  Queries that
may still miss neighbours, going by the angle of the farthest one found, ascend in all trees at once: the
prefix loses a bit, and the leaves that this adds are searched, up to the root if need be.

Inner products become angles by one more component that gives all vectors the length of the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.vector_search import matrix, usable
from laborlens.workspace import ensure_checkpoint_dir

TREES = 8
BITS = 16  # in a hash string; a tree has at most 2**BITS leaves
LEAF = 16_384  # vectors in a leaf
QUERIES = 8_192  # that meet a leaf in one task
MISSED = 0.02  # chance that the farthest neighbour asked for was not compared, were all leaves equally crowded


@dataclass
class Tree:
    """The leaves in order of their first hash string."""

    begins: np.ndarray
    depths: np.ndarray  # bits in each label
    pieces: np.ndarray  # tasks over which the vectors of a leaf are spread, if hashes don't part them

    @classmethod
    def grow(cls, strings: np.ndarray, counts: np.ndarray, leaf: int) -> Tree:
        """Cut the sorted distinct ``strings`` into leaves of about ``leaf`` vectors."""
        before = np.concatenate([[0], np.cumsum(counts)])
        leaves, waiting = [], [(0, 0)]
        while waiting:
            begin, depth = waiting.pop()
            a, b = np.searchsorted(strings, [begin, begin + (1 << BITS - depth)])
            size = int(before[b] - before[a])
            if size > leaf and depth < BITS:
                waiting += [(begin, depth + 1), (begin + (1 << BITS - depth - 1), depth + 1)]
            else:
                leaves.append((begin, depth, max(1, math.ceil(size / (2 * leaf)))))
        return cls(*np.array(sorted(leaves), np.int64).T)

    def subtree(self, strings: np.ndarray, up: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves, first and end, below the ancestor ``up`` bits above each string's leaf, and its depth."""
        depth = np.maximum(self.depths[np.searchsorted(self.begins, strings, "right") - 1] - up, 0)
        begin = strings >> (BITS - depth) << (BITS - depth)
        return np.searchsorted(self.begins, begin), np.searchsorted(self.begins, begin + (1 << (BITS - depth))), depth


@dataclass
class Forest:
    planes: np.ndarray  # by tree and bit
    length: float  # of the longest vector
    trees: list[Tree]

    def strings(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Hash strings, one column for each tree, of stored vectors or of queries."""
        rest = np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0)) if stored else np.zeros(len(vectors))
        signs = np.column_stack([vectors, rest]) @ self.planes.reshape(-1, self.planes.shape[2]).T > 0
        return signs.reshape(len(vectors), -1, BITS) @ (1 << np.arange(BITS)[::-1])

    def visits(self, strings: np.ndarray, up: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, tree and leaf for every leaf that queries reach only with the ``up``-th step towards the root."""
        spans = [tree.subtree(strings[:, t], up) for t, tree in enumerate(self.trees)]
        depths = np.column_stack([depth for _, _, depth in spans])
        whole = np.where((depths == 0).any(axis=1), (depths == 0).argmax(axis=1), -1)  # a tree searched from its root is enough
        out = [np.zeros((0, 3), np.int64)]
        for t, (first, end, _) in enumerate(spans):
            chosen = np.flatnonzero((whole == -1) | (whole == t))
            seen_first, seen_end = (x[chosen] for x in self.trees[t].subtree(strings[:, t], up - 1)[:2]) if up else (end[chosen], end[chosen])
            for a, b in ((first[chosen], seen_first), (seen_end, end[chosen])):
                size = b - a
                leaf = np.arange(size.sum()) + np.repeat(a - np.cumsum(size) + size, size)
                out.append(np.column_stack([np.repeat(chosen, size), np.full(len(leaf), t), leaf]))
        return tuple(np.concatenate(out).T)

    def may_miss(self, strings: np.ndarray, up: int, cosine: np.ndarray) -> np.ndarray:
        """The chance that a neighbour at this angle met its query in no tree."""
        agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        depths = np.column_stack([tree.subtree(strings[:, t], up)[2] for t, tree in enumerate(self.trees)])
        return np.prod(1 - agree[:, None] ** depths, axis=1)


def random_planes(width: int) -> np.ndarray:
    """By tree and bit.  Planes that cut at right angles err less alike, so those of the trees' first bits do."""
    rng = np.random.default_rng(3)
    turns = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(math.ceil(TREES * BITS / width))]
    return np.concatenate(turns)[: TREES * BITS].reshape(BITS, TREES, width).transpose(1, 0, 2).copy()


def plant(rows: DataFrame, width: int, length: float) -> Forest:
    """The forest over ``rows`` (vector)."""
    forest = Forest(random_planes(width + 1), length, [])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = forest.strings(matrix(batch["vector"], width), True) + (np.arange(TREES) << BITS)
            found, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["string", "n"])

    counted = rows.select("vector").mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n")).orderBy("string").toArrow()
    strings, n = counted["string"].to_numpy(), counted["n"].to_numpy()
    borders = np.searchsorted(strings, np.arange(TREES + 1) << BITS)
    forest.trees = [Tree.grow(strings[a:b] & ((1 << BITS) - 1), n[a:b], LEAF) for a, b in zip(borders, borders[1:], strict=False)]
    return forest


PART = ["tree", "leaf", "piece", "block"]
PART_ROWS = "tree long, leaf long, piece long, block long, id long, vector array<double>"


def part_rows(batch: pa.RecordBatch, row, tree, leaf, piece, block) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(x, np.int64)) for x in (tree, leaf, piece, block)]
    return pa.RecordBatch.from_arrays([*columns, batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row))], [*PART, "id", "vector"])


def spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row, 0 to its count: the rows and the numbers."""
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def search_leaves(stored: DataFrame, queries: DataFrame, forest: Forest, width: int, up: int, k: int) -> DataFrame:
    """The best ``k`` vectors for each query in every leaf that it reaches with this step: id, other and score."""

    def reached(batch: pa.RecordBatch):
        return forest.visits(forest.strings(matrix(batch["vector"], width), False), up)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, tree, leaf = reached(batch)
            found, n = np.unique(tree << BITS | leaf, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["leaf", "n"])

    counted = queries.mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    blocks = np.zeros(TREES << BITS, np.int64)  # of queries that come to each leaf
    blocks[counted["leaf"].to_numpy()] = -(-counted["n"].to_numpy() // QUERIES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, tree, leaf = reached(batch)
            pieces = np.concatenate([[0], *(forest.trees[t].pieces[leaf[tree == t]] for t in range(TREES))])[1:]
            again, piece = spread(pieces)
            row, tree, leaf = row[again], tree[again], leaf[again]
            yield part_rows(batch, row, tree, leaf, piece, batch["id"].to_numpy()[row] % blocks[tree << BITS | leaf])

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, ids = forest.strings(matrix(batch["vector"], width), True), batch["id"].to_numpy()
            for t, tree in enumerate(forest.trees):
                leaf = np.searchsorted(tree.begins, strings[:, t], "right") - 1
                row, block = spread(blocks[t << BITS | leaf])
                yield part_rows(batch, row, np.full(len(row), t), leaf[row], ids[row] % tree.pieces[leaf[row]], block)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, others = asked["id"].to_numpy(), held["id"].to_numpy()
        order = np.argsort(others)  # so that ties go to the smaller id
        others, vectors, out = others[order], matrix(held["vector"], width)[order], []
        for at in range(0, len(ids) if len(others) else 0, 256):
            scores = matrix(asked["vector"].slice(at, 256), width) @ vectors.T
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(others) > k else np.full(len(scores), -np.inf)
            q, v = np.nonzero(scores >= least[:, None])
            best = np.lexsort((v, -scores[q, v], q))
            q, v = q[best], v[best]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append((ids[at + q[keep]], others[v[keep]], scores[q[keep], v[keep]]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["id", "other", "score"], columns, strict=True)))

    return queries.mapInArrow(ask, PART_ROWS).groupBy(*PART).cogroup(stored.mapInArrow(hold, PART_ROWS).groupBy(*PART)).applyInArrow(
        compare, "id long, other long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int, missed: float = MISSED) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query, its own row left out.

    ``vectors`` has vec_id and vector; ``is_query`` marks the rows to search for.  Returns query_id, rank (from 1),
    vec_id and score, nearest first, ties to the smaller vec_id; a query with fewer other vectors gets them all.
    With ``missed`` 0 the search is exact, and compares every query with everything.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without vec_id; a shorter
    vector counts as ending in zeros.  Of rows that repeat a vec_id, any one counts.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")).dropDuplicates(["vec_id"])
    # Equal vectors are one, named by the least vec_id; no more than k + 1 of their rows can be among a query's best.
    same = Window.partitionBy("vector")
    firsts = rows.withColumn("place", F.row_number().over(same.orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    stored = firsts.groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asking = rows.filter("asks").select("vec_id", "vector").join(stored.select("id", "vector"), "vector").select("vec_id", "id").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    width, length = stored.agg(F.max(F.size("vector")), F.max(norm)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not width:
        return vectors.sparkSession.createDataFrame([], empty)
    held = stored.select("id", "vector")
    forest = plant(held, width, length)

    queries, found = held.join(asking.select("id").distinct(), "id", "left_semi").checkpoint(), None
    nth = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    for up in range(BITS + 1):
        new = search_leaves(held, queries, forest, width, up, k + 1)
        found = (new if found is None else found.unionByName(new)).dropDuplicates(["id", "other"]).withColumn(
            "place", F.row_number().over(nth)).filter(F.col("place") <= k + 1).drop("place").checkpoint()
        farthest = found.groupBy("id").agg(F.when(F.count("*") > k, F.min("score")).alias("farthest"))

        def unsure(batches: Iterator[pa.RecordBatch], up: int = up) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = matrix(batch["vector"], width)
                score = batch["farthest"].to_numpy(zero_copy_only=False).astype(float)
                cosine = np.nan_to_num(score / (np.linalg.norm(own, axis=1) * length), nan=-1.0)
                yield batch.select(["id", "vector"]).filter(pa.array(forest.may_miss(forest.strings(own, False), up, cosine) > missed))

        queries = queries.join(farthest, "id", "left").select("id", "vector", "farthest").mapInArrow(unsure, "id long, vector array<double>").checkpoint()
        if queries.isEmpty():
            break

    rows_of = found.join(stored.select(F.col("id").alias("other"), "ids"), "other").select("id", "score", F.explode("ids").alias("vec_id"))
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    listed = rows_of.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id"))).filter(
        F.col("place") <= k + 1).groupBy("id").agg(best.alias("best"))
    others = F.slice(F.filter("best", lambda b: b.vec_id != F.col("query_id")), 1, k)
    return asking.withColumnRenamed("vec_id", "query_id").join(listed, "id").select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def near_embeddings(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The nearest embeddings of every ``every``-th one among all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return nearest(rows, F.col("vec_id") % every == 0, k)
