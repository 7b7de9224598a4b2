"""Groups of nearly equal documents.

Documents are sets of word shingles.  Each set has a signature of SYMBOLS bytes, one from each of as
many minimum hashes; two sets agree in a byte about as often as they overlap.  The signature is
split into chunks, few enough errors are allowed in each that some chunk of every pair within the
distance threshold fits, and sets are compared where they share a chunk with its errors left out.

Equal sets are compared once.  Hot chunks and large groups are split into blocks that are compared
two by two, and comparisons end where sets are already linked, so no task holds a whole group and
no group is written out as pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.texts import mix, shingles, slices, words
from laborlens.operators.graph import connected_components
from laborlens.workspace import ensure_checkpoint_dir

SYMBOLS = 128
MISSED = 4.5  # standard deviations of a signature's distance beyond which a similar pair may be missed
BLOCK_ROWS = 1024  # signatures, and
BLOCK_SHINGLES = 1_000_000  # shingles in one block


def distance_threshold(similarity: float) -> int:
    """Signature bytes in which sets of this similarity differ at most, but for about one pair in 300,000."""
    return math.ceil(SYMBOLS * (1 - similarity) + MISSED * math.sqrt(SYMBOLS * similarity * (1 - similarity)))


def chunk_keys(signatures: np.ndarray, threshold: int) -> np.ndarray:
    """One column for each chunk and each choice of wrong bytes; rows within the threshold share a key."""
    chunks = np.array_split(np.arange(SYMBOLS), threshold // 2 + 1)
    allowed = threshold // len(chunks)  # by pigeonhole, some chunk has no more errors than this
    keys = []
    for chunk in chunks:
        for wrong in combinations(chunk, allowed):
            key = np.full(len(signatures), len(keys), np.uint64)
            for symbol in np.setdiff1d(chunk, wrong):
                key = key * np.uint64(257) + signatures[:, symbol]
            keys.append(mix(key + np.uint64(len(keys) << 56 | len(keys))))
    return np.column_stack(keys)


def minimum_hashes(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The last byte of each set's minimum under SYMBOLS hash functions; zeros for an empty set."""
    factors = np.random.default_rng(11).integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(starts) - 1, SYMBOLS), np.uint8)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        short = (sets >> np.uint64(32)).astype(np.uint32)
        for i, factor in enumerate(factors):
            out[full, i] = np.minimum.reduceat(short * factor, starts[full]) & np.uint32(255)
    return out


def fixed_binary(rows: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array as binary values."""
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows.shape[1]))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows))])


def binary_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, width)


def sign(size: int):
    """A function on batches of doc_id and text: shingles counted, the set's digest and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                hashes, _, _, starts = words(part)
                sets, ends = shingles(hashes, starts, size)
                digests = [hashlib.blake2b(sets[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(part)), pa.array(np.diff(ends)), pa.array(digests, pa.binary()),
                     fixed_binary(minimum_hashes(sets, ends))],
                    ["doc_id", "n_shingles", "digest", "signature"])
                at += len(part)

    return run


def shingle_sets(size: int):
    """A function on text columns: the sorted distinct shingle hashes as bytes."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            hashes, _, _, starts = words(part)
            sets, ends = shingles(hashes, starts, size)
            out += [sets[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        return pa.array(out, pa.binary())

    return run


def key_rows(threshold: int):
    """A function on batches of id and signature: a row of key and id for every chunk key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                keys = chunk_keys(binary_rows(part["signature"], SYMBOLS), threshold)
                ids = np.repeat(part["id"].to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    return run


def repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, those whose key has several, numbered from 0 within it."""
    keys, ids, place = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = (np.concatenate([x, batch[c].to_numpy()]) for x, c in ((keys, "key"), (ids, "id")))
        rows = np.arange(len(keys))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        places = rows - np.maximum.accumulate(np.where(new, rows, 0))
        places[: np.append(np.flatnonzero(new[1:]) + 1, len(keys))[0]] += place
        keep = places > 0
        keep[:-1] |= ~new[1:]
        keep[-1] = False  # the next batch decides on the last row
        yield pa.RecordBatch.from_arrays([pa.array(keys[keep]), pa.array(ids[keep]), pa.array(places[keep])], ["key", "id", "place"])
        keys, ids, place = keys[-1:], ids[-1:], int(places[-1])
    if place:
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array([place])], ["key", "id", "place"])


def in_block_pairs(rows: DataFrame, block: Column, blocks: Column) -> DataFrame:
    """Each row once for every pair of blocks (``low``, ``high``) that its block is in."""
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    return rows.withColumn("block", block).withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair")


def link_groups(link: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]], key: str):
    """A function on rows sorted by ``key``, low and high that links the ids of each such group.

    ``link`` prepares a group and returns a test of one row against others.  Only links that join rows not
    yet joined are looked for and returned, as a and b; in a pair of different blocks, only across them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            cuts = borders(held)
            if len(cuts) > 2:
                yield from links(held.slice(0, int(cuts[-2])), cuts[:-1])
                held = held.slice(int(cuts[-2]))
        if held is not None and len(held):
            yield from links(held, borders(held))

    def borders(table: pa.Table) -> np.ndarray:
        parts = [table[c].to_numpy() for c in (key, "low", "high")]
        new = np.any([p[1:] != p[:-1] for p in parts], axis=0)
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]]) if len(table) else np.array([0])

    def links(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a < 2:
                continue
            group = table.slice(a, b - a)
            ids, block = group["id"].to_numpy(), group["block"].to_numpy()
            across = block[0] != block[-1] or group["low"][0] != group["high"][0]
            test, free = link(group), np.ones(b - a, bool)
            for root in range(b - a):
                waiting = [root] if free[root] else []
                free[root] = False
                while waiting:
                    row = waiting.pop()
                    others = np.flatnonzero(free & (block != block[row]) if across else free)
                    if not len(others):
                        continue
                    joined = others[test(row, others)]
                    free[joined] = False
                    waiting.extend(joined.tolist())
                    found += [(ids[row], ids[other]) for other in joined]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def alike(similarity: float, threshold: int):
    """Links rows whose signatures differ in no more than ``threshold`` bytes and whose sizes allow the similarity."""

    def link(group: pa.Table):
        signatures, sizes = binary_rows(group["signature"], SYMBOLS), group["n_shingles"].to_numpy()

        def test(row: int, others: np.ndarray) -> np.ndarray:
            fits = np.minimum(sizes[others], sizes[row]) >= similarity * np.maximum(sizes[others], sizes[row]) - 1e-9
            fits[fits] = np.count_nonzero(signatures[others[fits]] != signatures[row], axis=1) <= threshold
            return fits

        return test

    return link


def overlapping(similarity: float, threshold: int):
    """Of the rows that ``alike`` links, links those whose full sets are similar enough."""
    percent = round(similarity * 100)

    def link(group: pa.Table):
        sets = [np.frombuffer(s, np.uint64) for s in group["set"].to_pylist()]
        near = alike(similarity, threshold)(group)

        def test(row: int, others: np.ndarray) -> np.ndarray:
            fits = near(row, others)
            chosen = others[fits]
            if len(chosen):
                own, sizes = sets[row], np.array([len(sets[i]) for i in chosen])
                values = np.concatenate([sets[i] for i in chosen])
                common = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                shared = np.add.reduceat(common.astype(np.int64), np.cumsum(sizes) - sizes)
                fits[fits] = 100 * shared >= percent * (len(own) + sizes - shared)
            return fits

        return test

    return link


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The group of every row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets of ``shingle_words``-word shingles have at least this Jaccard
    similarity (in whole hundredths); component_id is the smallest doc_id reachable over links, and kept marks the document that has it.
    Words are runs of bytes other than ASCII white space, A-Z read as a-z.  A text with fewer words is one
    shingle.  Null and empty texts are linked with nothing.  Rows that repeat a doc_id are one document.
    Rows without doc_id are groups of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    threshold = distance_threshold(similarity)
    signed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign(shingle_words), "doc_id long, n_shingles long, digest binary, signature binary").checkpoint()
    # Equal sets are one node, named by their smallest doc_id.
    nodes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))

    shared = (
        nodes.select("id", "signature").mapInArrow(key_rows(threshold), "key long, id long")
        .repartition("key").sortWithinPartitions("key", "id")
        .mapInArrow(repeated_keys, "key long, id long, place long")
    )
    blocks = F.floor(F.col("place") / BLOCK_ROWS).cast("int")
    hot = shared.filter(F.col("place") >= BLOCK_ROWS).groupBy("key").agg((F.max(blocks) + 1).alias("blocks"))
    compared = in_block_pairs(shared.join(hot, "key", "left"), blocks, F.coalesce("blocks", F.lit(1)))
    candidates = (
        compared.select("key", "low", "high", "block", "id").join(nodes.select("id", "n_shingles", "signature"), "id")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "block", "id")
        .mapInArrow(link_groups(alike(similarity, threshold), "key"), "a long, b long")
    )

    clusters = connected_components(candidates)
    members = clusters.join(nodes, "id").select("id", "component", "n_shingles", "signature").checkpoint()
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sets = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(members.select("id"), "id", "left_semi").dropDuplicates(
        ["id"]).select("id", shingle_sets(shingle_words)("text").alias("set"))
    spread = in_block_pairs(members.join(sizes, "component"), F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.col("blocks"))
    links = (
        spread.join(sets, "id")
        .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "block", "id")
        .select("component", "low", "high", "block", "id", "n_shingles", "signature", "set")
        .mapInArrow(link_groups(overlapping(similarity, threshold), "component"), "a long, b long")
    )
    groups = connected_components(links)

    owners = nodes.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(owners, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85 in 100 of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, similarity=0.85)
