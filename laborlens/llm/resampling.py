"""Drawing the documents that look most like a target collection (importance resampling).

Texts are bags of hashed word runs.  How much more often a bucket occurs in the target than in the
documents gives its gain, a document's weight is the sum over its runs, and random noise of the
right shape (Gumbel) makes taking the highest scores a weighted draw without replacement.

The score that just gets drawn is found by weighted medians of medians: every round throws away a
fixed share of the keys still in question, wherever they are, and no list of scores is gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.features import run_crcs, split_words
from laborlens.llm.texts import slices
from laborlens.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
RUN = 3  # words in the longest feature
LEAST_WORDS = 20  # shorter documents are not drawn
FEW = 50_000  # keys that are sorted in one place once no more are left in question

#: Words consist of digits, letters and every byte outside ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and each text's number of words."""
    data, first, end, starts = split_words(texts, SEPARATORS)
    runs = run_crcs(data, first, end, starts, RUN)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    return (np.concatenate([owner[at] for at, _ in runs]),
            np.concatenate([crc % np.uint32(BUCKETS) for _, crc in runs]).astype(np.int64), np.diff(starts))


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many features of all these texts fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch["text"]):
            total += np.bincount(feature_buckets(part)[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def bucket_totals(texts: DataFrame) -> np.ndarray:
    counts = texts.select("text").mapInArrow(count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    rows = counts.toArrow()
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more frequent in the target, smoothed by one each."""
    s, t = (float(x.sum() + BUCKETS) for x in (documents, target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(documents.tolist(), target.tolist(), strict=True)])


def weigh(gains: np.ndarray):
    """A function on batches of doc_id and text: words and features counted, and the sum of the features' gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                owner, bucket, n_words = feature_buckets(part)
                count = np.bincount(owner, minlength=len(part))
                weight = np.bincount(owner, gains[bucket], len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(part)), *map(pa.array, (n_words, count, weight))], ["doc_id", "n_words", "n_features", "weight"])
                at += len(part)

    return run


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the document alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def middle(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """The weighted median of keys of two parts."""
    order = np.lexsort((second, first))
    reached = np.cumsum(sizes[order])
    at = order[np.searchsorted(reached, (reached[-1] + 1) // 2)]
    return int(first[at]), int(second[at])


def partition_median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted median of the batches' medians, and how many keys there are."""
    found = []
    for batch in batches:
        if len(batch):
            first, second = batch["first"].to_numpy(), batch["second"].to_numpy()
            found.append((*middle(first, second, np.ones(len(first), np.int64)), len(first)))
    if found:
        first, second, sizes = np.array(found, np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*middle(first, second, sizes), int(sizes.sum()))], ["first", "second", "n"])


def cutoff_key(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (columns first and second) that stands at this place, from 1, when all are sorted.

    Half of the batches' medians are on either side of the median of medians, and half of a batch's keys beyond its
    own, so that each round settles at least an eighth of what was left.
    """
    key = F.struct("first", "second")
    while True:
        medians = keys.mapInArrow(partition_median, "first long, second long, n long").toArrow()
        first, second, sizes = (medians[c].to_numpy() for c in ("first", "second", "n"))
        if sizes.sum() <= FEW:
            rest = keys.toArrow()
            a, b = rest["first"].to_numpy(), rest["second"].to_numpy()
            at = np.lexsort((b, a))[place - 1]
            return int(a[at]), int(b[at])
        found = middle(first, second, sizes)
        pivot = F.struct(*[F.lit(x).cast("long").alias(c) for x, c in zip(found, ("first", "second"), strict=True)])
        below, equal = keys.agg(F.count_if(key < pivot), F.count_if(key == pivot)).first()
        if below < place <= below + equal:
            return found
        if place <= below:
            keys = keys.filter(key < pivot)
        else:
            keys, place = keys.filter(key > pivot), place - below - equal


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have at least LEAST_WORDS words, those like ``target`` more likely.

    Both have a column ``text``; ``documents`` also has doc_id.  Words are taken from whole texts in any order of
    separators, A-Z read as a-z; features are runs of 1 to RUN words.  Returns doc_id, n_features, weight, score and
    rank (from 1, highest score first, ties to the smaller doc_id; null where not drawn) for every row.
    Null and empty texts have weight 0.  Rows without doc_id rank behind their ties.  Repeated rows score alike and
    are drawn one by one.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_totals(documents), bucket_totals(target))
    scored = (
        documents.mapInArrow(weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .checkpoint()
    )
    keys = scored.select("*", (-F.col("score")).alias("first"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("second"))
    may_be_drawn = F.col("n_words") >= LEAST_WORDS
    wanted = scored.filter(may_be_drawn).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff = cutoff_key(keys.filter(may_be_drawn).select("first", "second"), wanted)
    drawn = may_be_drawn & (F.struct("first", "second") <= F.struct(*[F.lit(x).cast("long") for x in cutoff]))
    # Places in the sorted rows: within a partition, and over the few partitions before it.
    winners = keys.filter(drawn).orderBy("first", "second").select(*columns, F.monotonically_increasing_id().alias("place")).checkpoint()
    part = F.shiftright("place", 33)
    before = winners.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(2**33 - 1) + 1
    ranked = winners.withColumn("part", part).join(before, "part").select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(keys.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw one in twenty documents, those that read like the benchmark's texts more likely."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark, 5)
