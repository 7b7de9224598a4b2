"""Phrases whose words stand together more often than their parts would by chance.

Phrases grow from the word up: a run of n + 1 words can only be frequent if its first n and its last n
words are, so each level counts pairs of neighbouring runs of the level before.  Runs are numbered by
frequency.  Pairs of frequent runs fall into square tiles of direct-address counters wherever a tile
is well filled; the other pairs are sorted and counted as coordinates.  The pairs that turn out frequent are
ranked in turn and are the runs of the next level.

Only a bounded number of runs has a rank.  Others go by their hash, and a bit field of fixed size tells
workers which may be frequent: a wrong bit costs time, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.features import cut_out, split_words, word_hashes
from laborlens.llm.texts import mix, slices
from laborlens.workspace import ensure_checkpoint_dir

MOST_WORDS = 5
LEAST_COUNT = 100
RANKED = 1 << 18  # runs of each level that have a rank
TILE = 1024  # ranks along each side of a tile
FIELD_BITS = 1 << 26  # for runs that may be frequent; 8 MB for each level
HELD = 2_000_000  # pairs that a task holds before it counts them

BREAKS = b".,;:!?\n\v\f\r"  # between pieces; no phrase crosses them
SEPARATORS = np.isin(np.arange(256), list(BREAKS + b" \t"))
HASHED = np.uint64(1 << 63)  # marks numbers that are hashes, not ranks


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


@dataclass
class Level:
    """How a worker numbers the runs of one level: by rank (from 1), by hash if they may be frequent, else 0."""

    hashes: np.ndarray  # of ranked runs, sorted
    ranks: np.ndarray
    field: np.ndarray  # bits, as bytes

    def number(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(len(self.field) * 8 - 1)
        out = np.zeros(len(hashes), np.uint64)
        likely = np.flatnonzero(self.field[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1))
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        out[likely] = np.where(self.hashes[at] == wanted, self.ranks[at], wanted | HASHED)
        return out


def words_with_language(table: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For bounded parts of a batch: languages, bytes, each word's first byte, end, text and hash, and whether the next word continues its piece.

    Words of different languages have different hashes, also where a word is another language's name.
    """
    at = 0
    for part in slices(table["text"]):
        langs = table["lang"].slice(at, len(part))
        at += len(part)
        data, first, end, starts = split_words(part, SEPARATORS)
        if not len(first):
            continue
        names = langs.dictionary_encode()
        own = np.array([hash_text(name) for name in names.dictionary.to_pylist()], np.uint64)
        owner = np.repeat(np.arange(len(part)), np.diff(starts))
        hashes = pair_hash(own[names.indices.to_numpy()][owner], word_hashes(data, first, end))
        broken = np.concatenate([[0], np.cumsum(SEPARATORS[data] & (data != 32) & (data != 9))])
        together = np.append((owner[1:] == owner[:-1]) & (broken[first[1:]] == broken[end[:-1]]), False)
        yield langs, data, first, end, owner, hashes, together


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by language with their hash and number, and all words of a language as word null."""
    for batch in batches:
        for langs, data, first, end, owner, hashes, _ in words_with_language(batch):
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(owner[at])), pa.array(found.view(np.int64)), cut_out(data, first[at], end[at]), pa.array(n)],
                ["lang", "hash", "word", "n"])
            names = langs.take(pa.array(owner)).value_counts()
            yield pa.RecordBatch.from_arrays(
                [names.field("values"), pa.nulls(len(names), pa.int64()), pa.nulls(len(names), pa.string()), names.field("counts")],
                ["lang", "hash", "word", "n"])


def count_pairs(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of numbers and how often each occurs."""
    ranked = (first < HASHED) & (second < HASHED)
    a, b = first[ranked] - np.uint64(1), second[ranked] - np.uint64(1)
    side = np.uint64(-(-RANKED // TILE))
    tile = (a // np.uint64(TILE)) * side + b // np.uint64(TILE)
    filled = np.bincount(tile.astype(np.int64)) if len(tile) else np.zeros(1, np.int64)
    dense = np.flatnonzero(filled * 8 >= TILE * TILE)
    sparse = np.ones(len(tile), bool)
    for t in dense:
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount(((a[inside] % np.uint64(TILE)) * np.uint64(TILE) + b[inside] % np.uint64(TILE)).astype(np.int64))
        cell = np.flatnonzero(cells)
        yield ((t // int(side)) * TILE + cell // TILE + 1).astype(np.uint64), ((t % int(side)) * TILE + cell % TILE + 1).astype(np.uint64), cells[cell]
    pairs, n = np.unique((a[sparse] << np.uint64(32)) | b[sparse], return_counts=True)
    yield (pairs >> np.uint64(32)) + np.uint64(1), (pairs & np.uint64(2**32 - 1)) + np.uint64(1), n
    first, second = first[~ranked], second[~ranked]
    _, at, n = np.unique(pair_hash(first, second), return_index=True, return_counts=True)
    yield first[at], second[at], n


def count_neighbours(levels: list[Level]):
    """A function on batches of lang and text: pairs of neighbouring runs of the last level, with their number."""

    def numbered(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for *_, hashes, together in words_with_language(batch):
            own = levels[0].number(hashes)
            whole = (own[:-1] > 0) & (own[1:] > 0) & together[:-1]
            for level in levels[1:]:
                longer = np.zeros(len(whole), np.uint64)
                at = np.flatnonzero(whole)
                longer[at] = level.number(pair_hash(own[at], own[at + 1]))
                own = longer
                whole = (own[:-1] > 0) & (own[1:] > 0)
            at = np.flatnonzero(whole)
            yield own[at], own[at + 1]

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for first, second, n in count_pairs(*(np.concatenate(x) for x in zip(*held, strict=True))):
            yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(n)], ["first", "second", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for pairs in numbered(batch):
                held.append(pairs)
                size += len(pairs[0])
                if size >= HELD:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    return run


def ranking(runs: DataFrame) -> tuple[Level, DataFrame]:
    """How workers number these runs (hash, n and more), and the runs with that number instead of the hash."""
    top = runs.orderBy(F.desc("n"), "hash").limit(RANKED).select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    cell, bit = F.col("hash").bitwiseAND(FIELD_BITS - 1), F.col("hash").bitwiseAND(63)
    words = runs.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    field = np.zeros(FIELD_BITS // 64, np.int64)
    field[words["word"].to_numpy()] = words["bits"].to_numpy()
    level = Level(top[order] if len(top) else np.zeros(1, np.uint64), order.astype(np.uint64) + np.uint64(1), field.view(np.uint8))
    if not len(top):
        level.ranks = np.zeros(1, np.uint64)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = level.number(batch["hash"].to_numpy().view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns[1:]], ["id", *batch.schema.names[1:]])

    return level, runs.mapInArrow(number, "id long, lang string, phrase string, heads array<long>, tails array<long>, n long")


def longer_runs(counted: DataFrame, runs: DataFrame) -> DataFrame:
    """Frequent pairs of runs as runs of their own; ``heads`` and ``tails`` count their first and last 1, 2, ... words."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pair_hash(*(batch[c].to_numpy().view(np.uint64) for c in ("first", "second")))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *batch.columns], ["hash", *batch.schema.names])

    first = runs.select(F.col("id").alias("first"), "lang", "phrase", "heads")
    second = runs.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
    return counted.mapInArrow(combine, "hash long, first long, second long, n long").join(first, "first").join(second, "second").select(
        "hash", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.concat("heads", F.array("n")).alias("heads"),
        F.concat("tails", F.array("n")).alias("tails"), "n", "first", "second")


def weakest_cut(words: int) -> tuple[Column, Column]:
    """The column ``cuts``, and from it the score, words before the cut, and the counts of both parts, for the cut with the lowest score."""
    cuts = []
    for k in range(1, words):
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(words - k - 1))
        cuts.append(F.struct(left.alias("l"), right.alias("r"), F.lit(k).alias("k")))
    # The quotient is taken in whole numbers of up to 38 digits.
    score = F.expr("transform(cuts, c -> struct(cast((cast(1000 as decimal(4,0)) * cast(n as decimal(16,0)) * cast(total as decimal(18,0)))"
                   " div (cast(c.l as decimal(18,0)) * cast(c.r as decimal(18,0))) as bigint) as score, c.k as k, c.l as l, c.r as r))")
    return F.array(*cuts), F.array_min(score)


def phrases(documents: DataFrame, least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to MOST_WORDS words of each language of ``documents`` (lang, text).

    Returns lang, rank, phrase, a (how often it occurs), l and r (its two parts), n (all words of the language) and score,
    1000 * a * n / (l * r) rounded down, for the cut that scores lowest.  Phrases occur at least ``least`` times and do not
    cross punctuation or line ends; those that only occur inside a longer phrase are left out.  A-Z are read as a-z.
    A null language is ``und``; null and empty texts hold no words.  Repeated rows count each time.  An empty table has no phrases.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(count_words, "lang string, hash long, word string, n long").groupBy("lang", "hash", "word").agg(
        F.sum("n").alias("n")).filter(F.col("word").isNull() | (F.col("n") >= least)).checkpoint()
    totals = counted.filter(F.col("word").isNull()).select("lang", F.col("n").alias("total"))
    runs = counted.filter(F.col("word").isNotNull()).select(
        "hash", "lang", F.col("word").alias("phrase"), F.array("n").alias("heads"), F.array("n").alias("tails"), "n")
    levels, found = [], []
    for words in range(2, MOST_WORDS + 1):
        level, numbered = ranking(runs.select("hash", "lang", "phrase", "heads", "tails", "n"))
        levels.append(level)
        counted = texts.mapInArrow(count_neighbours(list(levels)), "first long, second long, n long").groupBy(
            "first", "second").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        longer = longer_runs(counted, numbered).checkpoint()
        if words > 2:  # a phrase goes if a longer one around it occurs as often
            around = longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("longer")).groupBy("id").agg(
                F.max("longer").alias("longer"))
            found.append((words - 1, numbered.join(around, "id", "left").filter(F.coalesce("longer", F.lit(0)) < F.col("n"))))
        runs = longer
    found.append((MOST_WORDS, runs))

    scored = None
    for words, own in found:
        cuts, weakest = weakest_cut(words)
        part = own.join(totals, "lang").withColumn("cuts", cuts).withColumn("cut", weakest).select("lang", "phrase", "n", "total", "cut.*")
        scored = part if scored is None else scored.unionByName(part)
    # The best of each language are the best of the best of its parts, so that no task sorts a whole language.
    order = F.desc("score"), F.desc("n"), "phrase"
    some, best = (Window.partitionBy("lang", *part).orderBy(*order) for part in ([F.pmod(F.xxhash64("phrase"), F.lit(64))], []))
    some_best = scored.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    return some_best.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
