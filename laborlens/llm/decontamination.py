"""Finding passages of benchmark items inside documents, also where a few words were changed.

Documents and items are sequences of words.  An item that may have so many edits is cut into one piece
more: whatever the edits and wherever they are, they leave one piece as it was.  The pieces are looked up
at every word of a document, and what is found is confirmed by exact edit distance, so no passage is missed.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.texts import mix, slices, words

MARKS = 256  # bits that show which words a stretch of text may hold
HITS = 20_000  # pieces found that are looked at together
MOST_WORDS = 64  # longer items are looked for in parts
EDITS = 0.2  # edits allowed for each word of an item
ITEM_CHARS = 5_000_000  # of benchmark text in one index; a worker needs about 2.5 bytes for each


def run_keys(hashes: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each number of words up to ``most``, a key of that many words from each word on."""
    padded, keys = np.concatenate([hashes, np.zeros(most, np.uint64)]), np.zeros(len(hashes), np.uint64)
    for size in range(1, most + 1):
        keys = mix(keys + padded[size - 1 : size - 1 + len(hashes)])
        yield size, keys


def blocks(counts: np.ndarray) -> list[slice]:
    """Runs of rows that add up to about HITS, or single rows."""
    part = np.cumsum(counts) // HITS
    cuts = np.flatnonzero(np.diff(part)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(counts)], strict=True) if b > a]


def marks(hashes: np.ndarray) -> np.ndarray:
    """One of MARKS bits for each word, in rows of 64 bits each."""
    out = np.zeros((len(hashes), MARKS // 64), np.uint64)
    out[np.arange(len(hashes)), (hashes >> np.uint64(32)) % np.uint64(MARKS // 64)] = np.uint64(1) << (hashes & np.uint64(63))
    return out


def joint_marks(own: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The marks of all words from ``first`` to ``end``, for each of these stretches."""
    size = end - first
    row = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
    return np.bitwise_or.reduceat(own[row], np.cumsum(size) - size) if len(size) else own[:0]


@dataclass
class ItemIndex:
    ids: list[int]
    items: list[np.ndarray]  # word hashes
    sizes: np.ndarray  # in words
    most: np.ndarray  # edits allowed
    marks: np.ndarray  # of all words of an item
    tables: dict  # words in a piece: a filter of bits, sorted keys, and the item and offset of each

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> ItemIndex:
        ids, items = [], []
        hashes, _, _, starts = words(pa.array([text for _, text in rows], pa.string()))
        for (item, _), a, b in zip(rows, starts, starts[1:], strict=False):
            parts = math.ceil((b - a) / MOST_WORDS)
            for part in np.array_split(hashes[a:b], parts) if parts else []:
                ids.append(item)
                items.append(part)
        lengths = np.array([len(i) for i in items], np.int64)
        most = lengths * 100 // round(100 / EDITS)
        pieces = most + 1
        own = np.repeat(np.arange(len(items)), pieces)
        piece = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        offset, end = (lengths[own] * p // pieces[own] for p in (piece, piece + 1))
        begin, size = (np.cumsum(lengths) - lengths)[own] + offset, end - offset
        tables = {}
        for length, keys in run_keys(np.concatenate([np.zeros(0, np.uint64), *items]), int(size.max(initial=0))):
            chosen = np.flatnonzero(size == length)
            if len(chosen):
                chosen = chosen[np.argsort(keys[begin[chosen]])]
                keys = keys[begin[chosen]]
                present = np.zeros(1 << max(12, (len(keys) * 32).bit_length()), bool)
                present[keys & np.uint64(len(present) - 1)] = True
                tables[length] = np.packbits(present, bitorder="little"), keys, own[chosen].astype(np.int32), offset[chosen].astype(np.int8)
        own = marks(np.concatenate([np.zeros(0, np.uint64), *items]))
        return cls(ids, items, lengths, most, joint_marks(own, np.cumsum(lengths) - lengths, np.cumsum(lengths)), tables)

    def candidates(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct rows of text, item and the word at which the item would begin, by the pieces found.

        Many items may share a piece; those whose marks show more words missing than there may be edits are left out.
        """
        found = [np.zeros((0, 3), np.int64)]
        own = marks(hashes)
        for size, keys in run_keys(hashes, max(self.tables, default=0)):
            if size not in self.tables:
                continue
            present, sorted_keys, item, offset = self.tables[size]
            bit = keys & np.uint64(8 * len(present) - 1)
            hit = np.flatnonzero(present[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1))
            text = np.searchsorted(starts, hit, "right") - 1
            inside = hit + size <= starts[text + 1]  # a piece does not cross from one text into the next
            hit, text = hit[inside], text[inside]
            first, last = (np.searchsorted(sorted_keys, keys[hit], side) for side in ("left", "right"))
            for at in blocks(last - first):
                count = (last - first)[at]
                match = np.arange(count.sum()) - np.repeat(np.cumsum(count) - last[at], count)
                row, place = np.repeat(text[at], count), np.repeat(hit[at], count) - offset[match]
                likely = self.have_words(own, starts, row, item[match], place)
                found.append(np.column_stack([row, item[match], place - starts[row]])[likely])
        return np.unique(np.concatenate(found), axis=0)

    def have_words(self, own: np.ndarray, starts: np.ndarray, text: np.ndarray, item: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether a text has enough of an item's marks around a place; many items at one place are compared with one stretch."""
        size, most = self.sizes[item], self.most[item]
        stretch = (place + MOST_WORDS + text * MOST_WORDS) * (2 * MOST_WORDS) + size  # texts apart, as an item may begin before its text
        _, at, same = np.unique(stretch, return_index=True, return_inverse=True)
        first = np.maximum(place - most, starts[text])[at]
        end = np.minimum(place + size + most, starts[text + 1])[at]
        there = joint_marks(own, first, end)
        return np.bitwise_count(self.marks[item] & ~there[same]).sum(axis=1, dtype=np.int64) <= most

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, every item found in it with where it stands, in words, and its edits."""
        hashes, _, _, starts = words(texts)
        places: dict[tuple[int, int], set[tuple[int, int, int]]] = defaultdict(set)
        for text, item, place in self.candidates(hashes, starts).tolist():
            wanted, most = self.items[item].tolist(), int(self.most[item])
            begin = max(0, place - most)
            part = hashes[starts[text] + begin : min(starts[text + 1], starts[text] + place + len(wanted) + most)].tolist()
            different = set(wanted)
            if len(different.intersection(part)) < len(different) - most:
                continue  # more words are missing than there may be edits
            edits, end = best_match(wanted, part)
            if edits <= most:
                _, size = best_match(wanted[::-1], part[:end][::-1])
                places[text, self.ids[item]].add((edits, begin + end - size, begin + end))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text, item_id), found in places.items():
            out[text] += [{"item_id": item_id, "first_word": first, "n_words": end - first, "edits": edits}
                          for edits, first, end in closest(found)]
        return out


def closest(places: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of places (edits, first word and end) that overlap, the one with the fewest edits; in the order of the text."""
    kept: list[tuple[int, int, int]] = []
    for place in sorted(places):
        at = bisect(kept, place[1], key=lambda k: k[1])
        if (at == 0 or kept[at - 1][2] <= place[1]) and (at == len(kept) or place[2] <= kept[at][1]):
            kept.insert(at, place)
    return kept


def best_match(wanted: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``wanted`` and any stretch of ``text``, and where the first such stretch ends.

    Columns of the dynamic program are kept as the bits of two numbers (Myers' method).
    """
    places: dict[int, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    last, full = 1 << len(wanted) - 1, (1 << len(wanted)) - 1
    up, down, score = full, 0, len(wanted)
    best = score, 0
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & last) - bool(less & last)
        equal |= down
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(equal | more) & full, more & equal
        if score < best[0]:
            best = score, end
    return best


def benchmark_matches(benchmark: DataFrame, text: Column) -> Column:
    """The items of ``benchmark`` (item_id, text) found in a text: item_id, first_word, n_words and edits of each.

    An item is found where its words stand with at most one edit for every five.  Words are runs of bytes other
    than ASCII white space, A-Z read as a-z.  Items over MOST_WORDS words are looked for in equal parts.
    Short items with an edit can be chance: ``edits`` tells them apart.  Items without words or without item_id take
    no part; repeated items are found once for each item_id.  A null text, or an empty benchmark, gives nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / ITEM_CHARS))  # so that no single value sent to the workers is large
    kind = "array<struct<item_id:bigint,first_word:int,n_words:int,edits:int>>"

    def search(group: int) -> Column:
        index = ItemIndex.build([tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()])

        @F.arrow_udf(kind)
        def run(texts: pa.Array) -> pa.Array:
            fields = pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("edits", pa.int32())])
            return pa.array([found for part in slices(texts) for found in index.matches(part)], pa.list_(fields))

        return run(text)

    return F.concat(*[search(group) for group in range(groups)])


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, first_word, n_words and edits."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return documents.select("doc_id", F.explode(benchmark_matches(benchmark, F.col("text"))).alias("found")).select("doc_id", "found.*")
