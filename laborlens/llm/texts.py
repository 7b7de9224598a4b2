"""Whole columns of text as arrays of bytes and of word hashes, for work inside Arrow batches."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and where each begins (with the end as last); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    raw = texts.cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    starts = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES):
    """The rows in runs of about ``most`` bytes, so that working memory follows neither row count nor row length."""
    _, starts = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code for each byte, equal for a-z and A-Z, and 0 for white space; a random odd base."""
    rng = np.random.default_rng(7)
    codes = rng.integers(1, 2**63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes, rng.integers(2**62, 2**63, 1, dtype=np.uint64) | np.uint64(1)


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    base = byte_codes()[1]
    inverse = np.array([pow(int(base[0]), -1, 2**64)], np.uint64)
    up, down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.repeat(b, size - 1)])) for b in (base, inverse))
    return up, down


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: runs of bytes other than ASCII white space, A-Z read as a-z.

    Returns a 64-bit hash, the first byte and the end of every word, and where each text's words begin
    (with the end as last).
    """
    data, starts = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(starts), np.int64)
    coded = byte_codes()[0][data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = starts[:-1][np.diff(starts) > 0]
    begins[cuts] = inside[cuts]  # a word ends with its text
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    up, down = powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    hashes = np.add.reduceat(coded * up[: len(data)], first) * down[first] if len(first) else np.zeros(0, np.uint64)
    return mix(hashes), first, end, np.searchsorted(first, starts)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words has one run, of all of them; a text without words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[owner]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(owner), np.uint64)
    for i in range(size):
        rolled = mix(rolled + np.where(i < counts[owner], padded[at + i], np.uint64(i + 1)))
    order = np.argsort(rolled)
    order = order[np.argsort(owner[order].astype(np.int16 if len(counts) < 2**15 else np.int64), kind="stable")]
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
