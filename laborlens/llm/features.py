"""Words and word runs of whole columns of text as arrays, with the separators of the caller's choice."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa

from laborlens.llm.texts import mix, powers, utf8

UPPER, LOWER = slice(65, 91), slice(97, 123)
NEAR = 64  # bytes whose place before the end of a word is looked up directly


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z read as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[UPPER] = table[LOWER]
    return table[data]


def split_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts: runs of bytes not marked in ``separators`` (256 booleans).

    Returns the texts' bytes with A-Z read as a-z, the first byte and the end of each word, and where each text's
    words begin (with the end as last).  Null texts are empty; a word ends with its text.
    """
    data, starts = utf8(texts)
    inside = np.concatenate([[False], ~separators[data], [False]])
    # Where one text's last word touches the next text's first one, both borders are put in by hand.
    cuts = np.unique(starts[1:-1])
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    first = np.sort(np.concatenate([np.flatnonzero(inside[1:] & ~inside[:-1]), touching]))
    end = np.sort(np.concatenate([np.flatnonzero(inside[:-1] & ~inside[1:]), touching]))
    return lower_case(data), first, end, np.searchsorted(first, starts)


@cache
def hash_codes() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(first):
        return np.zeros(0, np.uint64)
    up, down = powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_codes()[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[end] - sums[first]) * down[first])


def cut_out(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between ``first`` and ``end`` of each row, as text."""
    sizes = end - first
    ends = np.concatenate([[0], np.cumsum(sizes)])
    chosen = np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)
    raw = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[chosen])])
    return raw.cast(pa.large_string()).cast(pa.string())


@cache
def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """How a CRC-32 (without its constant part) changes over following bytes.

    The first table moves each of its four bytes over 0 to NEAR zero bytes, the second over 2**i of them.
    """
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    near = [np.arange(256, dtype=np.uint32) << np.uint32(8 * np.arange(4)[:, None])]
    for _ in range(NEAR):
        near.append((near[-1] >> np.uint32(8)) ^ one[near[-1] & np.uint32(255)])
    far = [near[1]]
    for _ in range(40):
        far.append(moved(far[-1], *far[-1]))
    return np.array(near).transpose(1, 0, 2).copy(), np.array(far)


def moved(crc: np.ndarray, *tables: np.ndarray) -> np.ndarray:
    parts = crc.view(np.uint8).reshape(*crc.shape, 4)
    return tables[0][parts[..., 0]] ^ tables[1][parts[..., 1]] ^ tables[2][parts[..., 2]] ^ tables[3][parts[..., 3]]


def crc_after(crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What becomes of each value so many bytes later."""
    near, far = crc_tables()
    parts, row = np.ascontiguousarray(crc).view(np.uint8).reshape(-1, 4), np.minimum(sizes, NEAR) * 256
    out = near[0].ravel()[row + parts[:, 0]]
    for i in range(1, 4):
        out ^= near[i].ravel()[row + parts[:, i]]
    for at in np.flatnonzero(sizes > NEAR):
        rest, value = int(sizes[at]) - NEAR, out[at : at + 1]
        for i in range(rest.bit_length()):
            if rest >> i & 1:
                value = moved(value, *far[i])
        out[at] = value[0]
    return out


@cache
def zeros_crc(size: int) -> int:
    return zlib.crc32(bytes(size))


def run_crcs(data: np.ndarray, first: np.ndarray, end: np.ndarray, starts: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``most`` words, the words that so many begin at, and the CRC-32 of those words joined by one space.

    CRC-32 is linear: that of a run follows from those of its words, without putting its text together.
    """
    sizes = end - first
    if not len(first):
        return [(np.zeros(0, np.int64), np.zeros(0, np.uint32))] * most
    # What each byte of a word adds at the word's end; long words are taken as wholes.
    ends = np.cumsum(sizes)
    chosen = np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)
    left = np.minimum(np.repeat(end, sizes) - chosen, NEAR)
    words = np.bitwise_xor.reduceat(crc_tables()[0][0].ravel()[left * 256 + data[chosen]], ends - sizes)
    for i in np.flatnonzero(sizes > NEAR):
        words[i] = zlib.crc32(data[first[i] : end[i]]) ^ zeros_crc(int(sizes[i]))
    with_space = words ^ crc_after(np.full(len(words), zlib.crc32(b" ") ^ zeros_crc(1), np.uint32), sizes)
    text_end = np.repeat(starts[1:], np.diff(starts))
    at, crc, length, out = np.arange(len(first)), words, sizes, []
    for count in range(1, most + 1):
        if count > 1:
            fits = at + count - 1 < text_end[at]
            at, crc, length = at[fits], crc[fits], length[fits]
            last = at + count - 1
            crc = crc_after(crc, sizes[last] + 1) ^ with_space[last]
            length = length + 1 + sizes[last]
        # Joined texts of one length share the constant part.
        known = np.array([zeros_crc(n) for n in range(min(4 * NEAR, int(length.max(initial=0)) + 1))] or [0], np.uint32)
        constant = known[np.minimum(length, len(known) - 1)]
        for i in np.flatnonzero(length >= len(known)):
            constant[i] = zeros_crc(int(length[i]))
        out.append((at, crc ^ constant))
    return out
