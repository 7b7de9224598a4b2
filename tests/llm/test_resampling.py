"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from laborlens.llm import resampling

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))
    return words, [zlib.crc32(b" ".join(words[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(documents, target, percent):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in documents], target))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = []
    for doc_id, text in documents:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(buckets), weight, score, None, len(words)])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for i, row in enumerate(able[: len(able) * percent // 100]):
        row[4] = i + 1
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("few", [0, 40, 50_000])
def test_draw_equals_plain_python(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW", few)
    rng = random.Random(few)
    words = ["The", "café", "漢字", "x1", "runs", "ÉTÉ", "of", "b" * 70, *(f"w{i}" for i in range(300))]

    def text(size):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(size))

    documents = [(i, text(rng.randrange(60))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, " .,"), (303, text(20_000)), (None, text(50)), documents[7], documents[7], (305, documents[8][1])]
    target = [text(40) for _ in range(5)] + [None, ""]
    df = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in documents], "doc_id long, text string, rank int, first string, n_words string")
    got = resampling.resample(df.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 30).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[4] or 0)
    assert sorted((tuple(r) for r in got), key=key) == sorted(plain(documents, target, 30), key=key)


def test_draw_from_few_or_no_documents(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [(r.n_features, r.rank) for r in resampling.resample(df, df, 50).collect()] == [(6, None)]
    assert resampling.resample(df.limit(0), df.limit(0), 50).collect() == []
