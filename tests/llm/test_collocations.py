"""Phrase mining against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from laborlens.llm import collocations


def plain(documents, least, top):
    counts, totals = {}, Counter()
    for lang, text in documents:
        lang = lang if lang is not None else "und"
        own = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(a, inside.get(p[i : i + k], 0))
        n, rows = totals[lang], []
        for p, a in frequent.items():
            if inside.get(p, 0) < a:
                score, _, l, r = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_pairs_are_counted_in_tiles_and_as_coordinates(monkeypatch):
    monkeypatch.setattr(collocations, "RANKED", 40)
    monkeypatch.setattr(collocations, "TILE", 8)
    rng = np.random.default_rng(1)
    numbers = np.minimum(rng.geometric(0.1, 5000), 40).astype(np.uint64)
    numbers[::50] |= collocations.HASHED
    got = Counter()
    for first, second, n in collocations.count_pairs(numbers[:-1], numbers[1:]):
        for a, b, c in zip(first.tolist(), second.tolist(), n.tolist(), strict=True):
            assert (a, b) not in got
            got[a, b] = c
    assert got == Counter(zip(numbers[:-1].tolist(), numbers[1:].tolist(), strict=True))


@pytest.mark.parametrize("ranked, bits", [(1 << 18, 1 << 26), (16, 1 << 7)])
def test_phrases_equal_plain_python(spark, monkeypatch, ranked, bits):
    for name, value in (("RANKED", ranked), ("FIELD_BITS", bits)):
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(ranked)
    words = ["The", "of", "été", "New", "York", "漢字", "x\x0b", "a" * 90, *(f"w{i}" for i in range(60))]

    def text(size):
        return "".join(rng.choice(words[: rng.choice([5, 70])]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "--"]) for _ in range(size))

    documents = [(rng.choice(["en", "de", None]), text(rng.randrange(80))) for _ in range(150)]
    documents += [("en", "one two three four five six " * 20)] * 3 + [("en", None), ("en", ""), (None, " ., "), ("fr", text(9000)), ("", "a b " * 30), ("und", "x y")]
    df = spark.createDataFrame([(g, t, "x", 1) for g, t in documents], "lang string, text string, phrase string, n int")
    got = collocations.phrases(df.repartition(3), least=12, top=60)
    assert sorted(tuple(r) for r in got.collect()) == plain(documents, 12, 60)
    assert {t for c, t in got.dtypes if c not in ("lang", "phrase")} == {"bigint"}


def test_words_that_are_names_of_languages(spark):
    documents = [("de", "es es ja " * 9), ("es", "de no de " * 7)]
    df = spark.createDataFrame(documents, "lang string, text string")
    assert sorted(tuple(r) for r in collocations.phrases(df, least=5, top=60).collect()) == plain(documents, 5, 60)


def test_scores_beyond_64_bits(spark):
    n = 4_000_000_000_000_000
    row = spark.createDataFrame([([n, n // 3], [n, n // 3], n // 3, 7 * n)], "heads array<long>, tails array<long>, n long, total long")
    cuts, weakest = collocations.weakest_cut(2)
    assert row.withColumn("cuts", cuts).select(weakest.alias("c")).first().c.score == 1000 * (n // 3) * 7 * n // (n * n)


def test_no_phrases(spark):
    df = spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")
    assert collocations.phrases(df).collect() == [] and collocations.phrases(df.limit(0)).collect() == []
