"""Operators over documents, against brute force on small made-up corpora."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.llm import near_dedup
from laborlens.llm.decontamination import benchmark_matches, best_match
from laborlens.llm.licenses import TEMPLATES, licence_matches
from laborlens.llm.line_dedup import remove_repeated_lines
from laborlens.llm.near_dedup import near_duplicates
from laborlens.llm.quality import fit_quality, quality_score

SCHEMA = "doc_id long, text string, id long, kept string"  # id and kept clash with names used inside


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA)


def sentence(rng, size, words=5000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(size))


def edited(rng, text, edits):
    own = text.split()
    for _ in range(edits):
        at = rng.randrange(len(own))
        match rng.randrange(3):
            case 0: own[at] = f"x{rng.random()}"
            case 1: own.insert(at, "added")
            case _: own.pop(at)
    return " ".join(own)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("size, similarity, blocks", [(5, 0.8, False), (3, 0.85, True)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, size, similarity, blocks):
    if blocks:  # split every group
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 4)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    rng = random.Random(size)
    bases = [sentence(rng, 60) for _ in range(12)]
    texts = [edited(rng, b, rng.randrange(5)) for b in bases for _ in range(12)] + bases[:3] * 3
    texts += ["", None, " \n", "one", "ONE", "one two", "one  two", "one two three", sentence(rng, 30_000)]
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    sets = {}
    for i, text in documents:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= round(similarity * 100) * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = near_duplicates(frame(spark, documents + [(None, "no id"), (None, "no id")]), size, similarity).collect()
    assert len(got) == len(documents) + 2
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)


def test_signature_chunks_find_every_pair_within_the_threshold():
    rng = np.random.default_rng(3)
    threshold = near_dedup.distance_threshold(0.85)
    first = rng.integers(0, 256, (300, near_dedup.SYMBOLS), dtype=np.uint8)
    second = first.copy()
    for row in second:
        wrong = rng.choice(near_dedup.SYMBOLS, threshold, replace=False)
        row[wrong] += np.uint8(1)
    a, b = (near_dedup.chunk_keys(x, threshold) for x in (first, second))
    assert (a == b).any(axis=1).all()


def test_benchmark_passages_are_found_despite_edits(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([11, 15, 22, 23, 40, 59, 64, 200])]
    benchmark = spark.createDataFrame([*items, (90, "too short to be chance"), (91, None), (None, sentence(rng, 20)), (92, "")], "item_id long, text string")
    texts, wanted = [], {}
    for copy in range(20):
        for item, text in items:
            planted = edited(rng, text, int(0.1 * len(text.split())))
            texts.append(f"{sentence(rng, rng.randrange(40))} {planted.upper()}\n{sentence(rng, rng.randrange(40))}")
            wanted[len(texts) - 1] = item
    clean = len(texts)
    texts += [sentence(rng, 100) for _ in range(200)] + [None, "", items[3][1], sentence(rng, 20_000)]
    df = frame(spark, enumerate(texts)).withColumn("found", benchmark_matches(benchmark, F.col("text")))
    got = {r.doc_id: {f.item_id for f in r.found or []} for r in df.collect()}
    assert sum(got[i] == {item} for i, item in wanted.items()) >= 0.98 * len(wanted)
    assert {i for i in range(clean, len(texts)) if got[i]} == {clean + 202}


def test_benchmark_passages_with_every_edit_allowed_are_found(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([11, 15, 24, 40, 59, 64, 65, 200])]
    texts, wanted = [], []
    for item, text in items:
        own = text.split()
        most = len(own) // 5
        for before in range(16):  # words before the passage
            changed = rng.sample(range(len(own)), most)
            middle = rng.randrange(len(own) - most)
            for planted in (
                own[most:],  # the beginning is missing
                own[:-most],
                [f"x{i}" for i in range(most)] + own[most:],
                own[:middle] + ["x"] * most + own[middle + most:],
                [f"x{i}" if i in changed else w for i, w in enumerate(own)],
                [w for i, w in enumerate(own) if i not in changed],
                edited(rng, text, most).split(),
            ):
                texts.append(" ".join([sentence(rng, before), *planted, sentence(rng, 20)]))
                wanted.append(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = frame(spark, enumerate(texts)).withColumn("found", benchmark_matches(benchmark, F.col("text"))).collect()
    assert [{f.item_id for f in r.found} for r in sorted(found, key=lambda r: r.doc_id)] == [{item} for item in wanted]


def test_items_of_all_lengths_may_have_one_edit_in_five_words(spark):
    rng = random.Random(9)
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 13)]
    texts, wanted = [], []
    for n, text in items:
        own = text.split()
        for before in range(5):
            texts.append(" ".join([sentence(rng, before), text.upper(), sentence(rng, before % 3), text]))
            wanted.append([(n, 0), (n, 0)])
        for edits in (n // 5, n // 5 + 1):
            changed = rng.sample(range(n), min(n, edits))
            texts.append(" ".join(["before", *(f"x{i}" if i in changed else w for i, w in enumerate(own)), "after"]))
            wanted.append([(n, edits)] if edits <= n // 5 else [])
    texts += ["i2w0", "i2w1"]  # an item does not go from one text into the next
    wanted += [[], []]
    benchmark = spark.createDataFrame([*items, (20, " \n"), (21, "")], "item_id long, text string")
    found = frame(spark, enumerate(texts)).withColumn("found", benchmark_matches(benchmark, F.col("text"))).collect()
    assert [[(f.item_id, f.edits) for f in r.found] for r in sorted(found, key=lambda r: r.doc_id)] == wanted


def test_items_with_a_common_beginning_and_repeated_items(spark):
    rng = random.Random(12)
    head = "which of the following is the "
    items = [(i, head + sentence(rng, 20)) for i in range(3000)]
    df = frame(spark, [(0, " ".join(head + sentence(rng, 25) for _ in range(50))), (1, f"{head}{items[7][1]} x"), (2, None)])
    benchmark = spark.createDataFrame([*items, items[7], (9000, items[7][1])], "item_id long, text string")
    got = {r.doc_id: [f.item_id for f in r.found] for r in df.withColumn("found", benchmark_matches(benchmark, F.col("text"))).collect()}
    assert got == {0: [], 1: [7, 9000], 2: []}
    assert df.select(F.size(benchmark_matches(benchmark.limit(0), F.col("text"))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_edit_distance_within_a_text():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        least, end = best_match(a, b)
        every = {(i, j): distance(a, b[i:j]) for j in range(len(b) + 1) for i in range(j + 1)}
        assert least == min(every.values()) == min(v for (_, j), v in every.items() if j == end)


def test_lines_equal_brute_force(spark):
    rng = random.Random(2)
    letters = "abcdeé "
    bases = ["".join(rng.choice(letters) for _ in range(rng.randrange(8, 45))).strip() for _ in range(25)]

    def changed(line):
        own = list(line)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = rng.choice(["", "z", "b"])
        return "".join(own)

    documents = [(i, "\n".join(changed(rng.choice(bases)) for _ in range(rng.randrange(1, 6)))) for i in range(80)]
    documents += [(100, "short\n\nshort\nshorT"), (101, " short \nnew"), (102, None), (103, ""), (104, "\n\n")]
    seen, wanted = [], {}
    for i, text in documents:
        kept = []
        for line in (text or "").split("\n"):
            own = line.strip(" ")
            near = own != "" and any(own == o or distance(own, o) <= min(len(own) // 10, len(o) // 10, 2) for o in seen)
            if own:
                seen.append(own)
            if not near:
                kept.append(line)
        wanted[i] = None if text is None else "\n".join(kept)
    rows = [*documents, (None, "short"), (None, "short")]
    got = remove_repeated_lines(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.text for r in got if r.doc_id is not None} == wanted
    assert all(r.text == "short" for r in got if r.doc_id is None)


def test_lines_leave_other_columns_alone(spark):
    names = ["filled", "gone", "near", "places", "place", "line", "others", "a.b"]  # some are also used inside
    line = "a line that is long enough to be compared"
    rows = [(*names, 1, line, 9), (*names, 2, line + "s\nnew", 9), (*names, None, line, 9)]
    df = spark.createDataFrame(rows, [*names, "doc_id", "text", "kept_lines"])
    got = remove_repeated_lines(df)
    assert got.columns == [*names, "doc_id", "text", "removed_lines", "kept_lines"]
    assert {tuple(r) for r in got.collect()} == {
        (*names, 1, line, 0, 1), (*names, 2, "new", 1, 1), (*names, None, line, 0, 1)}
    assert remove_repeated_lines(df.limit(0)).collect() == []


def licences_in(spark, texts):
    found = frame(spark, enumerate(texts)).withColumn("found", licence_matches(F.col("text"))).collect()
    return [[f.license for f in r.found] for r in sorted(found, key=lambda r: r.doc_id)]


def test_licences_are_found_with_their_place(spark):
    notices = [(name, " ".join(re.sub("[{}]", "", text).split())) for name, text in TEMPLATES.items()]
    rng = random.Random(4)
    texts = [f"é {sentence(rng, 30)}\n{text} {sentence(rng, 30)}" for _, text in notices]
    got = frame(spark, enumerate(texts)).withColumn("found", licence_matches(F.col("text"))).collect()
    for r in got:
        (name, text), (place,) = notices[r.doc_id], r.found
        assert (place.license, place.coverage, r.text[place.start : place.end]) == (name, 1, text.rstrip("./"))
    twice = notices[1][1]
    assert licences_in(spark, ["", None, "License", sentence(rng, 5000), f"{twice} {twice}", twice, twice]) == [
        [], [], [], [], [notices[1][0]] * 2, [notices[1][0]], [notices[1][0]]]


def test_licences_with_other_words_changed(spark):
    rng = random.Random(10)
    texts, wanted = [], []
    for name, text in TEMPLATES.items():
        own = re.sub(r"(?s)\{.*?\}", lambda m: m[0].replace(" ", "~"), " ".join(text.split())).split()
        free = [i for i, word in enumerate(own) if "{" not in word]
        for _ in range(5):
            changed = rng.sample(free, len(text.split()) // 20 or 1)
            words = [f"x{i}" if i in changed else w for i, w in enumerate(own)]
            texts.append(f"{sentence(rng, 9)} {re.sub('[{}]', '', ' '.join(words)).replace('~', ' ')} {sentence(rng, 5)}")
            wanted.append([name])
    assert licences_in(spark, texts) == wanted


def test_other_licences_are_not_misreported(spark):
    texts = {
        "Released under the BSD License.": ["BSD mention"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0 mention"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0 mention"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 4.0 International License.": [],
        "Licensed under the Educational Community License, Version 2.0.": [],
        "Released under the Zed License.": [],
    }
    assert licences_in(spark, texts) == list(texts.values())


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("the", "on", "in") for b in ("re", "st", "al") for c in ("ing", "ed", "er", "")]
    texts, labels = [], []
    for i in range(600):
        good = i % 3 != 0
        own = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        texts.append((i, " ".join(own) if good else " ".join(f"{w.upper()}$$!" for w in own)))
        labels.append((i, int(good), "x"))
    df = frame(spark, [*texts, (700, None), (701, ""), (702, " ".join(rng.choices(words, k=30_000))), (None, "x")])
    known = spark.createDataFrame([*labels[:400], (None, 1, "x"), (5, None, "x"), (999, 1, "x")], "doc_id long, quality int, text string")
    got = {r.doc_id: r.s for r in df.select("doc_id", quality_score(fit_quality(df, known), F.col("text")).alias("s")).collect()}
    assert len(got) == 604 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(q) for i, q, _ in labels[400:]) >= 0.98 * 200
    assert got[702] > 0.5 and got[700] == got[701]
    one_class = fit_quality(df, known.filter("quality = 1"))
    assert df.select(quality_score(one_class, F.col("text")).alias("s")).filter("s < 0.5").count() == 0
    assert fit_quality(df.limit(0), known).good == b""
