"""Word hashes and shingles against plain Python, byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborlens.llm import bpe
from laborlens.llm.texts import shingles, slices, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TEXT = st.text(st.sampled_from("aAbéÉ \n\t\x1c\xa0　.'sΣ19") | st.characters(exclude_categories=["Cs"]), max_size=40)


def plain_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | TEXT, max_size=8))
def test_words_and_shingles(texts):
    hashes, _, _, starts = words(pa.array(["dropped", *texts], pa.string()).slice(1))
    names = {}
    for text, a, b in zip(texts, starts, starts[1:], strict=False):
        own = plain_words(text)
        assert len(own) == b - a
        for word, value in zip(own, hashes[a:b].tolist(), strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    sets, ends = shingles(hashes, starts, 3)
    for text, a, b in zip(texts, ends, ends[1:], strict=False):
        own = plain_words(text)
        assert b - a == len({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
        assert sorted(sets[a:b]) == list(sets[a:b])


def test_slices_cover_all_rows():
    texts = pa.array(["a" * 50, None, "", "b" * 5, "c" * 200, "d"])
    parts = [p.to_pylist() for p in slices(texts, 60)]
    assert sum(parts, []) == texts.to_pylist() and len(parts) > 2


@settings(max_examples=200, deadline=None)
@given(TEXT, st.data())
def test_encoding_and_joining(text, data):
    library, own = Tokenizer.from_file(FILE), bpe.encoder(FILE)
    wanted = library.encode(text, add_special_tokens=False).ids
    assert own.encode([text])[0].tolist() == wanted
    cuts = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=4)))
    pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
    assert own.join_all([(p, own.encode([p])[0]) for p in pieces]).tolist() == wanted


def test_documents_encode_as_the_library_does(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 50)
    library = Tokenizer.from_file(FILE)
    # Texts made up for the test.
    texts = [None, "", " ", "Short text.", "don't stop " * 300, "unbroken" * 400, "12" * 300, "É" * 333 + " <|endoftext|> x",
             "a <|startoftext|>b" * 40, "漢字" * 200, "same", "same"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, ids int")
    encoded = bpe.encode_texts(df, FILE).withColumn("decoded", bpe.decode_tokens(FILE)("ids")).collect()
    assert len(encoded) == len(texts)
    for r in encoded:
        wanted = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == wanted and r.decoded == library.decode(wanted, skip_special_tokens=False) and r.row == "x"
    digests = bpe.token_digests(bpe.encode_texts(df, FILE), FILE)
    assert digests.filter(F.col("n_tokens") == 0).count() == 3
    assert bpe.encode_texts(df.limit(0), FILE).collect() == []


def test_each_text_is_encoded_once(spark):
    df = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    digests = bpe.token_digests(bpe.encode_texts(df, FILE), FILE)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"ArrowEvalPython \[([^\]]*)", plan)
    assert sorted(step.split("(")[0] for step in steps) == ["decode", "decode", "encode_all", "encode_all", "join_all"]
