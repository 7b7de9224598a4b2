"""The corpus pipeline on a small made-up corpus, and its stages on odd tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, size):
    return " ".join(rng.choice("aeiou") + rng.choice("bdgklmnprst") + rng.choice(["ing", "ed", "er", "al", ""]) + str(rng.randrange(99))
                    for _ in range(size))


def lines(rng, count):
    return "\n".join(prose(rng, 12) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and what each planted document should come to."""
    rng = random.Random(8)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: lines(rng, 10) for i in range(200)}
    junk = {i: "".join(rng.choice("$#!%&*@XQZ ") for _ in range(600)) for i in range(200, 300)}  # made up to look broken
    labels = [(i, 1) for i in range(150)] + [(i, 0) for i in range(200, 270)]
    item = prose(rng, 30)
    shared = prose(rng, 12)
    # One line for each hundred words, so that only the near-duplicate stage can tell these two.
    copied = prose(rng, 100)
    planted = {
        400: copied, 401: copied + " more", 402: texts[3],
        403: f"{lines(rng, 5)} {item.upper()} {prose(rng, 10)}",
        404: f"{shared}\n{lines(rng, 5)}", 405: f"{lines(rng, 5)}\n{shared}",
    }
    rows = [(i, t, "en", None, len(t)) for i, t in (texts | junk | planted).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts | planted, shared


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, corpus):
    folder, texts, shared = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # 401 is nearly 400, 402 repeats lines only, 403 holds a benchmark item.
    assert set(got) == set(texts) - {401, 402, 403}
    assert shared in got[404].text and shared not in got[405].text
    assert got[405].n_chars == len(got[405].text)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.ids == tokenizer.encode(r.text, add_special_tokens=False).ids for r in got.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, corpus, name, stage):
    folder, texts, _ = corpus
    rows = [(1, None, None, None, None), (2, "", "en", "x", 0), (None, texts[5], None, None, 1), (3, texts[5], "en", "x", 1),
            (3, texts[5], "en", "x", 1), (4, prose(random.Random(1), 20_000), None, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("places", "kept", "id", "near")})
    got = stage(spark, df, folder)
    assert got.columns[: len(df.columns)] == df.columns
    kept = got.collect()
    assert all(r.places == r.kept == r.id == r.near == "own" for r in kept)
    if name != "quality classifier":  # it has no labels for these rows and lets all pass or judges them alike
        assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "3", "3", "4", "None"]
    assert stage(spark, df.limit(0), folder).collect() == []
