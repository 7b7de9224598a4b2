"""Tokenizing, cleaning, legacy hash buckets and in-row value counts."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborlens.functions.text import clean_term, legacy_bucket, tokenize, value_counts


def _tokens(spark, sentences):
    df = spark.createDataFrame([(s,) for s in sentences], "sentence string")
    return [r[0] for r in df.select(tokenize("sentence")).collect()]


def test_tokenizer_keeps_leading_and_inner_empty_tokens(spark):
    got = _tokens(spark, ["A  b ", " a", "", " \t\n", "a b", "x\x0by", "Java,\tSQL", None])
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a b"], ["x", "y"], ["java,", "sql"], None]


def test_clean_term_deletes_six_characters(spark):
    df = spark.createDataFrame([("(node.js)",), ("java,",), ("c/c++",), (".net",), ("a:b;c",)], "t string")
    assert [r[0] for r in df.select(clean_term("t")).collect()] == ["nodejs", "java", "c/c++", "net", "abc"]


def test_legacy_buckets_match_the_old_hashing(spark):
    expected = {"": 28, "java": 63, "java,": 9, "r": 34, "go": 61, "python": 61, "sql": 6, "c++": 44, "scala": 18, "é": 54}
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r[0]: r[1] for r in df.select("t", legacy_bucket("t")).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "", "java", "é", "c++"]), max_size=40), min_size=1, max_size=8))
def test_value_counts_equal_a_counter(spark, arrays):
    df = spark.createDataFrame([(a,) for a in arrays], "a array<string>")
    rows = df.select(value_counts(F.col("a"), "v", "n").alias("c")).collect()
    for arr, row in zip(arrays, rows):
        assert {e["v"]: e["n"] for e in row["c"]} == dict(collections.Counter(arr))
        assert [e["v"] for e in row["c"]] == sorted(set(arr))
