"""Sources and sinks: JSON Lines postings, text lines, score and sentence files."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException

from laborlens.operators.postings import documents
from laborlens.sources import sinks
from laborlens.sources.tables import read_lines, read_postings_json


def test_postings_from_json_lines(spark, scratch):
    # made-up postings, one JSON object per line
    path = os.path.join(scratch, "feed-2017-04.json")
    rows = [
        {"id": "x1", "occupationalCategory": ["15-1132.00"], "skills": ["Java", None], "numberOfOpenings": 2},
        {"id": "x2", "skills": [], "title": "Clerk"},
    ]
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    df = read_postings_json(spark, path)
    got = {r.id: r for r in df.collect()}
    assert got["x1"].skills == ["Java", None] and got["x1"].numberOfOpenings == 2
    assert got["x2"].occupationalCategory is None and got["x2"].title == "Clerk"
    assert [r.sentence for r in documents(df, keep=()).collect()] == ["Java"]


def test_text_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as f:
        f.write('a,"11.01",1\n\n"x, y",2\n')
    assert [r.value for r in read_lines(spark, path).collect()] == ['a,"11.01",1', "", '"x, y",2']


def test_score_lines_use_java_double_text_and_keep_order(spark, scratch):
    df = spark.createDataFrame([(0.0001, "b"), (2.5, "a"), (0.5, "c"), (12345678.0, "d")], "score double, term string")
    path = os.path.join(scratch, "scores")
    sinks.write_scores(df, path)
    lines = [line.rstrip("\n") for p in sorted(glob.glob(os.path.join(path, "part-*"))) for line in open(p)]
    assert lines == ["(1.0E-4,b)", "(0.5,c)", "(2.5,a)", "(1.2345678E7,d)"]
    with pytest.raises(AnalysisException):
        sinks.write_scores(df, path)


def test_sentences_go_to_one_file(spark, scratch):
    df = spark.createDataFrame([(f"s{i}",) for i in range(50)], "sentence string").repartition(5)
    path = os.path.join(scratch, "sentences")
    sinks.write_sentences(df, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    assert sorted(line.rstrip("\n") for line in open(parts[0])) == sorted(f"[s{i}]" for i in range(50))


def test_the_task_that_writes_the_sentences_reads_them_compressed(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "job_dir", lambda spark, name: os.path.join(scratch, name))
    df = spark.range(20_000).selectExpr("concat_ws(' ', 'project management and databases', id) AS sentence")
    sinks.write_sentences(df, os.path.join(scratch, "sentences"))
    (part,) = glob.glob(os.path.join(scratch, "sentences", "part-*"))
    read = sum(os.path.getsize(p) for p in glob.glob(os.path.join(scratch, "sentence_lines", "lines", "part-*")))
    assert 0 < read < os.path.getsize(part) / 3 and sum(1 for _ in open(part)) == 20_000


def test_no_sentences_are_one_empty_file(spark, scratch):
    path = os.path.join(scratch, "sentences")
    sinks.write_sentences(spark.createDataFrame([], "sentence string"), path)
    assert [os.path.getsize(p) for p in glob.glob(os.path.join(path, "part-*"))] == [0]
