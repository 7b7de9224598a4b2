"""Parsing raw feed lines: typed fields, repairs and quarantine.

The feed lines below are made up for the test.
"""

from __future__ import annotations

import os

from laborlens.plans import feeds
from laborlens.sources import feed

FILE = "jobpostings-2017-04.jsonl"
LINES = [
    '{"id":"a1","title":"Dev","occupationalCategory":["15-1132.00"],"skills":["Java","SQL"],"numberOfOpenings":2,'
    '"hiringOrganization":{"name":"Acme","sameAs":null,"extra":1},"baseSalary":{"minValue":50000,"maxValue":null,"unitText":"YEAR"}}',
    '  {"id":"a2","occupationalCategory":"15-1121.00","skills":"Java, Python","numberOfOpenings":"3","unknownKey":true}  ',
    '{"id":"a3","title":7,"skills":["x"],"numberOfOpenings":2.5,"jobLocation":{"address":{"addressRegion":"CA"}}}',
    '{"id":"a4","title":"Caf\\u00e9","skills":null}',
    '{"id":"a5","title":"trunc',
    "",
    "   ",
    "<html><body>502 Bad Gateway</body></html>",
    '["not","an","object"]',
]


def _parsed(spark):
    return feed.parse_feed_lines(spark.createDataFrame([(FILE, v) for v in LINES], "file string, value string"))


def test_rows_and_repairs(spark):
    rows = {r.id: r for r in feed.posting_rows(_parsed(spark)).collect()}
    assert sorted(rows) == ["a1", "a2", "a3", "a4"]
    a1, a2, a3, a4 = rows["a1"], rows["a2"], rows["a3"], rows["a4"]
    assert a1.skills == ["Java", "SQL"] and a1.numberOfOpenings == 2
    assert a1.hiringOrganization.name == "Acme" and a1.baseSalary.minValue == 50000.0
    assert a2.occupationalCategory == ["15-1121.00"] and a2.skills == ["Java, Python"] and a2.numberOfOpenings == 3
    assert a3.title is None and a3.numberOfOpenings is None and a3.jobLocation.address.addressRegion == "CA"
    assert a4.title == "Café" and a4.skills is None
    assert {r.feedMonth for r in rows.values()} == {"2017-04"} and {r.file for r in rows.values()} == {FILE}


def test_quarantine_and_summary(spark):
    parsed = _parsed(spark)
    assert sorted(r.value for r in feed.quarantined_lines(parsed).collect()) == sorted(LINES[4:])
    s = feed.feed_ingest_summary(parsed).first()
    assert (s.lines, s.parsed, s.quarantined, s.blank, s.repaired) == (9, 4, 5, 2, 1)


def test_ingest_job_writes_rows_and_quarantine(spark, tables_root, scratch):
    out = os.path.join(scratch, "ingest")
    rows = feeds.ingest_posting_feed(spark, os.path.join(tables_root, "sf0.001"), out)
    lines = spark.read.parquet(os.path.join(tables_root, "sf0.001", "posting_feed.parquet"))
    assert rows.count() + feeds.quarantine(spark, out).count() == lines.count()
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()
    assert sum(r.parsed for r in summary) == rows.count()
    assert sum(r.lines for r in summary) == lines.count()


def test_only_one_complete_object_counts(spark):
    lines = {
        '{"id":"b1"} xyz': None, '{"id":"b2"}{"id":"b3"}': None, '{"id":"b4"},{"id":"b5"}': None, "null": None, "1": None,
        '{"id":"c1","title":"a","title":"b"}': None, '{"id":"c2","skills":[7,8]}': None, '{"id":"c3","skills":[{"a":1}]}': None,
        '{"id":"c4","skills":["a",null]}': ["a", None], '{"id":"c5","skills":[]}': [], '{"id":"c6","skills":["a",1]}': None,
    }
    parsed = feed.parse_feed_lines(spark.createDataFrame([(FILE, v) for v in lines], "file string, value string"))
    rows = {r.id: r for r in feed.posting_rows(parsed).collect()}
    assert sorted(rows) == ["c1", "c2", "c3", "c4", "c5", "c6"] and rows["c1"].title == "b"
    assert [rows[f"c{i}"].skills for i in range(2, 7)] == list(lines.values())[6:]
    assert sorted(r.value for r in feed.quarantined_lines(parsed).collect()) == sorted(list(lines)[:5])
