"""Streaming jobs: results after every batch and across restarts equal batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from laborlens.functions.postings import week_start
from laborlens.operators import market
from laborlens.operators.postings import documents, late_postings
from laborlens.operators.skills import document_mentions
from laborlens.plans.feeds import latest_per_id
from laborlens.schema import FEED_LINE_SCHEMA, LINE_SCHEMA, POSTINGS_SCHEMA
from laborlens.sources import feed
from laborlens.sources.tables import read_line_table, read_postings, read_skill_terms
from laborlens.streaming import jobs
from tests.compare import differences


def _split_by_month(df, folder, months):
    """Write one Parquet file per feed month into ``folder`` (the arrival order)."""
    for i, m in enumerate(months):
        part = df.filter(F.col("feedMonth") == m)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _weekly_counts(postings, dictionary):
    docs = documents(postings.withColumn("week_start", week_start("capturedAt")), keep=("week_start",))
    return document_mentions(docs, dictionary, keep=("week_start",)).groupBy("week_start", "term").count()


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def postings(spark, tables):
    return read_postings(spark, tables)


@pytest.fixture(scope="module")
def months(postings):
    return sorted(r.feedMonth for r in postings.select("feedMonth").distinct().collect())


def test_latest_postings_stream(spark, postings, months, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    # arrival order reversed: older records come last and must not win
    _split_by_month(postings, src, list(reversed(months)))
    jobs.latest_postings_stream(_stream(spark, src, POSTINGS_SCHEMA), out, compact_every=4)
    assert spark.read.parquet(os.path.join(out, "_bases")).count() == len(months) // 4
    got = {r.id: (r.capturedAt, r.feedMonth) for r in jobs.latest_postings_table(spark, out).collect()}
    expected = {r.id: (r.capturedAt, r.feedMonth) for r in latest_per_id(postings).collect()}
    assert got == expected


def test_latest_postings_are_merged_only_across_batches(spark, postings, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    nameless = postings.limit(2).withColumn("id", F.lit(None).cast("string"))

    def arrive(rows, name):
        rows.coalesce(1).write.parquet(os.path.join(src, name))
        jobs.latest_postings_stream(_stream(spark, src, POSTINGS_SCHEMA), out, compact_every=3)
        return jobs.latest_postings_table(spark, out)

    def merged(table):
        return "Exchange" in table._jdf.queryExecution().executedPlan().toString()

    def captures(table):
        return sorted((r.id or "", r.capturedAt, r.feedMonth) for r in table.collect())

    newest = postings.agg(F.max("feedMonth")).first()[0]
    late, first = postings.filter(F.col("feedMonth") < newest), postings.filter(F.col("feedMonth") == newest)
    table = arrive(first.union(first).union(nameless), "a")
    assert not merged(table) and captures(table) == captures(latest_per_id(first.union(nameless)))
    table = arrive(late, "b")  # older records come last and must not win
    assert merged(table) and captures(table) == captures(latest_per_id(postings.union(nameless)))
    table = arrive(first.limit(0), "c")  # the third batch is folded with the others into one snapshot
    assert not merged(table) and captures(table) == captures(latest_per_id(postings.union(nameless)))


def test_late_arrivals_stream(spark, postings, months, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _split_by_month(postings, src, months)
    jobs.late_arrivals_stream(_stream(spark, src, POSTINGS_SCHEMA), out)
    got = spark.read.parquet(os.path.join(out, "alerts")).collect()
    assert not differences(got, late_postings(postings).collect())


def test_weekly_counts_stream_keeps_late_rows(spark, tables, postings, months, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    dictionary = read_skill_terms(spark, tables)
    _split_by_month(postings, src, months)
    jobs.weekly_skill_counts_stream(_stream(spark, src, POSTINGS_SCHEMA), dictionary, out, compact_every=5)
    assert spark.read.parquet(os.path.join(out, "_bases")).count() == len(months) // 5
    got = jobs.weekly_counts_table(spark, out).collect()
    assert not differences(got, _weekly_counts(postings, dictionary).collect())


def test_weekly_counts_do_not_depend_on_the_order_of_files(spark, tables, postings, months, scratch):
    dictionary = read_skill_terms(spark, tables)
    dictionary.write.parquet(f"{scratch}/skill_terms.parquet")
    for i in range(3):  # the newest months come first
        part = postings.filter(F.col("feedMonth").isin(months[::-1][i * len(months) // 3 : (i + 1) * len(months) // 3]))
        part.coalesce(1).write.parquet(f"{scratch}/postings.parquet/part={i}")
    got = jobs.stream_weekly_skill_counts(spark, scratch, os.path.join(scratch, "out"), max_files_per_trigger=1)
    assert spark.read.parquet(os.path.join(scratch, "out", "updates")).select("batch").distinct().count() == 3
    assert not differences(got.collect(), _weekly_counts(postings, dictionary).collect())


def test_feed_ingest_stream_once_per_line(spark, tables, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    lines = spark.read.schema(FEED_LINE_SCHEMA).parquet(os.path.join(tables, "posting_feed.parquet"))
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    for i, f in enumerate(files):
        lines.filter(F.col("file") == f).coalesce(1).write.parquet(os.path.join(src, f"part={i:03d}"))
        if i == len(files) // 2:
            jobs.ingest_feed_stream(_stream(spark, src, FEED_LINE_SCHEMA), out)
    jobs.ingest_feed_stream(_stream(spark, src, FEED_LINE_SCHEMA), out)
    parsed = feed.parse_feed_lines(lines)
    assert not differences(jobs.ingested_rows(spark, out).collect(), feed.posting_rows(parsed).collect())
    assert not differences(jobs.ingested_quarantine(spark, out).collect(), feed.quarantined_lines(parsed).collect())


def test_labor_report_stream(spark, tables, scratch):
    out = os.path.join(scratch, "out")
    grads, emps = read_line_table(spark, tables, "graduation_lines"), read_line_table(spark, tables, "employment_lines")
    for name, df in (("g", grads), ("e", emps)):
        for i, part in enumerate(df.randomSplit([0.5, 0.5], seed=3)):
            part.write.parquet(os.path.join(scratch, name, f"part={i}"))
    jobs.labor_report_stream(
        _stream(spark, os.path.join(scratch, "g"), LINE_SCHEMA), _stream(spark, os.path.join(scratch, "e"), LINE_SCHEMA), out
    )
    got = jobs.current_report(spark, out).collect()
    expected = market.labor_market_report(grads, emps).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
