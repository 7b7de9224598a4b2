"""Physical plans: native expressions only, pruned scans, bounded broadcasts,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from laborlens.operators import market, skills
from laborlens.sources.tables import read_line_table, read_postings, read_skill_terms
from tests.compare import differences


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    return read_postings(spark, tables), read_skill_terms(spark, tables)


@pytest.mark.parametrize("build", [ skills.skill_posting_counts])
def test_ranking_plans_are_native_pruned_and_broadcast(inputs, build):
    plan = _plan(build(*inputs))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<occupationalCategory:array<string>,skills:array<string>>" in plan or (
        "ReadSchema: struct<id:string,occupationalCategory:array<string>,skills:array<string>>" in plan
    )
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("build", [
     skills.skill_demand_trend, skills.skill_location_quotient,
])
def test_postings_of_many_files_are_read_once(spark, inputs, scratch, build):
    postings, dictionary = inputs
    postings.repartition(8).write.parquet(f"{scratch}/postings")
    plan = _plan(build(spark.read.parquet(f"{scratch}/postings"), dictionary))
    assert len(re.findall(r"ReadSchema: .*skills:array", plan)) == 1


def test_report_plan_reads_only_the_line_text(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    plan = _plan(market.labor_market_report(read_line_table(spark, tables, "graduation_lines"),
                                            read_line_table(spark, tables, "employment_lines")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("build", [ skills.skill_pair_cooccurrence])
def test_results_do_not_depend_on_partitioning(inputs, build):
    postings, dictionary = inputs
    base = build(postings, dictionary).collect()
    shuffled = build(postings.repartition(13), dictionary).collect()
    assert not differences(shuffled, base)


def test_scalar_reaches_every_row_of_a_large_frame(spark):
    from pyspark.sql import functions as F

    from laborlens.operators.stats import with_scalar

    rows = spark.range(20000).withColumn("k", F.col("id") % 7)
    out = with_scalar(rows, spark.createDataFrame([(42,)], "v long"), "v", spread=16)
    got = out.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    assert (got.n, got.lo, got.hi) == (20000, 42, 42)
    assert "SinglePartition" not in _plan(out)
