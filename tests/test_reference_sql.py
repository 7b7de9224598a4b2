"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from laborlens.plans import reference_sql, reference_sql_names
from laborlens.plans.catalog import JOBS
from tests.compare import differences, duckdb_rows

SCALES = ("sf0.01", "odd")

# Jobs that keep "any one" of several rows tying on (id, capturedAt,
# feedMonth); the odd tables hold such ties, so only tables without them give
# one exact answer.  tests/test_postings.py checks the rule itself.
TIE_DEPENDENT = {
    "latest_posting_versions", "openings_by_region", "openings_by_skill", "merge_posting_feed", "stream_latest_postings",
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables_root, name, scale):
    if scale == "odd" and name in TIE_DEPENDENT:
        pytest.skip("result depends on which tied row is kept")
    tables = os.path.join(tables_root, scale)
    df = JOBS[name](spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    diffs = differences(df.collect(), expected)
    assert not diffs, "\n".join(diffs)
