"""Small hand-made inputs with results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from laborlens.operators import market
from laborlens.schema import POSTINGS_SCHEMA
from laborlens.sources.tables import skill_dictionary


def _posting(pid, categories, skills):
    row = {f.name: None for f in POSTINGS_SCHEMA.fields}
    row.update(id=pid, occupationalCategory=categories, skills=skills, feedMonth="2017-04")
    return tuple(row[f.name] for f in POSTINGS_SCHEMA.fields)


POSTINGS = [
    _posting("p1", ["15-1132.00"], ["Java, SQL", "Python java"]),
    _posting("p2", ["11-3021.00", "15-1121.00"], ["(Node.js)  C++;", "ASP.NET sql "]),
    _posting("p3", ["15-1141.00"], ["SQL sql", None, "Bootstrap MVC C/C++"]),
    _posting("p4", ["29-1141.00"], ["java"]),
    _posting("p5", ["15-1133.00"], []),
    _posting("p6", ["15-1133.00"], None),
    _posting("p7", None, ["java"]),
    _posting("p8", ["15-1199.00"], [""]),
    _posting("p9", ["115-110"], ["Go"]),
    _posting("p10", ["15-", "11"], ["java"]),
    _posting("p11", ["15-1134.00"], ["r"] * 64 + ["scala"]),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(POSTINGS, POSTINGS_SCHEMA), skill_dictionary(spark)


GRADUATION_LINES = [
    "unit,program,level,awards", '1001,"11.0101",5,40', '1002,"11.0701",7,12', '1003,"14.0901",5,30',
    "1004,11.0101,5,9", "1005,511,5,3", "1006,11", "1007", "", '"Tech, State","11.0101",5,8',
]

EMPLOYMENT_LINES = [
    "industry\ttitle\teducation\temployment",
    "511200\tSoftware\tBachelor's degree\t1,200",
    "541500\tSystems\tAssociate's degree\t300",
    "541500\tSystems\tMaster's Degree\t500",
    "541500\tSystems\tMaster's degree\t70",
    "511200\tSoftware\tDoctoral or professional degree\t40",
    "622000\tHospitals\tBachelor's degree\t9,000",
    "541500\tSystems\tHigh school\t**",
    "541500\tSystems\tHigh school\t 25",
    "541500\tSystems\tHigh school\t12.5",
    '541500\tSystems\tHigh school\t"1,000"',
    "541500\tSystems\tHigh school\t3,000,000,000",
    "541500\tSystems\tHigh school\t-20",
    "541500\tSystems",
]


def _lines(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_graduate_count_counts_lines(spark):
    assert market.count_graduates(_lines(spark, GRADUATION_LINES)).first()["graduates"] == 3


def test_employment_sum(spark):
    assert market.sum_employment(_lines(spark, EMPLOYMENT_LINES)).first()["jobs"] == 1550


def test_employment_statuses(spark):
    rows = market.parse_employment_lines(_lines(spark, EMPLOYMENT_LINES)).collect()
    assert [r.contributes for r in rows] == [0, 1200, 300, 0, 70, 0, 0, 0, 0, 0, 0, 0, -20, 0]
    assert rows[-1].status == "missing_field" and rows[7].status == "bad_count" and rows[1].status == "ok"


def test_report_figures(spark):
    rows = market.labor_market_report(_lines(spark, GRADUATION_LINES), _lines(spark, EMPLOYMENT_LINES)).collect()
    assert [r.metric for r in rows] == list(market.REPORT_METRICS)
    assert [r.value for r in rows] == [3 + 3 * 0.224, 1550 + 1550 * 0.0778, (1550 + 1550 * 0.0778) * 0.041,
                                       ((1550 + 1550 * 0.0778) * 0.041) * 0.2]


def test_empty_inputs_report_zero(spark):
    empty = spark.createDataFrame([], "value string")
    rows = market.labor_market_report(empty, empty).collect()
    assert [r.value for r in rows] == [0.0, 0.0, 0.0, 0.0]


def test_single_step_operators_compose_to_the_total(spark):
    lines = _lines(spark, EMPLOYMENT_LINES)
    fields = market.select_fields(lines, "\t", {"industry": 0, "education": 2, "employment": 3})
    parsed = market.parse_counts(fields, "employment")
    kept = market.exclude_education(market.filter_industry(parsed))
    assert kept.agg({"employment": "sum"}).first()[0] == 1550
