"""Supply and demand jobs over completions and employment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlens.operators import market
from laborlens.schema import HISTORY_SCHEMA
from laborlens.sources.tables import read_line_table, read_lines, read_table


def _grads(spark, tables_dir):
    return read_line_table(spark, tables_dir, "graduation_lines")


def _jobs(spark, tables_dir):
    return read_line_table(spark, tables_dir, "employment_lines")


def labor_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected computing graduates, job count and openings (four rows)."""
    return market.labor_market_report(_grads(spark, tables_dir), _jobs(spark, tables_dir))


def labor_market_report_from_files(spark: SparkSession, graduation_files: str, employment_files: str) -> DataFrame:
    """The same report from plain text files, each input given as a path or a glob."""
    return market.labor_market_report(read_lines(spark, graduation_files), read_lines(spark, employment_files))


def project_labor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth and openings applied to the graduates count and the jobs total."""
    return market.project_labor_metrics(_grads(spark, tables_dir), _jobs(spark, tables_dir))


def graduate_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions lines of the computing program family (lines, not people)."""
    return market.count_graduates(_grads(spark, tables_dir))


def classify_graduation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completions line with its family slice and whether it counts."""
    return market.classify_graduation_lines(_grads(spark, tables_dir))


def graduates_by_program_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions lines per two-character program family slice."""
    return market.graduates_by_program_family(_grads(spark, tables_dir))


def computing_graduates_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computing completions lines and reported graduates per award level."""
    return market.computing_graduates_by_level(_grads(spark, tables_dir))


def cs_employment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit sum of computing head counts, graduate-degree jobs excluded."""
    return market.sum_employment(_jobs(spark, tables_dir))


def parse_employment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employment line with fields, parsed count, contribution and status."""
    return market.parse_employment_lines(_jobs(spark, tables_dir))


def employment_by_industry_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, head counts and bad counts per industry and education."""
    return market.employment_by_industry_education(_jobs(spark, tables_dir))


def project_jobs_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, projected jobs and openings for every industry code."""
    return market.project_jobs_by_industry(_jobs(spark, tables_dir))


def labor_market_forecast(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    """Computing graduates, jobs and openings of the coming years, from growth fitted to past years."""
    return market.labor_market_forecast(
        read_table(spark, tables_dir, "graduation_history", HISTORY_SCHEMA), read_table(spark, tables_dir, "employment_history", HISTORY_SCHEMA), years)
