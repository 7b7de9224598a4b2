"""Posting selection, cleaning and profiling jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laborlens.operators import employer_names, graph, postings as ops, skills, vacancies
from laborlens.sources.sinks import write_sentences
from laborlens.sources.tables import read_postings
from laborlens.workspace import job_dir


def computing_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computing postings (occupation code containing 15-11) that list skills."""
    return ops.computing_postings(read_postings(spark, tables_dir))


def skill_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and skills sentence of each computing posting."""
    return ops.skill_sentences(read_postings(spark, tables_dir))


def drop_posting_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings without the 17 fields the skill jobs never read."""
    return ops.drop_posting_fields(read_postings(spark, tables_dir))


def preview_postings(spark: SparkSession, tables_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` slimmed postings by capture time; printed as a table too."""
    preview = ops.preview_postings(read_postings(spark, tables_dir), n)
    if show:
        preview.show(n, truncate=False)
    return preview


def export_skill_sentences(spark: SparkSession, tables_dir: str, out_path: str | None = None, show: bool = True) -> DataFrame:
    """The sentence export: slim the postings, preview them, write ``[sentence]`` lines.

    The output is one text file (as the export requires); everything before the
    write stays parallel.  Returns the exported sentences.
    """
    slim = ops.drop_posting_fields(read_postings(spark, tables_dir))
    if show:
        slim.show(20)
    sentences = ops.documents(slim, keep=())
    path = out_path or f"{job_dir(spark, 'export_skill_sentences')}/sentences"
    write_sentences(sentences, path, num_files=1)
    return sentences


def distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole posting rows with their number of copies."""
    return ops.distinct_postings(read_postings(spark, tables_dir))


def latest_posting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest capture of each posting id, with versions and first capture."""
    return ops.latest_posting_versions(read_postings(spark, tables_dir))


def group_reposted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids grouped with every id linked to them through shared urls."""
    return graph.group_reposted_postings(read_postings(spark, tables_dir))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered in a feed month after the month they were captured."""
    return ops.late_postings(read_postings(spark, tables_dir))


def posting_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empties and distinct values of every posting field."""
    return ops.posting_field_profile(read_postings(spark, tables_dir))


def normalize_occupation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation code elements normalized to NN-NNNN.NN, bad ones flagged."""
    return ops.normalize_occupation_codes(read_postings(spark, tables_dir))


def parse_expiry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expiry date of every posting, its status and the days it stays open."""
    return ops.parse_expiry_dates(read_postings(spark, tables_dir))


def postings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, computing postings, late rows and repeats per feed month."""
    return ops.postings_by_month(read_postings(spark, tables_dir))


def employer_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, computing rows and first/last capture per employer."""
    return ops.employer_posting_counts(read_postings(spark, tables_dir))


def openings_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings of computing postings per state, each id once at its latest capture."""
    return ops.openings_by_region(read_postings(spark, tables_dir))


def salary_summary_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual pay summary (count, mean, min, max, median) per occupation group."""
    return skills.salary_summary_by_occupation(read_postings(spark, tables_dir))


def employer_repost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each employer's postings that are re-captures or reposts of earlier ones."""
    return vacancies.employer_repost_rate(read_postings(spark, tables_dir))


def posting_version_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every posting's history as dated versions, and return the table."""
    path = out_path or f"{job_dir(spark, 'posting_version_history')}/versions"
    vacancies.posting_version_history(read_postings(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def open_vacancies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computing vacancies opened, closed and open at the end of each month."""
    return vacancies.open_vacancies_by_month(read_postings(spark, tables_dir))


def vacancy_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vacancies stay open in each occupation group."""
    return vacancies.vacancy_survival(read_postings(spark, tables_dir))


def offers_on_day(spark: SparkSession, tables_dir: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """What every open posting offered on given days, by default on the last day of each month."""
    return vacancies.offers_on_day(read_postings(spark, tables_dir), days)


def postings_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, distinct ids and employers by state, occupation group and month, with every subtotal."""
    return ops.postings_rollup(read_postings(spark, tables_dir))


def match_employer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of an employer's name with the employer that it means."""
    return employer_names.match_employer_names(read_postings(spark, tables_dir))
