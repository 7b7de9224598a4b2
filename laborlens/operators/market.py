"""Supply and demand: completions lines, employment lines and projections.

Lines are split with ``split`` and fields picked with ``get``, so a short or
malformed line yields nulls instead of an error (ANSI mode stays on).  Counts
are single-pass aggregations with partial (map-side) combining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.lines import (
    COMPUTING_FAMILY,
    COMPUTING_INDUSTRIES,
    GRADUATE_EDUCATION,
    counts_as_computing_graduate,
    field,
    parse_awards,
    parse_count,
    program_family,
    split_fields,
)

# Growth rates of the report: graduates and jobs, for one year ahead.
GRADUATE_GROWTH = 0.224
JOB_GROWTH = 0.0778
# Share of jobs that open in a year, and the entry-level share of those.
OPENINGS_RATE = 0.041
ENTRY_SHARE = 0.2

REPORT_METRICS = (
    "Projected CS Grads 2018",
    "Projected CS Job Count",
    "Projected Job Openings (All Levels)",
    "Projected Entry-Level Job Openings",
)


# ---------------------------------------------------------------- completions lines

def classify_graduation_lines(lines: DataFrame, family: str = COMPUTING_FAMILY) -> DataFrame:
    """Every line with the family it shows and whether the supply count takes it."""
    f = split_fields("value", ",")
    return lines.select(
        "value",
        program_family(f).alias("family"),
        counts_as_computing_graduate(f, family).alias("counted"),
    )


def count_graduates(lines: DataFrame, family: str = COMPUTING_FAMILY) -> DataFrame:
    """One row: the number of counting lines (lines, not people)."""
    return lines.agg(F.count_if(counts_as_computing_graduate(split_fields("value", ","), family)).alias("graduates"))


def graduates_by_program_family(lines: DataFrame) -> DataFrame:
    """Lines per two-character family exactly as sliced ('11', '1.', 'IP' differ)."""
    fam = program_family(split_fields("value", ","))
    return lines.select(fam.alias("family")).filter(F.col("family").isNotNull()).groupBy("family").agg(
        F.count(F.lit(1)).alias("lines")
    )


def computing_graduates_by_level(lines: DataFrame, family: str = COMPUTING_FAMILY) -> DataFrame:
    """Counting lines and the graduates they report, per award level (field 3)."""
    f = split_fields("value", ",")
    counted = lines.select(
        counts_as_computing_graduate(f, family).alias("_counted"),
        field(f, 3).alias("level"),
        parse_awards(field(f, 4)).alias("awards"),
    ).filter("_counted")
    return counted.groupBy("level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("awards"), F.lit(0)).cast("long").alias("graduates"),
        F.count_if(F.col("awards").isNull()).alias("bad_awards"),
    )


# ---------------------------------------------------------------- employment lines

def _employment_columns(value: Column):
    f = split_fields(value, "\t")
    return f, field(f, 0), field(f, 2), parse_count(field(f, 3))


def contribution(industry: Column, education: Column, employment: Column,
                 industries=COMPUTING_INDUSTRIES, excluded=GRADUATE_EDUCATION) -> Column:
    """The head count a line adds to a total (0 when it adds none).

    ``industries=None`` admits every industry code.
    """
    ok = education.isNotNull() & ~education.isin(*excluded) & employment.isNotNull()
    if industries is not None:
        ok = industry.isin(*industries) & ok
    return F.when(F.coalesce(ok, F.lit(False)), employment).otherwise(F.lit(0)).cast("long")


def parse_employment_lines(lines: DataFrame) -> DataFrame:
    """Every employment line: fields, parsed count, contribution and a status.

    status is ``ok`` (count parsed), ``missing_field`` (fewer than 4 fields)
    or ``bad_count``.
    """
    f, industry, education, employment = _employment_columns(F.col("value"))
    status = (
        F.when(employment.isNotNull(), "ok")
        .when(F.size(f) < 4, "missing_field")
        .otherwise("bad_count")
    )
    return lines.select(
        "value",
        industry.alias("industry"),
        education.alias("education"),
        employment.alias("employment"),
        contribution(industry, education, employment).alias("contributes"),
        status.alias("status"),
    )


def sum_employment(lines: DataFrame, industries=COMPUTING_INDUSTRIES, excluded=GRADUATE_EDUCATION) -> DataFrame:
    """One row: the 64-bit sum of computing head counts (0 for no lines)."""
    _, industry, education, employment = _employment_columns(F.col("value"))
    return lines.agg(
        F.coalesce(F.sum(contribution(industry, education, employment, industries, excluded)), F.lit(0)).cast("long").alias("jobs")
    )


def employment_by_industry_education(lines: DataFrame) -> DataFrame:
    """Lines, summed head counts and bad counts per (industry, education) pair."""
    f, industry, education, employment = _employment_columns(F.col("value"))
    parsed = lines.select(
        industry.alias("industry"), education.alias("education"), employment.alias("employment"), F.size(f).alias("_n")
    ).filter(F.col("_n") >= 4)
    return parsed.groupBy("industry", "education").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("employment"), F.lit(0)).cast("long").alias("jobs"),
        F.count_if(F.col("employment").isNull()).alias("bad_counts"),
    )


def project_growth(df: DataFrame, col: str, rate: float, out: str = "projected") -> DataFrame:
    """``col + col * rate`` as a double (one growth step, not compounded)."""
    c = F.col(col).cast("double")
    return df.withColumn(out, c + c * F.lit(float(rate)))


def estimate_openings(df: DataFrame, col: str = "projected", rate: float = OPENINGS_RATE, entry_share: float = ENTRY_SHARE) -> DataFrame:
    """Openings at all levels (``col * rate``) and at entry level (``* entry_share``)."""
    openings = F.col(col) * F.lit(float(rate))
    return df.withColumn("openings", openings).withColumn("entry_openings", openings * F.lit(float(entry_share)))


def project_jobs_by_industry(lines: DataFrame, growth: float = JOB_GROWTH) -> DataFrame:
    """Jobs, projected jobs and openings per industry code (all industries)."""
    f, industry, education, employment = _employment_columns(F.col("value"))
    contrib = contribution(industry, education, employment, industries=None)
    jobs = (
        lines.select(industry.alias("industry"), contrib.alias("c"), F.size(f).alias("_n"))
        .filter(F.col("_n") >= 4)
        .groupBy("industry")
        .agg(F.sum("c").cast("long").alias("jobs"))
    )
    return estimate_openings(project_growth(jobs, "jobs", growth)).select(
        "industry", "jobs", "projected", "openings", "entry_openings"
    )


def metrics_from_bases(bases: DataFrame, graduate_growth: float = GRADUATE_GROWTH, job_growth: float = JOB_GROWTH,
                       openings_rate: float = OPENINGS_RATE, entry_share: float = ENTRY_SHARE) -> DataFrame:
    """Projections from ``(source, base)`` rows, source 'graduates' or 'jobs'."""
    g = F.when(F.col("source") == "graduates", F.lit(float(graduate_growth))).otherwise(F.lit(float(job_growth)))
    b = F.col("base").cast("double")
    return (
        bases.withColumn("projected", b + b * g)
        .withColumn("openings", F.col("projected") * F.lit(float(openings_rate)))
        .withColumn("entry_openings", F.col("openings") * F.lit(float(entry_share)))
        .select("source", F.col("base").cast("long").alias("base"), "projected", "openings", "entry_openings")
    )


def graduate_flags(lines: DataFrame, family: str = COMPUTING_FAMILY) -> DataFrame:
    """(source='graduates', v) per line: 1 when the line counts, else 0."""
    counted = counts_as_computing_graduate(split_fields("value", ","), family)
    return lines.select(F.lit("graduates").alias("source"), counted.cast("long").alias("v"))


def job_contributions(lines: DataFrame) -> DataFrame:
    """(source='jobs', v) per line: the head count it adds to the computing total."""
    _, industry, education, employment = _employment_columns(F.col("value"))
    return lines.select(F.lit("jobs").alias("source"), contribution(industry, education, employment).alias("v"))


def project_labor_metrics(graduation_lines: DataFrame, employment_lines: DataFrame,
                          graduate_growth: float = GRADUATE_GROWTH, job_growth: float = JOB_GROWTH,
                          openings_rate: float = OPENINGS_RATE, entry_share: float = ENTRY_SHARE) -> DataFrame:
    """Growth and openings applied to the graduates count and the jobs total.

    The two one-row aggregates are stacked as rows (a union), never joined.
    """
    grads = count_graduates(graduation_lines).select(
        F.lit("graduates").alias("source"), F.col("graduates").cast("long").alias("base"), F.lit(float(graduate_growth)).alias("_g")
    )
    jobs = sum_employment(employment_lines).select(
        F.lit("jobs").alias("source"), F.col("jobs").cast("long").alias("base"), F.lit(float(job_growth)).alias("_g")
    )
    base = grads.unionByName(jobs)
    b = F.col("base").cast("double")
    projected = b + b * F.col("_g")
    return (
        base.withColumn("projected", projected)
        .withColumn("openings", F.col("projected") * F.lit(float(openings_rate)))
        .withColumn("entry_openings", F.col("openings") * F.lit(float(entry_share)))
        .select("source", "base", "projected", "openings", "entry_openings")
    )


def report_from_metrics(metrics: DataFrame) -> DataFrame:
    """The four report rows, in order, from ``project_labor_metrics`` rows."""
    rows = F.when(
        F.col("source") == "graduates",
        F.array(F.struct(F.lit(0).alias("i"), F.lit(REPORT_METRICS[0]).alias("metric"), F.col("projected").alias("value"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(1).alias("i"), F.lit(REPORT_METRICS[1]).alias("metric"), F.col("projected").alias("value")),
            F.struct(F.lit(2).alias("i"), F.lit(REPORT_METRICS[2]).alias("metric"), F.col("openings").alias("value")),
            F.struct(F.lit(3).alias("i"), F.lit(REPORT_METRICS[3]).alias("metric"), F.col("entry_openings").alias("value")),
        )
    )
    return metrics.select(F.inline(rows)).orderBy("i").select("metric", "value")


def labor_market_report(graduation_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """Projected computing graduates, job count and openings (four rows)."""
    return report_from_metrics(project_labor_metrics(graduation_lines, employment_lines))


# ---------------------------------------------------------------- single steps as DataFrame operators

def select_fields(lines: DataFrame, sep: str, positions: dict[str, int]) -> DataFrame:
    """Split each line at every ``sep`` (no quote handling) and pick fields by position.

    ``positions`` maps output names to 0-based field numbers; a missing field
    is null.  Example: ``select_fields(lines, "\\t", {"industry": 0, "education": 2, "employment": 3})``.
    """
    f = split_fields("value", sep)
    return lines.select("value", *[field(f, i).alias(name) for name, i in positions.items()])


def parse_counts(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace ``col`` (or add ``out``) with its head count parsed as a 32-bit integer (null if bad)."""
    return df.withColumn(out or col, parse_count(F.col(col)))


def filter_industry(df: DataFrame, codes=COMPUTING_INDUSTRIES, col: str = "industry") -> DataFrame:
    """Rows whose industry code is one of ``codes`` (exact text match)."""
    return df.filter(F.col(col).isin(*codes))


def exclude_education(df: DataFrame, levels=GRADUATE_EDUCATION, col: str = "education") -> DataFrame:
    """Rows whose education is known and none of ``levels`` (exact, case-sensitive)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*levels))


def labor_market_forecast(graduation_history: DataFrame, employment_history: DataFrame, years: int = 5) -> DataFrame:
    """Computing graduates, jobs and openings of the coming ``years``, from growth fitted to past ones.

    Both inputs hold lines with the ``year`` of their file.  Growth comes from a straight line through the logarithms of
    the years' values; it is null with fewer than two years above 0, as are the values then.
    """
    _, industry, education, employment = _employment_columns(F.col("value"))
    graduates = graduation_history.groupBy("year").agg(F.count_if(counts_as_computing_graduate(split_fields("value", ","))).alias("n"))
    jobs = employment_history.groupBy("year").agg(F.sum(contribution(industry, education, employment)).alias("n"))

    def projected(by_year: DataFrame, shares: dict[str, Callable[[Column], Column]]) -> DataFrame:
        # One row for each year of history.
        log = F.when(F.col("n") > 0, F.ln(F.col("n").cast("double")))
        slope = F.when(F.count(log) > 1, F.regr_slope(log, F.col("year").cast("double")))
        fitted = by_year.agg(F.max("year").alias("last"), F.max_by("n", "year").alias("value"), (F.exp(slope) - 1).alias("growth")).filter(
            F.col("last").isNotNull()).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(years))))
        value = F.col("value") * F.pow(1 + F.col("growth"), F.col("ahead"))
        rows = F.array(*[F.struct(F.lit(name).alias("metric"), (F.col("last") + F.col("ahead")).alias("year"), "growth", share(value).alias("value"))
                         for name, share in shares.items()])
        return fitted.select(F.inline(rows))

    return projected(graduates, {"graduates": lambda v: v}).unionByName(projected(jobs, {
        "jobs": lambda v: v, "openings": lambda v: v * OPENINGS_RATE, "entry_openings": lambda v: v * OPENINGS_RATE * ENTRY_SHARE}))
