"""Skill mention jobs: counts, tags, co-occurrence, shares and trends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from laborlens.operators import approx, demand, matching, skills as ops, tfidf
from laborlens.sources.tables import read_line_table, read_occupation_programs, read_postings, read_skill_terms


def _inputs(spark, tables_dir):
    return read_postings(spark, tables_dir), read_skill_terms(spark, tables_dir)


def skill_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mentioning each dictionary skill, distinct ids among them, and their share."""
    return ops.skill_posting_counts(*_inputs(spark, tables_dir))


def skill_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mentioning each skill per feed month, with the month's total and share."""
    return ops.skill_counts_by_month(*_inputs(spark, tables_dir))


def tag_postings_with_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each computing posting with the sorted dictionary skills it mentions."""
    return ops.tag_postings_with_skills(*_inputs(spark, tables_dir))


def skill_term_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each dictionary term and the documents that use it."""
    return ops.skill_term_hits(*_inputs(spark, tables_dir))


def top_skills_by_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five skills each employer's computing postings mention most."""
    return ops.top_skills_by_employer(*_inputs(spark, tables_dir))


def skills_by_title_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most mentioned skills per normalized job title (20+ postings)."""
    return ops.skills_by_title_role(*_inputs(spark, tables_dir))


def skill_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings mentioning both skills of a pair, with the pair's lift."""
    return ops.skill_pair_cooccurrence(*_inputs(spark, tables_dir))


def related_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each skill, the five skills with the most similar posting sets (cosine)."""
    return ops.related_skills(*_inputs(spark, tables_dir))


def skill_family_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of computing postings mentioning any skill of each keyword family."""
    return ops.skill_family_share(*_inputs(spark, tables_dir))


def skill_location_quotient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration of each skill per state relative to the whole country."""
    return ops.skill_location_quotient(*_inputs(spark, tables_dir))


def skill_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each skill's monthly posting share."""
    return ops.skill_demand_trend(*_inputs(spark, tables_dir))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and median annual pay of computing postings per skill."""
    return ops.salary_by_skill(*_inputs(spark, tables_dir))


def openings_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings of the latest capture of each computing posting id, per skill."""
    return ops.openings_by_skill(*_inputs(spark, tables_dir))


def approx_distinct_postings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct posting ids per feed month (sketch)."""
    return approx.approx_distinct_postings_by_month(read_postings(spark, tables_dir))


def approx_skill_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting ids per skill, exact for small counts."""
    return approx.approx_skill_posting_counts(*_inputs(spark, tables_dir))


def approx_employers_per_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employers asking for each skill (sketch)."""
    return approx.approx_employers_per_skill(*_inputs(spark, tables_dir))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile annual pay per occupation group."""
    return approx.approx_salary_quantiles(read_postings(spark, tables_dir))


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent cleaned tokens of all postings' skills text."""
    return approx.approx_top_tokens(read_postings(spark, tables_dir))


def posting_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned, lower-cased tokens of each computing posting with their cleaned form."""
    return tfidf.posting_tokens(read_postings(spark, tables_dir))


def legacy_token_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token with its legacy hash bucket and occurrences."""
    return tfidf.legacy_token_buckets(read_postings(spark, tables_dir))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each computing posting per legacy hash bucket."""
    return tfidf.hashed_term_counts(read_postings(spark, tables_dir))


def bucket_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * idf per computing posting and hash bucket."""
    return tfidf.bucket_weights(read_postings(spark, tables_dir))


def positional_token_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token at position < 64 with the weight of the bucket numbered by its position."""
    return tfidf.positional_token_weights(read_postings(spark, tables_dir))


def term_scores_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positional weight of every cleaned token, lowest first."""
    return tfidf.term_scores_unfiltered(read_postings(spark, tables_dir))


def dictionary_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy hash buckets that hold two or more dictionary terms."""
    return tfidf.dictionary_bucket_collisions(read_skill_terms(spark, tables_dir))


def skill_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median annual pay of postings per skill against all computing postings with pay."""
    return ops.skill_pay_premium(*_inputs(spark, tables_dir))


def skill_demand_vs_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected graduates per program family against the postings that ask for each skill family."""
    return ops.skill_demand_vs_supply(
        read_line_table(spark, tables_dir, "graduation_lines"), *_inputs(spark, tables_dir),
        read_occupation_programs(spark, tables_dir),
    )


def find_matching_postings(spark: SparkSession, tables_dir: str, profile: str = "Java, SQL, Python, Linux", k: int = 20) -> DataFrame:
    """The ``k`` computing postings that best match a job seeker's skills."""
    return matching.find_matching_postings(read_postings(spark, tables_dir), profile, k)


def discover_skill_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words typical of computing postings that the skill dictionary lacks."""
    return matching.discover_skill_terms(*_inputs(spark, tables_dir))


def frequent_skill_sets(spark: SparkSession, tables_dir: str, least_share: float = 0.02, least_postings: int = 5) -> DataFrame:
    """Three or more skills that computing postings often ask for together."""
    return demand.frequent_skill_sets(*_inputs(spark, tables_dir), least_share, least_postings)


def learning_path(spark: SparkSession, tables_dir: str, known: Iterable[str] = ("java", "sql"), steps: int = 10) -> DataFrame:
    """The order in which to learn further skills so that each opens the most computing postings."""
    return demand.learning_path(*_inputs(spark, tables_dir), known, steps)


def skill_demand_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which demand for a skill moved to a new level, and the levels before and after."""
    return demand.skill_demand_breaks(*_inputs(spark, tables_dir))
