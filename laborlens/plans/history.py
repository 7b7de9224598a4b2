"""A history table of monthly skill rankings, one feed month per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.postings import documents
from laborlens.operators.tfidf import rank_within, scores_from_statistics, term_statistics
from laborlens.plans.tables import fresh_path, read_if_exists
from laborlens.sources.tables import read_postings, read_skill_terms
from laborlens.workspace import job_dir

HISTORY_SCHEMA = "term string, score double, rank int, feedMonth string"


def processed_months(spark: SparkSession, history: str) -> set[str]:
    done = read_if_exists(spark, f"{history}/_months")
    return set() if done is None else {r["feedMonth"] for r in done.select("feedMonth").distinct().collect()}


def write_statistics(postings: DataFrame, dictionary: DataFrame, history: str) -> str:
    """Token statistics of every month of ``postings``, from one pass; returns their folder.

    They hold a few rows for each dictionary term and month.
    """
    path = fresh_path(f"{history}/statistics")
    term_statistics(documents(postings, keep=("feedMonth",)), dictionary, ["feedMonth"]).write.parquet(path)
    return path


def process_month(statistics: DataFrame, history: str, month: str) -> None:
    """One run of the monthly update: rank ``month`` and replace its partition.

    Dynamic partition overwrite touches only that month's folder.  The month is recorded as processed only
    after its rows are written.
    """
    spark = statistics.sparkSession
    scores = scores_from_statistics(statistics.filter(F.col("feedMonth") == month), ["feedMonth"])
    (
        rank_within(scores, ["feedMonth"])
        .select("term", "score", "rank", "feedMonth")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feedMonth")
        .parquet(f"{history}/rankings")
    )
    spark.range(0, 1, 1, 1).select(F.lit(month).alias("feedMonth")).write.mode("append").parquet(f"{history}/_months")


def missing_months(postings: DataFrame, history: str) -> list[str]:
    """Feed months present in postings and missing from the history, in order."""
    done = processed_months(postings.sparkSession, history)
    months = sorted(r["feedMonth"] for r in postings.select("feedMonth").distinct().collect())
    return [m for m in months if m not in done]


def update_history(postings: DataFrame, dictionary: DataFrame, history: str, months: list[str]) -> None:
    """Rank the given months, one run each, from statistics that one pass over their postings gives."""
    if months:
        path = write_statistics(postings.filter(F.col("feedMonth").isin(months)), dictionary, history)
        statistics = postings.sparkSession.read.parquet(path)
        for month in months:
            process_month(statistics, history, month)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    table = read_if_exists(spark, f"{history}/rankings")
    if table is None:
        return spark.createDataFrame([], HISTORY_SCHEMA).select("feedMonth", "term", "score", "rank")
    return table.select("feedMonth", "term", "score", F.col("rank").cast("int").alias("rank"))


def rank_skills_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Bring the history up to date and return it.

    Missing months are ranked oldest first, so a stop at any point resumes at the first month still missing.
    """
    path = history or job_dir(spark, "rank_skills_history")
    postings = read_postings(spark, tables_dir)
    update_history(postings, read_skill_terms(spark, tables_dir), path, missing_months(postings, path))
    return read_history(spark, path)
