"""Approximate aggregates with bounded memory per group (HyperLogLog++, GK)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import clean_term, tokenize
from laborlens.operators.postings import documents
from laborlens.operators.skills import document_mentions, salary_documents
from laborlens.operators.stats import with_scalar

# Relative standard deviation asked of the distinct-count sketches.  1% means
# 2^14 registers (about 16 KB) per group and keeps small counts near exact.
DISTINCT_RSD = 0.01
# Distinct ids per term are sketched with 2^14 buckets.
SKETCH_LOG_SIZE = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Tokens that the sketch of frequent tokens follows: a count is off by far less than a thousandth of all tokens.
TRACKED_TOKENS = 50_000


def approx_distinct_postings_by_month(postings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return postings.groupBy("feedMonth").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("est_distinct_ids"),
    )


def approx_skill_posting_counts(postings: DataFrame, dictionary: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct ids per term and their share of all ids, which are counted exactly.

    The sketches keep small sets as they are, so small counts are exact too.
    """
    docs = documents(postings, keep=("id",))
    mentions = document_mentions(docs, dictionary, keep=("id",))
    est = mentions.groupBy("term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log_size)).cast("double").alias("est_distinct_ids"))
    exact_ids = docs.select("id").distinct().agg(F.count(F.lit(1)).alias("n"))
    return with_scalar(est, exact_ids, "_ids").select(
        "term", "est_distinct_ids", (F.col("est_distinct_ids") / F.col("_ids")).alias("est_share")
    )


def approx_employers_per_skill(postings: DataFrame, dictionary: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    docs = documents(postings.withColumn("employer", P.employer()), keep=("employer",))
    m = document_mentions(docs, dictionary, keep=("employer",))
    return m.groupBy("term").agg(F.approx_count_distinct("employer", rsd).cast("double").alias("est_employers"))


def approx_salary_quantiles(postings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = salary_documents(postings).select(P.major_group().alias("major_group"), "annual")
    q = F.percentile_approx("annual", [0.5, 0.9], accuracy)
    return rows.groupBy("major_group").agg(F.count(F.lit(1)).alias("postings"), q.alias("_q")).select(
        "major_group", "postings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_tokens(postings: DataFrame, n: int = 100, tracked: int = TRACKED_TOKENS) -> DataFrame:
    """The ``n`` most frequent cleaned tokens over all postings with skills.

    A sketch follows ``tracked`` tokens at a time, so the vocabulary is never shuffled.
    """
    with_skills = postings.filter(P.has_skills())
    terms = with_skills.select(
        F.explode(F.transform(tokenize(F.concat_ws(" ", "skills")), clean_term)).alias("term")
    ).filter(F.col("term") != "")
    top = terms.agg(F.expr(f"approx_top_k(term, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("term", "est_count").withColumn(
        "est_count", F.col("est_count").cast("double")).orderBy(F.desc("est_count"), "term")
