"""Finding postings for a job seeker's skills, and skills that the dictionary lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import clean_term, skills_sentence, tokenize, value_counts
from laborlens.operators.dictionary import dictionary_terms
from laborlens.operators.postings import documents
from laborlens.operators.stats import with_scalar, with_totals
from laborlens.operators.tfidf import SPREAD_BUCKETS, term_idf_of

# Parts of the documents that look their terms' weights up apart from each other, so that no common term is one task's work.
TERM_COPIES = 16


def _terms(text: Column) -> Column:
    return F.filter(F.transform(tokenize(text), clean_term), lambda t: t != "")


def find_matching_postings(postings: DataFrame, profile: str, k: int = 20) -> DataFrame:
    """The ``k`` computing postings whose skills are most similar to ``profile``: rank, id, similarity.

    Similarity is the cosine of both texts' TF-IDF vectors.  Only documents that share a term with the profile
    can have any, so only their terms are weighted; the term frequencies cover all documents.
    """
    spark = postings.sparkSession
    wanted = spark.range(1).select(F.inline(value_counts(_terms(F.lit(profile)), "term", "wanted")))
    docs = documents(postings, keep=("id",), doc_key=True).withColumn("terms", _terms(F.col("sentence")))
    idfs = term_idf_of(docs, "terms").select(F.col("token").alias("term"), "idf")
    matching = docs.filter(F.arrays_overlap("terms", _terms(F.lit(profile))))
    # The profile's own terms stand in every matching document.  Each part of the documents gets its own copy of them.
    part = F.pmod(F.xxhash64("doc_key"), F.lit(TERM_COPIES)).cast("int")
    cells = matching.select("doc_key", "id", part.alias("part"), F.inline(value_counts(F.col("terms"), "term", "n")))
    copies = idfs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TERM_COPIES - 1))))
    weight, wish = F.col("n") * F.col("idf"), F.col("wanted") * F.col("idf")
    similar = cells.join(copies, ["term", "part"]).join(F.broadcast(wanted), "term", "left").groupBy("doc_key", "id").agg(
        F.sum(weight * wish).alias("dot"), F.sqrt(F.sum(weight * weight)).alias("length")
    )
    profile_length = idfs.join(wanted, "term").agg(F.sqrt(F.sum(wish * wish)).alias("l"))
    similarity = F.round(F.try_divide(F.col("dot"), F.col("length") * F.col("profile_length")), 9)
    best = (
        with_scalar(similar, profile_length, "profile_length")
        .groupBy("id")
        .agg(F.max(similarity).alias("similarity"))
        .filter("similarity > 0")
        .orderBy(F.desc("similarity"), "id")
        .limit(k)
    )
    order = Window.partitionBy().orderBy(F.desc("similarity"), "id")  # over k rows
    return best.select(F.row_number().over(order).alias("rank"), "id", "similarity")


def discover_skill_terms(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Terms of computing postings that the dictionary lacks, those most typical of them first.

    ``ratio`` compares the share of computing postings that hold the term with that of other postings.
    """
    categorized = F.exists("occupationalCategory", lambda c: c.isNotNull())
    texts = postings.filter(P.has_skills() & categorized).select(
        P.matches_occupation().alias("is_computing"), F.lower(skills_sentence("skills")).alias("text")
    )
    words = F.transform(F.split("text", r"[\s\u00A0(,:;)]"), lambda w: F.translate(w, ".", ""))
    terms = F.array_distinct(F.filter(words, lambda w: w != ""))
    marker = F.array(F.lit(None).cast("string"))  # counts the texts
    stats = texts.select("is_computing", F.explode(F.concat(marker, terms)).alias("term")).groupBy("term").agg(
        F.count_if("is_computing").alias("computing"), F.count_if(~F.col("is_computing")).alias("other")
    )
    stats = with_totals(stats, "term", {"c": "computing", "o": "other"}, spread=SPREAD_BUCKETS)
    ratio = ((F.col("computing") + 1) / (F.col("c") + 1)) / ((F.col("other") + 1) / (F.col("o") + 1))
    return (
        stats.filter("computing > 0")
        .join(dictionary_terms(dictionary), "term", "left_anti")
        .select("term", "computing", "other", ratio.alias("ratio"))
        .orderBy(F.desc("ratio"), "term")
    )
