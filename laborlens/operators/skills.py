"""Which dictionary skills computing postings mention, and how they relate.

A document *mentions* a term when one of its cleaned tokens equals it.  Each
document's distinct cleaned tokens are formed inside its row, exploded, and
matched against the (size-checked, broadcast) dictionary, so only matching
rows reach a shuffle.  Where a count of documents is needed, each document
also yields one marker row (term null) in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import clean_term, skills_sentence, tokenize, with_value_counts
from laborlens.operators.dictionary import dictionary_terms, filter_dictionary
from laborlens.operators.market import GRADUATE_GROWTH, graduates_by_program_family
from laborlens.operators.postings import documents, first_rows, latest_posting_versions, occupation_code
from laborlens.operators.stats import least_squares, value_summary, with_scalar, with_totals


def _null_str() -> Column:
    return F.lit(None).cast("string")


def cleaned_terms(sentence="sentence") -> F.Column:
    """Distinct cleaned tokens of a sentence."""
    return F.array_distinct(F.transform(tokenize(sentence), clean_term))


def document_mentions(docs: DataFrame, dictionary: DataFrame, keep: Sequence[str] = (),
                      marker: bool = False, with_family: bool = False) -> DataFrame:
    """One row per document and dictionary term it mentions: ``keep`` + term (+ family).

    With ``marker=True`` every document also yields a row whose term is null.
    """
    terms = cleaned_terms("sentence")
    if marker:
        terms = F.concat(F.array(_null_str()), terms)
    cells = docs.select(*keep, F.explode(terms).alias("term"))
    return filter_dictionary(cells, dictionary, F.col("term"), F.col("term").isNull() if marker else None, with_family)


def _marker_total(df: DataFrame, count_col: str, total_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Move the marker row's count (term null) into ``total_col`` of its group's rows."""
    return with_totals(df, "term", {total_col: count_col}, group_cols)


def skill_posting_counts(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Documents mentioning each term, distinct ids among them, and their share of N."""
    m = document_mentions(documents(postings, keep=("id",)), dictionary, keep=("id",), marker=True)
    agg = m.groupBy("term").agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("id").alias("distinct_ids"))
    return _marker_total(agg, "postings", "_n").select(
        "term", "postings", "distinct_ids", (F.col("postings") / F.col("_n")).alias("share")
    )


def mentions_by_month(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Documents of each feed month mentioning each term; all of the month's documents where the term is null."""
    m = document_mentions(documents(postings, keep=("feedMonth",)), dictionary, keep=("feedMonth",), marker=True)
    return m.groupBy("feedMonth", "term").agg(F.count(F.lit(1)).alias("postings"))


def skill_counts_by_month(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Documents of each feed month mentioning each term, and the month's total."""
    return _marker_total(mentions_by_month(postings, dictionary), "postings", "month_total", ["feedMonth"]).select(
        "feedMonth", "term", "postings", "month_total", (F.col("postings") / F.col("month_total")).alias("share")
    )


def tag_postings_with_skills(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each document with the sorted distinct dictionary terms it mentions."""
    docs = documents(postings, keep=("id",), doc_key=True)
    m = document_mentions(docs, dictionary, keep=("doc_key", "id"), marker=True)
    return (
        m.groupBy("doc_key", "id")
        .agg(F.sort_array(F.collect_list("term")).alias("skill_tags"))
        .select("id", "skill_tags", F.size("skill_tags").cast("int").alias("n_tags"))
    )


def skill_term_hits(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Occurrences of each dictionary term and the documents using it."""
    d = documents(postings, keep=()).withColumn("_terms", F.transform(tokenize("sentence"), clean_term))
    d = with_value_counts(d, "_terms", "_term_counts", "term", "n")
    cells = d.select(F.inline("_term_counts"))
    dict_terms = dictionary_terms(dictionary, with_family=True)
    return cells.join(dict_terms, "term").groupBy("term", "family").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )


def top_skills_by_employer(postings: DataFrame, dictionary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` terms each employer's documents mention most (ties by term)."""
    docs = documents(postings.withColumn("employer", P.employer()), keep=("employer",)).filter(
        F.col("employer").isNotNull()
    )
    counts = document_mentions(docs, dictionary, keep=("employer",)).groupBy("employer", "term").agg(
        F.count(F.lit(1)).alias("postings")
    )
    top = first_rows(counts, ["employer"], [F.col("postings").desc(), F.col("term").asc()], n)
    return top.select("employer", F.col("rank").cast("int").alias("rank"), "term", "postings")


def skills_by_title_role(postings: DataFrame, dictionary: DataFrame, n: int = 3, min_documents: int = 20) -> DataFrame:
    """Top ``n`` terms per normalized title among roles with enough documents."""
    docs = documents(postings.withColumn("role", P.title_role()), keep=("role",)).filter(F.col("role").isNotNull())
    m = document_mentions(docs, dictionary, keep=("role",), marker=True)
    counts = _marker_total(
        m.groupBy("role", "term").agg(F.count(F.lit(1)).alias("postings")), "postings", "_docs", ["role"]
    ).filter(F.col("_docs") >= min_documents)
    top = first_rows(counts, ["role"], [F.col("postings").desc(), F.col("term").asc()], n)
    return top.select("role", F.col("rank").cast("int").alias("rank"), "term", "postings")


def document_tag_sets(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct sorted tag sets with the number of documents having each.

    Documents are grouped by their tag set first, so later pair counting works
    on distinct sets (a few thousand) instead of documents.
    """
    tags = tag_postings_with_skills(postings, dictionary)
    return tags.groupBy("skill_tags").agg(F.count(F.lit(1)).alias("docs"))


def _pairs(tags: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted distinct array."""
    n = F.size(tags)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.transform(
                F.slice(tags, i + 2, F.greatest(n - i - 1, F.lit(1))),
                lambda b: F.struct(F.get(tags, i).alias("term_a"), b.alias("term_b")),
            ),
        )
    )


def _term_totals(tag_sets: DataFrame) -> DataFrame:
    return tag_sets.select(F.explode("skill_tags").alias("term"), "docs").groupBy("term").agg(
        F.sum("docs").alias("postings")
    )


def _together(tag_sets: DataFrame) -> DataFrame:
    return (
        tag_sets.filter(F.size("skill_tags") >= 2)
        .select(F.inline(_pairs(F.col("skill_tags"))), "docs")
        .groupBy("term_a", "term_b")
        .agg(F.sum("docs").alias("together"))
    )


def skill_pair_cooccurrence(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Documents mentioning both terms of a pair, and the pair's lift."""
    sets = document_tag_sets(postings, dictionary)
    n_docs = sets.agg(F.sum("docs").alias("n"))
    totals = _term_totals(sets)
    together = _together(sets)
    ta = totals.select(F.col("term").alias("term_a"), F.col("postings").alias("pa"))
    tb = totals.select(F.col("term").alias("term_b"), F.col("postings").alias("pb"))
    pairs = together.join(ta, "term_a").join(tb, "term_b")
    pairs = with_scalar(pairs, n_docs, "_n")
    return pairs.select(
        "term_a", "term_b", "together",
        (F.col("together").cast("double") * F.col("_n") / (F.col("pa").cast("double") * F.col("pb"))).alias("lift"),
    )


def related_skills(postings: DataFrame, dictionary: DataFrame, n: int = 5) -> DataFrame:
    """For each term, the ``n`` terms with the most similar posting sets (cosine)."""
    sets = document_tag_sets(postings, dictionary)
    totals = _term_totals(sets)
    together = _together(sets)
    both = together.select("term_a", "term_b", "together").unionByName(
        together.select(F.col("term_b").alias("term_a"), F.col("term_a").alias("term_b"), "together")
    )
    ta = totals.select(F.col("term").alias("term_a"), F.col("postings").alias("pa"))
    tb = totals.select(F.col("term").alias("term_b"), F.col("postings").alias("pb"))
    sim = both.join(ta, "term_a").join(tb, "term_b").select(
        F.col("term_a").alias("term"), F.col("term_b").alias("related"),
        (F.col("together") / F.sqrt(F.col("pa").cast("double") * F.col("pb"))).alias("similarity"),
    ).filter(F.col("similarity") > 0)
    top = first_rows(sim, ["term"], [F.col("similarity").desc(), F.col("related").asc()], n)
    return top.select("term", F.col("rank").cast("int").alias("rank"), "related", "similarity")


def skill_family_share(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Documents mentioning any term of each family, their share, terms seen."""
    docs = documents(postings, keep=(), doc_key=True)
    m = document_mentions(docs, dictionary, keep=("doc_key",), marker=True, with_family=True)
    agg = m.groupBy(F.col("term").isNull().alias("_marker"), "family").agg(
        F.count_distinct("doc_key").alias("postings"), F.count_distinct("term").alias("terms_seen")
    )
    n_docs = F.max(F.when(F.col("_marker"), F.col("postings"))).over(Window.partitionBy())
    return (
        agg.withColumn("_n", F.coalesce(n_docs, F.lit(0)))
        .filter(~F.col("_marker"))
        .select("family", "postings", (F.col("postings") / F.col("_n")).alias("share"), "terms_seen")
    )


def skill_location_quotient(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Concentration of each term in each state relative to the whole country."""
    docs = documents(postings.withColumn("region", P.region()), keep=("region",)).filter(F.col("region").isNotNull())
    m = document_mentions(docs, dictionary, keep=("region",), marker=True)
    agg = m.groupBy("region", "term").agg(F.count(F.lit(1)).alias("postings"))
    # At most one row per state and term, so one window over all of them is small.
    all_docs = F.sum(F.when(F.col("term").isNull(), F.col("postings"))).over(Window.partitionBy())
    by_region = _marker_total(agg.withColumn("_all", all_docs), "postings", "region_total", ["region"])
    return by_region.withColumn("_term_total", F.sum("postings").over(Window.partitionBy("term"))).select(
        "region", "term", "postings", "region_total",
        ((F.col("postings") / F.col("region_total")) / (F.col("_term_total") / F.col("_all"))).alias("quotient"),
    )


def skill_demand_trend(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Least-squares line of each term's monthly share over months since the first.

    Months where a term is not mentioned have share 0; they enter only through
    the x sums, so no month x term grid is built.  The rows that count each
    month's documents also give those sums: the postings are read once.
    """
    all_months = Window.partitionBy()  # at most one row per month and term
    month_x = F.when(F.col("term").isNull(), F.col("x"))
    monthly = (
        mentions_by_month(postings, dictionary)
        .withColumn("_idx", P.month_index(F.col("feedMonth")))
        .withColumn("x", (F.col("_idx") - F.min("_idx").over(all_months)).cast("double"))
        .withColumn("_k", F.count(month_x).over(all_months))
        .withColumn("_sx", F.sum(month_x).over(all_months))
        .withColumn("_sxx", F.sum(month_x * month_x).over(all_months))
        .withColumn("_last", F.max("x").over(all_months))
    )
    points = _marker_total(monthly, "postings", "_docs", ["feedMonth"]).withColumn("share", F.col("postings") / F.col("_docs"))
    latest = F.max(F.when(F.col("x") == F.col("_last"), F.col("share"))).alias("latest_share")
    line = least_squares(points, ["term"], "x", "share", "_k", "_sx", "_sxx", latest)
    return line.select("term", "slope", "intercept", "months", F.coalesce("latest_share", F.lit(0.0)).alias("latest_share"))


def salary_documents(postings: DataFrame) -> DataFrame:
    return postings.withColumn("annual", P.annual_pay()).filter(F.col("annual").isNotNull())


def salary_summary_by_occupation(postings: DataFrame) -> DataFrame:
    """Count, mean, min, max and exact lower median of annual pay per major group."""
    rows = salary_documents(postings).select(P.major_group().alias("major_group"), "annual")
    return value_summary(rows, ["major_group"], "annual").select(
        "major_group", F.col("n").alias("postings"), F.col("mean").alias("mean_annual"), F.col("least").alias("min_annual"),
        F.col("greatest").alias("max_annual"), F.col("median").alias("median_annual"),
    )


def salary_by_skill(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count, mean and exact lower median of annual pay of documents per term."""
    docs = documents(salary_documents(postings), keep=("annual",))
    m = document_mentions(docs, dictionary, keep=("annual",))
    return value_summary(m, ["term"], "annual").select(
        "term", F.col("n").alias("postings"), F.col("mean").alias("mean_annual"), F.col("median").alias("median_annual")
    )


def openings_by_skill(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Openings of the latest capture of each computing posting id, per term."""
    needed = postings.select("id", "capturedAt", "feedMonth", "occupationalCategory", "skills", "numberOfOpenings")
    docs = documents(latest_posting_versions(needed), keep=("numberOfOpenings",))
    m = document_mentions(docs, dictionary, keep=("numberOfOpenings",))
    return m.groupBy("term").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("numberOfOpenings"), F.lit(0)).cast("long").alias("openings"),
        F.count_if(F.col("numberOfOpenings").isNull()).alias("unknown"),
    )


def skill_pay_premium(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Median annual pay of documents mentioning each term against all documents with pay.

    premium = median_annual / all_median_annual: above 1 for skills whose
    postings offer more than the typical computing posting.  Both medians are
    exact lower medians computed without gathering a group in one task.
    """
    docs = documents(salary_documents(postings), keep=("annual",))
    per_term = value_summary(document_mentions(docs, dictionary, keep=("annual",), marker=True), ["term"], "annual")
    return _marker_total(per_term, "median", "all_median_annual").select(
        "term", F.col("n").alias("postings"), F.col("median").alias("median_annual"), "all_median_annual",
        (F.col("median") / F.col("all_median_annual")).alias("premium"),
    )


def skill_demand_vs_supply(graduation_lines: DataFrame, postings: DataFrame, dictionary: DataFrame,
                           programs: DataFrame) -> DataFrame:
    """Projected graduates of each program family against the postings that ask for each skill family.

    ``programs`` names the program families that lead to each occupation.  An id counts once for a pair of
    families, when one of its rows leads to the first and mentions a term of the second.
    """
    codes = F.array_distinct(F.transform("occupationalCategory", lambda c: F.substring(occupation_code(c), 1, 7)))
    rows = postings.select("id", codes.alias("codes"), skills_sentence("skills").alias("sentence"))
    asked = document_mentions(rows, dictionary, keep=("id", "codes"), with_family=True)
    leads = programs.select(F.col("occupation_code").alias("code"), F.explode(F.array_distinct("program_families")).alias("program_family"))
    demand = (
        asked.select("id", F.col("family").alias("skill_family"), F.explode("codes").alias("code"))
        .filter(F.col("code").isNotNull())
        .join(leads, "code")
        .groupBy("program_family", "skill_family")
        .agg(F.count_distinct("id").alias("postings"))
    )
    graduates = graduates_by_program_family(graduation_lines).select(F.col("family").alias("program_family"), F.col("lines").alias("graduates"))
    # Every pair of families has a row; both lists are a few dozen names.
    skill_families = dictionary.agg(F.array_sort(F.collect_set("family")).alias("f"))
    families = leads.filter(F.col("program_family").isNotNull()).select("program_family").distinct()
    pairs = with_scalar(families, skill_families, "_f").select("program_family", F.explode("_f").alias("skill_family"))
    counts = pairs.join(graduates, "program_family", "left").join(demand, ["program_family", "skill_family"], "left").fillna(0)
    projected = F.col("graduates") + F.col("graduates") * F.lit(GRADUATE_GROWTH)
    return counts.select(
        "program_family", "skill_family", "graduates", projected.alias("projected_graduates"), "postings",
        F.try_divide(projected, F.col("postings")).alias("graduates_per_posting"),
    )
