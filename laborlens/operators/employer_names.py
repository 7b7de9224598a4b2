"""Which spellings of employer names mean the same employer."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import let
from laborlens.operators.graph import connected_components
from laborlens.workspace import ensure_checkpoint_dir

# Words for a company's legal form, which say nothing about which company it is.
LEGAL_FORMS = ("co", "company", "corp", "corporation", "inc", "incorporated", "limited", "llc", "llp", "ltd", "plc")

# What two names are compared by, and how often each agrees at first guess: between spellings of one employer, and of two.
AGREEMENT = {"web": (0.9, 0.05), "region": (0.8, 0.2), "digits": (0.99, 0.3)}

# Pairs that the first guess counts as, so that a handful of pairs cannot overturn it.
GUESS_PAIRS = 20


def name_words(name: Column) -> Column:
    """A name's words in lower case, without punctuation and legal forms; all of them if there are no others."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return let(words, lambda own: let(
        F.filter(own, lambda w: ~w.isin(*LEGAL_FORMS)),
        lambda rest: F.array_join(F.when(F.size(rest) > 0, rest).otherwise(own), " ")))


def _most_common(rows: DataFrame, value: str) -> DataFrame:
    """Each name's most common value (the least of several), nulls aside."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy("name", value).agg(F.sum("postings").alias("n"))
    return counts.groupBy("name").agg(F.min(F.struct(-F.col("n"), value))[value].alias(value))


def one_letter_apart(names: DataFrame) -> DataFrame:
    """Pairs of names (``a`` < ``b``) that become equal when each loses at most one character.

    These are all names that differ in one letter added, left out, replaced or swapped with the next.  Names that share
    such a rest differ in a single character, so no rest gathers many of them, however common a word is.
    """
    places = F.sequence(F.lit(0), F.char_length("name"))
    # Place 0 takes nothing away.
    rests = F.array_distinct(F.transform(places, lambda i: F.when(i == 0, F.col("name")).otherwise(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.char_length("name"))))))
    keys = names.select("name", F.explode(rests).alias("rest")).filter("rest <> ''")
    other = keys.withColumnRenamed("name", "b")
    return keys.withColumnRenamed("name", "a").join(other, "rest").filter("a < b").select("a", "b").distinct()


def match_weights(patterns: list[tuple[dict[str, bool | None], int]], rounds: int = 100) -> list[float]:
    """For each pattern of agreement, how likely its pairs are one employer, learned by expectation maximization.

    ``patterns`` gives what agrees (None: unknown, which counts for neither side) and the number of such pairs.
    """
    agree = {field: list(guess) for field, guess in AGREEMENT.items()}
    share, likely = 0.5, []
    for _ in range(rounds):
        likely = []
        for seen, _n in patterns:
            same, different = (
                prod(agree[f][side] if value else 1 - agree[f][side] for f, value in seen.items() if value is not None) for side in (0, 1))
            likely.append(share * same / (share * same + (1 - share) * different))
        weights = [[p * n for p, (_, n) in zip(likely, patterns)], [(1 - p) * n for p, (_, n) in zip(likely, patterns)]]
        share = (sum(weights[0]) + GUESS_PAIRS / 2) / (sum(map(sum, weights)) + GUESS_PAIRS)
        for field, guess in AGREEMENT.items():
            for side in (0, 1):
                known = [(w, seen[field]) for w, (seen, _) in zip(weights[side], patterns) if seen[field] is not None]
                agree[field][side] = (sum(w for w, value in known if value) + GUESS_PAIRS * guess[side]) / (
                    sum(w for w, _ in known) + GUESS_PAIRS)
    return likely


def match_employer_names(postings: DataFrame, least_likely: float = 0.9) -> DataFrame:
    """Every spelling of an employer's name with the employer it means: spelling, postings, employer, employer_postings.

    Spellings that differ only in case, spaces, punctuation or legal form are one name.  Names one letter apart are the
    same employer if that is at least ``least_likely`` given their web addresses, states and the numbers in them; how
    much each of these tells is learned from all such pairs.  ``employer`` is the most common spelling (the first in
    order of several).  Postings without a name, or with one of punctuation only, are left out.
    """
    spark = postings.sparkSession
    ensure_checkpoint_dir(spark)
    organization = F.col("hiringOrganization")
    spellings = (
        postings.groupBy(organization["name"].alias("spelling"), F.lower(P.strip_ws(organization["sameAs"])).alias("web"), P.region().alias("region"))
        .agg(F.count("*").alias("postings"))
        .withColumn("name", name_words(F.col("spelling"))).filter("name <> ''").checkpoint()
    )
    names = spellings.select("name").distinct()
    about = names.join(_most_common(spellings, "web"), "name", "left").join(_most_common(spellings, "region"), "name", "left").withColumn(
        "digits", F.regexp_replace("name", r"[^\p{N}]+", " "))
    a, b = (about.select(F.col("name").alias(side), F.struct(*AGREEMENT).alias(f"of_{side}")) for side in "ab")
    compared = one_letter_apart(names).join(a, "a").join(b, "b").select(
        "a", "b", *[(F.col(f"of_a.{f}") == F.col(f"of_b.{f}")).alias(f) for f in AGREEMENT]).checkpoint()

    # At most three answers for each of three questions: 27 patterns, whatever the number of pairs.
    patterns = [({f: r[f] for f in AGREEMENT}, r["count"]) for r in compared.groupBy(*AGREEMENT).count().collect()]
    accepted = F.lit(False)
    for (seen, _), p in zip(patterns, match_weights(patterns)):
        if p >= least_likely:
            same = F.lit(True)
            for field, value in seen.items():
                same &= F.col(field).eqNullSafe(F.lit(value))
            accepted |= same
    groups = connected_components(compared.filter(accepted).select("a", "b"))

    rows = spellings.groupBy("spelling", "name").agg(F.sum("postings").alias("postings")).join(
        groups.withColumnRenamed("id", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    employers = rows.groupBy("component").agg(
        F.min(F.struct(-F.col("postings"), "spelling"))["spelling"].alias("employer"), F.sum("postings").alias("employer_postings"))
    return rows.join(employers, "component").select("spelling", "postings", "employer", "employer_postings")
