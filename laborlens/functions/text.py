"""Skill text: sentences, tokens, cleaned terms and legacy hash buckets.

Tokens follow the word splitter of the legacy skill ranking: lower-case the
sentence, then split at every single white-space character, so leading and
inner empty tokens stay (and take a position) while trailing ones go.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the skill ranking deletes from a token before matching it.
CLEAN_CHARS = "(,:;.)"

# Number of hash buckets of the legacy ranking's term-frequency vectors.
NUM_BUCKETS = 64


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def skills_sentence(skills="skills") -> Column:
    """Non-null skill phrases in list order joined by single spaces."""
    return F.concat_ws(" ", _c(skills))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions evaluate their lambdas row by row outside
    whole-stage codegen, so an array computed in an outer projection and read
    inside a lambda could be recomputed for every element once the optimizer
    merges the projections.  Binding it through a one-element ``transform``
    fixes it as a value.
    """
    return F.get(F.transform(F.array(value), body), 0)


def tokenize(sentence="sentence") -> Column:
    """Lower-cased tokens split at every single white-space character.

    ``"A  b "`` gives ``["a", "", "b"]``; ``""`` gives ``[""]``; a sentence of
    only white space gives ``[]``.  White space is ``[ \\t\\n\\x0B\\f\\r]``; a
    no-break space does not split.
    """
    return _tokenize(_c(sentence))


def _tokenize(s: Column) -> Column:
    stripped_tokens = let(
        F.regexp_replace(F.lower(s), r"\s+\z", ""),
        lambda stripped: F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\s", -1)),
    )
    return F.when(s == "", F.array(F.lit(""))).otherwise(stripped_tokens)


def clean_term(token="token") -> Column:
    """The token with the characters ( , : ; . ) deleted."""
    return F.translate(_c(token), CLEAN_CHARS, "")


def legacy_bucket(token="token", num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of a token under the legacy hashing of the positional ranking.

    Spark's ``hash`` is Murmur3 x86-32 with seed 42 over the UTF-8 bytes, mixing
    each trailing byte as its own sign-extended block -- the variant the old
    MLlib ``HashingTF`` used -- and the bucket is its non-negative remainder.
    """
    return F.pmod(F.hash(_c(token)), F.lit(num_buckets))


def value_counts(values: Column, value_name: str, count_name: str) -> Column:
    """``array<struct<value, count>>`` of the distinct values of an array.

    The array is sorted once and the runs of equal values are measured by
    their start positions, so a row's values are counted in O(n log n)
    inside the row: per-document term frequencies need no document key and
    no shuffle.
    """
    def runs(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
            lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))),
        )
        return let(
            starts,
            lambda st: F.transform(
                st,
                lambda p, j: F.struct(
                    F.get(s, p).alias(value_name),
                    (F.coalesce(F.get(st, j + 1), n) - p).cast("long").alias(count_name),
                ),
            ),
        )
    return let(F.sort_array(values), runs)


def with_value_counts(df, array_col: str, out_col: str, value_name: str, count_name: str):
    """Add ``out_col``: the distinct values of ``array_col`` with their counts."""
    return df.withColumn(out_col, value_counts(F.col(array_col), value_name, count_name))
