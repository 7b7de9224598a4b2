"""TF-IDF of posting skill text: tokens, hashed term counts, IDF and scores.

Design
------
A document is one computing posting row that lists skills (repeats are
separate documents, and ``id`` is not unique).  Everything a document
contributes is computed *inside its row* with array expressions -- its token
counts, its 64 hash-bucket counts, the weights of its first 64 tokens -- and
then exploded into small cells that are summed by token, term or bucket.  So:

* no document key, no join back to the documents, and no per-document shuffle;
* the only shuffles are of partial aggregates keyed by token/term/bucket,
  combined map-side first, so a hot token costs one row per map task;
* ``N`` (the number of documents, including those without tokens) rides in
  the same pass as a marker cell, so the input is scanned once.

Two scorings of dictionary skills are offered:

* ``positional`` -- what the legacy ranking computes: the token at position
  ``i < 64`` gets the weight ``tf(d, i) * idf(i)`` of hash bucket *number*
  ``i`` (not of its own bucket);
* ``term`` -- true per-token TF-IDF, ``tf(d, t) * idf(t)`` for the raw token.

In both, a token's ``( , : ; . )`` characters are deleted after weighting,
so ``java,`` and ``java`` are weighted apart and merge only in the mean.
Recommend ``term`` for real analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.text import (
    NUM_BUCKETS,
    clean_term,
    legacy_bucket,
    let,
    tokenize,
    value_counts,
)
from laborlens.operators.dictionary import filter_dictionary
from laborlens.operators.postings import documents
from laborlens.operators.stats import with_totals


def _null_str() -> Column:
    return F.lit(None).cast("string")


# Window partitions over which a vocabulary-sized table shares the document count.
SPREAD_BUCKETS = 256

# What a cell of a document counts: the document, a hash bucket it uses, a token at a position, a distinct token.
DOCUMENT, BUCKET, POSITION, TOKEN = range(4)


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    return F.log((n_docs + 1).cast("double") / (doc_freq + 1).cast("double"))


def with_tokens(docs: DataFrame, sentence: str = "sentence", out: str = "tokens") -> DataFrame:
    return docs.withColumn(out, tokenize(sentence))


def posting_tokens(postings: DataFrame) -> DataFrame:
    """One row per token of each computing posting: id, pos, token, cleaned term."""
    docs = with_tokens(documents(postings, keep=("id",)))
    return (
        docs.select("id", F.posexplode("tokens").alias("pos", "token"))
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("term", clean_term("token"))
    )


def legacy_token_buckets(postings: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Every distinct token of computing postings, its legacy bucket and count."""
    docs = with_tokens(documents(postings, keep=()))
    return (
        docs.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("token", legacy_bucket("token", num_buckets).cast("int").alias("bucket"), "occurrences")
    )


# ---------------------------------------------------------------- hashed (64-bucket) features

def bucket_counts(tokens: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """A document's (bucket, tf) pairs: its token counts per legacy hash bucket."""
    return value_counts(F.transform(tokens, lambda t: legacy_bucket(t, num_buckets)), "bucket", "tf")


def hashed_term_counts(postings: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Raw term-frequency vectors: one row per document and bucket it uses."""
    docs = documents(postings, keep=("id",))
    return docs.select("id", F.inline(bucket_counts(tokenize("sentence"), num_buckets))).select(
        "id", F.col("bucket").cast("int").alias("bucket"), F.col("tf").cast("long").alias("tf")
    )


def _positions(tokens: Column, num_buckets: int, make) -> Column:
    """``make(token, pos, tf(d, bucket number pos))`` for each token at pos < num_buckets.

    The document's tokens, bucket counts and their lookup map are each bound
    once (see ``let``), so the per-token lookups cost O(1) each.
    """
    return let(
        bucket_counts(tokens, num_buckets),
        lambda counts: let(
            F.map_from_entries(counts),
            lambda by_bucket: F.transform(
                F.slice(tokens, 1, num_buckets),
                lambda t, i: make(t, i, F.coalesce(F.try_element_at(by_bucket, i), F.lit(0)).cast("long")),
            ),
        ),
    )


def _cell(kind: int, term: Column, pos: Column, w: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), term.alias("term"), pos.cast("int").alias("pos"), w.cast("long").alias("w")
    )


def _document_cells(tokens: Column, num_buckets: int, kinds: Sequence[int]) -> Column:
    """All cells of one document (see ``_cells``)."""
    def cells(toks: Column) -> Column:
        parts = [
            F.array(_cell(DOCUMENT, _null_str(), F.lit(-1), F.lit(0))),
            F.transform(bucket_counts(toks, num_buckets), lambda e: _cell(BUCKET, _null_str(), e.getField("bucket"), F.lit(0))),
        ]
        if POSITION in kinds:
            parts.append(_positions(toks, num_buckets, lambda t, i, tf: _cell(POSITION, clean_term(t), i, tf)))
        if TOKEN in kinds:
            counts = value_counts(toks, "token", "tf")
            parts.append(F.transform(counts, lambda e: _cell(TOKEN, e.getField("token"), F.lit(-1), e.getField("tf"))))
        return F.concat(*parts)
    return let(tokens, cells)


def _cells(docs: DataFrame, num_buckets: int, dictionary: DataFrame | None = None, kinds: Sequence[int] = ()) -> DataFrame:
    """What documents contribute to rankings, aggregated by (kind, term, pos).

    DOCUMENT: one cell per document (its count is N);
    BUCKET: one cell per bucket a document uses (its count is df);
    POSITION: one cell per token at position < num_buckets: its cleaned term,
              its position and, as w, tf(d, bucket number = position);
    TOKEN: one cell per distinct raw token and, as w, its tf.
    """
    cells = docs.select(F.inline(_document_cells(tokenize("sentence"), num_buckets, kinds)))
    if dictionary is not None and kinds:
        cells = filter_dictionary(cells, dictionary, clean_term("term"), always=F.col("kind") <= BUCKET)
    return cells.groupBy("kind", "term", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("w")).alias("w2")
    )


def _idf_from_cells(cells: DataFrame) -> DataFrame:
    """(bucket, df, idf) from aggregated cells; N attached by a window over <= 65 rows."""
    small = cells.filter(F.col("kind") <= BUCKET)
    n_docs = F.max(F.when(F.col("kind") == DOCUMENT, F.col("n"))).over(Window.partitionBy())
    return (
        small.withColumn("_N", F.coalesce(n_docs, F.lit(0)))
        .filter(F.col("kind") == BUCKET)
        .select(F.col("pos").alias("bucket"), F.col("n").alias("df"), idf(F.col("_N"), F.col("n")).alias("idf"))
    )


def bucket_idf(postings: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """IDF of each used hash bucket over computing postings (at most 64 rows)."""
    docs = documents(postings, keep=())
    return _idf_from_cells(_cells(docs, num_buckets))


def bucket_weights(postings: DataFrame, num_buckets: int = NUM_BUCKETS, idf_table: DataFrame | None = None) -> DataFrame:
    """tf * idf per document and bucket; the IDF side has at most 64 rows."""
    table = idf_table if idf_table is not None else bucket_idf(postings, num_buckets)
    tf = hashed_term_counts(postings, num_buckets)
    return tf.join(F.broadcast(table.select("bucket", "idf")), "bucket").select(
        "id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def positional_token_weights(postings: DataFrame, num_buckets: int = NUM_BUCKETS, idf_table: DataFrame | None = None) -> DataFrame:
    """Each token at pos < 64 with the weight of the bucket numbered by its position."""
    table = idf_table if idf_table is not None else bucket_idf(postings, num_buckets)
    docs = documents(postings, keep=("id",))
    toks = docs.select(
        "id",
        F.inline(
            let(
                tokenize("sentence"),
                lambda t: _positions(
                    t, num_buckets,
                    lambda tok, i, tf: F.struct(i.cast("int").alias("pos"), tok.alias("token"), tf.alias("tf")),
                ),
            )
        ),
    )
    return toks.join(F.broadcast(table.select(F.col("bucket").alias("pos"), "idf")), "pos", "left").select(
        "id", "pos", "token", F.coalesce(F.col("tf") * F.col("idf"), F.lit(0.0)).alias("weight")
    )


def _with_idf(cells: DataFrame, num_buckets: int, spread: int) -> DataFrame:
    """POSITION and TOKEN cells with ``idf``, that of the bucket numbered by the position or of the token itself.

    The few rows that count documents and buckets are copied to every position and part they serve and
    handed over by a window, so the documents are read once and no vocabulary is gathered in one task.
    """
    kind = F.col("kind")
    places = F.when(kind == DOCUMENT, F.sequence(F.lit(-1), F.lit(num_buckets - 1))).otherwise(F.array("pos"))
    parts = F.when(kind <= BUCKET, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(
        F.array(F.pmod(F.hash("term"), F.lit(spread)))
    )
    place = Window.partitionBy("pos", "_part")
    bucket_df = F.max(F.when(kind == BUCKET, F.col("n"))).over(place)
    return (
        cells.withColumn("pos", F.explode(places))
        .withColumn("_part", F.explode(parts))
        .withColumn("_docs", F.max(F.when(kind == DOCUMENT, F.col("n"))).over(place))
        .withColumn("_df", F.when(kind == TOKEN, F.col("n")).otherwise(bucket_df))
        .filter(kind > BUCKET)
        .select("kind", "term", "n", "w", "w2", idf(F.col("_docs"), F.col("_df")).alias("idf"))
    )


def _positional_score(weight: Column, n: Column) -> Column:
    """sum over positions of idf(pos) * sum tf  /  number of occurrences."""
    return F.sum(F.coalesce(weight, F.lit(0.0))) / F.sum(n)


def positional_skill_scores(docs: DataFrame, dictionary: DataFrame | None, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(score, term, occurrences) of the positional scoring; ``docs`` has ``sentence``."""
    cells = _with_idf(_cells(docs, num_buckets, dictionary, [POSITION]), num_buckets, SPREAD_BUCKETS if dictionary is None else 1)
    return cells.groupBy("term").agg(
        _positional_score(F.col("idf") * F.col("w"), F.col("n")).alias("score"), F.sum("n").alias("occurrences")
    )


def both_skill_scores(docs: DataFrame, dictionary: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(term, positional_score, term_score) of each dictionary term found, from one pass over the documents.

    positional_score is null for terms that stand at no position below ``num_buckets``.
    """
    cells = _with_idf(_cells(docs, num_buckets, dictionary, [POSITION, TOKEN]), num_buckets, spread=1)
    at_position, n = F.col("kind") == POSITION, F.col("n")
    return cells.groupBy(clean_term("term").alias("term")).agg(
        _positional_score(F.when(at_position, F.col("idf") * F.col("w")), F.when(at_position, n)).alias("positional_score"),
        (F.sum(F.when(~at_position, F.col("idf") * F.col("w2"))) / F.sum(F.when(~at_position, F.col("w")))).alias("term_score"),
    )


def term_scores_unfiltered(postings: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Mean positional weight of every cleaned token, before the dictionary filter."""
    docs = documents(postings, keep=())
    return positional_skill_scores(docs, None, num_buckets).select("term", "score", "occurrences").orderBy(*score_order())


# ---------------------------------------------------------------- per-token (unhashed) features

def term_statistics(docs: DataFrame, dictionary: DataFrame | None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, token): df, s1 = sum of tf, s2 = sum of tf^2; the null token holds N.

    With a dictionary, only tokens whose cleaned form is a dictionary term are
    kept -- before the shuffle -- while every document still counts in N.
    """
    marker = F.array(F.struct(_null_str().alias("token"), F.lit(0).cast("long").alias("tf")))
    counts = value_counts(tokenize("sentence"), "token", "tf")
    cells = docs.select(*group_cols, F.inline(F.concat(marker, counts)))
    if dictionary is not None:
        cells = filter_dictionary(cells, dictionary, clean_term("token"), always=F.col("token").isNull())
    return cells.groupBy(*group_cols, "token").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("s1"),
        F.sum(F.col("tf") * F.col("tf")).alias("s2"),
    )


def with_document_count(stats: DataFrame, group_cols: Sequence[str] = (), spread: int = 1) -> DataFrame:
    """Attach N (the marker row's df) to every token row of its group."""
    return with_totals(stats, "token", {"n_docs": "df"}, group_cols, spread)


def term_skill_scores(docs: DataFrame, dictionary: DataFrame | None, group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., term, score): mean of tf(d,t) * idf(t) over kept occurrences.

    Sum over occurrences of tf * idf equals sum over tokens of idf * sum(tf^2),
    and the number of occurrences is sum(tf), so the mean needs only the
    per-token aggregates.
    """
    return scores_from_statistics(term_statistics(docs, dictionary, group_cols), group_cols)


def scores_from_statistics(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., term, score) from per-token statistics with their marker rows."""
    stats = with_document_count(stats, group_cols, spread=1 if group_cols else SPREAD_BUCKETS)
    w = idf(F.col("n_docs"), F.col("df"))
    return stats.groupBy(*group_cols, clean_term("token").alias("term")).agg(
        (F.sum(w * F.col("s2")) / F.sum("s1")).alias("score")
    )


def term_idf(postings: DataFrame) -> DataFrame:
    """Per distinct raw token of computing postings: df and smoothed idf."""
    return term_idf_of(documents(postings, keep=()))


def term_idf_of(docs: DataFrame, tokens: str | None = None) -> DataFrame:
    """df and idf of each token of ``docs``: those of ``sentence``, or the elements of the column ``tokens``."""
    found = F.array_distinct(F.col(tokens) if tokens else tokenize("sentence"))
    cells = docs.select(F.explode(F.concat(F.array(_null_str()), found)).alias("token"))
    stats = cells.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    # The whole vocabulary: spread N over many window partitions.
    return with_document_count(stats, spread=SPREAD_BUCKETS).select(
        "token", "df", idf(F.col("n_docs"), F.col("df")).alias("idf"), "n_docs"
    )


def score_order(score: str = "score", ascending: bool = True) -> list[Column]:
    """Sort keys of a ranking: score, then term.

    Equal scores can differ in their last bits by the order of summation, so 13 significant digits are compared.
    """
    key = F.format_string("%.12e", F.col(score)).cast("double")
    return [key.asc_nulls_last() if ascending else key.desc_nulls_last(), F.col("term").asc()]


def rank_within(scores: DataFrame, group_cols: Sequence[str], rank_col: str = "rank", score: str = "score") -> DataFrame:
    """1-based rank of each term within its group, by score then term; null without a score.

    A group holds at most one row per dictionary term, so the window is small.
    """
    w = Window.partitionBy(*group_cols).orderBy(*score_order(score))
    return scores.withColumn(rank_col, F.when(F.col(score).isNotNull(), F.row_number().over(w)))


def sort_scores(scores: DataFrame, ascending: bool = True) -> DataFrame:
    """(score, term) lowest first (or highest first), ties by term."""
    return scores.select("score", "term").orderBy(*score_order(ascending=ascending))


def dictionary_bucket_collisions(dictionary: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Buckets holding two or more dictionary terms under the legacy hashing."""
    terms = dictionary.select("term").filter(F.col("term").isNotNull()).distinct()
    return (
        terms.groupBy(legacy_bucket("term", num_buckets).cast("int").alias("bucket"))
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumn("n_terms", F.size("terms").cast("int"))
        .filter(F.col("n_terms") >= 2)
    )
