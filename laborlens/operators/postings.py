"""Operators over captured postings: selection, de-duplication, profiling.

All of them are lazy DataFrame transformations.  Aggregations that meet a hot
key (one employer holds a tenth of all rows; an id can be re-captured many
times) use partial aggregation, so no single task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlens.functions import postings as P
from laborlens.functions.text import skills_sentence
from laborlens.schema import POSTINGS_SCHEMA, UNUSED_POSTING_FIELDS
from laborlens.sources.tables import drop_columns_if_present

POSTING_COLUMNS = [f.name for f in POSTINGS_SCHEMA.fields]

_WS_ONLY = r"^\s*\z"


strip_ws = P.strip_ws


def drop_posting_fields(postings: DataFrame, fields: Iterable[str] = UNUSED_POSTING_FIELDS) -> DataFrame:
    """Remove the fields the skill jobs never read; absent names are ignored."""
    return drop_columns_if_present(postings, fields)


def filter_occupation(postings: DataFrame, code: str = P.COMPUTING_CODE) -> DataFrame:
    """Postings whose joined occupation codes contain ``code``."""
    return postings.filter(P.matches_occupation("occupationalCategory", code))


def filter_has_skills(postings: DataFrame) -> DataFrame:
    return postings.filter(P.has_skills("skills"))


def computing_postings(postings: DataFrame, code: str = P.COMPUTING_CODE) -> DataFrame:
    """Computing postings that list at least one skill, all columns, repeats kept."""
    return filter_has_skills(filter_occupation(postings, code))


def documents(postings: DataFrame, keep: Iterable[str] = ("id",), code: str = P.COMPUTING_CODE, doc_key: bool = False) -> DataFrame:
    """One row per TF-IDF document: ``keep`` columns and the skills ``sentence``.

    Every kept posting row is a document, repeats included.  With
    ``doc_key=True`` a ``doc_key`` column tells documents apart; it is assigned
    straight after the scan and filter, before any shuffle, so a recomputed
    partition (after a lost executor) gets the same keys.
    """
    docs = computing_postings(postings, code).select(*keep, skills_sentence("skills").alias("sentence"))
    if doc_key:
        docs = docs.withColumn("doc_key", F.monotonically_increasing_id())
    return docs


def skill_sentences(postings: DataFrame, code: str = P.COMPUTING_CODE) -> DataFrame:
    """``id`` and the skills sentence of each computing posting."""
    return documents(postings, keep=("id",), code=code)


def preview_postings(postings: DataFrame, n: int = 20, order_by: Iterable[str] = ("capturedAt", "feedMonth")) -> DataFrame:
    """The first ``n`` slimmed postings in a repeatable order (a top-n, not a sample)."""
    slim = drop_posting_fields(postings)
    return slim.orderBy(*order_by).limit(n)


def distinct_postings(postings: DataFrame) -> DataFrame:
    """One row per distinct whole posting row, with ``copies``.

    Rows differing in any column, even only in case or white space, stay apart;
    nulls equal nulls and lists and structs compare element by element.
    """
    cols = [c for c in POSTING_COLUMNS if c in postings.columns]
    return postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def latest_posting_versions(postings: DataFrame) -> DataFrame:
    """The most recent capture of each id (greatest capturedAt, then feedMonth).

    ``max_by`` is a partial aggregate: each map task keeps only its own latest
    row per id before the shuffle, so a much re-captured id costs no more than
    any other.
    """
    cols = [c for c in POSTING_COLUMNS if c in postings.columns]
    latest = postings.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("capturedAt", "feedMonth")).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
        F.min("capturedAt").alias("first_captured"),
    )
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols], "versions", "first_captured")


def late_postings(postings: DataFrame) -> DataFrame:
    """Records delivered in a feed month after the (UTC) month they were captured."""
    capture_month = P.utc_month("capturedAt")
    late = P.month_index(F.col("feedMonth")) - P.month_index(capture_month)
    return (
        postings.select(
            "id", "capturedAt", "feedMonth",
            capture_month.alias("capture_month"),
            late.cast("int").alias("months_late"),
        )
        .filter(F.col("months_late") > 0)
    )


def _canonical_text(dtype: T.DataType, col: F.Column) -> F.Column:
    """Text that is equal exactly when two values of the column are equal."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    return col.cast("string")


def _is_empty(dtype: T.DataType, col: F.Column) -> F.Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(col.rlike(_WS_ONLY), F.lit(False))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.size(col) == 0, F.lit(False))
    return F.lit(False)


def posting_field_profile(postings: DataFrame) -> DataFrame:
    """Per top-level column: rows, nulls, empties and distinct non-null values.

    The table is unpivoted once into (field, canonical value) and grouped by
    that pair with map-side combining; the per-field totals come from the much
    smaller grouped result.  One scan, one shuffle; long values are shuffled as
    256-bit digests.
    """
    def key(value: F.Column) -> F.Column:
        return F.when(F.length(value) > 40, F.sha2(value, 256)).otherwise(value)

    cells = F.explode(
        F.array(*[
            F.struct(
                F.lit(f.name).alias("field"),
                key(_canonical_text(f.dataType, F.col(f.name))).alias("value"),
                _is_empty(f.dataType, F.col(f.name)).alias("empty"),
            )
            for f in postings.schema.fields
        ])
    ).alias("cell")
    by_value = (
        postings.select(cells)
        .select("cell.*")
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("empty").alias("empty"))
    )
    order = {f.name: i for i, f in enumerate(postings.schema.fields)}
    pos = F.lit(None).cast("int")
    for name, i in order.items():
        pos = F.when(F.col("field") == name, F.lit(i)).otherwise(pos)
    return (
        by_value.groupBy("field")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.col("value").isNotNull() & F.col("empty"), F.col("n")).otherwise(0)).alias("empties"),
            F.count("value").alias("distinct_values"),
        )
        .withColumn("_pos", pos)
        .orderBy("_pos")
        .drop("_pos")
    )


_CODE = r"^[0-9]{2}-[0-9]{4}(\.[0-9]{2})?\z"


def occupation_code(raw: F.Column) -> F.Column:
    """An occupation code in the form ``NN-NNNN.NN``, or null when it cannot be read."""
    t = strip_ws(raw)
    return F.when(t.rlike(_CODE), F.when(F.length(t) == 7, F.concat(t, F.lit(".00"))).otherwise(t))


def normalize_occupation_codes(postings: DataFrame) -> DataFrame:
    """One row per occupation code element, normalized to ``NN-NNNN.NN``.

    Surrounding white space is trimmed; a missing ``.NN`` suffix becomes
    ``.00``; anything else (``151132.00``, an en dash, a plain title) gives a
    null code and ``computing`` false.
    """
    exploded = postings.select("id", F.explode("occupationalCategory").alias("raw"))
    return (
        exploded.withColumn("code", occupation_code(F.col("raw")))
        .withColumn("major_group", F.substring("code", 1, 2))
        .withColumn("major_group", F.when(F.col("code").isNotNull(), F.col("major_group")))
        .withColumn("computing", F.coalesce(F.col("code").startswith(P.COMPUTING_CODE), F.lit(False)))
    )


def parse_expiry_date(raw: F.Column) -> F.Column:
    """``YYYY-MM-DD`` (optionally followed by ``T`` and a time) or ``MM/DD/YYYY``,
    naming a real calendar day; else null."""
    t = strip_ws(raw)
    iso = t.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z")
    us = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    return (
        F.when(iso, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(us, F.try_to_date(t, "MM/dd/yyyy"))
    )


def parse_expiry_dates(postings: DataFrame) -> DataFrame:
    """Expiry date of every posting, with a status and the days it stays open."""
    expires = parse_expiry_date(F.col("dateExpires"))
    missing = F.col("dateExpires").isNull() | F.col("dateExpires").rlike(_WS_ONLY)
    return postings.select(
        "id",
        F.col("dateExpires").alias("raw"),
        expires.alias("expires"),
        F.when(missing, "missing").when(expires.isNotNull(), "ok").otherwise("bad").alias("status"),
        F.datediff(expires, P.utc_date("capturedAt")).alias("days_open"),
    )


def postings_by_month(postings: DataFrame) -> DataFrame:
    """Per feed month: rows, distinct ids, computing documents, late rows, repeats.

    Repeats need whole-row equality, which a 256-bit digest of the columns stands
    for, so that only short rows are shuffled; every other figure is a function of
    the row and is summed from those groups.
    """
    digest = F.sha2(F.to_json(F.array(*[
        _canonical_text(f.dataType, F.col(f.name)) for f in POSTINGS_SCHEMA.fields if f.name in postings.columns
    ])), 256)
    capture_month = P.utc_month("capturedAt")
    late = P.month_index(F.col("feedMonth")) > P.month_index(capture_month)
    groups = postings.select(
        "feedMonth", "id", digest.alias("row"), P.is_document().alias("computing"), F.coalesce(late, F.lit(False)).alias("late")
    ).groupBy("feedMonth", "id", "row", "computing", "late").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("feedMonth").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.when(F.col("computing"), F.col("n")).otherwise(0)).alias("computing"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
    )


def employer_posting_counts(postings: DataFrame) -> DataFrame:
    """Rows, distinct ids, computing rows and first/last capture per employer."""
    return postings.groupBy(P.employer().alias("employer")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(P.matches_occupation()).alias("computing"),
        F.min("capturedAt").alias("first_seen"),
        F.max("capturedAt").alias("last_seen"),
    )


def postings_rollup(postings: DataFrame) -> DataFrame:
    """Rows, distinct ids and employers by state, occupation group and feed month, with every subtotal.

    ``grouped_by`` names the columns that a row is grouped by.  Ids and employers are first counted as values of their own.
    Within each subtotal, a value then counts only in the first of its groups.  So its distinct values are the sum over
    the groups, and only counts, not values, are repeated for every subtotal.
    """
    by = ["region", "major_group", "feedMonth"]
    values = F.array(F.struct(F.lit("id").alias("kind"), F.col("id").alias("value")), F.struct(F.lit("employer").alias("kind"), P.employer().alias("value")))
    found = postings.select(P.region().alias("region"), P.major_group().alias("major_group"), "feedMonth", F.inline(values)).filter(
        "value is not null").groupBy(*by, "kind", "value").agg(F.count("*").alias("n"))

    # In each of three orders, a value's groups by the first one and two columns stand together.
    for one, two, three in (by, by[1:] + by[:1], by[2:] + by[:2]):
        own = Window.partitionBy("kind", "value").orderBy(one, two, three)
        found = found.withColumns({"start": F.row_number().over(own) == 1, "last_one": F.lag(one).over(own), "last_two": F.lag(two).over(own)})
        new_one = F.col("start") | ~F.col("last_one").eqNullSafe(F.col(one))
        new_two = new_one | ~F.col("last_two").eqNullSafe(F.col(two))
        found = found.withColumns({f"first_{_grouping_number(by, [one])}": new_one, f"first_{_grouping_number(by, [one, two])}": new_two})
    found = found.withColumns({f"first_{_grouping_number(by, [])}": F.col("start"), f"first_{_grouping_number(by, by)}": F.lit(True)})

    groups = found.groupBy(*by).agg(
        F.sum(F.when(F.col("kind") == "id", F.col("n"))).alias("rows"),
        *[F.count_if((F.col("kind") == kind) & F.col(f"first_{i}")).alias(f"{kind}_{i}") for kind in ("id", "employer") for i in range(8)])
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    ids, employers = (F.get(F.array(*[F.sum(f"{kind}_{i}") for i in range(8)]), F.grouping_id().cast("int")) for kind in ("id", "employer"))
    return groups.cube(*by).agg(
        level.alias("grouped_by"), F.sum("rows").alias("rows"), ids.alias("distinct_ids"), employers.alias("employers")
    ).select("grouped_by", *by, "rows", "distinct_ids", "employers")


def _grouping_number(by: list[str], own: list[str]) -> int:
    """What ``grouping_id()`` returns for the subtotal by the columns ``own`` of ``by``."""
    return sum(1 << i for i, c in enumerate(reversed(by)) if c not in own)


def openings_by_region(postings: DataFrame) -> DataFrame:
    """Openings of computing postings per state, each id once at its latest capture."""
    needed = postings.select("id", "capturedAt", "feedMonth", "occupationalCategory", "jobLocation", "numberOfOpenings")
    latest = latest_posting_versions(needed).filter(P.matches_occupation())
    return latest.groupBy(P.region().alias("region")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("numberOfOpenings"), F.lit(0)).cast("long").alias("openings"),
        F.count_if(F.col("numberOfOpenings").isNull()).alias("unknown"),
    )


def first_rows(df: DataFrame, partition_cols, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows per partition by ``order_cols`` with a 1-based rank."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
