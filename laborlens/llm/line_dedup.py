"""Removal of lines that repeat an earlier line, exactly or with a few characters changed.

A line is cut into one segment more than the edits allowed, so that some segment of it stands
unchanged in every line within that distance, moved by no more than the edits.  Lines are looked up
by those segments, for every length they may have, and what is found is confirmed by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.functions.text import let
from laborlens.workspace import ensure_checkpoint_dir

EDITS = 2  # characters, at most
CHARS = 10  # of the shorter line for each edit


def allowed(length: Column) -> Column:
    """Characters that may differ: one in CHARS, and no more than EDITS."""
    return F.least(F.floor(length / CHARS).cast("int"), F.lit(EDITS))


def segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Where segment ``i`` of a line of this length begins (from 1), and its length."""
    short, longer = F.floor(length / (edits + 1)).cast("int"), (length % (edits + 1)).cast("int")
    first_longer = F.lit(edits + 1) - longer  # the last segments take the remainder
    return short * i + F.greatest(F.lit(i) - first_longer, F.lit(0)) + 1, short + (F.lit(i) >= first_longer).cast("int")


def line_keys(line: Column, length: Column) -> Column:
    """Keys by which a line meets those of its length or up to EDITS less: an array of key and moved.

    There is one key for each of the line's own segments.  Those marked as moved are of the substrings that could be a
    segment of another line: segment i moves by no more than the edits before it and those after it allow.
    """

    def key(i: int, length: Column, move: int, edits: int) -> Column:
        start, size = segment(length, i, edits)
        return F.struct(F.xxhash64(F.lit(i), length, F.substring(line, start + move, size)).alias("key"),
                        F.lit(shorter > 0 or move > 0).alias("moved"))

    keys = []
    for shorter in range(EDITS + 1):
        other = length - shorter
        for edits in range(max(1, shorter), EDITS + 1):
            found = []
            for i in range(edits + 1):
                after = edits - i
                for move in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                    if shorter or move >= 0:  # of two lines of one length, one finds the other
                        found.append(key(i, other, move, edits))
            keys.append(F.when(allowed(other) == edits, F.array(*found)).otherwise(F.array().cast("array<struct<key:bigint,moved:boolean>>")))
    return F.concat(*keys)


def lines_at(text: Column, places: Column) -> Column:
    """A row for each of these lines of a text (numbered from 0), trimmed: place and line."""
    return F.inline(let(F.split(text, "\n"), lambda lines: F.transform(places, lambda place: F.struct(
        place.alias("place"), F.trim(F.get(lines, place)).alias("line")))))


def first_lines(documents: DataFrame) -> DataFrame:
    """For each doc_id, the places of the lines that no equal line stands before."""
    split = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (
        split.select("doc_id", "place", F.trim("line").alias("line")).filter("line <> ''")
        .groupBy(F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))
        .agg(F.min(F.struct("doc_id", "place")).alias("at"))
        .groupBy("at.doc_id").agg(F.collect_list("at.place").alias("places"))
    )


def nearly_repeated_lines(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Of those lines, by doc_id, the places of the ones with another before them that differs in no more characters than allowed."""
    lines = documents.join(firsts, "doc_id").select("doc_id", lines_at(F.col("text"), F.col("places"))).withColumn(
        "length", F.char_length("line")).filter(F.col("length") >= CHARS)
    keys = lines.select("doc_id", "place", F.inline(line_keys(F.col("line"), F.col("length"))))

    # Only the keys that lines share need the lines' text.
    same, line = Window.partitionBy("key"), F.xxhash64("doc_id", "place")
    shared = keys.withColumns({
        "several": F.min(line).over(same) != F.max(line).over(same), "meets": ~F.min("moved").over(same)}).filter("several and meets")
    # Gathered by line, and never empty: the condition keeps this one step in every use, so that Spark runs it once.
    shared = shared.groupBy("doc_id", "place").agg(F.collect_list(F.struct("key", "moved")).alias("keys")).filter(F.size("keys") > 0)
    wanted = shared.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    texts = documents.join(wanted, "doc_id").select("doc_id", lines_at(F.col("text"), F.col("places")))
    found = shared.join(texts, ["doc_id", "place"]).select("doc_id", "place", "line", allowed(F.char_length("line")).alias("edits"), F.inline("keys"))

    # A semi-join looks for one earlier line and so keeps hot keys from growing into pairs.
    x, y = found.alias("x"), found.alias("y")
    before = F.struct("y.doc_id", "y.place") < F.struct("x.doc_id", "x.place")
    near = F.levenshtein("x.line", "y.line", EDITS).between(0, F.least("x.edits", "y.edits"))
    later = x.join(y, (F.col("x.key") == F.col("y.key")) & ~(F.col("x.moved") & F.col("y.moved")) & before & near, "left_semi")
    return later.groupBy("doc_id").agg(F.collect_set("place").alias("near"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines, and how many each lost (``removed_lines``) and kept (``kept_lines``).

    A line goes if an equal line, or one with at most one different character for every CHARS (and no more than EDITS),
    stands before it: in a document with a smaller doc_id or further up in its own.  Spaces around lines do not count.  Blank lines stay and
    count as neither.  Null and empty texts, and documents without doc_id, stay as they are.  Rows that repeat a
    doc_id are copies of one document and end up alike.  An empty table stays empty.  The two counts replace columns of the same names.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Other columns travel in one struct, so that their names cannot clash with those used here.
    columns = documents.columns
    others = [F.col(f"`{c}`") for c in columns if c not in ("doc_id", "text")]
    documents = documents.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    # All joins by doc_id are one query, so that Spark can shuffle the texts once for all of them.
    known = documents.filter(F.col("doc_id").isNotNull())
    firsts = first_lines(known.select("doc_id", "text")).checkpoint()
    near = nearly_repeated_lines(known.select("doc_id", "text"), firsts)

    none = F.array().cast("array<int>")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    filled = let(lines, lambda own: F.filter(F.sequence(F.lit(0), F.size(own) - 1), lambda i: F.trim(F.get(own, i)) != ""))
    repeats = F.array_union(F.array_except("filled", F.coalesce("places", none)), F.coalesce("near", none))
    kept = let(lines, lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("gone")), lambda i: F.get(own, i)), "\n"))
    unknown = documents.filter(F.col("doc_id").isNull()).withColumns({"filled": filled, "gone": none})
    return (
        known.join(firsts, "doc_id", "left").join(near, "doc_id", "left")
        .withColumn("filled", filled)
        .withColumn("gone", repeats).drop("places", "near")
        .unionByName(unknown)
        .withColumns({
            "text": F.when(F.size("gone") > 0, kept).otherwise(F.col("text")),
            "removed_lines": F.size("gone"),
            "kept_lines": F.size("filled") - F.size("gone"),
        })
        .select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c)
                  for c in columns if c not in ("removed_lines", "kept_lines")], "removed_lines", "kept_lines")
    )


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, by doc_id."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
