"""Streaming jobs: feed ingest, latest postings, late arrivals, live rankings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators import employers, market
from laborlens.operators.postings import documents, late_postings
from laborlens.operators.skills import document_mentions
from laborlens.operators.tfidf import score_order, scores_from_statistics, sort_scores, term_statistics
from laborlens.plans.feeds import latest_per_id
from laborlens.plans.tables import fresh_path, read_if_exists
from laborlens.schema import FEED_LINE_SCHEMA, LINE_SCHEMA, POSTINGS_SCHEMA
from laborlens.sources import feed
from laborlens.sources.tables import read_skill_terms, stream_table
from laborlens.workspace import job_dir


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(out: str, build: Callable[[DataFrame], DataFrame], partition_by: str | None = None):
    """foreachBatch function writing ``build(batch)`` to ``out/batch=<id>``.

    Overwriting exactly that folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = build(batch).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{out}/batch={batch_id}")
    return write


def _latest_batch(spark: SparkSession, table: str) -> DataFrame | None:
    df = read_if_exists(spark, table)
    if df is None:
        return None
    last = df.agg(F.max("batch").alias("b")).first()["b"]
    return df.filter(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- feed ingest

def ingest_feed_stream(lines: DataFrame, out_dir: str) -> None:
    """Parse a stream of feed lines into ``lines/batch=<id>/outcome=...``."""
    def build(batch: DataFrame) -> DataFrame:
        parsed = feed.parse_feed_lines(batch)
        cols = [c for c in parsed.columns if c not in ("value", "parsed", "blank", "repaired")]
        return parsed.select(
            *cols,
            F.when(~F.col("parsed"), F.col("value")).alias("value"),
            F.when(F.col("parsed"), "parsed").otherwise("quarantined").alias("outcome"),
        )
    run_until_caught_up(
        lines.writeStream.foreachBatch(_batch_writer(f"{out_dir}/lines", build, "outcome")),
        f"{out_dir}/_checkpoint",
    )


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = [f.name for f in POSTINGS_SCHEMA.fields if f.name not in ("capturedAt", "feedMonth")] + ["file", "feedMonth"]
    table = spark.read.parquet(f"{out_dir}/lines")
    return table.filter(F.col("outcome") == "parsed").select(*cols)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    table = spark.read.parquet(f"{out_dir}/lines")
    return table.filter(F.col("outcome") == "quarantined").select("file", "value")


def stream_ingest_posting_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines parsed as a stream into rows and quarantine, exactly once."""
    out = out_dir or job_dir(spark, "stream_ingest_posting_feed")
    ingest_feed_stream(stream_table(spark, tables_dir, "posting_feed", FEED_LINE_SCHEMA, max_files_per_trigger), out)
    return ingested_rows(spark, out)


# ---------------------------------------------------------------- latest postings

# Fold the update batches into a new base snapshot every this many batches, so
# reading the table never scans an ever-growing log.
COMPACT_EVERY = 50


def _latest_base(spark: SparkSession, out_dir: str):
    """(base DataFrame or None, last batch folded into it, or -1)."""
    bases = read_if_exists(spark, f"{out_dir}/_bases")
    last = None if bases is None else bases.orderBy(F.col("batch").desc()).first()
    if last is None:
        return None, -1
    return spark.read.parquet(last["path"]), last["batch"]


def latest_postings_table(spark: SparkSession, out_dir: str, up_to_batch: int | None = None) -> DataFrame:
    """The target table: per id the greatest (capturedAt, feedMonth) seen so far.

    Reads the latest compacted base plus the update batches written after it.  Each of these has
    one row per id, so rows are only merged, and moved between workers, where there are several.
    """
    base, base_batch = _latest_base(spark, out_dir)
    updates = read_if_exists(spark, f"{out_dir}/updates")
    parts, tables = [], 0
    if updates is not None:
        newer = updates.filter(F.col("batch") > base_batch)
        if up_to_batch is not None:
            newer = newer.filter(F.col("batch") <= up_to_batch)
        parts.append(newer.drop("batch"))
        tables += newer.select("batch").distinct().count()
    if base is not None:
        parts.append(base)
        tables += 1
    if not parts:
        return spark.createDataFrame([], POSTINGS_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_id(rows) if tables > 1 else rows


def compact_latest(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Write the table as of ``batch_id`` as a new base, then record it."""
    snapshot = fresh_path(f"{out_dir}/base")
    latest_postings_table(spark, out_dir, up_to_batch=batch_id).write.mode("errorifexists").parquet(snapshot)
    spark.createDataFrame([(batch_id, snapshot)], "batch long, path string").write.mode("append").parquet(
        f"{out_dir}/_bases"
    )


def latest_postings_stream(postings: DataFrame, out_dir: str, compact_every: int = COMPACT_EVERY) -> None:
    """Upsert each batch's latest record per id into the target table.

    A batch writes only its own winners (idempotent on replay); every
    ``compact_every`` batches the table is folded into a new base snapshot.
    """
    write_updates = _batch_writer(f"{out_dir}/updates", latest_per_id)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest(batch.sparkSession, out_dir, batch_id)

    run_until_caught_up(postings.writeStream.foreachBatch(upsert), f"{out_dir}/_checkpoint")


def stream_latest_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest version of each posting id maintained from a stream."""
    out = out_dir or job_dir(spark, "stream_latest_postings")
    latest_postings_stream(stream_table(spark, tables_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger), out)
    return latest_postings_table(spark, out)


# ---------------------------------------------------------------- late arrivals

def late_arrivals_stream(postings: DataFrame, out_dir: str) -> None:
    """Append an alert row for every late record (Spark's exactly-once file sink)."""
    writer = late_postings(postings).writeStream.format("parquet").option("path", f"{out_dir}/alerts").outputMode("append")
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")


def stream_late_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for late-delivered records, appended as batches arrive."""
    out = out_dir or job_dir(spark, "stream_late_arrivals")
    late_arrivals_stream(stream_table(spark, tables_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger), out)
    return spark.read.parquet(f"{out}/alerts")


# ---------------------------------------------------------------- live skill ranking

def rank_skills_stream(postings: DataFrame, dictionary: DataFrame, out_dir: str) -> None:
    """Keep per-token counts as checkpointed state; write a full ranking per batch.

    The state is the additive statistics behind the per-token TF-IDF (N, and
    per dictionary token df, sum tf, sum tf^2), so each batch's ranking equals
    a batch ranking of every row received so far, without recounting rows.
    """
    stats = term_statistics(documents(postings, keep=()), dictionary)
    run_until_caught_up(
        stats.writeStream.outputMode("complete").foreachBatch(
            _batch_writer(f"{out_dir}/rankings", lambda s: sort_scores(scores_from_statistics(s)))
        ),
        f"{out_dir}/_checkpoint",
    )


def current_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest_batch(spark, f"{out_dir}/rankings")
    if latest is None:
        return spark.createDataFrame([], "score double, term string")
    return latest.select("score", "term").orderBy(*score_order())


def stream_rank_skills(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-token TF-IDF skill ranking kept current as postings stream in."""
    out = out_dir or job_dir(spark, "stream_rank_skills")
    rank_skills_stream(
        stream_table(spark, tables_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger), read_skill_terms(spark, tables_dir), out
    )
    return current_ranking(spark, out)


# ---------------------------------------------------------------- weekly skill counts

def weekly_skill_counts_stream(postings: DataFrame, dictionary: DataFrame, out_dir: str,
                               compact_every: int = COMPACT_EVERY) -> None:
    """Per Monday-starting week of capture and term, documents mentioning it.

    Event time is capturedAt; windows start on Mondays (the epoch was a
    Thursday, hence the 4-day offset).  Their state, one count per week and
    term, is kept for good: files may come in any order, and a row counts in
    its week however late it arrives.
    Each batch writes the windows it updated; every ``compact_every`` batches
    the table is folded into a new base snapshot.
    """
    docs = documents(postings, keep=("capturedAt",))
    mentions = document_mentions(docs, dictionary, keep=("capturedAt",))
    counts = mentions.groupBy(F.window("capturedAt", "7 days", "7 days", "4 days"), "term").agg(
        F.count(F.lit(1)).alias("postings")
    ).select(F.col("window.start").alias("week_start"), "term", "postings")
    write_updates = _batch_writer(f"{out_dir}/updates", lambda b: b)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            _compact_counts(batch.sparkSession, out_dir, batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{out_dir}/_checkpoint")


def weekly_counts_table(spark: SparkSession, out_dir: str, up_to_batch: int | None = None) -> DataFrame:
    """Latest count per (week_start, term): the base snapshot, then newer update batches."""
    base, base_batch = _latest_base(spark, out_dir)
    updates = read_if_exists(spark, f"{out_dir}/updates")
    parts = []
    if updates is not None:
        newer = updates.filter(F.col("batch") > base_batch)
        if up_to_batch is not None:
            newer = newer.filter(F.col("batch") <= up_to_batch)
        parts.append(newer)
    if base is not None:
        parts.append(base.withColumn("batch", F.lit(base_batch).cast("long")))
    if not parts:
        return spark.createDataFrame([], "week_start timestamp, term string, postings long")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    return rows.groupBy("week_start", "term").agg(F.max_by("postings", "batch").alias("postings"))


def _compact_counts(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    snapshot = fresh_path(f"{out_dir}/base")
    weekly_counts_table(spark, out_dir, up_to_batch=batch_id).write.mode("errorifexists").parquet(snapshot)
    spark.createDataFrame([(batch_id, snapshot)], "batch long, path string").write.mode("append").parquet(
        f"{out_dir}/_bases"
    )


def stream_weekly_skill_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Skill mentions per Monday-starting capture week, late records included."""
    out = out_dir or job_dir(spark, "stream_weekly_skill_counts")
    weekly_skill_counts_stream(
        stream_table(spark, tables_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger), read_skill_terms(spark, tables_dir), out
    )
    return weekly_counts_table(spark, out)


# ---------------------------------------------------------------- silent employers

def employer_runs_table(spark: SparkSession, out_dir: str, quiet_days: int, up_to_batch: int | None = None) -> DataFrame:
    """Each employer's times of activity so far: the base snapshot merged with newer batches."""
    base, base_batch = _latest_base(spark, out_dir)
    rows = spark.createDataFrame([], "employer string, first timestamp, last timestamp") if base is None else base
    updates = read_if_exists(spark, f"{out_dir}/updates")
    if updates is not None:
        newer = updates.filter(F.col("batch") > base_batch)
        if up_to_batch is not None:
            newer = newer.filter(F.col("batch") <= up_to_batch)
        rows = rows.unionByName(newer.drop("batch"))
    return employers.activity_runs(rows, quiet_days)


def silent_employers_stream(postings: DataFrame, out_dir: str, quiet_days: int, compact_every: int = COMPACT_EVERY) -> None:
    """Report in ``changes/batch=<id>`` the silences that each batch begins, ends or undoes.

    What is kept of an employer is only its times of activity, so postings may come in any order and however late.
    Every ``compact_every`` batches those before are folded into a new base snapshot; the batch at hand never is,
    so that it finds the same state when it is run again after a failure.
    """
    write_updates = _batch_writer(
        f"{out_dir}/updates", lambda b: employers.activity_runs(employers.employer_days(b), quiet_days))

    def silences(spark: SparkSession, batch_id: int) -> DataFrame:
        return employers.employer_silences(employer_runs_table(spark, out_dir, quiet_days, batch_id), quiet_days)

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if compact_every and batch_id and batch_id % compact_every == 0:
            snapshot = fresh_path(f"{out_dir}/base")
            employer_runs_table(spark, out_dir, quiet_days, batch_id - 1).write.parquet(snapshot)
            spark.createDataFrame([(batch_id - 1, snapshot)], "batch long, path string").write.mode("append").parquet(f"{out_dir}/_bases")
        write_updates(batch, batch_id)
        changes = employers.silence_changes(silences(spark, batch_id - 1), silences(spark, batch_id))
        changes.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    run_until_caught_up(postings.writeStream.foreachBatch(report), f"{out_dir}/_checkpoint")


def stream_silent_employers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None, quiet_days: int = 60) -> DataFrame:
    """Employers without postings for more than ``quiet_days``, and when they resumed, kept from a stream."""
    out = out_dir or job_dir(spark, "stream_silent_employers")
    silent_employers_stream(stream_table(spark, tables_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger), out, quiet_days)
    return employers.employer_silences(employer_runs_table(spark, out, quiet_days), quiet_days)


# ---------------------------------------------------------------- live labor market report

def labor_report_stream(graduation_lines: DataFrame, employment_lines: DataFrame, out_dir: str) -> None:
    """Keep the graduate count and the 64-bit jobs sum as state; report per batch."""
    bases = (
        market.graduate_flags(graduation_lines)
        .unionByName(market.job_contributions(employment_lines))
        .groupBy("source")
        .agg(F.sum("v").cast("long").alias("base"))
    )

    def report(state: DataFrame) -> DataFrame:
        zeros = state.sparkSession.createDataFrame([("graduates", 0), ("jobs", 0)], "source string, base long")
        both = state.unionByName(zeros).groupBy("source").agg(F.sum("base").alias("base"))
        return market.report_from_metrics(market.metrics_from_bases(both))

    run_until_caught_up(
        bases.writeStream.outputMode("complete").foreachBatch(_batch_writer(f"{out_dir}/reports", report)),
        f"{out_dir}/_checkpoint",
    )


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest_batch(spark, f"{out_dir}/reports")
    if latest is None:
        return spark.createDataFrame([], "metric string, value double")
    order = F.array_position(F.array(*[F.lit(m) for m in market.REPORT_METRICS]), F.col("metric"))
    return latest.orderBy(order).select("metric", "value")


def stream_labor_market_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Supply and demand report kept current as lines stream in."""
    out = out_dir or job_dir(spark, "stream_labor_market_report")
    labor_report_stream(
        stream_table(spark, tables_dir, "graduation_lines", LINE_SCHEMA, max_files_per_trigger),
        stream_table(spark, tables_dir, "employment_lines", LINE_SCHEMA, max_files_per_trigger),
        out,
    )
    return current_report(spark, out)
