"""Feed jobs: parse raw monthly feeds, and merge postings month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.postings import POSTING_COLUMNS
from laborlens.plans.tables import fresh_path, read_if_exists
from laborlens.schema import POSTING_FIELDS, POSTINGS_SCHEMA
from laborlens.sources import feed
from laborlens.sources.tables import read_feed_lines, read_postings
from laborlens.workspace import job_dir

_ROW_COLUMNS = [f.name for f in POSTING_FIELDS.fields] + ["file", "feedMonth"]


def write_parsed_feed(lines: DataFrame, out_dir: str) -> None:
    """Parse feed lines once and write them partitioned by outcome.

    ``outcome=parsed`` holds the typed rows; ``outcome=quarantined`` keeps
    the file and text of every line that was not one JSON object.  The line
    flags stay as columns so per-file summaries read only a few columns.
    """
    parsed = feed.parse_feed_lines(lines)
    out = parsed.select(
        *_ROW_COLUMNS,
        F.when(~F.col("parsed"), F.col("value")).alias("value"),
        "blank", "repaired",
        F.when(F.col("parsed"), "parsed").otherwise("quarantined").alias("outcome"),
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/lines")


def parsed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "parsed").select(*_ROW_COLUMNS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "quarantined").select("file", "value")


def ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{out_dir}/lines")
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "parsed").alias("parsed"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined"),
        F.count_if("blank").alias("blank"),
        F.count_if("repaired").alias("repaired"),
    )


def ingest_posting_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw feed under the declared schema, quarantine bad lines, return rows.

    Writes ``lines`` (rows and quarantined lines, by outcome) and ``summary``
    (lines, parsed, quarantined, blank and repaired per feed file).
    """
    out = out_dir or job_dir(spark, "ingest_posting_feed")
    write_parsed_feed(read_feed_lines(spark, tables_dir), out)
    ingest_summary(spark, out).write.mode("errorifexists").parquet(f"{out}/summary")
    return parsed_rows(spark, out)


def feed_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: lines, parsed, quarantined, blank and repaired lines."""
    return feed.feed_ingest_summary(feed.parse_feed_lines(read_feed_lines(spark, tables_dir)))


# ---------------------------------------------------------------- month-by-month upsert

def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: greatest capturedAt, then greatest feedMonth, taken whole."""
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct(*POSTING_COLUMNS), F.struct("capturedAt", "feedMonth")).alias("_row")
    )
    return latest.select("_row.*")


def _commit(spark: SparkSession, target: str, month: str, folder: str, whole: bool) -> None:
    row = spark.range(0, 1, 1, 1).select(
        F.lit(month).alias("feedMonth"), F.lit(folder).alias("folder"), F.lit(whole).alias("whole")
    )
    row.write.mode("append").parquet(f"{target}/_commits")


def _committed(spark: SparkSession, target: str) -> tuple[str | None, str | None, list[str]]:
    """The last committed month, the folder that holds the whole table, and those of the months since then.

    The log has a row per month, and one per run for the folder that holds the whole table as of its month.
    """
    log = read_if_exists(spark, f"{target}/_commits")
    commits = [] if log is None else log.orderBy("feedMonth").collect()
    whole = max((c for c in commits if c.whole), key=lambda c: c.feedMonth, default=None)
    later = [c.folder for c in commits if not c.whole and (whole is None or c.feedMonth > whole.feedMonth)]
    return (commits[-1].feedMonth if commits else None), (whole.folder if whole else None), later


def committed_table(spark: SparkSession, target: str) -> DataFrame:
    """The target table as of its last committed month."""
    _, whole, later = _committed(spark, target)
    if not whole and not later:
        return spark.createDataFrame([], POSTINGS_SCHEMA)
    rows = spark.read.schema(POSTINGS_SCHEMA).parquet(*([whole] if whole else []), *later)
    return latest_per_id(rows) if later else rows  # the whole table already has one row per id


def _commit_months(postings: DataFrame, target: str) -> None:
    """Split postings by feed month in one pass, then commit the months in order.

    Each task writes its own file for a month, so no row is moved between workers.
    """
    spark = postings.sparkSession
    batches = fresh_path(f"{target}/batches")
    rows = postings.select(*POSTING_COLUMNS, F.col("feedMonth").alias("batch"))
    rows.write.partitionBy("batch").parquet(batches)
    months = spark.read.schema("batch string").parquet(batches).distinct().orderBy("batch").collect()
    for month in months:
        _commit(spark, target, month.batch, f"{batches}/batch={month.batch}", whole=False)


def merge_month(postings: DataFrame, target: str, month: str) -> bool:
    """Upsert one feed month into the target; False when it was already committed."""
    last, *_ = _committed(postings.sparkSession, target)
    if last is not None and last >= month:
        return False
    _commit_months(postings.filter(F.col("feedMonth") == month), target)
    return True


def merge_posting_feed_into(postings: DataFrame, target: str) -> DataFrame:
    """Apply every uncommitted feed month, in ascending order; return the table.

    A month is committed by adding its folder to the log, and each run ends by writing the whole table, one
    row per id, once.  Folders count only when the log names them, so after a stop at any point the next run
    goes on at the first uncommitted month.
    """
    spark = postings.sparkSession
    last, *_ = _committed(spark, target)
    _commit_months(postings if last is None else postings.filter(F.col("feedMonth") > last), target)
    last, _, later = _committed(spark, target)
    if later:
        snapshot = fresh_path(f"{target}/snapshots")
        committed_table(spark, target).write.parquet(snapshot)
        _commit(spark, target, last, snapshot, whole=True)
    return committed_table(spark, target)


def merge_posting_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert postings month by month into a table keyed by id; return the table."""
    path = target or f"{job_dir(spark, 'merge_posting_feed')}/target"
    return merge_posting_feed_into(read_postings(spark, tables_dir), path)
