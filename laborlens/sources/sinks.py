"""Writers for the job outputs.

Text sinks keep Spark's default ``errorifexists`` mode: a run never replaces an
earlier run's output by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.operators.tfidf import score_order
from laborlens.workspace import job_dir


def score_lines(ranking: DataFrame) -> DataFrame:
    """``(score,term)`` text, the score in Java's double form (1.0E-4 below 0.001)."""
    return ranking.select(
        F.concat(F.lit("("), F.col("score").cast("string"), F.lit(","), F.col("term"), F.lit(")")).alias("value")
    )


def write_scores(ranking: DataFrame, path: str) -> None:
    """Write a ranking as ``(score,term)`` lines in the order of the rankings: lowest score first, ties by term.

    A ranking has at most one row per dictionary term, so the global sort is
    small; Spark writes sorted partitions to part files in order.
    """
    lines = score_lines(ranking.orderBy(*score_order()))
    lines.write.mode("errorifexists").text(path)


def sentence_lines(sentences: DataFrame) -> DataFrame:
    return sentences.select(F.concat(F.lit("["), F.col("sentence"), F.lit("]")).alias("value"))


def write_sentences(sentences: DataFrame, path: str, num_files: int = 1) -> None:
    """Write ``[sentence]`` lines into ``num_files`` part files (one by default).

    The lines are first written in parallel to a compressed table under the checkpoint folder, so that the few tasks
    that write the files read little and leave the scan and filters to others.
    """
    spark = sentences.sparkSession
    lines = f"{job_dir(spark, 'sentence_lines')}/lines"
    sentence_lines(sentences).write.option("compression", "zstd").parquet(lines)
    staged = spark.read.schema("value string").parquet(lines)
    staged = staged.coalesce(1) if num_files == 1 else staged.repartition(num_files)
    staged.write.mode("errorifexists").text(path)
