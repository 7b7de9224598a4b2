"""Preparation of a document corpus for training, from raw documents to tokens.

Each stage takes what the one before kept, in the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.bpe import encode_texts
from laborlens.llm.decontamination import benchmark_matches
from laborlens.llm.line_dedup import remove_repeated_lines
from laborlens.llm.near_dedup import near_duplicates
from laborlens.llm.quality import fit_quality, quality_score
from laborlens.workspace import job_dir


def keep_good_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, does not reject."""
    model = fit_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return documents.filter(quality_score(model, F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; those left without a line go."""
    kept = remove_repeated_lines(documents.select(*documents.columns))
    kept = kept.filter((F.col("removed_lines") == 0) | (F.col("kept_lines") > 0))
    changed = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    copies = near_duplicates(documents).filter("not kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return documents.filter(F.size(benchmark_matches(benchmark, F.col("text"))) == 0)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the tokens of their text."""
    return encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is written to the shared folder and read again."""
    folder = job_dir(spark, "corpus_pipeline")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{i}")
        documents = spark.read.parquet(f"{folder}/{i}")
    return documents
