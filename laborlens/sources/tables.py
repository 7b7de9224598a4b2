"""Readers for the job inputs.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Postings are always read under the declared schema, so a
job never pays for an inference scan and never depends on what one file
happens to contain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from laborlens.schema import (
    FEED_LINE_SCHEMA,
    LINE_SCHEMA,
    OCCUPATION_PROGRAMS_SCHEMA,
    POSTINGS_SCHEMA,
    SKILL_TERMS_SCHEMA,
)

# The keyword list of the legacy skill ranking (68 terms, in its own order).
# Two entries look like typos of "bootstrap" and "mvc" but are kept as given.
LEGACY_SKILL_TERMS = (
    "java", "c++", "c", "c#", "html", "css", "python", "javascript", "ruby",
    "objective-c", "php", "swift", "sql", "perl", "groovy", "scala", "go", "databases", "algorithms", "algorithm", "artificial", "intelligence",
    "robotics", "network", "networking", "security", "cryptography", "hadoop", "mapreduce", "spark", "apache", "graphics", "parallel", "distributed",
    "meteor", "nodejs", "rubyonrails", "django", "ionic", "boostrap", "wordpress", "drupal", "net", "angularjs", "emberjs", "backbonejs",
    "jquery", "underscore", "mongodb", "redis", "postgresql", "mysql", "oracle", "sqlserver", "junit", "r", "angular", "reactjs", "apachespark",
    "tensorflow", "vuejs", "aspnet", "asp", "nvc", "ajax", "silverlight", "android", "pascal",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured postings under the declared schema."""
    return read_table(spark, tables_dir, "postings", POSTINGS_SCHEMA)


def read_postings_json(spark: SparkSession, paths: str | Iterable[str], schema=POSTINGS_SCHEMA) -> DataFrame:
    """Postings from JSON Lines files: one file, a glob, or a comma-separated list."""
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    return spark.read.schema(schema).json(list(paths))


def read_lines(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Plain text files as one ``value`` row per line, with no header or quoting rules."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of captured text lines (one ``value`` column)."""
    return read_table(spark, tables_dir, name, LINE_SCHEMA)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly feed lines: ``file`` and the line text ``value``."""
    return read_table(spark, tables_dir, "posting_feed", FEED_LINE_SCHEMA)


def read_skill_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword dictionary: ``term`` (lower case) and its ``family``."""
    return read_table(spark, tables_dir, "skill_terms", SKILL_TERMS_SCHEMA)


def read_occupation_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-digit program families whose graduates enter each occupation (``NN-NNNN``)."""
    return read_table(spark, tables_dir, "occupation_programs", OCCUPATION_PROGRAMS_SCHEMA)


def skill_dictionary(spark: SparkSession, terms: Iterable[str] = LEGACY_SKILL_TERMS, family: str | None = None) -> DataFrame:
    """A dictionary DataFrame built from a list of keywords given by the caller."""
    rows = [(t, family) for t in dict.fromkeys(terms)]
    return spark.createDataFrame(rows, SKILL_TERMS_SCHEMA)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream of Parquet files.

    The table may be one file ``<name>.parquet`` or a folder of part files with that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(table_path(tables_dir, name))


def drop_columns_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df

