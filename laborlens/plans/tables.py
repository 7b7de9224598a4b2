"""Small helpers for jobs that keep tables and commit logs on shared storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def fresh_path(base: str) -> str:
    """A new folder name under ``base`` for one write attempt (never reused)."""
    return f"{base}/attempt={uuid.uuid4().hex}"
