"""The keyword dictionary as a join side.

Spark broadcasts it where its size allows and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary_terms(dictionary: DataFrame, with_family: bool = False) -> DataFrame:
    """Distinct lower-case terms (and their family) ready to join on ``term``."""
    cols = [F.col("term")] + ([F.col("family")] if with_family and "family" in dictionary.columns else [])
    terms = dictionary.select(*cols).filter(F.col("term").isNotNull())
    if not with_family:
        terms = terms.distinct()
    elif "family" not in dictionary.columns:
        terms = terms.withColumn("family", F.lit(None).cast("string"))
    return terms


def filter_dictionary(rows: DataFrame, dictionary: DataFrame, term: Column, always: Column | None = None,
                      with_family: bool = False) -> DataFrame:
    """Rows whose ``term`` the dictionary holds, and those for which ``always`` is true.

    Where the dictionary is not broadcast, the latter meet in no single partition: each task's rows get a join
    key of their own, which holds a space and so equals no term.
    """
    terms = dictionary_terms(dictionary, with_family).withColumnRenamed("term", "_dict_term")
    if always is None:
        return rows.join(terms, term == F.col("_dict_term")).drop("_dict_term")
    own_key = F.concat(F.lit("task "), F.spark_partition_id().cast("string"))
    return (
        rows.withColumn("_always", always)
        .withColumn("_key", F.when(F.col("_always"), own_key).otherwise(term))
        .join(terms, F.col("_key") == F.col("_dict_term"), "left")
        .filter(F.col("_always") | F.col("_dict_term").isNotNull())
        .drop("_always", "_key", "_dict_term")
    )
