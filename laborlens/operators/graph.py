"""Connected components, and the groups of postings linked through shared urls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each id that ``links`` (columns a and b) ties to another, with the least id of its component.

    Returns id and component.  Every round hangs each id's larger neighbours, then its smaller ones, on the
    least id it knows, until nothing changes; the number of rounds grows with the logarithm of the longest
    chain.  The edges are checkpointed each round in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def hung(edges: DataFrame) -> DataFrame:
        return edges.filter("a > b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = hung(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    before, after = None, state(edges)
    while after != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = hung(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = hung(smaller).checkpoint()
        before, after = after, state(edges)
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("id"), F.col("b").alias("component")))


def group_reposted_postings(postings: DataFrame) -> DataFrame:
    """Each id with the least id of its component and the component's size.

    Ids are linked when rows of both carry the same non-null url; an id that shares no url is a group of its own.
    """
    pairs = postings.filter(F.col("url").isNotNull()).select("id", "url")
    # Tying every id to its url's least id links the same ids as all pairs would.
    least = pairs.groupBy("url").agg(F.min("id").alias("b"))
    linked = connected_components(pairs.withColumnRenamed("id", "a").join(least, "url").select("a", "b"))
    sizes = linked.groupBy("component").agg(F.count("*").alias("group_size"))
    return postings.select("id").distinct().join(linked.join(sizes, "component"), "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
