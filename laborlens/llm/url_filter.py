"""Allowing or blocking page addresses by fixed rules and by learned path templates.

Each host's paths form a tree of segments.  Where a place in the tree takes many different values,
the rare ones become one wildcard; frequent ones are sections of their own.  Sibling branches whose labelled pages do
not differ by more than chance are judged together, and a template is blocked when its smoothed share of good pages is too low.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.workspace import ensure_checkpoint_dir

#: Host, path and verdict.  A rule fits the host and its subdomains, on paths that begin with its path.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

BRANCHES = 20  # a place with more different values is variable,
FREQUENT = 10  # and its values with fewer pages than this become a wildcard
PARTS = 16  # over which the values of one place are spread
PRIOR, WEIGHT = 0.8, 5.0  # share of good pages that a template starts from, worth so many labelled pages
LEAST_GOOD = 0.5  # templates below this share are blocked
SIGNIFICANT = 1.96  # standard errors by which a branch must differ from its siblings to be judged alone


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Name (host and path) and verdict of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path and pages, their number; each path once) and the columns ``parent`` and ``template``.

    All places of all paths are looked at together.  A wildcard joins the places below it, which may then turn out
    variable too, so there is one round for each wildcard that a path has, however deep it is.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    paths = paths.withColumns({"_row": F.monotonically_increasing_id(), "_parts": parts}).checkpoint()
    while True:
        places = F.transform("_parts", lambda part, i: F.struct(
            F.xxhash64("host", F.slice("_parts", 1, i)).alias("place"), part.alias("part"), i.alias("depth")))
        steps = paths.select("_row", "pages", F.inline(places))
        values = steps.groupBy("place", "part").agg(F.sum("pages").alias("pages"))
        variable = values.groupBy("place").agg(F.count("*").alias("values")).filter(F.col("values") > BRANCHES).select(
            "place", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("spread"))
        rare = values.filter((F.col("pages") < FREQUENT) & (F.col("part") != "*")).withColumn(
            "spread", F.pmod(F.xxhash64("part"), F.lit(PARTS)).cast("int")).join(variable, ["place", "spread"]).select("place", "part")
        # Only the first of a path: what stands below it has to be counted anew.
        wild = steps.join(rare, ["place", "part"]).groupBy("_row").agg(F.min("depth").alias("_wild")).checkpoint()
        if wild.isEmpty():
            break
        paths = paths.join(wild, "_row", "left").withColumn("_parts", F.transform(
            "_parts", lambda part, i: F.when(i == F.col("_wild"), "*").otherwise(part))).drop("_wild").checkpoint()
    above = F.slice("_parts", 1, F.greatest(F.size("_parts") - 1, F.lit(0)))
    parent, template = (F.array_join(F.transform(own, lambda part: F.concat(F.lit("/"), part)), "") for own in (above, F.col("_parts")))
    return paths.withColumns({"parent": parent, "template": template}).drop("_row", "_parts")


def template_purity(paths: DataFrame) -> DataFrame:
    """The smoothed share of good pages of each host's templates, from the numbers ``labelled`` and ``good``."""
    branches = paths.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("seen"), F.sum("good").alias("good"))
    siblings = branches.groupBy("host", "parent").agg(F.sum("seen").alias("all_seen"), F.sum("good").alias("all_good"))
    others = F.col("all_seen") - F.col("seen")
    pooled = F.try_divide("all_good", "all_seen")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "seen") + F.try_divide(F.lit(1), others)))
    apart = F.abs(F.try_divide("good", "seen") - F.try_divide(F.col("all_good") - F.col("good"), others)) > SIGNIFICANT * error
    judged = branches.join(siblings, ["host", "parent"]).withColumn("alone", F.when(F.coalesce(apart, F.lit(False)), F.col("template")).otherwise(""))
    together = judged.groupBy("host", "parent", "alone").agg(
        ((F.sum("good") + PRIOR * WEIGHT) / (F.sum("seen") + WEIGHT)).alias("purity"))
    return judged.select("host", "parent", "alone", "template").join(together, ["host", "parent", "alone"]).select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages`` (page_id, url, and good: true, false or, unlabelled, null).

    The longest fitting rule decides; elsewhere the page's path template does.  Addresses that are null or
    without ``://`` have an empty host and path and share one template.  Repeated rows count each time.
    An empty table gives an empty result.  Returns page_id, host, path, rule, verdict, template and purity.
    """
    split = pages.select("page_id", "good", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    paths = path_templates(split.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good")))
    judged = paths.join(template_purity(paths), ["host", "template"]).select("host", "path", "template", "purity")
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("purity") < LEAST_GOOD, "block").otherwise("allow")
    return split.join(judged, ["host", "path"]).withColumn("ruled", ruled).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", learnt).alias("verdict"), "template", "purity")


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page.

    A page's address ends in the number of the document taken from it; that document's labels say whether the
    page is good (of high quality and not toxic).
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        "page_id", "url", F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?([?#].*)?$', 1) as bigint)").alias("doc_id"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return judge_urls(pages.join(labels, "doc_id", "left"))
