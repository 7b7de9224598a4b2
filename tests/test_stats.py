"""Exact median, approximate aggregates and the learned jobs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from laborlens.operators import approx, ml, skills
from laborlens.operators.stats import value_summary
from laborlens.sources.tables import read_postings, read_skill_terms


def test_lower_median_with_a_hot_group(spark):
    rng = random.Random(5)
    # made-up values: one group holds most rows, one group is null, ties are common
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(g, float(rng.randint(0, 9))) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("even", 1.0), ("even", 2.0), ("even", 3.0), ("even", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    summary = value_summary(df, ["g"], "v").collect()
    got = {r.g: r.median for r in summary}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    expected = {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in groups.items()}
    assert got == expected
    assert got["even"] == 2.0
    for r in summary:
        values = groups[r.g]
        assert (r.n, r.least, r.greatest) == (len(values), min(values), max(values))
        assert abs(r.mean - sum(values) / len(values)) < 1e-9


def test_approximate_counts_within_bounds(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    postings, dictionary = read_postings(spark, tables), read_skill_terms(spark, tables)
    exact = {r.term: r.distinct_ids for r in skills.skill_posting_counts(postings, dictionary).collect()}
    est = {r.term: r.est_distinct_ids for r in approx.approx_skill_posting_counts(postings, dictionary).collect()}
    assert set(est) == set(exact)
    for term, n in exact.items():
        tolerance = 1 if n <= 100 else 0.08 * n
        assert abs(est[term] - n) <= tolerance, term
    months = {r.feedMonth: r for r in approx.approx_distinct_postings_by_month(postings).collect()}
    truth = postings.groupBy("feedMonth").agg(F.count_distinct("id").alias("d"), F.count("*").alias("n")).collect()
    for r in truth:
        assert months[r.feedMonth].rows == r.n
        assert abs(months[r.feedMonth].est_distinct_ids - r.d) <= max(1, 0.08 * r.d)


def test_top_tokens_cover_heavy_hitters(spark, tables_root):
    postings = read_postings(spark, os.path.join(tables_root, "sf0.01"))
    rows = postings.filter(F.size("skills") > 0).select("skills").collect()
    import re

    counts = Counter()
    for r in rows:
        sentence = " ".join(s for s in r.skills if s is not None)
        if sentence == "":
            toks = [""]
        else:
            stripped = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", sentence.lower())
            toks = [] if stripped == "" else re.split(r"[ \t\n\x0b\f\r]", stripped)
        counts.update(t2 for t2 in (re.sub(r"[(,:;.)]", "", t) for t in toks) if t2 != "")
    total = sum(counts.values())
    got = {r.term: r.est_count for r in approx.approx_top_tokens(postings).collect()}
    assert len(got) == 100
    for term, n in counts.items():
        if n > total / 50:
            assert term in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= total / 1000


def test_classifier_auc(spark, tables_root, scratch):
    postings = read_postings(spark, os.path.join(tables_root, "sf0.01"))
    predictions, auc = ml.classify_computing_postings(postings, os.path.join(scratch, "model"))
    assert auc >= 0.85
    unlabelled = postings.filter(~F.coalesce(F.size("occupationalCategory") > 0, F.lit(False))).count()
    rows = predictions.collect()
    assert len(rows) == unlabelled
    assert all(0.0 <= r.probability <= 1.0 and r.predicted == (r.probability >= 0.5) for r in rows)
    assert ml.load_classifier(os.path.join(scratch, "model")) is not None


def test_pay_estimates(spark, tables_root, scratch):
    postings = read_postings(spark, os.path.join(tables_root, "sf0.01"))
    predictions, error = ml.predict_missing_pay(postings, os.path.join(scratch, "pay"))
    assert error <= 0.29
    rows = predictions.collect()
    assert len(rows) == postings.count()
    assert all(r.predicted > 0 and (r.annual is None) == (r.part == "missing") for r in rows)
    parts = defaultdict(set)
    for r in rows:
        if r.annual is not None:
            parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
