"""Jobs without reference SQL, checked by brute force, bounds or quality."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from laborlens.operators import approx, ml, skills
from laborlens.functions.postings import major_group
from laborlens.operators import postings as ops
from laborlens.sources.tables import read_postings, read_skill_terms

WS = r"[ \t\n\x0b\f\r]"


def _tokens(sentence: str) -> list[str]:
    if sentence == "":
        return [""]
    stripped = re.sub(WS + r"+\Z", "", sentence.lower())
    return [] if stripped == "" else re.split(WS, stripped)


def _clean(t: str) -> str:
    return re.sub(r"[(,:;.)]", "", t)


def _is_doc(r) -> bool:
    cats = " ".join(c for c in (r.occupationalCategory or []) if c is not None)
    return "15-11" in cats and bool(r.skills)


def _sentence(r) -> str:
    return " ".join(s for s in r.skills if s is not None)


@pytest.fixture(scope="module")
def sf001(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    return read_postings(spark, tables), read_skill_terms(spark, tables)


def test_employer_estimates_within_bounds(sf001):
    postings, dictionary = sf001
    terms = {r.term for r in dictionary.collect()}
    employers = defaultdict(set)
    for r in postings.collect():
        if not _is_doc(r):
            continue
        name = r.hiringOrganization.name if r.hiringOrganization else None
        emp = re.sub(r"^" + WS + "+|" + WS + r"+\Z", "", name).lower() if name is not None else None
        if not emp:
            continue
        for t in {_clean(t) for t in _tokens(_sentence(r))} & terms:
            employers[t].add(emp)
    got = {r.term: r.est_employers for r in approx.approx_employers_per_skill(postings, dictionary).collect()}
    assert set(got) == set(employers)
    for term, names in employers.items():
        assert abs(got[term] - len(names)) <= max(1.0, 0.08 * len(names)), term


def test_salary_quantiles_rank_within_one_percent(sf001):
    postings, _ = sf001
    rows = skills.salary_documents(postings).select("annual", major_group().alias("g")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.g].append(r.annual)
    for r in approx.approx_salary_quantiles(postings).collect():
        values = sorted(groups[r.major_group])
        n = len(values)
        assert r.postings == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = values.index(est), n - 1 - values[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.major_group, q)


def test_score_new_postings_by_brute_force(spark, sf001, scratch):
    postings, dictionary = sf001
    cutoff = "2018-01"
    terms = {r.term for r in dictionary.collect()}
    rows = [r for r in postings.collect() if _is_doc(r)]
    train = [_tokens(_sentence(r)) for r in rows if r.feedMonth < cutoff]
    df = Counter(t for toks in train for t in set(toks))
    n = len(train)
    expected = Counter()
    for r in rows:
        if r.feedMonth < cutoff:
            continue
        weights = defaultdict(float)
        for t in _tokens(_sentence(r)):
            if _clean(t) in terms:
                weights[_clean(t)] += math.log((n + 1) / (df.get(t, 0) + 1))
        for term, w in weights.items():
            expected[(r.id, r.feedMonth, term, round(w, 6))] += 1
    path = os.path.join(scratch, "idf")
    ml.save_term_idf(ml.fit_term_idf(postings, cutoff), path)
    got = Counter(
        (r.id, r.feedMonth, r.term, round(r.weight, 6))
        for r in ml.score_new_postings(postings, dictionary, path, cutoff).collect()
    )
    assert got == expected


def test_clusters_group_similar_skill_profiles(sf001):
    postings, dictionary = sf001
    clusters = ml.cluster_postings_by_skills(postings, dictionary, k=6)
    rows = clusters.collect()
    assert rows and all(0 <= r.cluster < 6 for r in rows)
    assert len(rows) == ops.computing_postings(postings).count()
    from pyspark.ml.feature import CountVectorizer, Normalizer

    bags = clusters.withColumn("skills_found", F.col("skills"))
    vec = CountVectorizer(inputCol="skills_found", outputCol="tf").fit(bags).transform(bags)
    vec = Normalizer(inputCol="tf", outputCol="features").transform(vec).withColumnRenamed("cluster", "prediction")
    assert ClusteringEvaluator(metricName="silhouette", distanceMeasure="cosine").evaluate(vec) > 0


def test_clusters_read_the_postings_once(spark, sf001):
    postings, dictionary = sf001
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = postings.mapInArrow(counted, postings.schema)
    assert ml.cluster_postings_by_skills(rows, dictionary, k=3).count() == ops.computing_postings(postings).count()
    assert read.value == postings.count()


def test_preview_is_the_first_twenty_by_capture_time(sf001):
    postings, _ = sf001
    got = ops.preview_postings(postings).collect()
    assert len(got) == 20
    keys = sorted((r.capturedAt, r.feedMonth) for r in postings.select("capturedAt", "feedMonth").collect())[:20]
    assert [(r.capturedAt, r.feedMonth) for r in got] == keys
    assert got[0].__fields__ == ["occupationalCategory", "skills", "capturedAt", "feedMonth"]
