"""Survival, offers over time, skill sets, learning paths and demand periods on rows worked out by hand, and against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from laborlens.operators import demand, market, vacancies
from laborlens.operators.postings import postings_rollup
from laborlens.operators.skills import tag_postings_with_skills
from laborlens.schema import POSTINGS_SCHEMA
from laborlens.sources.sinks import write_scores
from laborlens.sources.tables import read_postings, read_skill_terms, skill_dictionary


def postings(spark, *rows):
    """Posting rows from the given fields; the others are null."""
    at = dt.datetime(2018, 1, 1, 12, tzinfo=dt.timezone.utc)
    full = [{"capturedAt": at, "feedMonth": "2018-01", "occupationalCategory": ["15-1132.00"]} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(name) for name in POSTINGS_SCHEMA.names) for r in full], POSTINGS_SCHEMA)


def day(n):
    return dt.datetime(2018, 1, n, 12, tzinfo=dt.timezone.utc)


def test_survival_by_hand(spark):
    rows = [
        {"id": "a", "capturedAt": day(1), "dateExpires": "2018-01-05"},  # ended after 4 days
        {"id": "b", "capturedAt": day(1), "dateExpires": "2018-01-05"},
        {"id": "c", "capturedAt": day(1)}, {"id": "c", "capturedAt": day(7)},  # last seen open after 6
        {"id": "d", "capturedAt": day(2), "dateExpires": "2018-03-01"},  # open at the end, after 9
        {"id": "e", "capturedAt": day(1), "dateExpires": "2018-01-09"},  # ended after 8
        {"id": "f", "capturedAt": day(11), "dateExpires": "2017-01-01", "occupationalCategory": ["11-3021.00", "bad"]},
    ]
    got = vacancies.vacancy_survival(postings(spark, *rows, rows[0])).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [("15", 4, 5, 2), ("15", 8, 2, 1)]
    assert [round(r.survival, 9) for r in got] == [0.6, 0.3]
    assert vacancies.vacancy_survival(postings(spark).limit(0)).collect() == []


def test_offers_on_given_days(spark):
    rows = postings(
        spark, {"id": "a", "capturedAt": day(1), "numberOfOpenings": 1, "dateExpires": "2018-01-20"},
        {"id": "a", "capturedAt": day(5), "numberOfOpenings": 2}, {"id": "b", "capturedAt": day(9), "numberOfOpenings": 3})
    days = [dt.date(2018, 1, n) for n in (4, 5, 19, 20, 4)]
    got = vacancies.offers_on_day(rows, days).orderBy("day", "id").collect()
    assert [(r.day.day, r.id, r.version, r.openings) for r in got] == [(4, "a", 1, 1), (5, "a", 2, 2), (19, "a", 2, 2)]
    assert vacancies.offers_on_day(rows, []).collect() == []
    assert vacancies.offers_on_day(rows.limit(0)).collect() == []


def test_offers_agree_with_open_vacancies(spark, tables_root):
    rows = read_postings(spark, os.path.join(tables_root, "sf0.01"))
    computing = rows.groupBy("id").agg(F.max(vacancies.P.matches_occupation()).alias("c")).filter("c").select("id")
    got = vacancies.offers_on_day(rows).join(computing, "id").groupBy(F.date_format("day", "yyyy-MM").alias("month")).count()
    found = {r.month: r["count"] for r in got.collect()}
    for r in vacancies.open_vacancies_by_month(rows).collect():
        assert found.get(r.month, 0) == r.open_at_end


def test_rollup_by_hand(spark):
    name = lambda n: {"name": n, "sameAs": None}
    rows = postings(spark, {"id": "a", "hiringOrganization": name("X ")}, {"id": "a", "hiringOrganization": name("x")}, {"id": "b", "feedMonth": "2018-02"})
    got = {(r.grouped_by, r.feedMonth): (r.rows, r.distinct_ids, r.employers) for r in postings_rollup(rows).collect()}
    assert got["", None] == (3, 2, 1) and got["feedMonth", "2018-01"] == (2, 1, 1) and got["feedMonth", "2018-02"] == (1, 1, 0)
    assert got["region", None] == (3, 2, 1)


def test_rollup_equals_sets_of_values(spark):
    """Made-up rows with missing places, ids and employers, and with values that come back in other groups."""
    rng, rows = random.Random(5), []
    for _ in range(300):
        region, code, name = rng.choice(["TX", " tx", "CA", "", None]), rng.choice(["15-1132.00", "29-1141.00", None]), rng.choice(["X", "x ", "Y", "", None])
        rows.append({
            "id": rng.choice([None, *"abcdefghijklmnopqrst"]), "feedMonth": rng.choice(["2018-01", "2018-02", "2018-03"]),
            "occupationalCategory": code and [code], "hiringOrganization": {"name": name, "sameAs": None},
            "jobLocation": {"address": {"addressLocality": None, "addressRegion": region, "postalCode": None, "addressCountry": None}}})
    rows.append({"feedMonth": "2018-04", "hiringOrganization": {"name": "only an employer", "sameAs": None}})
    wanted = defaultdict(lambda: ([], set()))
    for r in rows + rows[:40]:
        region, codes = (r.get("jobLocation") or {"address": {"addressRegion": None}})["address"]["addressRegion"], r.get("occupationalCategory", ["15-1132.00"])
        place = {"region": (region or "").strip().upper() or None, "major_group": codes and codes[0][:2], "feedMonth": r["feedMonth"]}
        employer = (r["hiringOrganization"]["name"] or "").strip().lower()
        for n in range(4):
            for own in combinations(place, n):
                if r.get("id") or employer:
                    ids, employers = wanted[",".join(own), *[place[c] if c in own else None for c in place]]
                    ids.extend([r["id"]] if r.get("id") else [])
                    employers.update([employer] if employer else [])
    got = postings_rollup(postings(spark, *rows, *rows[:40])).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {k: (len(ids) or None, len(set(ids)), len(employers)) for k, (ids, employers) in wanted.items()}
    assert len(got) == len(wanted)
    assert postings_rollup(postings(spark, *rows).limit(0)).collect() == []


def test_rollup_repeats_no_values_for_subtotals(spark):
    plan = postings_rollup(postings(spark, {"id": "a"}))._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not any("value#" in line for line in repeated)


def test_rankings_are_written_in_their_order(spark, scratch):
    rows = [(0.1 + 2e-11, "a"), (0.1 + 1e-11, "b"), (0.1, "c"), (0.1, "aa")]  # closer than nine places
    write_scores(spark.createDataFrame(rows, "score double, term string"), f"{scratch}/scores")
    assert [r.value.split(",")[1] for r in spark.read.text(f"{scratch}/scores").collect()] == ["aa)", "c)", "b)", "a)"]


def test_forecast_without_enough_years(spark):
    grads = [(2010, '1,"11.01",1'), (2010, "x"), (2012, '1,"11.01",1'), (2012, '1,"11.02",1'), (2012, '2,"11.02",1'), (2012, '3,"11.02",1')]
    lines = spark.createDataFrame(grads, "year long, value string")
    got = market.labor_market_forecast(lines, lines, 2).orderBy("metric", "year").collect()
    found = {(r.metric, r.year): r.value for r in got}
    assert found["graduates", 2013] == pytest.approx(8) and found["graduates", 2014] == pytest.approx(16)
    assert found["jobs", 2013] is None and len(got) == 8
    assert market.labor_market_forecast(lines.limit(0), lines.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_sets_equal_search_by_size(spark, tables_root, scale):
    tables = os.path.join(tables_root, scale)
    rows, terms = read_postings(spark, tables), read_skill_terms(spark, tables)
    tags = [frozenset(r.skill_tags) for r in tag_postings_with_skills(rows, terms).collect()]
    single = Counter(t for own in tags for t in own)
    least, wanted = max(5, math.ceil(0.015 * len(tags))), {}
    level = {(t,) for t, n in single.items() if n >= least}
    while level:
        longer = {(*s, t) for s in level for (t,) in {(x,) for x, n in single.items() if n >= least} if t > s[-1]}
        counts = {s: sum(own.issuperset(s) for own in tags) for s in longer if all(c in level for c in combinations(s, len(s) - 1))}
        level = {s for s, n in counts.items() if n >= least}
        wanted |= {" ".join(s): (len(s), counts[s]) for s in level if len(s) > 2}
    got = demand.frequent_skill_sets(rows, terms, 0.015).collect()
    assert {r.skills: (r.size, r.postings) for r in got} == wanted and len(got) == len(wanted)
    for r in got[:50]:
        assert r.lift == pytest.approx(r.share / math.prod(single[t] / len(tags) for t in r.skills.split(" ")))


def test_frequent_sets_read_the_postings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = postings(spark, *({"id": str(i), "occupationalCategory": ["15-1132.00"], "skills": ["a b", "c d" if i % 2 else "c"]} for i in range(12)))
    terms = spark.createDataFrame([(t,) for t in "abcdx"], "term string")
    got = demand.frequent_skill_sets(rows.mapInArrow(counted, rows.schema), terms).collect()
    assert {(r.skills, r.size, r.postings) for r in got} == {
        ("a b c", 3, 12), ("a b d", 3, 6), ("a c d", 3, 6), ("b c d", 3, 6), ("a b c d", 4, 6)}
    assert read.value == 12


def test_learning_path_equals_brute_force(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    rows, terms = read_postings(spark, tables), read_skill_terms(spark, tables)
    sets = defaultdict(list)
    for r in tag_postings_with_skills(rows, terms).collect():
        if r.skill_tags:
            sets[r.id].append(set(r.skill_tags))
    every, have, wanted = [r.term for r in terms.collect()], {"java", "sql"}, []

    def within(own):
        return sum(any(s <= own for s in choices) for choices in sets.values())

    for step in range(1, 6):
        opened, term = min((-(within(have | {t}) - within(have)), t) for t in every)
        have.add(term)
        wanted.append((step, term, -opened, within(have)))
    got = demand.learning_path(rows, terms, [" Java", "SQL", "unknown"], 5).collect()
    assert [tuple(r) for r in got] == wanted


def test_path_ends_when_nothing_is_left(spark):
    rows = postings(spark, {"id": "a", "skills": ["java go"]}, {"id": "b", "skills": ["x"]})
    terms = skill_dictionary(spark, ["java", "go", "sql"])
    assert [tuple(r) for r in demand.learning_path(rows, terms, ["java"]).collect()] == [(1, "go", 1, 1)]
    assert demand.learning_path(rows, terms, []).collect() == []


def test_periods_equal_brute_force():
    def cost(n, a):
        return -2 * sum(x * math.log(x / n) for x in (a, n - a) if x)

    documents, mentions = [50, 60, 55, 70, 40, 65, 50], [5, 7, 5, 30, 19, 28, 0]
    months = [f"m{i}" for i in range(7)]
    divisions = []
    for cuts in range(7):
        for inner in combinations(range(1, 7), cuts):
            edges = [0, *inner, 7]
            total = sum(cost(sum(documents[a:b]), sum(mentions[a:b])) for a, b in zip(edges, edges[1:], strict=False))
            divisions.append((total + 2 * math.log(7) * (cuts + 1), edges))
    edges = min(divisions)[1]
    got = demand.best_periods(months, documents, mentions)
    assert [(g[0], g[1]) for g in got] == [(months[a], months[b - 1]) for a, b in zip(edges, edges[1:], strict=False)]
    assert got[0][5] is None and got[1][5] == pytest.approx(got[1][4] - got[0][4])
    assert demand.best_periods(["m"], [3], [3]) == [("m", "m", 3, 3, 1.0, None)]


def test_demand_periods_cover_all_months(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    rows, terms = read_postings(spark, tables), read_skill_terms(spark, tables)
    got = demand.skill_demand_breaks(rows, terms)
    sizes = {r.d for r in got.groupBy("term").agg(F.sum("documents").alias("d")).collect()}
    assert sizes == {tag_postings_with_skills(rows, terms).count()}
