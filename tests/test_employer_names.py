"""Matching of employer names, on names made up for the test."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product
from math import prod

import pytest

from laborlens.operators import employer_names
from tests.test_demand import postings


def row(i, name, web=None, region=None):
    return {"id": str(i), "hiringOrganization": {"name": name, "sameAs": web},
            "jobLocation": {"address": {"addressLocality": None, "addressRegion": region, "postalCode": None, "addressCountry": None}}}


def test_spellings_of_one_employer_are_counted_together(spark):
    given = [
        ("Harbor Foods", "https://harbor.example", "OH"), ("Harbor Foods", "https://harbor.example", "OH"),
        ("HARBOR FOODS ", None, None), ("Harbor Foods, Inc.", None, "TX"),
        ("Harbour Foods", "https://harbor.example ", "oh"), ("Habror Foods", "https://harbor.example", "OH"),
        ("Marlow Labs", "https://marlow.example", "NY"), ("Barlow Labs", "https://barlow.example", "CA"),  # two employers
        ("Clinic 1", "https://clinic1.example", "TX"), ("Clinic 2", "https://clinic2.example", "TX"),
        ("Inc.", None, None), (" - ", None, None), (None, None, None), ("", None, None),
    ]
    rows = postings(spark, *[row(i, *g) for i, g in enumerate(given)], {"id": "x"})
    groups = defaultdict(set)
    for r in employer_names.match_employer_names(rows).collect():
        groups[r.employer, r.employer_postings].add((r.spelling, r.postings))
    assert dict(groups) == {
        ("Harbor Foods", 6): {("Harbor Foods", 2), ("HARBOR FOODS ", 1), ("Harbor Foods, Inc.", 1), ("Harbour Foods", 1), ("Habror Foods", 1)},
        **{(name, 1): {(name, 1)} for name in ("Marlow Labs", "Barlow Labs", "Clinic 1", "Clinic 2", "Inc.")},
    }
    assert employer_names.match_employer_names(rows.limit(0)).collect() == []


def test_pairs_one_letter_apart_against_brute_force(spark):
    names = ["a", "ab", "ba", "abc", "acb", "abcd", "abxd", "bcd", "xyz", "xyzz", "wxyz", "ab c", "labs 10", "labs 1", "labs 01", "éa"]

    def rests(name):
        return {name} | {name[:i] + name[i + 1:] for i in range(len(name))} - {""}

    expected = {tuple(sorted(p)) for p in combinations(names, 2) if rests(p[0]) & rests(p[1])}
    got = employer_names.one_letter_apart(spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_weights_recover_a_known_model():
    # Unlike the first guess, the region tells more here than the numbers, and three pairs in ten are one employer.
    model, share = {"web": (0.97, 0.1), "region": (0.9, 0.1), "digits": (0.95, 0.6)}, 0.3
    patterns, expected = [], []
    for values in product((True, False), repeat=3):
        seen = dict(zip(model, values))
        same, different = (prod(model[f][side] if v else 1 - model[f][side] for f, v in seen.items()) for side in (0, 1))
        patterns.append((seen, round(1e6 * (share * same + (1 - share) * different))))
        expected.append(share * same / (share * same + (1 - share) * different))
    assert employer_names.match_weights(patterns, rounds=500) == pytest.approx(expected, abs=0.02)
    unknown = [({"web": None, "region": None, "digits": None}, 10)]
    assert employer_names.match_weights(unknown) == pytest.approx([0.5])
    assert employer_names.match_weights([]) == []
