"""Posting operators checked against plain-Python computations."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from laborlens.operators import graph, postings as ops
from laborlens.plans import feeds
from laborlens.sources.tables import read_postings


@pytest.fixture(scope="module")
def odd(spark, tables_root):
    return read_postings(spark, os.path.join(tables_root, "odd"))


def test_latest_versions_keep_a_greatest_row_whole(odd):
    rows = odd.collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id].append(r)
    latest = ops.latest_posting_versions(odd).collect()
    assert len(latest) == len(by_id)
    for r in latest:
        versions = by_id[r.id]
        best = max((v.capturedAt, v.feedMonth) for v in versions)
        assert (r.capturedAt, r.feedMonth) == best
        assert r.versions == len(versions)
        assert r.first_captured == min(v.capturedAt for v in versions)
        kept = tuple(r)[: len(versions[0])]
        assert any(tuple(v) == kept for v in versions)


def test_repost_groups_equal_union_find(spark, odd):
    rows = odd.select("id", "url").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_url = {}
    for r in rows:
        find(r.id)
        if r.url is not None:
            if r.url in first_by_url:
                a, b = find(r.id), find(first_by_url[r.url])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_url[r.url] = r.id
    members = defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id: (r.group_id, r.group_size) for r in graph.group_reposted_postings(odd).collect()}
    assert got == expected


def test_merge_is_resumable_and_idempotent(spark, tables_root, scratch):
    postings = read_postings(spark, os.path.join(tables_root, "sf0.001"))
    target = os.path.join(scratch, "target")
    months = sorted(r.feedMonth for r in postings.select("feedMonth").distinct().collect())
    for m in months[:3]:
        assert feeds.merge_month(postings, target, m)
    assert not feeds.merge_month(postings, target, months[1])
    final = feeds.merge_posting_feed_into(postings, target)
    expected = {r.id: (r.capturedAt, r.feedMonth) for r in ops.latest_posting_versions(postings).collect()}
    got = {r.id: (r.capturedAt, r.feedMonth) for r in final.collect()}
    assert got == expected and final.count() == len(expected)
    again = feeds.merge_posting_feed_into(postings, target)
    assert {r.id: (r.capturedAt, r.feedMonth) for r in again.collect()} == expected


def test_merged_table_is_read_without_another_merge(spark, tables_root, scratch, capsys):
    postings = read_postings(spark, os.path.join(tables_root, "sf0.001"))
    table = feeds.merge_posting_feed_into(postings, os.path.join(scratch, "target"))
    capsys.readouterr()
    table.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
    assert table.count() == postings.select("id").distinct().count()


def test_field_profile_counts(odd):
    profile = {r.field: r for r in ops.posting_field_profile(odd).collect()}
    rows = odd.collect()
    assert len(profile) == 21
    assert profile["title"].nulls == sum(r.title is None for r in rows)
    assert profile["skills"].empties == sum(r.skills is not None and len(r.skills) == 0 for r in rows)
    assert profile["id"].distinct_values == len({r.id for r in rows})
    assert all(p.rows == len(rows) for p in profile.values())
