"""Splitting addresses, fixed rules and learned templates."""

from __future__ import annotations

from laborlens.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string, good boolean, host string, path string, template string"


def judged(spark, rows):
    df = spark.createDataFrame([(i, u, g, "x", "x", "x") for i, (u, g) in enumerate(rows)], SCHEMA)
    out = {r.page_id: r for r in judge_urls(df).collect()}
    assert len(out) == len(rows)
    return [out[i] for i in range(len(rows))]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://example.net?x": ("example.net", "", None, "allow"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://b.example.com/de/z://q": ("b.example.com", "/de/z://q", "example.com/de/", "block"),
        "x://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, [(u, None) for u in cases])
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_templates_learn_from_labels(spark):
    bad = [(f"http://h.com/ads/{i}/go", False) for i in range(40)]
    good = [(f"http://h.com/news/{i}", i % 10 != 0) for i in range(40)]
    few = [("http://h.com/misc/a", False)]
    new = [("http://h.com/ads/999/go", None), ("http://h.com/news/999", None), ("http://other.com/ads/1/go", None),
           ("http://h.com/ads/1/go/a/b/c/d/e", None)]
    got = judged(spark, bad + good + few + new)
    assert [r.verdict for r in got[-4:]] == ["block", "allow", "allow", "allow"]
    assert got[0].template == "/ads/*/go" and got[-1].template == "/ads/*/go/a/b/c/d/e"


def test_no_pages(spark):
    assert judged(spark, []) == []


def test_branches_deep_in_a_path_are_judged_apart(spark):
    rows = [(i, f"http://a.example/2024/05/12/x/{'news' if i % 2 else 'spam'}/a/b", i % 2 == 1) for i in range(200)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), []).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "allow" if good else "block" for i, _, good in rows}


def test_a_bad_section_among_many_is_blocked(spark):
    rows = [(f"http://a.example/section{k}/{i}", True) for k in range(24) for i in range(30)]
    rows += [(f"http://a.example/spam/{i}", False) for i in range(30)]
    rows += [(f"http://a.example/user{i}", True) for i in range(60)]
    got = judged(spark, rows)
    assert [r.verdict == "allow" for r in got] == [good for _, good in rows]
    assert got[0].template == "/section0/*" and got[-1].template == "/*"


def test_long_addresses_and_repeated_rows(spark):
    long = "http://a.example" + "/x" * 300
    rows = [(long + "/" * n, None) for n in range(5)] + [(f"http://a.example/u/{i}/post/{i * 7}", i % 2 == 0) for i in range(50)]
    rows += [("http://a.example/same", False)] * 40 + [("http://b.example/" + "é" * 50_000, None)]
    got = judged(spark, rows)
    assert {r.template for r in got} == {"/x" * 300, "/u/*/post/*", "/same", "/" + "é" * 50_000}
    assert {r.verdict for r in got if r.template == "/same"} == {"block"}
