"""Hosts, paths and rules against plain string code, and templates on made-up
sites with known bad sections."""

from __future__ import annotations

import random

from tracelens.llm import urls as urls_module
from tracelens.llm.urls import RULES, judge_urls, labels_from_documents
from tracelens.session import materialize


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
    path = tail[: min([tail.index(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


ODD = [None, "", "no scheme/x", "http://", "HTTPS://Www.Example.ORG/en/12?x=/a#b", "x://a.com/de/?q", "http://a.com?b/c", "http://É.Com/fr/é", "http://example.org", "http://myexample.org/es/", "a://b://c.org/\n/x", "http://example.org/es/1", "http://example.org/en/2"]


def test_rules_match_plain_code(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ODD)] + [(None, ODD[4], "x")] * 2, "page_id long, url string, host string")
    labels = spark.createDataFrame([(None, True), ("http://a.net/", None)], "url string, bad boolean")
    got = judge_urls(pages, labels).collect()
    assert len(got) == len(ODD) + 2
    for r in got:
        host, path, rule = plain(ODD[4 if r.page_id is None else r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == (rule.verdict if rule else "allow")
    assert judge_urls(pages.limit(0), labels).collect() == []


def test_bad_sections_are_blocked(spark):
    urls = [(f"http://site.net/{part}/{i}.html", part == "spam") for part in ("spam", "news", "blog") for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([x for i, x in enumerate(urls) if i % 3 == 0], "url string, bad boolean")
    got = {r.page_id: r for r in judge_urls(pages, labels).collect()}
    assert all((got[i].verdict == "block") == bad for i, (_, bad) in enumerate(urls))
    assert {r.template for r in got.values()} == {"/spam/*", "/news/*", "/blog/*"}


def test_labels_come_from_shown_documents(spark):
    line = "a long line that is & stays the longest of its document"
    docs = spark.createDataFrame([(1, f"head\n{line}"), (2, "x" * 50), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    html = f"<html><p class=x>head</p><p><b>{line.replace('&', '&amp;')}</b></p>"
    pages = spark.createDataFrame([("u1", html), ("u2", f"<p>{'x' * 50}</p>"), ("u3", None), ("u4", "<p>other</p>")], "url string, html string")
    assert sorted(map(tuple, labels_from_documents(pages, docs, labels).collect())) == [("u1", True), ("u2", False)]


def judged_right(spark, urls):
    """Whether exactly the bad pages are blocked if every third is labelled."""
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([x for i, x in enumerate(urls) if i % 3 == 0], "url string, bad boolean")
    return all((r.verdict == "block") == urls[r.page_id][1] for r in judge_urls(pages, labels).collect())


def test_bad_section_deep_in_the_path(spark):
    parts = ("casino", "news", "sport", "music")
    assert judged_right(spark, [(f"http://site.net/2024/05/12/{part}/{i}", part == "casino") for part in parts for i in range(60)])


def test_bad_section_among_many(spark):
    assert judged_right(spark, [(f"http://site.net/part{k}/{i}", k == 7) for k in range(40) for i in range(30)])


def test_repeated_pages_change_no_template(spark):
    urls = [(f"http://site.net/{part}/{i}", part == "a") for part in "abc" for i in range(12)] + [(f"http://site.net/item{i}", i % 2 == 0) for i in range(12)]

    def templates(times):
        pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)] * times, "page_id long, url string")
        labels = spark.createDataFrame(urls * times, "url string, bad boolean")
        return {(r.page_id, r.template, round(r.bad_share, 9)) for r in judge_urls(pages, labels).collect()}

    assert templates(1) == templates(10)


def test_long_paths_take_no_more_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(urls_module, "materialize", lambda df, purpose: steps.append(purpose) or materialize(df, purpose))
    urls = [(f"http://site.net/{part}/{i}", part == "spam") for part in ("spam", "news") for i in range(20)]
    counts = []
    for depth in (5, 500):
        steps.clear()
        pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate([*urls, ("http://site.net" + "/x" * depth, False)])], "page_id long, url string")
        got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(urls, "url string, bad boolean")).collect()}
        assert got[40].template == "/*/**" and got[0].template == "/spam/*"
        counts.append(len(steps))
    assert counts[0] == counts[1]


def plain_templates(paths, apart=2.0):
    """Templates of one host's paths {segments: bad or None}, from a plain tree."""
    out = {}

    def grow(members, level, name):
        known = [paths[p] for p in members if paths[p] is not None]
        if len(known) < 5 or len(set(known)) == 1:
            for p in members:
                out[p] = name + {0: "", 1: "/*"}.get(len(p) - level, "/**")
            return
        share = sum(known) / len(known)
        below = {}
        for p in members:
            if len(p) == level:
                out[p] = name
                continue
            own = [paths[q] for q in members if len(q) > level and q[level] == p[level] and paths[q] is not None]
            apart_ = abs(sum(own) - len(own) * share) > apart * (len(own) * share * (1 - share)) ** 0.5
            below.setdefault(p[level] if len(own) >= 5 and apart_ else "*", []).append(p)
        for segment, group in below.items():
            grow(group, level + 1, f"{name}/{segment}")

    grow(list(paths), 0, "")
    return out


def test_templates_equal_a_plain_tree(spark):
    rng = random.Random(6)
    paths = {}
    for i in range(600):
        segments = tuple(rng.choice("abcd") for _ in range(rng.randrange(4))) + (f"p{i % 300}",)
        bad = "b" in segments[:2] if rng.random() < 0.9 else rng.random() < 0.5
        paths.setdefault(segments, bad if rng.random() < 0.6 else None)
    rows = [(i, "http://site.net/" + "/".join(p)) for i, p in enumerate(paths)]
    labels = [(u, bad) for (_, u), bad in zip(rows, paths.values()) if bad is not None]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "url string, bad boolean")).collect()
    want = plain_templates(paths)
    assert {r.page_id: r.template for r in got} == {i: want[p] for i, p in enumerate(paths)}
    assert len(set(want.values())) > 5
