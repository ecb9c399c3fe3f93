"""Templates of page addresses.  All addresses are made up."""

from __future__ import annotations

import pytest

from knitgraph.llm.url_templates import UrlRule, judge_urls


@pytest.mark.parametrize("clean", ["2024/{}/x", "*/{}", "-/{}"])
@pytest.mark.parametrize("pages", [19, 20, 60])
def test_pages_without_labels_stay_apart_from_blocked_branches(spark, clean, pages):
    urls = [f"http://a.com/de/{i}" for i in range(60)] + [f"http://a.com/{clean.format(i)}" for i in range(pages)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(table, [UrlRule("block", "a.com", "/de/")]).collect()}
    assert [got[i] for i in range(len(urls))] == ["block"] * 60 + ["allow"] * pages


def test_branches_part_at_any_depth(spark):
    """Blocked and clean pages that share their first segments, under rules for some of them."""
    bad = [f"http://a.com/x/y/z/spam/{i}/{name}" for i in range(40) for name in ("buy", "win")]
    clean = [f"http://a.com/x/y/z/news/{i}/story" for i in range(40)]
    # The rule knows only half of what is under the blocked branch: the other half is judged by its template.
    rules = [UrlRule("block", "a.com", f"/x/y/z/spam/{digit}") for digit in (1, 2, 3)] + [UrlRule("allow", "a.com", "/x/y/z/news/1")]
    table = spark.createDataFrame(list(enumerate(bad + clean)), "page_id long, url string")
    rows = judge_urls(table, rules).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block"] * len(bad) + ["allow"] * len(clean)
    assert {r.rule is None for r in rows[:len(bad)]} == {True, False}


def test_very_long_and_odd_paths(spark):
    urls = ["http://a.com/" + "d/" * 3000, "http://a.com", "http://a.com//", "nothing", None, "http://a.com/de/1", "http://a.com/de/1"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(table, [UrlRule("block", "a.com", "/de/")]).collect()}
    assert got == {0: "allow", 1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "block"}
