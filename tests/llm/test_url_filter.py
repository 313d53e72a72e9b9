"""Address parts, rules and the learned verdict."""

import re

import pytest

from cohortlab.llm import url_filter

CASES = {
    "http://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
    "x://a.example.org/en/12?u=/es/": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "http://other.org/EN/": ("other.org", "/EN/", "org/", "allow"),
    "http://a.com/de/#x": ("a.com", "/de/", "com/de/", "block"),
    "http://notcom/de/": ("notcom", "/de/", None, None),
    "http://a.org": ("a.org", "", None, None),
    "http://\u0130.com/fr/a\nb?c": ("\u0130.com", "/fr/a\nb", "com/fr/", "allow"),
    "a?b://c.org/d://e": ("c.org", "/d://e", "org/", "allow"),
    "no scheme.org/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}



def pages(spark, urls):
    return spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)],
                                 "page_id long, url string, host string")


def test_rules(spark):
    urls = list(CASES)
    found = url_filter.judge_urls(pages(spark, urls)).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, rule, verdict = CASES[urls[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_no_labels(spark):
    assert url_filter.judge_urls(pages(spark, [])).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(pages(spark, ["http://a.net/"])).collect()] == ["allow"]


def test_trees_learn_from_labelled_addresses(spark):
    """Blocked addresses of the test have many parameters; others have none."""
    urls = [f"http://s{i}.org/a/{i}" for i in range(200)] + [
        f"http://s{i}.com/de/{i}?a={i}&b=2&c=3" for i in range(200)] + [
        "http://x.net/a/7", "http://y.net/fr/9?a=7&b=2&c=3"]
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages(spark, urls)).collect()}
    assert (verdicts[400], verdicts[401]) == ("allow", "block")


def test_copies_are_drawn_one_by_one(spark, monkeypatch):
    """Two addresses make up all labelled rows; a small sample still has both."""
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 100)
    urls = ["http://s.org/a"] * 1000 + ["http://s.com/de/1?a=1&b=2&c=3"] * 1000 + [
        "http://x.net/a", "http://y.net/fr/9?a=7&b=2&c=3"]
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages(spark, urls)).collect()}
    assert (verdicts[2000], verdicts[2001]) == ("allow", "block")


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    urls = [r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("url").collect()]
    found = url_filter.judged_pages(spark, folder).collect()
    parts = [re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "") for u in urls]
    assert sorted((r.host, r.path) for r in found) == sorted(
        (m[1].lower(), m[2]) if m else ("", "") for m in parts)
    assert {r.verdict for r in found} <= {"allow", "block"}
