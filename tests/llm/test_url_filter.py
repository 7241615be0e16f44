"""The cascade judges as a plain look at every rule does."""

from __future__ import annotations

import itertools

from launchframe.llm.url_filter import BLOCKED_WORDS, RULES, BloomFilter, Cascade, filter_urls, host_and_path, url_filter_job


def _plain(url, rules):
    host, path = host_and_path(url)
    fits = [r for r in rules if path.startswith(r[r.index("/"):])
            and (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")]))]
    if fits:
        return max(fits, key=len), rules[max(fits, key=len)]
    words = {w for label in host.split(".") for w in label.split("-")}
    return None, "block" if words & set(BLOCKED_WORDS) else "allow"


def test_cascade_is_exact_over_its_universe():
    listed, others = {f"in{i}" for i in range(300)}, {f"out{i}" for i in range(20_000)}
    first = BloomFilter(listed, 0.1, 0)
    cascade = Cascade(first, listed, {key for key in others if key in first})
    assert len(cascade.levels) > 2
    assert all(key in cascade for key in listed) and not any(key in cascade for key in others)
    assert "x" not in Cascade(BloomFilter([], 0.5, 0), set(), set())


def test_urls_against_every_rule(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "net", "x.net", "x.net:80",
             "spam-farm.example.org", "good.example.org", "adult.net", ""]
    paths = ["", "/", "/en", "/en/", "/en/a/b.html", "/es/1", "/EN/", "/fr/"]
    urls = [f"{s}://{h}{p}{q}" for s, h, p, q in itertools.product(["http"], hosts, paths, ["", "?a=/en/", "#/fr/"])]
    urls += [None, "", "no scheme/en/", "http:/one.com/", "://com/", "http://a.com/" + "x" * 50_000, "http://a://b/es/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")],
                                  "page_id long, url string, verdict string")
    for rules in (RULES, {}, {"example.com/": "block", "example.com/en": "allow"}):
        got = filter_urls(pages, rules).collect()
        assert len(got) == len(urls) + 1
        for row in got:
            assert (row.rule, row.verdict) == _plain(urls[row.page_id], rules), urls[row.page_id]
    assert host_and_path("x://A.É.com?q#f") == ("a.É.com", "") and host_and_path("a") == ("", "")
    assert filter_urls(pages.limit(0)).count() == 0


def test_listed_hosts_and_words_come_from_a_file(spark, tmp_path, monkeypatch):
    # Hosts and words are made up for the test.
    urls = ["http://a.Unwanted.example/x", "http://unwanted.example/Good/x", "http://lottery-now.example/", "http://casino.example/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "list.csv").write_text("entry,verdict\nUnwanted.example,block\nunwanted.example/Good,allow\nLottery,word\n")
    monkeypatch.setenv("URL_LIST", str(tmp_path / "list.csv"))
    got = url_filter_job(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow"]
