"""URL verdicts: rules as SQL states them, and decisions taken over from aliases."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from jobwatch.llm.queries import URL_RULES, url_verdicts
from jobwatch.llm.url_filter import judge_urls, resolve, rule_table


def plain_rule(url: str | None):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, action) for action, h, p in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, default=(0, None, None))


def test_export_tables(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = str(data_dir / scale)
        urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = url_verdicts(spark, folder).collect()
        assert len(rows) == len(urls)
        for r in rows:
            host, path, (_, rule, action) = plain_rule(urls[r["page_id"]])
            assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
            assert r["verdict"] == (action or "allow")


def test_targets_relative_to_the_page(spark):
    page = "http://A.test/x/y/page.html?q=1#top"
    targets = ["next.html", "?id=2", "../z", "./", "../../../../z?a=../b", "/r/./s", "//b.test/t", "https://c.test/u", "#end", "mailto:x", ".."]
    expected = ["/x/y/next.html", "/x/y/page.html?id=2", "/x/z", "/x/y/", "/z?a=../b", "/r/s"]
    table = spark.createDataFrame([(i, page, to) for i, to in enumerate(targets)], "i int, page string, to string")
    got = [r[0] for r in table.orderBy("i").select(resolve(F.col("page"), F.col("to"))).collect()]
    assert got == [*("http://a.test" + x for x in expected), "http://b.test/t", "https://c.test/u",
                   "http://a.test/x/y/page.html#end", "mailto:x", "http://a.test/x"]
    assert [r[0] for r in table.where("i = 0").select(resolve(F.lit("http://a.test"), F.col("to"))).collect()] == ["http://a.test/next.html"]


def test_every_declared_link_counts(spark):
    # Pages made up for the test.
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://a.test/bad/1", ""), (2, "http://a.test/ok/2", link.format("../bad/1")),
             (3, "http://a.test/ok/3", link.format("http://free.test/") + link.format("2")),
             (4, "http://a.test/ok/4", refresh.format("http://free.test/4") + refresh.format("3")), (5, "http://a.test/ok/5", link.format("6"))]
    rules = rule_table(spark, [("block", "a.test", "/bad/")])
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {1, 2, 3, 4}


def test_aliases_and_odd_rows(spark):
    # Pages made up for the test.
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = {
        1: ("http://bad.test/x", ""), 2: ("http://a.test/1", canonical.format("http://bad.test/x")),
        3: ("http://b.test/2#top", refresh.format("/3")), 4: ("https://b.test/3/?utm_source=y", canonical.format("//a.test/1")),
        5: ("http://good.test/", canonical.format("http://c.test/")), 6: ("http://c.test", canonical.format("http://bad.test/y")),
        7: ("http://own.good.test/z", canonical.format("http://bad.test/z")), 8: (None, None), 9: ("no scheme", ""),
        10: ("HTTP://BAD.test/x", None), 11: ("http://alone.test/", canonical.format("not an address")), 12: ("", ""),
        13: ("http://bad.test.evil/x", "")}
    rules = rule_table(spark, [("block", "bad.test", "/"), ("allow", "good.test", "/")])
    table = spark.createDataFrame([(k, *v) for k, v in pages.items()] * 2, "page_id long, url string, html string")
    got = judge_urls(table.withColumn("verdict", F.lit("extra")).withColumn("path", F.lit(1)), rules).collect()
    assert len(got) == 2 * len(pages)
    verdicts = {r["page_id"]: r["verdict"] for r in got}
    assert {i for i, v in verdicts.items() if v == "block"} == {1, 2, 3, 4, 10}
    assert judge_urls(table.limit(0), rules).count() == 0
