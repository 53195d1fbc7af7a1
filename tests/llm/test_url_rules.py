"""URL verdicts against comparing every URL with every rule."""

import itertools
import os

import duckdb

from salesmart.llm import url_rules
from salesmart.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, run_page_verdicts

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en", "block"), ("A.example.net", "/e", "allow"), ("com", "", "block"),
    ("com", "/x/y/z/", "allow"), ("b.com", "/x", "allow"), ("b.com", "/x", "block"), ("", "", "allow"), ("org", None, "block"), (None, "/", "block"),
]
HOSTS = ["net", "example.net", "a.EXAMPLE.net", "anet", "b.com", "c.b.com", "bb.com", "b.com:80", "", "..net", "org", "ünet.net"]
PATHS = ["", "/", "/en", "/en/", "/en/1?u=/x", "/x/y/z/#a", "/x#/en/", "?/en/", "/x/y"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def brute(url):
    host, path = parts(url)
    fit = [
        (len(h) + len(p), len(h), v == "block", h + p, v)
        for h, p, v in ((h.lower() if h is not None else h, p, v) for h, p, v in RULES)
        if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


def test_verdicts_equal_comparing_all(spark, monkeypatch):
    urls = [f"https://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)] + [None, "", "net/en/", "http://", "x://net/a://b", "http://net/" + "a" * 200_000] * 2
    pages = spark.createDataFrame([(k, u, "h", "r") for k, u in enumerate(urls)], "page_id long, url string, host string, row string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = [(k, *brute(u)) for k, u in enumerate(urls)]
    found = lambda: sorted(map(tuple, judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict").collect()))
    assert found() == want
    monkeypatch.setattr(url_rules, "BLOCK_BYTES", 20)
    assert found() == want
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def test_page_verdicts_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.register("pages", spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").toArrow())
    want = sorted(con.execute(PAGE_VERDICTS_SQL).fetchall(), key=str)
    assert sorted(map(tuple, run_page_verdicts(spark, folder).collect()), key=str) == want
