"""URL filters: allow or block pages by rules on hosts and paths.

A rule names a host and the start of a path.  It fits that host and all its
subdomains, where the path starts as given; the longest fitting rule decides.  With
the labels of a host in reverse (`net.example.www.`), a rule's hosts are one interval
in sorted order, and so are its paths.  Tasks sort their URLs and sweep over them
and the sorted rules at once, keeping a stack of the nested intervals that hold
the current URL.  Pages are never shuffled, so a host with most pages costs no more
than others.  Rules are broadcast in blocks of bounded size, one sweep each.

A URL that is null or has no `://` has an empty host and path, and no rule fits it.
Rules with a null host, path or verdict are left out.  Of equally long rules the one
with the longer host decides, and of equal rules one that blocks.  Repeated rows are
each judged.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BLOCK_BYTES = 16 << 20  # rules in one broadcast
CORPUS_RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to a query or fragment."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    """The labels in reverse, so that a domain's key starts those of its subdomains."""
    return ".".join(reversed(host.split("."))) + "."


def nested(keys: list[str], prefixes: list[str]) -> Iterator[tuple[str, list[str]]]:
    """For each of the sorted keys, the sorted prefixes that it starts with, shortest
    first: one sweep over both, with a stack of the prefixes still open."""
    at, opened = 0, []
    for key in keys:
        while opened and not key.startswith(opened[-1]):
            opened.pop()
        while at < len(prefixes) and prefixes[at] <= key:
            if key.startswith(prefixes[at]):
                opened.append(prefixes[at])
            at += 1
        yield key, opened


class Rules:
    """Rules by host key and path."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.of: dict[str, dict[str, tuple]] = defaultdict(dict)
        for host, path, verdict in rules:
            rank = (len(host) + len(path), len(host), verdict == BLOCK, host + path, verdict)
            paths = self.of[host_key(host)]
            paths[path] = max(rank, paths.get(path, rank))
        self.keys = sorted(self.of)

    def judge(self, urls: set[tuple[str, str]]) -> dict[tuple[str, str], tuple]:
        """The deciding rule of each (host, path) that one fits."""
        paths_of, found = defaultdict(list), {}
        for host, path in urls:
            paths_of[host_key(host)].append((path, host))
        hosts = sorted(paths_of)
        first = bisect_left(self.keys, hosts[0].split(".")[0]) if hosts else 0
        for key, opened in nested(hosts, self.keys[first:]):
            if opened:
                ranks: dict[str, tuple] = {}
                for rule_key in opened:
                    for path, rank in self.of[rule_key].items():
                        ranks[path] = max(rank, ranks.get(path, rank))
                host = paths_of[key][0][1]
                for path, fitting in nested(sorted(p for p, _ in paths_of[key]), sorted(ranks)):
                    if fitting:
                        found[host, path] = max(ranks[p] for p in fitting)
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """One row per page: `row`, a struct of all its columns, host, path, rule (the
    deciding rule's host and path; null if none fits) and verdict.  `rules` has the
    columns host, path and verdict."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
    blocks = (rules.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0) // BLOCK_BYTES + 1
    host, path = host_and_path(F.col(url_col))
    best = "struct<length:long,host:long,blocks:boolean,rule:string,verdict:string>"
    state = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"), path.alias("path"), F.lit(None).cast(best).alias("best"))
    names = ["length", "host", "blocks", "rule", "verdict"]
    for block in range(blocks):
        part = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == block).collect()
        known = pages.sparkSession.sparkContext.broadcast(Rules([tuple(r) for r in part]))

        def run(batches, known=known):
            for batch in batches:
                urls = list(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()))
                found = known.value.judge(set(urls))
                before = [tuple(b.values()) if b else () for b in batch.column("best").to_pylist()]
                best = [dict(zip(names, b)) or None for b in (max(found.get(u, ()), b) for u, b in zip(urls, before))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(best, batch.schema.field("best").type)], batch.schema.names)

        state = state.mapInArrow(run, state.schema)
    return state.select("row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def run_page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the corpus's rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CORPUS_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


# Reference SQL (DuckDB): every page compared with every rule.
PAGE_VERDICTS_SQL = """
WITH parts AS (
  SELECT row_number() OVER () AS r, page_id,
         CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
p AS (
  SELECT r, page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts),
rules(h, start, v) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
fit AS (
  SELECT r, h || start AS rule, v, row_number() OVER (PARTITION BY r ORDER BY length(h || start) DESC) AS k
  FROM p JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, start))
SELECT page_id, host, path, rule, coalesce(v, 'allow') AS verdict FROM p LEFT JOIN (SELECT * FROM fit WHERE k = 1) USING (r)
"""
