"""Hosts, paths and rules of odd urls, and held-out accuracy of the trees."""

import random

from pyspark.sql import functions as F

from orderlens.llm import url_filter as uf

RULES = {"org/": True, "example.org/es/": False, "a.net": False, "ÄB.org/x": True}


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    at = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[at:]
    end = min([path.find(c) for c in "?#" if c in path] or [len(path)])
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:at]), path[:end]


def plain_rule(host, path):
    fits = []
    for rule in RULES:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append(rule)
    return min(fits, key=lambda r: (-len(r), r), default=None)


def test_parts_rules_and_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/a?b#c", "https://xexample.org/es/", "x://example.org"]
    urls += ["http://u@H:80?a://b/c", "http://a.net#x", "http://b.a.net", "http://ÄB.org/x://y", "http://x.org/\n/y", "http://casino-x.com/1"] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = uf.filter_urls(pages, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path) == plain_parts(urls[r.page_id])
        assert r.rule == plain_rule(r.host, r.path)
        if r.rule or not r.host:
            assert r.verdict == ("allow" if RULES.get(r.rule, True) else "block")
    assert uf.filter_urls(pages.limit(0), RULES).count() == 0


def test_trees_on_held_out_urls(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        blocked = i % 3 == 0
        name = "".join(rng.choices("abcdefghij", k=6))
        host = f"{name}-{rng.randint(10, 99)}.com" if blocked else f"{name}.com"
        rows.append((i, f"http://{host}/{rng.randint(1, 99)}", blocked))
    urls = spark.createDataFrame(rows, "id long, url string, blocked boolean")
    urls = urls.withColumns({"host": uf.host_of(F.col("url")), "path": uf.path_of(F.col("url"))})
    model = uf.UrlFilter(urls.where("id < 1000"))
    right = model.judge(urls.where("id >= 1000")).where("(block_probability >= 0.5) = blocked").count()
    assert right > 475
