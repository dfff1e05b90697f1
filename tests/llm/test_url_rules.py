"""URL rules against a plain search through all rules."""

import random
import re

import pytest

from quorum.llm.url_rules import judge_urls

HOSTS = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "net", "x.net", "com.net", "", "é.com"]
PATHS = ["/", "/en/", "/en", "/en/deep/", "/es/", "", "/enx"]


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), len(p), h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("seed", range(4))
def test_longest_fitting_rule(spark, seed):
    rng = random.Random(seed)
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
    if seed:
        pairs = rng.sample([(h, p) for h in HOSTS if h for p in PATHS], 3 * seed)
        rules = [(*pair, rng.choice(["allow", "block"])) for pair in pairs]
    # Made-up URLs: every host and path, with queries, fragments, upper case and faults.
    urls = [f"{s}://{h.upper() if s == 'http' else h}{p}{t}" for s in ("http", "https") for h in HOSTS for p in PATHS
            for t in ("", "?q=/en/", "#://", "page.html")]
    urls += [None, "", "example.com/en/", "://", "x://", "x://com://net/es/", "x://com?/en/", "/" * 5000, "x://com/" + "en/" * 9000]
    rows = [(i, u, "old") for i, u in enumerate(urls + urls[:9])]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string").repartition(3)
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found == {i: expected(u, rules) for i, u, _ in rows}


def test_empty_tables(spark):
    pages, rules = "page_id long, url string", "host string, path string, verdict string"
    some = spark.createDataFrame([("com", "/", "block")], rules)
    assert judge_urls(spark.createDataFrame([], pages), some).count() == 0
    got = judge_urls(spark.createDataFrame([(1, "x://com/")], pages), spark.createDataFrame([], rules)).first()
    assert (got.rule, got.verdict) == (None, "allow")
