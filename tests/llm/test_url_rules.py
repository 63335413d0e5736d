import fnmatch
import random
import re

from cartlens.llm.url_rules import SITE_RULES, GlobAutomaton, UrlRule, judge_urls, page_verdicts

URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/EN/x?y#z", "https://example.net", "https://a.example.net/en/", "http://example.com/de/1",
        "http://example.org/fr/a://b.net/", "http://x.com?u=http://y.net/", "ftp://net/", "http://a.com/b.net#/", "http://planet/", "http://é.net/é",
        "http://example.com/" + "x" * 5000 + ".jpg", "http://user@example.net:80/", "://a.net/#q"]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r.name for r in SITE_RULES for h, _, p in [r.name.partition("/")] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
    return host, path, max(fits, key=len, default=None)


def check(rows, urls):
    verdicts = {rule.name: rule.verdict for rule in SITE_RULES}
    for row in rows:
        assert (row.host, row.path, row.rule) == plain(urls[row.page_id])
        assert row.verdict in ("allow", "block") and row.verdict == verdicts.get(row.rule, row.verdict)


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(URLS)
    check(rows, URLS)
    assert {r.page_id: r.verdict for r in rows}[14] == "block"  # a picture
    assert judge_urls(pages.limit(0)).count() == 0


def test_pages(spark, tables):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    check(page_verdicts(spark, tables).collect(), urls)


def test_automaton_matches_like_a_glob():
    draw = random.Random(1)
    globs = ["".join(draw.choices("ab*?", k=draw.randint(0, 9))) for _ in range(120)]
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 12))) for _ in range(300)]
    found = GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert GlobAutomaton(globs).matches([]).shape == (0, 120)


def test_longest_rule_wins_whatever_the_order(spark):
    rules = (UrlRule("a/", "*.a#/*", "allow"), UrlRule("a/b/", "*.a#/b/*", "block"))
    pages = spark.createDataFrame([(1, "http://a/b/c"), (2, "http://a/c")], "page_id long, url string")
    for order in (rules, rules[::-1]):
        assert {r.page_id: r.verdict for r in judge_urls(pages, order).collect()} == {1: "block", 2: "allow"}
