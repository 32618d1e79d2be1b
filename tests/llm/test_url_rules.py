"""URL rules against a plain scan of the rule list."""

from countypulse.llm.url_rules import RULES, RuleTrie, judge_urls, page_verdicts
from tests.conftest import data_dir


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:]
    cut = min([path.find(c) for c in "?#" if c in path] or [len(path)])
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:cut]


def brute(host, path, rules):
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    return max(fits, key=lambda r: (len(r[1]), len(r[2]), r[0] == "block"), default=None)


URLS = [
    None, "", "no scheme/x", "http://Example.ORG/es/1", "http://example.org/en/123", "http://example.org/en/2", "http://badexample.org/es/x",
    "http://a.b.example.org/es/?q#f", "http://example.org", "http://example.org?x=/es/", "http://x.com/de/", "http://x.com/de", "http://com/fr/a://b",
    "a\n://É.Org/\n?x", "://", "http://example.org:80/es/", "http://.org/", "https://x.com/fr/?u=http://y.org/",
]


def test_made_up_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    got = {r.page_id: r for r in judge_urls(pages, default="none").collect()}
    for i, url in enumerate(URLS):
        host, path = parts(url)
        rule = brute(host, path, RULES)
        assert (got[i].host, got[i].path) == (host, path), url
        assert (got[i].rule, got[i].verdict) == ((rule[1] + rule[2], rule[0]) if rule else (None, "none")), url
    assert judge_urls(pages.limit(0)).count() == 0


def test_longest_rule_and_ties():
    rules = [("allow", "a.b", "/x"), ("block", "a.b", "/x"), ("allow", "b", "/x/y/z"), ("allow", "a.b", "/x/y"), ("block", "b", "")]
    trie = RuleTrie(rules)
    for host in ("a.b", "b", "c.a.b", "ab", "c.b"):
        for path in ("", "/", "/x", "/xy", "/x/y", "/x/y/z1", "/x/yz", "x"):
            want = brute(host, path, rules)
            assert trie.find(host, path) == want, (host, path)


def test_all_pages(spark):
    rows = page_verdicts(spark, data_dir("sf0.01")).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").count()
    assert all((r.rule is None) == (brute(r.host, r.path, RULES) is None) for r in rows)
