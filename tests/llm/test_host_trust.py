from collections import defaultdict

import pytest

from feedkit.llm.host_trust import DAMPING, SETTLED, Rule, host_links, judge_urls

RULES = [Rule("allow", "org"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/de/"), Rule("allow", "good.com", "/de/")]
SCHEMA = "page_id BIGINT, url STRING, html STRING"
PAGES = [
    (1, "https://A.org/index?x=/x/", '<a href="http://friend.net/1">a</a> <a href=//far.net>b</a>'),
    (2, "http://www.bad.org/x/1#a", ""),
    (3, "http://fan.net/", "<a HREF = 'http://www.bad.org/x/'>c</a>"),
    (4, "http://friend.net/q?a", None),
    (5, "http://some.com/de/1", "<p>no links</p>"),
    (6, "http://www.good.com/de/", ""),
    (7, "http://alone.net", ""),
    (8, "no address", ""),
    (9, None, "<a href='http://friend.net'>"),
    (10, "http://x.org?/x/", ""),
    (10, "http://x.org?/x/", ""),
]


def test_rules_parts_and_spread_verdicts(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "1 AS host", "2 AS rank", "3 AS kind")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == len(PAGES)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert rows == {
        1: ("a.org", "/index", "org/", "allow"), 2: ("www.bad.org", "/x/1", "bad.org/x/", "block"),
        3: ("fan.net", "/", None, "block"), 4: ("friend.net", "/q", None, "allow"),
        5: ("some.com", "/de/1", "com/de/", "block"), 6: ("www.good.com", "/de/", "good.com/de/", "allow"),
        7: ("alone.net", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("x.org", "", None, "allow"),
    }
    assert judge_urls(pages.where("false"), RULES).collect() == []


def test_ranks_equal_a_plain_loop(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    links = {tuple(r) for r in host_links(pages).collect()}
    assert links == {("a.org", "friend.net"), ("a.org", "far.net"), ("fan.net", "www.bad.org")}
    seeds = {"trust": {"a.org": 0.5, "www.good.com": 0.5}, "distrust": {"www.bad.org": 0.5, "some.com": 0.5}}
    want = {}
    for kind, start in seeds.items():
        ways = links if kind == "trust" else {(b, a) for a, b in links}
        out = defaultdict(int)
        for a, _ in ways:
            out[a] += 1
        rank = dict(start)
        for _ in range(100):
            new = defaultdict(float, {h: (1 - DAMPING) * w for h, w in start.items()})
            for a, b in ways:
                new[b] += DAMPING * rank.get(a, 0) / out[a]
            rank = new
        want[kind] = rank
    for r in judge_urls(pages, RULES).collect():
        assert r.trust == pytest.approx(want["trust"].get(r.host, 0), abs=SETTLED / (1 - DAMPING))
        assert r.distrust == pytest.approx(want["distrust"].get(r.host, 0), abs=SETTLED / (1 - DAMPING))


def test_hosts_without_links_between_them_stay_apart(spark):
    pages = [(1, "http://bad.co.uk/x/1", ""), (2, "http://honest.co.uk/a", ""), (3, "http://sub.bad.co.uk/a", "")]
    found = judge_urls(spark.createDataFrame(pages, SCHEMA), [Rule("block", "bad.co.uk", "/x/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow"}


def test_distrust_passes_along_a_long_chain_and_around_circles(spark):
    pages = [(i, f"http://h{i}.net/", f"<a href='http://h{i + 1}.net/'>next</a>") for i in range(14)]
    pages += [(14, "http://h14.net/bad/", "<a href='http://h13.net/'>back</a>"), (15, "http://aside.net/", "<a href='http://aside2.net/'>")]
    found = judge_urls(spark.createDataFrame(pages, SCHEMA), [Rule("block", "h14.net", "/bad/")]).collect()
    assert {r.page_id for r in found if r.verdict == "allow"} == {15}
