import pytest

from starling.llm import url_rules

RULES = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/"), ("block", "net", "/es/")]


@pytest.fixture
def judge(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")

    def run(pages, redirects=None):
        rows = [(k, url, html, "x", "y") for k, (url, html) in enumerate(pages)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, RULE string")
        moved = redirects and spark.createDataFrame(redirects, "url string, target string")
        return {r.page_id: r for r in url_rules.judge_pages(table, rules, moved).collect()}

    return run


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://A.Bad.com/en/x?q=/es/#t", "a.bad.com", "/en/x", "bad.com/en/", "block"),
        ("http://www.bad.com/en/", "www.bad.com", "/en/", "www.bad.com/en/", "allow"),
        ("http://m.www.bad.com/en/1", "m.www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
        ("http://notbad.com/en/", "notbad.com", "/en/", "com/", "allow"),
        ("http://bad.com/EN/", "bad.com", "/EN/", "com/", "allow"),
        ("x://net/es/://a.com/", "net", "/es/://a.com/", "net/es/", "block"),
        ("http://a.net?/es/", "a.net", "", None, "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("a.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://" + "a." * 50_000 + "net/es/", "a." * 50_000 + "net", "/es/", "net/es/", "block"),
    ],
)
def test_longest_rule_decides(judge, url, host, path, rule, verdict):
    found = judge([(url, None), (url, "")])
    assert [tuple(found[k]) for k in (0, 1)] == [(k, host, path, rule, verdict) for k in (0, 1)]


def test_blocks_reach_all_other_addresses(judge):
    canonical = '<html><head><link href="{}" rel="canonical"></head><body>'.format
    pages = [
        ("http://a.org/1", canonical("https://b.org/1?x=1&amp;y=2")),
        ("http://b.org/1?x=1&y=2#part", '<meta http-equiv=Refresh content="0; URL=\'/2\'">'),
        ("https://b.org/2", canonical("//c.net/es/")),
        ("http://good.com/", canonical("http://c.net/es/")),  # allowed by its own rule
        ("http://d.org/", "<!-- " + canonical("http://c.net/es/") + " --><p>http-equiv refresh canonical"),
        ("http://e.org/", "<body>" + canonical("http://c.net/es/")),
        ("http://f.org/a/b", canonical("http://good.com/")),  # of one class with c.net, through good.com
        ("http://g.org/a/b", canonical("c")),
        ("http://g.org/a/c", None),
        ("http://h.org", canonical("x")),
    ]
    moved = [("http://g.org/a/c", "http://bad.com/en/7"), ("http://h.org/x", "http://f.org/a/b"), (None, "http://f.org/a/b"), ("http://f.org/a/b", None)]
    verdicts = {k: r.verdict for k, r in judge(pages, moved).items()}
    assert sorted(k for k, v in verdicts.items() if v == "block") == [0, 1, 2, 6, 7, 8, 9]


def test_long_chains_and_hubs(judge):
    chain = [(f"http://c.org/{k}", f"http://c.org/{k + 1}") for k in range(60)] + [("http://c.org/60", "http://a.net/es/")]
    hub = [(f"http://d.org/{k}", "http://d.org/") for k in range(200)]
    found = judge([(url, None) for url, _ in chain + hub], chain + hub)
    assert [found[k].verdict for k in range(261)] == ["block"] * 61 + ["allow"] * 200


def test_empty_tables(judge, spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert url_rules.judge_pages(pages, rules).count() == 0
    one = spark.createDataFrame([(1, "http://a.net/es/", None)], "page_id long, url string, html string")
    assert [r.verdict for r in url_rules.judge_pages(one, rules).collect()] == ["allow"]
