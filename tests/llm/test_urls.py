"""URL parts and rules on odd URLs, and verdicts learned for URLs without a rule."""

import random

from viewlens.llm.urls import judge_urls

ODD = {
    "http://A.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
    "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "ftp://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"),
    "x://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://x.org": ("x.org", "", None, None),
    "http://x.org?a=/b": ("x.org", "", None, None),
    "http://x.net/a://b/c": ("x.net", "/a://b/c", None, None),
    "HTTP://ÄB.net/É": ("Äb.net", "/É", None, None),
    "no scheme/org/": ("", "", None, None),
    "://": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "http://a\nb.org/x\ny?z": ("a\nb.org", "/x\ny", "org/", "allow"),
}


def judged(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, **options).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_parts_and_rules(spark):
    found = judged(spark, list(ODD))
    for url, (host, path, rule, verdict) in ODD.items():
        assert found[url][:3] == (host, path, rule)
        assert found[url][3] == verdict or (verdict is None and found[url][3] in ("allow", "block"))


def test_trees_learn_lexical_differences(spark):
    """Invented hosts: those to block have long paths full of digits and parameters."""
    rng = random.Random(6)
    good = lambda tld: f"http://{''.join(rng.choices('abcdef', k=8))}.{tld}/fr/{''.join(rng.choices('aeinrst', k=6))}"
    bad = lambda tld: f"http://{''.join(rng.choices('abcdef', k=8))}.{tld}/de/{rng.randrange(10**12)}/{rng.randrange(10**12)}?a={rng.random()}&b=1"
    test = [(good("net"), "allow") for _ in range(100)] + [(bad("net"), "block") for _ in range(100)]
    found = judged(spark, [u for _ in range(300) for u in (good("com"), bad("com"))] + [u for u, _ in test])
    assert sum(found[u][3] == v for u, v in test) > 190


def test_without_examples_of_both_kinds(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://x.net/"])["http://x.net/"][3] == "allow"
    assert judged(spark, ["http://x.net/", "http://x.com/de/"])["http://x.net/"][3] == "block"
