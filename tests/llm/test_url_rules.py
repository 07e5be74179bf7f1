"""URL verdicts against the rules read plainly, without an index."""

import re

import pytest

from quoteflow.llm.url_rules import PLACES, TEXTS, Rule, RuleIndex, judge_urls, page_verdicts

#: Made-up URLs with odd forms.
URLS = [
    None, "", "no scheme", "://", "http://", "http://NET", "http://a.NET/", "http://a.net?x=/en/", "http://a.net#/",
    "http://example.net/en/1", "http://EXAMPLE.net/EN/1", "http://badexample.net/en/", "http://example.net:80/en/",
    "http://x.example.com/de/?a", "http://example.com/de", "http://org/fr/", "ftp://a.org/fr/x://b.net/", "http://casino.org/fr/",
    "http://my-CASINO.example.com/", "http://casinos.example.com/", "http://a.com/free_bets", "http://a.com/\u212aasino^", "http://a.com/\nads",
    "http://networking.com/", "http://a.com/x/shop/7", "http://a.com/workshop/", "http://" + "very.long." * 5000 + "net/",
]


def plain(url, places):
    """Host, path, place and whether a place fits, by splitting the text."""
    if url is None or "://" not in url:
        return "", "", None
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = []
    for rule in places:
        name, slash, start = rule.pattern.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append(rule)
    return host, path, max(fits, key=lambda r: len(r.pattern), default=None)


def test_report_equals_plain_reading(spark, odd):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    bad = re.compile("|".join(r"(?<![a-z0-9])" + t.pattern.strip("*^") + "(?![a-z0-9])" for t in TEXTS), re.I)
    got = page_verdicts(spark, odd).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule = plain(urls[r["page_id"]], PLACES)
        verdict = rule.verdict if rule else "block" if bad.search(host + path) else "allow"
        assert tuple(r)[1:] == (host, path, rule and rule.pattern, verdict)
    assert {(r["rule"] is None, r["verdict"]) for r in got} == {(a, b) for a in (True, False) for b in ("allow", "block")}


def test_odd_urls_and_clashing_names(spark):
    pages = spark.createDataFrame([(u, "h", 1, "v", "r") for u in URLS], "url string, host string, place int, verdict string, row string")
    rules = [*PLACES, Rule("com", "block")]
    got = judge_urls(pages, rules, otherwise="none").collect()
    for r in got:
        host, path, rule = plain(r["url"], rules)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule and rule.pattern, rule.verdict if rule else "none")
        assert (r["place"], r["row"]) == (1, "r")
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("counts", [{}, {"casino": 9, "shop": 5, "net": 7, "en": 1}])
def test_index_loses_no_rule(counts):
    texts = ["*^casino^*", "*shop^*", "*/x/shop/*", "*free*bets", "*\nads*", "*", "*^ASINO^*"]
    rules = [*PLACES, *(Rule(t, str(i)) for i, t in enumerate(texts))]
    index = RuleIndex(rules, counts)
    for url in URLS:
        host, path, _ = plain(url, [])
        order = sorted(rules, key=lambda r: (not r.is_place(), -len(r.pattern)))
        assert index.decide(host + path) == next((r for r in order if r.regex().match(host + path)), None)
