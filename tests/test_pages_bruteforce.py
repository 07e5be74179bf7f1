"""Page jobs against regular-expression readings of the stored pages (small table with odd rows).

The stored pages keep ranking rows and the next link in plain markup, so a regular expression that
skips script and style text and comments finds the same things the HTML reader does.
"""

import html as htmllib
import re
from urllib.parse import urljoin

import pytest

from quoteflow.plans import jobs

_HIDDEN = re.compile(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", re.S | re.I)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def where(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def pages(spark, where):
    return jobs.pages(spark, where).toPandas()


def test_row_counts(spark, where, pages):
    got = {}
    for r in jobs.html_rows(spark, where).collect():
        got[(r.crawl_id, r.page_no)] = got.get((r.crawl_id, r.page_no), 0) + 1
    want = {}
    for p in pages.itertuples():
        visible = _HIDDEN.sub("", p.html)
        n = len(re.findall(r"<tr\b[^>]*\bclass\s*=\s*[\"']?[^\"'>]*\bcmc-table-row\b", visible))
        if n:
            want[(p.crawl_id, p.page_no)] = n
    assert got == want


def test_next_links(spark, where, pages):
    got = {(r.crawl_id, r.page_no): (r.href, r.next_url) for r in jobs.next_page_links(spark, where).collect()}
    want = {}
    for p in pages.itertuples():
        visible = _HIDDEN.sub("", p.html)
        m = re.search(r"<li\b[^>]*\bclass\s*=\s*[\"'][^\"']*\bpagination__item--next\b[^\"']*[\"'][^>]*>(.*?)(?:</li>|</ul>)", visible, re.S)
        if not m:
            continue
        a = re.search(r"<a\b[^>]*\bhref\s*=\s*\"([^\"]*)\"", m.group(1))
        if a:
            href = htmllib.unescape(a.group(1))
            want[(p.crawl_id, p.page_no)] = (href, urljoin(p.url, href))
    assert got == want


def test_distinct_page_urls(spark, where, pages):
    links = jobs.next_page_links(spark, where).toPandas()
    want = {}
    for crawl, url in list(zip(pages.crawl_id, pages.url)) + list(zip(links.crawl_id, links.next_url)):
        k = (crawl, url.split("#", 1)[0])
        want[k] = want.get(k, 0) + 1
    got = {(r.crawl_id, r.page_url): r.requests for r in jobs.distinct_page_urls(spark, where).collect()}
    assert got == want
