"""Links are followed through redirect pages, and their sites counted per advertiser."""

from __future__ import annotations

from collections import Counter, defaultdict
from urllib.parse import quote

import pytest

from adstash.functions.redirects import destination
from adstash.plans import reports

GO = "https://l.example/l.php?"


@pytest.mark.parametrize("url, expected", [
    (GO + "u=" + quote("http://a.example/x?y=1&z=2", ""), "http://a.example/x?y=1&z=2"),
    (GO + "h=1&u=" + quote(GO + "u=" + quote("HTTP://B.example", ""), "") + "&u=http://c.example", "HTTP://B.example"),
    (GO + "u=http://a.example/%ff%C3%A9%zz+", "http://a.example/%ffé%zz+"),
    (GO + "u=http://a.example/%ED%A0%80", "http://a.example/%ED%A0%80"),
    (GO + "u=/relative&u=http://c.example", GO + "u=/relative&u=http://c.example"),
    (GO + "u&u=http://c.example", GO + "u&u=http://c.example"),
    (GO + "u=http://", GO + "u=http://"),
    (GO + "v=http://c.example#?u=http://d.example", GO + "v=http://c.example#?u=http://d.example"),
    ("https://l.example/L.php?u=http://c.example", "https://l.example/L.php?u=http://c.example"),
    ("https://l.example/a/l.php?u=http://c.example", "https://l.example/a/l.php?u=http://c.example"),
    ("ftp://l.example/l.php?u=http://c.example", "ftp://l.example/l.php?u=http://c.example"),
    ("", ""),
])
def test_destination(url, expected):
    assert destination(url) == expected


def test_a_long_chain_ends():
    url = GO + "u=" + "%68" * 100_000
    assert destination(url) == url
    chain = "http://end.example/"
    for _ in range(8):
        chain = GO + "u=" + quote(chain, "")
    assert destination(chain) == "http://end.example/"


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_counts_per_advertiser(spark, request, sample):
    root = request.getfixturevalue(sample)
    links, redirected, ads, all_ads = Counter(), Counter(), defaultdict(set), defaultdict(set)
    for r in reports.catalog_links(spark, root).collect():
        to = destination(r.url)
        if r.page_id is None or not to.lower().startswith(("http://", "https://")):
            continue
        host = to.split("/")[2].partition("?")[0].partition("#")[0].rpartition("@")[2].partition(":")[0].lower()
        if host:
            links[r.page_id, host] += 1
            redirected[r.page_id, host] += to != r.url
            if r.ad_id is not None:
                ads[r.page_id, host].add(r.ad_id)
                all_ads[r.page_id].add(r.ad_id)
    expected = {(*key, n, redirected[key], len(ads[key]), len(ads[key]) / len(all_ads[key[0]]) if all_ads[key[0]] else None)
                for key, n in links.items()}
    assert set(map(tuple, reports.advertiser_destinations(spark, root).collect())) == expected
