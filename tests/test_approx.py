"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

import math
import os

import pytest

from adstash.plans import reports
from tests.compare import duck_rows


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("sample", ["sf01", "odd"])
def test_distinct_ads_per_page(spark, request, sample):
    root = request.getfixturevalue(sample)
    _, exact = duck_rows(root, """SELECT page_id, count(DISTINCT id) FROM master_ads
                                  WHERE page_id IS NOT NULL GROUP BY page_id""")
    got = {r.page_id: r.approx_ads for r in reports.approx_distinct_ads_per_page(spark, root).collect()}
    assert set(got) == {p for p, _ in exact}
    for page, n in exact:
        if n <= 100:
            assert got[page] == n
        else:
            assert abs(got[page] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf01", "odd"])
def test_distinct_checksums(spark, request, sample):
    root = request.getfixturevalue(sample)
    _, exact = duck_rows(root, """
        SELECT type, strftime(CASE WHEN regexp_full_match(import_time,
          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_cast(import_time AS TIMESTAMP) END, 'm%m_%Y') AS month, count(DISTINCT checksum)
        FROM media_catalog WHERE checksum <> '' GROUP BY ALL""")
    got = {(r.type, r.month): r.approx_distinct for r in reports.approx_distinct_checksums(spark, root).collect()}
    assert len(got) == len(exact)
    for t, m, n in exact:
        assert abs(got[(t, m)] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf01", "odd"])
def test_duration_quantiles(spark, request, sample):
    root = request.getfixturevalue(sample)
    _, rows = duck_rows(root, """
        SELECT strftime(try_cast(import_time AS TIMESTAMP), 'm%m_%Y'), list(d ORDER BY d) FROM (
          SELECT import_time, try_cast(duration AS DOUBLE) AS d FROM media_catalog
          WHERE type = 'audio' AND regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?')
            AND regexp_full_match(import_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_cast(import_time AS TIMESTAMP) IS NOT NULL)
        GROUP BY 1""")
    got = {r.month: r for r in reports.approx_duration_quantiles(spark, root).collect()}
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        n = len(values)
        r = got[month]
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


@pytest.mark.parametrize("sample", ["sf01", "odd"])
def test_top_link_domains_bounds(spark, request, sample):
    root = request.getfixturevalue(sample)
    exact = {r.host: r.n_links for r in reports.link_domains(spark, root).collect()}
    got = reports.approx_top_link_domains(spark, root).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(20, len(exact))
    assert len({r.host for r in got}) == len(got)
    for r in got:
        assert abs(r.approx_links - exact[r.host]) <= 0.01 * exact[r.host]
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {h for h, n in exact.items() if n > 1.02 * twentieth}
    assert must <= {r.host for r in got}
