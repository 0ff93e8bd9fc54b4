"""Which landed page serves a batch row, how it is found, and what its run failed to get."""

from __future__ import annotations

import datetime as dt

import pytest

from adstash.operators import visits
from adstash.plans import collection_jobs, store_jobs
from adstash.sources.tables import read_table
from adstash.sources.workspace import Scratch
from tests.tables import write_tables

AT = dt.datetime(2023, 8, 1, 10)


@pytest.mark.parametrize("bound", [0, 100])
def test_earliest_page_with_ties_by_html(spark, scratch, monkeypatch, bound):
    monkeypatch.setattr(visits, "BROADCAST_PAGES", bound)
    later = AT + dt.timedelta(minutes=5)
    pages = [(1, "a", "u1", "zz", AT), (1, "a", "u2", "aa", later), (1, "b", "u3", "same", AT), (1, "b", "u4", "less", AT),
             (1, "b", "u5", "aaaa", later), (2, "a", "u6", "other run", AT), (1, None, "u7", "no id", AT), (1, "c", "u8", "not asked for", AT)]
    root = write_tables(spark, scratch, {
        "ad_snapshots": pages, "run_batches": [(1, 1, "p", "a", AT.date()), (1, 2, "p", "b", AT.date()), (1, 3, "q", "a", AT.date()), (1, 4, "p", None, None)]})
    chosen = visits.visits(read_table(spark, root, "run_batches"), visits.positioned(read_table(spark, root, "ad_snapshots")), Scratch(spark))
    assert sorted((r.seq, r.url, r.html) for r in chosen.collect()) == [(1, "u1", "zz"), (2, "u4", "less"), (3, "u1", "zz")]


def test_no_page_is_sorted_grouped_or_parsed_twice(spark, sf001):
    source = collection_jobs.landed(spark, sf001)
    read = visits.read_visits(visits.visits(source.batches, source.pages, Scratch(spark)))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "html" in line and ("Sort" in line or "Aggregate" in line)]
    assert plan.count("ArrowEvalPython") == 1
    for job in (collection_jobs.visit_links, collection_jobs.asset_manifest):
        assert "ArrowEvalPython" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_failed_requests(spark, request, sample):
    root = request.getfixturevalue(sample)
    rows = lambda job: job(spark, root).collect()
    seen = {(r.run_id, r.seq): r.fetched_at for r in rows(collection_jobs.parsed_visits) if r.processed}
    files = {r.path: r for r in rows(store_jobs.measure_media_files)}
    want = {}
    for r in sorted((r for r in rows(collection_jobs.asset_manifest) if (r.run_id, r.seq) in seen and r.url is not None and r.path),
                    key=lambda r: (seen[r.run_id, r.seq], r.run_id, r.url)):
        found, audio = files.get(r.path), files.get(r.path.replace("/video/", "/audio/").replace(".mp4", ".wav"))
        if r.type == "image":
            reason = "missing" if found is None else "unreadable" if found.width is None else None
        else:
            reason = "missing" if found is None else "no_audio" if audio is None or audio.duration is None else None
        if r.type != "audio" and reason:
            want[r.path] = (r.path, r.type, r.ad_id, r.url, reason)
    assert sorted(map(tuple, rows(collection_jobs.failed_media_requests))) == sorted(want.values())
