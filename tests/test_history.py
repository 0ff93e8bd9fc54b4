"""The recorded runs replayed day by day and run by run, against plain-Python folds."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from adstash.operators import visits
from adstash.operators.conform import conform_media_catalog, export_catalog_text
from adstash.plans import  store_jobs
from adstash.sources.tables import read_table
from tests import brute

SAMPLES = ["sf001", "odd"]


def expected_days(root):
    runs, visits, cataloged = brute.rows(root, "scrape_runs"), brute.visits(root), brute.catalog_rows(root)
    queue = [(r["page_id"], r["ad_id"]) for r in brute.rows(root, "ad_queue")]
    done = {r["ad_id"] for r in brute.rows(root, "media_catalog") if r["import_time"] is not None} - {None}
    for day in sorted({r["run_date"] for r in runs}):
        of_day = {r["run_id"] for r in runs if r["run_date"] == day}
        master = {(r["page_id"], r["id"]) for r in brute.rows(root, "master_ads") if r["pulled_at"].date() <= day}
        refreshed = {(page, ad) for page, ad in master | set(queue) if ad not in done}
        processed = [v["ad_id"] for v in visits if v["run_id"] in of_day and v["processed"]]
        rows = [r for r in cataloged if r[0] in of_day]
        left = {(page, ad) for page, ad in refreshed if ad not in processed}
        yield day, len(refreshed), len(refreshed - set(queue)), len(processed), len(rows), len(left)
        queue, done = left, done | {r[11] for r in rows}


def test_every_old_path_leads_to_its_bytes(spark, odd, scratch):
    paths = store_jobs.deduplicate_media_store(spark, odd, scratch)
    files = {f["path"]: f["content"] for f in brute.rows(odd, "media_files")}
    found = store_jobs.read_stored_content(spark, scratch, paths).collect()
    assert {r.path: bytes(r.content) for r in found} == files
    assert sum(r.path == r.kept_path for r in paths.collect()) == len(set(files.values()))
