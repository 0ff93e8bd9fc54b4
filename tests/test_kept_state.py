"""What jobs keep between runs: parsed pages, collected ids and the divided ranking."""

from __future__ import annotations

import datetime as dt
import os

from adstash.operators import queue
from adstash.streaming import jobs
from tests.tables import write_tables

AT = dt.datetime(2023, 8, 1, 10)


def ids(df):
    return {r.ad_id for r in queue.collected_ids(df).collect()}


def test_each_page_is_parsed_once_and_ties_across_micro_batches_go_to_the_smaller_html(spark, scratch):
    root = write_tables(spark, scratch + "/tables", {
        "scrape_runs": [(1, 1, AT.date(), 0, 8, AT)], "run_batches": [(1, 1, "p", "a", AT.date())]})
    for html in ('<a href="/2">', '<a href="/1">', '<a href="/3">'):
        page = spark.createDataFrame([(1, "a", "https://render.example/", html, AT)], spark.read.parquet(f"{root}/ad_snapshots.parquet").schema)
        page.coalesce(1).write.mode("append").parquet(f"{root}/ad_snapshots.parquet")
    jobs.run_catalog_stream(spark, root, scratch, max_files=1)
    parsed = spark.read.parquet(f"{scratch}/catalog_stream/parsed")
    assert sorted(r.all_urls for r in parsed.collect()) == [f"https://render.example/{n} " for n in (1, 2, 3)]
    assert parsed.select("epoch").distinct().count() == 3
