"""Several jobs that publish the queue at once, and pages whose markup is broken."""

from __future__ import annotations

import datetime as dt
import random
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from adstash.functions.html import read_page
from adstash.plans import collection_jobs
from adstash.sources import workspace
from tests.tables import write_tables

QUEUE = "page_id string, ad_id string, date date"


def test_changes_that_meet_all_take_effect(spark, scratch):
    base = f"{scratch}/q"
    workspace.publish_version(spark.createDataFrame([("p", str(i), None) for i in range(9)], QUEUE), base)
    meet = threading.Barrier(4, timeout=60)

    def remove(ad):
        tries = []

        def change(newest):
            if not tries:
                meet.wait()  # all have read the same version
            tries.append(newest.number)
            gone = spark.createDataFrame([(ad,)], "ad_id string")
            return spark.read.schema(QUEUE).parquet(newest.path).join(gone, "ad_id", "left_anti").select("page_id", "ad_id", "date"), gone

        workspace.publish_change(spark, base, change, step=f"remove-{ad}")
        workspace.publish_change(spark, base, change, step=f"remove-{ad}")  # a rerun does nothing
        return len(tries)

    with ThreadPoolExecutor(4) as pool:
        tries = list(pool.map(remove, "1357"))
    assert workspace.list_versions(spark, base) == [1, 2, 3, 4, 5]
    assert sum(tries) > 4
    left = spark.read.parquet(workspace.latest_version_path(spark, base)).collect()
    assert sorted(r.ad_id for r in left) == ["0", "2", "4", "6", "8"]
    assert sorted(r.ad_id for r in workspace.removed_since(spark, base, 1, "ad_id string").collect()) == ["1", "3", "5", "7"]
    assert not [p for p in (st.getPath().getName() for st in workspace._fs(spark, base)[0].listStatus(workspace._fs(spark, base)[1])) if p.startswith("_new")]


PIECES = ["<!", "<![", "[", "]", "]]>", ">", "<!--", "-->", "<", "</", "<a", "<a href=", "'", '"', "x", "&", "&#x110000;", "<script>",
          "</script>", "<?", "<!DOCTYPE", "<style", "\x00", " ", "=", "/", "<video src=1", "<img src=", "<textarea>", "<![if", "CDATA["]


def test_no_markup_ends_the_reading():
    rng = random.Random(0)
    for _ in range(20_000):
        read_page("".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 14))), "http://page.example/")
    for odd in ("<![foo]>", "<![>", "<![ endif]>", "<![CDATA[a]]>", "<![if !IE]>"):
        assert read_page(f"{odd}<a href=x>", "http://page.example/")[0] == ["http://page.example/x"]


def test_jobs_read_pages_with_broken_markup(spark, scratch):
    at = dt.datetime(2023, 8, 1, 10)
    rng = random.Random(1)
    pages = ["<![foo]><a href='/1'>", "<![><a href='/1'>"] + ["".join(rng.choice(PIECES) for _ in range(12)) for _ in range(40)]
    root = write_tables(spark, f"{scratch}/tables", {
        "scrape_runs": [(1, 1, at.date(), 0, 50, at)],
        "run_batches": [(1, i + 1, "p", str(i), at.date()) for i in range(len(pages))],
        "ad_snapshots": [(1, str(i), "https://render.example/", html, at) for i, html in enumerate(pages)],
    })
    rows = {r.ad_id: r.all_urls for r in collection_jobs.parsed_visits(spark, root).collect()}
    assert len(rows) == len(pages) and rows["0"] == rows["1"] == "https://render.example/1 "
    collection_jobs.process_batch(spark, root).collect()
