"""Jobs that write: versions, reruns, quarantine tables and the media layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adstash.operators import store
from adstash.operators.catalog import CURRENT_COLUMNS, current_rows, upsert_current
from adstash.plans import collection_jobs, reports, store_jobs
from adstash.sources import workspace
from tests.compare import normalized


def test_current_catalog_upsert_equals_rebuild(spark, sf001, scratch):
    rows = collection_jobs.process_batch(spark, sf001)
    first = reports.run_current_catalog(spark, sf001, scratch)
    upserted = reports.run_current_catalog(spark, sf001, scratch, new_rows=rows)
    assert workspace.list_versions(spark, f"{scratch}/current_media_catalog") == [1, 2]
    got = spark.read.parquet(upserted)
    keys = got.select("ad_id", "type", "file_name")
    assert keys.count() == keys.distinct().count()
    # Upserting the run's rows equals rebuilding from the catalog plus those rows.
    from adstash.operators.conform import conform_media_catalog
    from adstash.sources.tables import read_table
    everything = conform_media_catalog(read_table(spark, sf001, "media_catalog")).select(*CURRENT_COLUMNS) \
        .unionByName(reports._typed_new(rows))
    assert normalized([tuple(r) for r in got.collect()]) == \
        normalized([tuple(r) for r in current_rows(everything).collect()])
    assert spark.read.parquet(first).count() == reports.current_media_catalog(spark, sf001).count()


def test_conform_quarantine(spark, odd, scratch):
    for table in ("ad_queue", "media_catalog", "scrape_log"):
        reports.run_conform(spark, odd, scratch, table)
        good_path, bad_path = reports.run_conform(spark, odd, scratch, table)
        assert workspace.latest_attempt_path(spark, f"{scratch}/{table}_typed") == good_path
        good = spark.read.parquet(good_path)
        bad = spark.read.parquet(bad_path)
        total = spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert good.count() + bad.count() == total
        assert bad.where("valid").count() == 0 and good.where("not valid").count() == 0


def test_media_layout_rerun_and_pruning(spark, odd, scratch):
    target = f"{scratch}/layout"
    once = store_jobs.store_media_layout(spark, odd, target)
    n = once.count()
    again = store_jobs.store_media_layout(spark, odd, target)
    assert again.count() == n == spark.read.parquet(f"{odd}/media_files.parquet").count()
    src = {r.path.split("/", 3)[-1]: bytes(r.content)
           for r in spark.read.parquet(f"{odd}/media_files.parquet").collect()}
    for r in again.collect():
        assert bytes(r.content) == src[f"{r.kind}/{r.month}/{r.file_name}"]
        assert r.size == len(r.content)
    assert len([d for d in os.listdir(f"{target}/files") if d.startswith("attempt=")]) == 1
    one = store.read_media_layout(spark, target, "image", "m11_2023")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "m11_2023" in plan
    assert one.where(F.col("kind") != "image").count() == 0


def test_media_layout_copies_only_new_and_changed_files(spark, scratch):
    # Made-up files of a store that changes between two writes.
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    early, late = dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 2)
    path = lambda name: f"file:/srv/image/m07_2023/{name}"
    stored = [(path("same"), early, 1, b"a"), (path("changed"), early, 1, b"b"), (path("gone"), early, 1, b"c")]
    then = [stored[0], (path("changed"), late, 1, b"B"), (path("new"), late, 2, b"dd")]
    for rows in (stored, then):
        store.write_media_layout(spark.createDataFrame(rows, schema), f"{scratch}/layout")
    copies = spark.read.parquet(f"{scratch}/layout/files").groupBy("attempt").agg(F.collect_set("path").alias("paths"))
    assert [sorted(r.paths) for r in copies.orderBy("attempt").collect()] == [
        sorted(path(n) for n in ("same", "changed", "gone")), sorted(path(n) for n in ("changed", "new"))]
    for bound in (0, 10):
        got = store.read_media_layout(spark, f"{scratch}/layout", bound=bound).collect()
        assert {(r.kind, r.month, r.file_name, r.size, bytes(r.content)) for r in got} == {
            ("image", "m07_2023", n, len(c), c) for n, c in (("same", b"a"), ("changed", b"B"), ("new", b"dd"))}
        assert len(got) == 3
    store.write_media_layout(spark.createDataFrame([], schema), f"{scratch}/empty")
    assert store.read_media_layout(spark, f"{scratch}/empty").count() == 0


def test_keyed_attempts_replace_runs_including_emptied_ones(spark, scratch):
    base = f"{scratch}/out"
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "run_id bigint, v string")
    workspace.write_keyed_attempt(first, base, "run_id", first.select("run_id"))
    # Rerun of run 1 only, which now has no rows; run 2 keeps its rows.
    empty = spark.createDataFrame([], "run_id bigint, v string")
    workspace.write_keyed_attempt(empty, base, "run_id", spark.createDataFrame([(1,)], "run_id bigint"))
    got = sorted((r.run_id, r.v) for r in workspace.read_keyed_latest(spark, base, "run_id").collect())
    assert got == [(2, "c")]
    again = spark.createDataFrame([(1, "z")], "run_id bigint, v string")
    workspace.write_keyed_attempt(again, base, "run_id", again.select("run_id"))
    got = sorted((r.run_id, r.v) for r in workspace.read_keyed_latest(spark, base, "run_id").collect())
    assert got == [(1, "z"), (2, "c")]


def test_versions_are_written_once(spark, scratch):
    base = f"{scratch}/q"
    a = spark.createDataFrame([("p", "1", None)], "page_id string, ad_id string, date date")
    b = spark.createDataFrame([("p", "2", None)], "page_id string, ad_id string, date date")
    path = workspace.publish_version(a, base, 7)
    assert workspace.publish_version(b, base, 7) == path
    assert [r.ad_id for r in spark.read.parquet(path).collect()] == ["1"]
    assert workspace.publish_version(b, base).endswith("v=8")


def test_upsert_decides_only_touched_keys_with_null_safe_keys(spark):
    # Made-up typed catalog rows: a null ad id, a key whose new row is older
    # than the stored one, a key only in the view and one only in the run.
    schema = ("ad_id string, type string, file_name string, page_id string, url string, "
              "size bigint, duration double, width int, height int, all_urls string, "
              "import_time timestamp_ntz, checksum string")
    t1, t2 = dt.datetime(2023, 7, 1, 10), dt.datetime(2023, 8, 1, 10)
    view = current_rows(spark.createDataFrame([
        (None, "image", "x_1.jpg", "p", "u1", 1, 0.0, 1, 1, "", t1, "c1"),
        ("7", "image", "x_7_1.jpg", "p", "u7", 7, 0.0, 2, 2, "", t2, "c7"),
        ("8", "video", "x_8.mp4", "p", "u8", 8, 3.0, None, None, "", t1, "c8"),
    ], schema))
    new = spark.createDataFrame([
        (None, "image", "x_1.jpg", "p", "u1b", 2, 0.0, 1, 1, "", t2, "c1b"),
        ("7", "image", "x_7_1.jpg", "q", "u7b", 9, 0.0, 2, 2, "", t1, "c7b"),
        ("9", "audio", "x_9.wav", "p", "u9", 9, 4.0, None, None, "", None, ""),
    ], schema)
    for bound in (0, 10):
        got = upsert_current(view, new, broadcast_keys=bound)
        want = current_rows(view.unionByName(new.select(*CURRENT_COLUMNS)))
        assert normalized([tuple(r) for r in got.collect()]) == \
            normalized([tuple(r) for r in want.collect()])
    urls = {r["file_name"]: r["url"] for r in upsert_current(view, new).collect()}
    assert urls == {"x_1.jpg": "u1b", "x_7_1.jpg": "u7", "x_8.mp4": "u8", "x_9.wav": "u9"}


def test_collection_removes_only_its_own_scratch_tables(spark, odd, scratch):
    root = workspace.checkpoint_root(spark)
    fs, jpath, _ = workspace._fs(spark, root)

    def folders():
        return {st.getPath().getName() for st in fs.listStatus(jpath)}

    kept = collection_jobs.process_batch(spark, odd)
    before = folders()
    collection_jobs.run_collection(spark, odd, f"{scratch}/store")
    assert folders() == before
    # Tables that a returned DataFrame reads are kept.
    assert kept.count() >= 0
