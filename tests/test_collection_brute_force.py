"""Visit, manifest, catalog and message jobs against the row-by-row rules."""

from __future__ import annotations

from collections import Counter

import pytest

from adstash.plans import collection_jobs as cj
from adstash.plans import store_jobs as sj
from tests import brute
from tests.compare import normalized

SAMPLES = ["sf001", "odd"]


def _spark_rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("sample", SAMPLES)
def test_process_batch(spark, request, sample):
    root = request.getfixturevalue(sample)
    assert normalized(_spark_rows(cj.process_batch(spark, root))) == normalized(brute.catalog_rows(root))


@pytest.mark.parametrize("sample", SAMPLES)
def test_process_batch_partial_images(spark, request, sample):
    root = request.getfixturevalue(sample)
    got = normalized(_spark_rows(cj.process_batch_partial_images(spark, root)))
    assert got == normalized(brute.catalog_rows(root, partial=True))
    # Every all-or-nothing row is also a partial-images row.
    whole = normalized(_spark_rows(cj.process_batch(spark, root)))
    assert not whole - got


@pytest.mark.parametrize("sample", SAMPLES)
def test_batch_messages(spark, request, sample):
    root = request.getfixturevalue(sample)
    assert normalized(_spark_rows(cj.batch_messages(spark, root))) == normalized(brute.messages(root))


@pytest.mark.parametrize("sample", SAMPLES)
def test_parsed_visits(spark, request, sample):
    root = request.getfixturevalue(sample)
    expected = [
        (v["run_id"], v["seq"], v["page_id"], v["ad_id"], v["fetched_at"], v["cutoff"],
         v["rate_limited"], v["stop_seq"], v["stop_reason"], v["processed"], v["all_urls"],
         len(v["images"]), v["video_src"])
        for v in brute.visits(root)
    ]
    assert normalized(_spark_rows(cj.parsed_visits(spark, root))) == normalized(expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_asset_manifest(spark, request, sample):
    root = request.getfixturevalue(sample)
    assert normalized(_spark_rows(cj.asset_manifest(spark, root))) == normalized(brute.manifest(root))


@pytest.mark.parametrize("sample", SAMPLES)
def test_visit_links_and_skip_missing(spark, request, sample):
    root = request.getfixturevalue(sample)
    vs = brute.visits(root)
    got = Counter((r.run_id, r.seq, r.pos, r.href) for r in cj.visit_links(spark, root).collect())
    expected = Counter((v["run_id"], v["seq"], i + 1, h) for v in vs for i, h in enumerate(v["links"]))
    assert got == expected
    skip = {(r.run_id, r.seq): r.all_urls for r in cj.collect_links_skip_missing(spark, root).collect()}
    for v in vs:
        full = "".join(h + " " for h in v["links"] if h is not None)
        assert skip[(v["run_id"], v["seq"])] == full
        assert full.startswith(v["all_urls"])


@pytest.mark.parametrize("sample", SAMPLES)
def test_measure_media_files(spark, request, sample):
    root = request.getfixturevalue(sample)
    expected = [tuple(m.values()) for m in brute.measured_files(root).values()]
    assert normalized(_spark_rows(sj.measure_media_files(spark, root))) == normalized(expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_run_summary_laws(spark, request, sample):
    root = request.getfixturevalue(sample)
    vs = brute.visits(root)
    rows = {(r[0], r[1]) for r in brute.catalog_rows(root)}
    for r in cj.run_summary(spark, root).collect():
        mine = [v for v in vs if v["run_id"] == r.run_id]
        assert r.visits == len(mine)
        assert r.processed == sum(v["processed"] for v in mine)
        assert r.with_media == sum(v["processed"] and (v["run_id"], v["seq"]) in rows for v in mine)
        assert r.with_media + r.no_media == r.processed <= r.visits <= r.batch_rows
        assert r.still_queued == r.batch_rows - r.processed


@pytest.mark.parametrize("sample", SAMPLES)
def test_resume_covers_every_unprocessed_row(spark, request, sample):
    root = request.getfixturevalue(sample)
    processed = {(v["run_id"], v["seq"]) for v in brute.visits(root) if v["processed"]}
    listed = {(r.run_id, r.seq) for r in cj.resume_stopped_runs(spark, root).collect()}
    batch = {(b["run_id"], b["seq"]) for b in brute.rows(root, "run_batches")}
    assert listed == batch - processed


@pytest.mark.parametrize("sample", SAMPLES)
def test_export_reads_back(spark, request, sample):
    from adstash.operators.conform import conform_media_catalog
    root = request.getfixturevalue(sample)
    text = cj.export_catalog_text(spark, root)
    typed = conform_media_catalog(text).select(
        "file_name", "type", "url", "size", "duration", "dims", "text_content1", "text_content2",
        "page_id", "ad_id", "all_urls", "import_time", "checksum")
    rows = cj.process_batch(spark, root).drop("run_id", "seq")
    assert normalized(_spark_rows(typed)) == normalized(_spark_rows(rows))
    for r in text.collect():
        if r.type != "image":
            assert r.duration == repr(float(r.duration))
