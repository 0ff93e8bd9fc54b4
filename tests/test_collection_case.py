"""One hand-worked collection run, end to end, with every rule exercised.

Run 1 has run date 2023-07-31 (files in m07_2023); its pages were fetched
from 2023-08-01 10:00:00:

seq ad   page                 files                 catalog rows       log         queued
1   101  video, 2 images      all good              video, audio, 2 im
2   102  no media             none                                     no media
3   103  video, 1 image       WAV missing           1 image
4   104  2 images             second corrupt                           no media
5   105  video, 2 images      second image missing  video, audio
6   106  no snapshot                                                               yes
7   107  'too many requests'                                           rate limit  yes
8   108  1 image              good                  (after the stop)               yes
"""

from __future__ import annotations

import datetime as dt

from adstash.plans import collection_jobs as cj
from adstash.sources import workspace
from adstash.sources.tables import SCHEMAS
from tests.media_bytes import jpeg, png, wav
from tests.tables import write_tables

T0 = dt.datetime(2023, 8, 1, 10, 0, 0, 250000)


def page(body: str) -> str:
    return f"<html><body><a href='/home'>home</a><article>{body}</article></body></html>"


# Pages and files below are made up for this test; x_104_2 is deliberately
# corrupt text and run 1's page of ad 107 imitates the suspension page.
VIDEO = '<video src="https://cdn.example/v/{ad}.mp4"></video>'
IMG = '<img src="https://cdn.example/i/{ad}/{n}.jpg">'

PAGES = {
    "101": VIDEO + IMG.replace("{n}", "1") + IMG.replace("{n}", "2"),
    "102": "<p>text only</p>",
    "103": VIDEO + IMG.replace("{n}", "1"),
    "104": IMG.replace("{n}", "1") + IMG.replace("{n}", "2"),
    "105": VIDEO + IMG.replace("{n}", "1") + IMG.replace("{n}", "2"),
    "107": "<p>You made too many requests</p>",
    "108": IMG.replace("{n}", "1"),
}

STORE = "file:/srv/adstore"
FILES = {
    "video/m07_2023/x_101.mp4": b"\x00\x00\x00\x18ftypmp42" + b"\x00" * 8,
    "audio/m07_2023/x_101.wav": wav(16000),
    "image/m07_2023/x_101_1.jpg": png(100, 50),
    "image/m07_2023/x_101_2.jpg": jpeg(200, 100),
    "video/m07_2023/x_103.mp4": b"\x00\x00\x00\x18ftypmp42" + b"\x00" * 8,
    "image/m07_2023/x_103_1.jpg": png(10, 10),
    "image/m07_2023/x_104_1.jpg": png(30, 30),
    "image/m07_2023/x_104_2.jpg": "not media".encode(),
    "video/m07_2023/x_105.mp4": b"\x00\x00\x00\x18ftypmp42" + b"\x00" * 8,
    "audio/m07_2023/x_105.wav": wav(4000),
    "image/m07_2023/x_105_1.jpg": png(5, 5),
    "image/m07_2023/x_108_1.jpg": png(8, 8),
    "image/m06_2023/x_101_1.jpg": png(1, 1),
}


def build(spark, root):
    ads = ["101", "102", "103", "104", "105", "106", "107", "108"]
    snapshots = [
        (1, ad, f"https://render.example/render_ad/?id={ad}",
         page(PAGES[ad].replace("{ad}", ad)), T0 + dt.timedelta(minutes=seq))
        for seq, ad in enumerate(ads, start=1) if ad in PAGES
    ]
    return write_tables(spark, root, {
        "scrape_runs": [(1, 1, dt.date(2023, 7, 31), 0, 8, T0)],
        "run_batches": [(1, seq, "p", ad, dt.date(2023, 7, 30)) for seq, ad in enumerate(ads, start=1)],
        "ad_snapshots": snapshots,
        "media_files": [(f"{STORE}/{p}", T0, len(b), bytearray(b)) for p, b in FILES.items()],
        "ad_queue": [("p", ad, "2023-07-30") for ad in ads] + [("q", "101", "2023-07-01")],
    })


def test_catalog_log_and_queue(spark, scratch):
    root = build(spark, scratch)
    rows = cj.process_batch(spark, root).collect()
    assert sorted((r.ad_id, r.file_name, r.type) for r in rows) == [
        ("101", "x_101.mp4", "video"), ("101", "x_101.wav", "audio"),
        ("101", "x_101_1.jpg", "image"), ("101", "x_101_2.jpg", "image"),
        ("103", "x_103_1.jpg", "image"),
        ("105", "x_105.mp4", "video"), ("105", "x_105.wav", "audio"),
    ]
    by_file = {r.file_name: r for r in rows}
    assert by_file["x_101.wav"].duration == by_file["x_101.mp4"].duration == 2.0
    assert by_file["x_101_2.jpg"].dims == "200x100" and by_file["x_101_2.jpg"].duration == 0.0
    assert by_file["x_101.mp4"].dims == "" and by_file["x_101.mp4"].url == "https://cdn.example/v/101.mp4"
    assert by_file["x_101_1.jpg"].all_urls == "https://render.example/home "
    assert by_file["x_101_1.jpg"].import_time == dt.datetime(2023, 8, 1, 10, 1, 0)

    log = sorted((r.seq, r.message) for r in cj.batch_messages(spark, root).collect())
    assert log == [
        (2, "Ad 102 did not have any media"), (4, "Ad 104 did not have any media"),
        (7, "Got the message about being suspended for too many requests. Terminating..."),
    ]
    left = sorted((r.page_id, r.ad_id) for r in cj.remaining_queue(spark, root).collect())
    assert left == [("p", "106"), ("p", "107"), ("p", "108")]

    summary = cj.run_summary(spark, root).first()
    assert (summary.batch_rows, summary.visits, summary.processed, summary.with_media,
            summary.no_media, summary.still_queued, summary.stop_reason, summary.stop_seq) == \
        (8, 7, 5, 3, 2, 3, "rate_limit", 7)
    resume = sorted((r.seq, r.reason) for r in cj.resume_stopped_runs(spark, root).collect())
    assert resume == [(6, "no_snapshot"), (7, "rate_limit"), (8, "rate_limit")]

    partial = {r.file_name for r in cj.process_batch_partial_images(spark, root).collect()}
    assert partial == {r.file_name for r in rows} | {"x_104_1.jpg", "x_105_1.jpg"}


def test_rerun_replaces_outputs(spark, scratch):
    root = build(spark, scratch + "/tables")
    store = scratch + "/store"
    cj.run_collection(spark, root, store)
    out = cj.run_collection(spark, root, store)
    assert cj.read_run_outputs(spark, out["catalog"]).count() == 7
    assert cj.read_run_outputs(spark, out["log"]).count() == 3
    stops = cj.read_run_outputs(spark, out["stops"]).collect()
    assert [(r.run_id, r.stop_seq, r.stop_reason) for r in stops] == [(1, 7, "rate_limit")]
    assert workspace.list_versions(spark, f"{store}/ad_queue") == [1, 2]
    assert spark.read.schema(SCHEMAS["ad_queue"]).parquet(out["queue"]).count() == 3


def test_cutoff_boundaries(spark):
    from adstash.functions.columns import is_cutoff, is_rate_limited
    times = [dt.datetime(2023, 8, 1, 21, 0, 0), dt.datetime(2023, 8, 1, 21, 4, 59, 999999),
             dt.datetime(2023, 8, 1, 20, 59, 59), dt.datetime(2023, 8, 1, 21, 5, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(is_cutoff("t")).collect()] == [True, True, False, False]
    texts = spark.createDataFrame([("too many requests",), ("Too Many Requests",), (None,)], "h string")
    assert [r[0] for r in texts.select(is_rate_limited("h")).collect()] == [True, False, False]
