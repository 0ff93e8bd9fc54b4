"""Readers for saved page files and the media store folder layout."""

from __future__ import annotations

import os

from adstash.sources.tables import digit_ranges, read_media_store, read_snapshot_files, read_table
from tests.media_bytes import png


def test_snapshot_files(spark, scratch):
    # Made-up saved pages of two ads in run 3.
    os.makedirs(f"{scratch}/pages/run_id=3")
    with open(f"{scratch}/pages/run_id=3/101.html", "w") as f:
        f.write("<a href='/x'>x</a>\n<img src=/i.jpg>")
    with open(f"{scratch}/pages/run_id=3/102.html", "w") as f:
        f.write("")
    df = read_snapshot_files(spark, f"{scratch}/pages")
    rows = {r.ad_id: r for r in df.collect()}
    assert rows["101"].run_id == 3 and rows["101"].html.startswith("<a href")
    assert rows["101"].url == "https://render.adlibrary.example/render_ad/?id=101"
    assert rows["101"].fetched_at is not None


def test_media_store_listing(spark, scratch):
    for kind, month, name, data in [("image", "m07_2023", "x_1_1.jpg", png(3, 4)),
                                    ("image", "m08_2023", "x_2_1.jpg", png(5, 6)),
                                    ("audio", "m07_2023", "x_1.wav", b"not media")]:
        os.makedirs(f"{scratch}/store/{kind}/{month}", exist_ok=True)
        with open(f"{scratch}/store/{kind}/{month}/{name}", "wb") as f:
            f.write(data)
    everything = read_media_store(spark, f"{scratch}/store")
    assert everything.count() == 3
    one = read_media_store(spark, f"{scratch}/store", kinds=["image"], months=["m07_2023"])
    paths = [r.path for r in one.collect()]
    assert len(paths) == 1 and paths[0].endswith("/image/m07_2023/x_1_1.jpg")
    assert set(one.columns) == {"path", "modification_time", "length", "content"}


def test_database_reads_are_divided_without_loss_or_overlap(spark, odd):
    ads = read_table(spark, odd, "ad_queue").select("ad_id").union(
        spark.createDataFrame([("",), ("7",), ("x",), ("12a",), (None,)], "ad_id string"))
    for digits in (1, 2):
        parts = digit_ranges("ad_id", digits)
        assert len(parts) == 10**digits + 1
        met = " + ".join(f"if({p}, 1, 0)" for p in parts)
        assert [r.n for r in ads.selectExpr(f"{met} AS n").distinct().collect()] == [1]
