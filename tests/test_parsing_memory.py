"""Parsing a large batch of pages or file headers holds only few of them as Python objects."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from adstash.functions import html, media


def peak_mb(function, *columns):
    tracemalloc.start()
    try:
        found = function(*columns)
        return found, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_pages():
    # Made-up pages with 50 links each.
    pages = pa.array(["".join(f"<a href='/{i}/{n}'>" for n in range(50)) for i in range(1_050)] + [None])
    found, peak = peak_mb(html._read_pages.func, pages, pa.array(["https://page.example/"] * len(pages)))
    assert [page["links"][0].as_py() for page in found[:-1]] == [f"https://page.example/{i}/0" for i in range(1_050)]
    assert found[-1].as_py() == {"links": [], "images": [], "has_video": False, "video_src": None}
    assert peak < 3


def test_headers():
    # Made-up GIF headers, filled up to 64 KiB.
    heads = pa.array([b"GIF89a" + i.to_bytes(2, "little") + b"\x01\x00" + bytes(65_000) for i in range(1_050)] + [None])
    found, peak = peak_mb(media._measure.func, heads, pa.array([65_010] * 1_050 + [None], pa.int64()))
    assert found.field("width").to_pylist() == [*range(1_050), None]
    assert peak < 20
