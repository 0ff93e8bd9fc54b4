"""Plain-Python statements of the visit and collection rules, row by row.

They read the sample tables with pyarrow and follow the written rules one
visit at a time, with no Spark involved, as a cross-check of the DataFrame
jobs.  The page and header parsers are shared; they have their own tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq

from adstash.functions.html import read_page
from adstash.functions.media import measure_header

RATE_LIMIT = "Got the message about being suspended for too many requests. Terminating..."


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def measured_files(root: str) -> dict[str, dict]:
    out = {}
    for f in rows(root, "media_files"):
        parts = f["path"].split("/")
        content = f["content"]
        fmt, w, h, dur, _ = measure_header(content, len(content))
        out[f["path"]] = dict(
            path=f["path"], kind=parts[-3], month=parts[-2], file_name=parts[-1],
            size=len(content), checksum=hashlib.sha256(content).hexdigest(),
            format=fmt, width=w, height=h, duration=dur,
        )
    return out


def visits(root: str) -> list[dict]:
    first = {}
    for s in rows(root, "ad_snapshots"):
        if s["ad_id"] is None:
            continue
        key = (s["run_id"], s["ad_id"])
        if key not in first or (s["fetched_at"], s["html"]) < (first[key]["fetched_at"], first[key]["html"]):
            first[key] = s
    out = []
    for b in rows(root, "run_batches"):
        s = first.get((b["run_id"], b["ad_id"]))
        if s is None:
            continue
        links, images, _, video_src = read_page(s["html"], s["url"])
        prefix = []
        for link in links:
            if link is None:
                break
            prefix.append(link)
        t = s["fetched_at"]
        out.append(dict(
            run_id=b["run_id"], seq=b["seq"], page_id=b["page_id"], ad_id=b["ad_id"],
            fetched_at=t, cutoff=t.hour == 21 and t.minute < 5,
            rate_limited="too many requests" in s["html"],
            links=links, images=images, video_src=video_src,
            all_urls="".join(u + " " for u in prefix),
        ))
    stops = {}
    for v in sorted(out, key=lambda v: (v["run_id"], v["seq"])):
        if (v["cutoff"] or v["rate_limited"]) and v["run_id"] not in stops:
            stops[v["run_id"]] = (v["seq"], "cutoff" if v["cutoff"] else "rate_limit")
    for v in out:
        stop = stops.get(v["run_id"])
        v["stop_seq"], v["stop_reason"] = stop if stop else (None, None)
        v["processed"] = stop is None or v["seq"] < stop[0]
    return out


def catalog_rows(root: str, partial: bool = False) -> list[tuple]:
    months = {r["run_id"]: r["run_date"].strftime("m%m_%Y") for r in rows(root, "scrape_runs")}
    files = {}
    for m in measured_files(root).values():
        key = (m["kind"], m["month"], m["file_name"])
        if key not in files or m["path"] < files[key]["path"]:
            files[key] = m
    out = []
    for v in visits(root):
        if not v["processed"]:
            continue
        month = months.get(v["run_id"])
        t = v["fetched_at"].replace(microsecond=0)
        common = ("", "", v["page_id"], v["ad_id"], v["all_urls"], t)
        ad = v["ad_id"]
        if v["video_src"] is not None:
            video = files.get(("video", month, f"x_{ad}.mp4"))
            audio = files.get(("audio", month, f"x_{ad}.wav"))
            if video and audio and audio["duration"] is not None:
                for f, kind in ((video, "video"), (audio, "audio")):
                    out.append((v["run_id"], v["seq"], f["file_name"], kind, v["video_src"], f["size"],
                                audio["duration"], "", *common, f["checksum"]))
        found = []
        for n, src in enumerate(v["images"], start=1):
            f = files.get(("image", month, f"x_{ad}_{n}.jpg"))
            ok = src is not None and f is not None and f["width"] is not None
            found.append((ok, n, src, f))
        if partial or all(ok for ok, *_ in found):
            for ok, n, src, f in found:
                if ok:
                    out.append((v["run_id"], v["seq"], f["file_name"], "image", src, f["size"], 0.0,
                                f"{f['width']}x{f['height']}", *common, f["checksum"]))
    return out


def messages(root: str) -> list[tuple]:
    with_rows = {(r[0], r[1]) for r in catalog_rows(root)}
    out = []
    for v in visits(root):
        t = v["fetched_at"].replace(microsecond=0)
        if v["processed"] and (v["run_id"], v["seq"]) not in with_rows:
            out.append((v["run_id"], v["seq"], t, f"Ad {v['ad_id']} did not have any media"))
        if v["stop_reason"] == "rate_limit" and v["seq"] == v["stop_seq"]:
            out.append((v["run_id"], v["seq"], t, RATE_LIMIT))
    return out


def manifest(root: str) -> list[tuple]:
    months = {r["run_id"]: r["run_date"].strftime("m%m_%Y") for r in rows(root, "scrape_runs")}
    out = []
    for v in visits(root):
        month = months.get(v["run_id"])
        ad = v["ad_id"]
        items = []
        if v["video_src"] is not None:
            items += [("video", None, v["video_src"], f"x_{ad}.mp4"), ("audio", None, v["video_src"], f"x_{ad}.wav")]
        items += [("image", n, src, f"x_{ad}_{n}.jpg") for n, src in enumerate(v["images"], start=1)]
        for kind, n, url, name in items:
            path = f"file:/srv/adstore/{kind}/{month}/{name}" if month else None
            out.append((v["run_id"], v["seq"], v["page_id"], ad, kind, n, url, month, name, path))
    return out


def as_datetime(d) -> dt.datetime:
    return d if isinstance(d, dt.datetime) else dt.datetime.combine(d, dt.time())
