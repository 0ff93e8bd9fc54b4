"""Visits: which landed page serves which batch row, and what the page holds.

A run's batch is an ordered list of ads (``run_id, seq``).  The fetcher
renders each ad page and lands a snapshot; an ad may land twice (a later
re-fetch) or not at all.  The visit of a batch row is the earliest snapshot
of its run and ad (ties by the smaller html).

A run stops at its first visit rendered during the evening cutoff
(21:00:00-21:04:59) or showing the suspension phrase; that row and all
later ones stay queued.  Stops are computed from the two flags alone, one
small row per run, never from the html.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.functions.html import (
    links_before_first_missing,
    page_elements,
    space_joined,
)
from adstash.sources.workspace import Scratch

#: The list of chosen pages is broadcast up to this length, ten full batches.
BROADCAST_PAGES = 200_000

PARSED_COLUMNS = [
    "run_id", "seq", "page_id", "ad_id", "fetched_at", "cutoff", "rate_limited",
    "stop_seq", "stop_reason", "processed", "all_urls", "n_images", "video_src",
]


def positioned(pages: DataFrame) -> DataFrame:
    """Stored pages with their place in the files, by which a chosen page is found again."""
    return pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("position"))


def earliest_pages(pages: DataFrame) -> DataFrame:
    """Per run and ad the earliest ``fetched_at``, how many pages have it, and the position of one of them."""
    times = (
        pages.where(F.col("ad_id").isNotNull())
        .groupBy("run_id", "ad_id", "fetched_at")
        .agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("position"))
    )
    first = F.min(F.struct("fetched_at", "n", "position")).alias("p")
    return times.groupBy("run_id", "ad_id").agg(first).select("run_id", "ad_id", "p.*")


def _settle_ties(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """Of pages of an ad that landed at the very same time, take the one with the smaller html."""
    keys = ["run_id", "ad_id", "fetched_at"]
    tied = pages.join(wanted.where("n > 1").select(*keys).distinct(), keys, "left_semi")
    least = tied.groupBy(*keys).agg(F.min_by("position", F.struct("html", "url")).alias("settled"))
    return wanted.join(least, keys, "left").withColumn("position", F.coalesce("settled", "position")).drop("settled")


def visits(batches: DataFrame, pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Batch rows that have a landed page, with that page's html and url.

    ``pages`` comes from :func:`positioned`.
    """
    return join_chosen(batches, pages, pages.select("position", "url", "html"), scratch)


def join_chosen(batches: DataFrame, pages: DataFrame, contents: DataFrame, scratch: Scratch) -> DataFrame:
    """Batch rows that have a landed page, with what ``contents`` holds under that page's ``position``.

    Which page serves a row is decided by the small columns of ``pages`` alone and
    written down; then only the contents of chosen pages are fetched, so no html
    is sorted or grouped.
    """
    batch = batches.select("run_id", "seq", "page_id", "ad_id")
    wanted = scratch.table(batch.join(earliest_pages(pages), ["run_id", "ad_id"]), "wanted_pages")
    n_pages, n_tied = wanted.agg(F.count(F.lit(1)), F.count_if(F.col("n") > 1)).first()
    if n_tied:
        wanted = _settle_ties(wanted, pages)
    wanted = F.broadcast(wanted) if n_pages <= BROADCAST_PAGES else wanted.hint("shuffle_hash")
    return contents.join(wanted, "position").drop("position", "n")


def read_visits(visited: DataFrame) -> DataFrame:
    """Parse each visit or page once: stop flags and page elements; the html is dropped."""
    kept = [c for c in visited.columns if c != "html"]
    parsed = visited.select(
        *kept,
        C.is_cutoff("fetched_at").alias("cutoff"),
        C.is_rate_limited("html").alias("rate_limited"),
        page_elements("html", "url").alias("page"),
    )
    return parsed.select(
        *kept, "cutoff", "rate_limited",
        F.col("page.links").alias("links"),
        F.col("page.images").alias("images"),
        F.col("page.video_src").alias("video_src"),
    ).withColumn("all_urls", space_joined(links_before_first_missing(F.col("links"))))


def run_stops(flags: DataFrame) -> DataFrame:
    """Per run: the lowest seq with a stop flag and why (cutoff wins a tie)."""
    hit = F.col("cutoff") | F.col("rate_limited")
    first = F.min(F.when(hit, F.struct(F.col("seq"), F.col("cutoff"))))
    return (
        flags.groupBy("run_id")
        .agg(first.alias("s"))
        .select(
            "run_id",
            F.col("s.seq").alias("stop_seq"),
            F.when(F.col("s.cutoff"), F.lit("cutoff"))
            .when(F.col("s").isNotNull(), F.lit("rate_limit")).alias("stop_reason"),
        )
    )


def with_stops(read: DataFrame) -> DataFrame:
    """Add the run's stop and the ``processed`` flag to read visits."""
    stops = run_stops(read.select("run_id", "seq", "cutoff", "rate_limited"))
    return read.join(stops, "run_id", "left").withColumn(
        "processed", F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))
    )


def parsed_visits(full: DataFrame) -> DataFrame:
    """The reported view of parsed visits."""
    return full.select(
        "run_id", "seq", "page_id", "ad_id", "fetched_at", "cutoff", "rate_limited",
        "stop_seq", "stop_reason", "processed", "all_urls",
        F.size("images").cast("int").alias("n_images"),
        "video_src",
    )


def visit_links(full: DataFrame) -> DataFrame:
    """Every anchor of every visit, in document order, with its host."""
    return full.select(
        "run_id", "seq", F.posexplode("links").alias("p", "href")
    ).select(
        "run_id", "seq", (F.col("p") + 1).cast("int").alias("pos"), "href",
        C.url_host("href").alias("host"),
    )


def links_skip_missing(full: DataFrame) -> DataFrame:
    """Each visit's link list with anchors lacking href skipped."""
    return full.select(
        "run_id", "seq",
        space_joined(F.filter("links", lambda u: u.isNotNull())).alias("all_urls"),
    )


def run_months(runs: DataFrame) -> DataFrame:
    """Month folder of each run, from its run date."""
    return runs.select("run_id", C.month_folder("run_date").alias("month"))


def asset_manifest(full: DataFrame, runs: DataFrame, root: str = C.STORE_ROOT) -> DataFrame:
    """Every file each visited page asks for, with URL, kind, ordinal and target path."""
    base = full.join(run_months(runs), "run_id", "left")
    av = base.where(F.col("video_src").isNotNull()).select(
        "run_id", "seq", "page_id", "ad_id", "month",
        F.explode(F.array(F.lit("video"), F.lit("audio"))).alias("type"),
        F.lit(None).cast("int").alias("n"),
        F.col("video_src").alias("url"),
    )
    images = base.select(
        "run_id", "seq", "page_id", "ad_id", "month",
        F.lit("image").alias("type"),
        F.posexplode("images").alias("p", "url"),
    ).select(
        "run_id", "seq", "page_id", "ad_id", "month", "type",
        (F.col("p") + 1).cast("int").alias("n"), "url",
    )
    rows = av.unionByName(images)
    name = C.asset_file_name("ad_id", "type", "n")
    return rows.select(
        "run_id", "seq", "page_id", "ad_id", "type", "n", "url", "month",
        name.alias("file_name"),
        C.asset_path("type", "month", name, root).alias("path"),
    )


def screenshot_paths(full: DataFrame, runs: DataFrame, root: str = C.STORE_ROOT) -> DataFrame:
    """Expected screenshot path of every visit."""
    return full.join(run_months(runs), "run_id", "left").select(
        "run_id", "seq", "ad_id",
        C.asset_path(F.lit("screenshots"), "month",
                     C.asset_file_name("ad_id", F.lit("screenshots")), root).alias("expected_path"),
    )


def run_throughput(batches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per run with visits: first and last fetch, visits, span and visits per hour.

    Only fetch times are read, not the pages.
    """
    fetched = (
        snapshots.where(F.col("ad_id").isNotNull())
        .groupBy("run_id", "ad_id")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    full = batches.select("run_id", "ad_id").join(fetched, ["run_id", "ad_id"])
    span = F.expr("timestampdiff(MICROSECOND, first_fetch, last_fetch)") / F.lit(1e6)
    return (
        full.groupBy("run_id")
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            F.count("*").alias("n_visits"),
        )
        .withColumn("span_seconds", span.cast("double"))
        .withColumn(
            "visits_per_hour",
            F.when(F.col("span_seconds") != 0,
                   F.col("n_visits") * F.lit(3600.0) / F.col("span_seconds")),
        )
    )
