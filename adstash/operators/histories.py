"""What happened to each ad over time, from all tables that mention it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.operators.conform import conform_media_catalog, conform_scrape_log, typed_queue

#: Events in the order in which they follow each other at the same second.
EVENTS = ["created", "listed", "queued", "visited", "no_media", "collected"]


def _event(rows: DataFrame, event: str, ad_id: str, at: str, run_id: str | None = None) -> DataFrame:
    run = F.col(run_id) if run_id else F.lit(None)
    return rows.select(F.col(ad_id).alias("ad_id"), F.lit(EVENTS.index(event)).alias("place"),
                       C.second_text(at).try_cast("timestamp_ntz").alias("at"), run.cast("bigint").alias("run_id"))


def ad_history(master: DataFrame, queue_raw: DataFrame, batches: DataFrame, pages: DataFrame,
               log_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """One row per ad, event, second and run, numbered by time.

    A visit is the earliest page of a run's ad, found without reading the pages.
    Every table is reduced to distinct events before the one shuffle by ad, so
    repeated rows cost and change nothing.
    """
    listed = master.groupBy("id").agg(F.min("pulled_at").alias("pulled_at"))
    queued = typed_queue(queue_raw).select("ad_id", "date").unionByName(batches.select("ad_id", "date"))
    in_batch = batches.select("run_id", "ad_id").distinct()
    visited = pages.groupBy("run_id", "ad_id").agg(F.min("fetched_at").alias("fetched_at")).join(in_batch, ["run_id", "ad_id"])
    log = conform_scrape_log(log_raw).where(F.col("kind") == "no_media")
    events = reduce(DataFrame.unionByName, [
        _event(master.select("id", C.parse_date("ad_creation_date").alias("created")), "created", "id", "created"),
        _event(listed, "listed", "id", "pulled_at"),
        _event(queued, "queued", "ad_id", "date"),
        _event(visited, "visited", "ad_id", "fetched_at", "run_id"),
        _event(log, "no_media", "ad_id", "msg_time"),
        _event(conform_media_catalog(catalog_raw), "collected", "ad_id", "import_time"),
    ])
    distinct = events.where(F.col("ad_id").isNotNull() & F.col("at").isNotNull()).distinct()
    step = F.row_number().over(Window.partitionBy("ad_id").orderBy("at", "place", "run_id"))
    names = F.array(*map(F.lit, EVENTS))
    return distinct.select("ad_id", step.alias("step"), F.get(names, F.col("place")).alias("event"), "at", "run_id")
