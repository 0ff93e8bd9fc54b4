"""Reports on the queue, the master list, the log and the runs.

All of them are aggregations that Spark partially aggregates on the map side
before the shuffle, so a hot advertiser page or ad costs one small partial
row per task rather than a hot reducer.  Joins are on ``ad_id`` after both
sides are reduced to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.operators.conform import conform_scrape_log, typed_queue
from adstash.operators.queue import collected_ids, latest_per_pair, pending_pairs


def _queue_pairs(queue_raw: DataFrame) -> DataFrame:
    return latest_per_pair(typed_queue(queue_raw))


def pending_by_page(queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Pending pairs per page with their newest and oldest queue dates."""
    return pending_pairs(queue_raw, catalog_raw).groupBy("page_id").agg(
        F.count("*").alias("n_pairs"),
        F.max("date").alias("newest_date"),
        F.min("date").alias("oldest_date"),
    )


def queue_backlog_by_date(queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Pending pairs and distinct ads per latest queue date."""
    return pending_pairs(queue_raw, catalog_raw).groupBy("date").agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("ad_id").alias("n_ads"),
    )


def collected_but_queued(queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Queue pairs whose ad is already collected, with its first import time."""
    per_ad = (
        catalog_raw.where(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(
            F.max(F.col("import_time").isNotNull()).alias("collected"),
            F.min(C.parse_timestamp("import_time")).alias("first_import"),
        )
        .where("collected")
    )
    return _queue_pairs(queue_raw).join(per_ad, "ad_id").select(
        "ad_id", "page_id", F.col("date").alias("queued_date"), "first_import"
    )


def stale_queue_entries(queue_raw: DataFrame, master_raw: DataFrame) -> DataFrame:
    """Queue pairs of ads that the master list no longer holds."""
    master_ids = master_raw.select(F.col("id").alias("ad_id")).where("ad_id is not null").distinct()
    return (
        typed_queue(queue_raw)
        .where(F.col("ad_id").isNotNull())
        .join(master_ids, "ad_id", "left_anti")
        .groupBy("ad_id", "page_id")
        .agg(F.max("date").alias("date"), F.count("*").alias("n_rows"))
    )


def ads_under_many_pages(master_raw: DataFrame, queue_raw: DataFrame) -> DataFrame:
    """Ads listed under two or more pages across the master list and the queue."""
    pairs = (
        master_raw.select(F.col("id").alias("ad_id"), "page_id", F.lit(True).alias("m"),
                          F.lit(False).alias("q"))
        .unionByName(queue_raw.select("ad_id", "page_id", F.lit(False).alias("m"),
                                      F.lit(True).alias("q")))
        .where(F.col("ad_id").isNotNull() & F.col("page_id").isNotNull())
        .groupBy("ad_id", "page_id")
        .agg(F.max("m").alias("m"), F.max("q").alias("q"))
    )
    return (
        pairs.groupBy("ad_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.sort_array(F.collect_list("page_id")).alias("pages"),
            F.max("m").alias("in_master"),
            F.max("q").alias("in_queue"),
        )
        .where(F.col("n_pages") >= 2)
    )


def page_collection_coverage(master_raw: DataFrame, queue_raw: DataFrame,
                             catalog_raw: DataFrame) -> DataFrame:
    """Per master page: ads collected, queued, or neither, and the collected share."""
    pages = master_raw.select("page_id").where("page_id is not null").distinct()
    ads = (
        master_raw.select("page_id", F.col("id").alias("ad_id"))
        .where("page_id is not null and ad_id is not null")
        .distinct()
    )
    queued = queue_raw.select("ad_id").where("ad_id is not null").distinct() \
        .withColumn("queued", F.lit(True))
    flagged = (
        ads.join(collected_ids(catalog_raw).withColumn("collected", F.lit(True)), "ad_id", "left")
        .join(queued, "ad_id", "left")
    )
    counts = flagged.groupBy("page_id").agg(
        F.count("*").alias("n_ads"),
        F.count_if(F.coalesce("collected", F.lit(False))).alias("n_collected"),
        F.count_if(F.col("collected").isNull() & F.coalesce("queued", F.lit(False))).alias("n_queued"),
    )
    return (
        pages.join(counts, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("n_ads", F.lit(0)).alias("n_ads"),
            F.coalesce("n_collected", F.lit(0)).alias("n_collected"),
            F.coalesce("n_queued", F.lit(0)).alias("n_queued"),
        )
        .withColumn("n_neither", F.col("n_ads") - F.col("n_collected") - F.col("n_queued"))
        .withColumn("share_collected",
                    F.try_divide(F.col("n_collected").cast("double"), F.col("n_ads")))
    )


def collection_latency(master_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Creation date, first collection time and the days between, per collected ad."""
    created = (
        master_raw.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("ad_id"))
        .agg(F.min(C.parse_date("ad_creation_date")).alias("created"))
    )
    first = (
        catalog_raw.select("ad_id", C.parse_timestamp("import_time").alias("t"))
        .where(F.col("ad_id").isNotNull() & F.col("t").isNotNull())
        .groupBy("ad_id")
        .agg(F.min("t").alias("first_import"))
    )
    return created.join(first, "ad_id").select(
        "ad_id", "created", "first_import",
        F.datediff(F.to_date("first_import"), F.col("created")).cast("int").alias("latency_days"),
    )


def retry_backlog(log_raw: DataFrame, queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Ads reported as having no media, with counts, times and current state."""
    msgs = (
        conform_scrape_log(log_raw)
        .where(F.col("kind") == "no_media")
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )
    queued = queue_raw.select("ad_id").where("ad_id is not null").distinct() \
        .withColumn("queued", F.lit(True))
    collected = collected_ids(catalog_raw).withColumn("collected", F.lit(True))
    return (
        msgs.join(queued, "ad_id", "left")
        .join(collected, "ad_id", "left")
        .select(
            "ad_id", "n_messages", "first_time", "last_time",
            F.coalesce("queued", F.lit(False)).alias("queued"),
            F.coalesce("collected", F.lit(False)).alias("collected"),
        )
    )


def log_message_summary(log_raw: DataFrame) -> DataFrame:
    """Messages per day and kind, with distinct ads for no-media reports."""
    return (
        conform_scrape_log(log_raw)
        .groupBy(F.to_date("msg_time").alias("day"), "kind")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct(F.when(F.col("kind") == "no_media", F.col("ad_id"))).alias("n_ads"),
        )
    )


def worker_overlap(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Ads placed in the batches of two or more runs; ``same_day`` when two share a date."""
    per_run = (
        batches.where(F.col("ad_id").isNotNull())
        .select("ad_id", "run_id")
        .distinct()
        .join(runs.select("run_id", "run_date"), "run_id", "left")
    )
    return (
        per_run.groupBy("ad_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.sort_array(F.collect_list("run_id")).alias("runs"),
            (F.count("run_date") > F.count_distinct("run_date")).alias("same_day"),
        )
        .where(F.col("n_runs") >= 2)
    )


def queue_changes(queue_raw: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Pairs the refresh adds, removes or re-dates; ids compare null-safely."""
    old = _queue_pairs(queue_raw).select(
        "ad_id", "page_id", F.col("date").alias("old_date"), F.lit(True).alias("in_old"))
    new = refreshed.select(
        F.col("ad_id").alias("n_ad_id"), F.col("page_id").alias("n_page_id"),
        F.col("date").alias("new_date"), F.lit(True).alias("in_new"))
    joined = old.join(
        new,
        old["ad_id"].eqNullSafe(new["n_ad_id"]) & old["page_id"].eqNullSafe(new["n_page_id"]),
        "full_outer",
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_date").eqNullSafe(F.col("new_date")), F.lit("redated"))
    )
    return (
        joined.select(
            F.when(F.col("in_old"), F.col("ad_id")).otherwise(F.col("n_ad_id")).alias("ad_id"),
            F.when(F.col("in_old"), F.col("page_id")).otherwise(F.col("n_page_id")).alias("page_id"),
            change.alias("change"),
            "old_date",
            "new_date",
        )
        .where(F.col("change").isNotNull())
    )
