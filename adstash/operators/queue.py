"""Work-queue operators: what is collected, what is pending, what comes next.

An ad counts as collected when any catalog row carries its id and a non-null
``import_time`` (an empty string counts too).  Ids are compared as exact
text.  Every "not collected" test is a ``left_anti`` join: a null id never
matches, so a queue row without an id stays queued, and the catalog side is
first reduced to distinct ids with a map-side partial aggregate, so the join
shuffles one row per collected ad, not one per file.

Ranking for batch selection is newest queue date first, then ``ad_id`` and
``page_id`` by character code, nulls last.  The first page is taken with
``TakeOrderedAndProject`` before any numbering, so the only single-partition
step handles at most one batch.  A later page is numbered range by range, so
no task gathers the rows before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstash.operators.conform import typed_queue
from adstash.sources.workspace import Scratch


def rank_order() -> list[F.Column]:
    """Newest date first, then ad_id and page_id by character code; nulls last."""
    return [
        F.col("date").desc_nulls_last(),
        F.col("ad_id").asc_nulls_last(),
        F.col("page_id").asc_nulls_last(),
    ]


def collected_ids(catalog_raw: DataFrame) -> DataFrame:
    """Distinct ``ad_id`` of catalog rows with a non-null raw ``import_time``."""
    return (
        catalog_raw.where(F.col("import_time").isNotNull() & F.col("ad_id").isNotNull())
        .select("ad_id")
        .distinct()
    )


def scrape_status(queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Every queue row with ``was_scraped`` 1 when its ad is collected, else null."""
    ids = collected_ids(catalog_raw).withColumn("was_scraped", F.lit(1))
    return typed_queue(queue_raw).join(ids, "ad_id", "left").select(
        "page_id", "ad_id", "date", "was_scraped"
    )


def drop_collected(df: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``ad_id`` is not collected (null ids stay)."""
    return df.join(collected_ids(catalog_raw), "ad_id", "left_anti")


def latest_per_pair(df: DataFrame, keep: str = "latest") -> DataFrame:
    """One row per ``(ad_id, page_id)`` with its latest (or first) non-null date."""
    agg = F.max("date") if keep == "latest" else F.min("date")
    return df.groupBy("ad_id", "page_id").agg(agg.alias("date"))


def pending_pairs(queue_raw: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Distinct queue pairs of ads not collected, with their latest queue date."""
    return latest_per_pair(drop_collected(typed_queue(queue_raw), catalog_raw)).select(
        "page_id", "ad_id", "date"
    )


def stamp_master(master_raw: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Master ads as queue candidates dated ``run_date``.

    Repeated master rows are left to the per-pair aggregate that follows,
    which collapses them map-side; a separate ``distinct`` here would cost
    a shuffle of the whole master list for nothing.
    """
    return master_raw.select(
        "page_id", F.col("id").alias("ad_id"), F.lit(str(run_date)).cast("date").alias("date")
    )


def refresh_queue(queue_raw: DataFrame, master_raw: DataFrame, catalog_raw: DataFrame,
                  run_date: dt.date | str, keep: str = "latest") -> DataFrame:
    """Rebuild the queue: add stamped master ads, drop collected ads, one row per pair.

    ``keep='latest'`` dates each pair by its newest candidate date (the
    stored behaviour, which re-dates every pending master ad to
    ``run_date``); ``keep='first'`` keeps its oldest date instead.
    """
    candidates = typed_queue(queue_raw).unionByName(stamp_master(master_raw, run_date))
    return latest_per_pair(drop_collected(candidates, catalog_raw), keep).select(
        "page_id", "ad_id", "date"
    )


def rank_page(pairs: DataFrame, size: int, offset: int = 0) -> DataFrame:
    """Rows ranked ``offset+1 .. offset+size`` with ``seq = rank - offset``."""
    if offset:
        return _later_page(pairs, size, offset)
    w = Window.orderBy(*rank_order())
    return pairs.orderBy(*rank_order()).limit(size).select(
        F.row_number().over(w).cast("int").alias("seq"), "page_id", "ad_id", "date"
    )


def _later_page(pairs: DataFrame, size: int, offset: int) -> DataFrame:
    """A page of the ranking without gathering what comes before it.

    The rows are divided into ranges of the ranking and written once.  The
    ranges' row counts tell which of them hold the page and at which rank each
    begins; only these are read again, each numbered in its own task.
    """
    spark = pairs.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    divided = pairs.repartitionByRange(n_ranges, *rank_order()).withColumn("range", F.spark_partition_id())
    ranges = Scratch(spark).table(divided, "ranking")
    starts, rank = [], 0
    for part, n in sorted(ranges.groupBy("range").count().collect()):
        if rank < offset + size and rank + n > offset:
            starts.append((part, rank))
        rank += n
    begins = F.broadcast(spark.createDataFrame(starts, "range int, before bigint"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*rank_order()))
    seq = F.col("before") + within - offset
    held = ranges.where(F.col("range").isin([part for part, _ in starts]))
    return (
        held.join(begins, "range").select(seq.cast("int").alias("seq"), "page_id", "ad_id", "date")
        .where(F.col("seq").between(1, size))
    )


def next_batch(queue_raw: DataFrame, catalog_raw: DataFrame, size: int = 20000,
               offset: int = 0) -> DataFrame:
    """The next ``size`` pending pairs to collect after skipping ``offset``."""
    return rank_page(pending_pairs(queue_raw, catalog_raw), size, offset)


def shard_batches(queue_raw: DataFrame, catalog_raw: DataFrame, size: int = 20000,
                  workers: int = 2) -> DataFrame:
    """Cut ranks ``1 .. size*workers`` into disjoint shards of ``size`` rows."""
    ranked = rank_page(pending_pairs(queue_raw, catalog_raw), size * workers, 0)
    shard = F.floor((F.col("seq") - 1) / size).cast("int")
    return ranked.select(
        shard.alias("shard"),
        (F.col("seq") - shard * size).cast("int").alias("seq"),
        "page_id", "ad_id", "date",
    )


def dequeue(queue: DataFrame, processed_ids: DataFrame) -> DataFrame:
    """Remove every queue row of the processed ads, under every page."""
    ids = processed_ids.select("ad_id").where(F.col("ad_id").isNotNull()).distinct()
    return queue.join(ids, "ad_id", "left_anti").select(*queue.columns)


def skip_on_disk(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Batch rows whose ad has no stored first image ``image/<month>/x_<id>_1.jpg``.

    A batch holds at most ``size`` rows, a bound fixed by the caller, so its
    ids are broadcast to filter the file listing where it is read; only the
    matching names travel, never the whole store listing.
    """
    from adstash.functions.columns import path_part

    first = (
        files.select(path_part("path", 3).alias("kind"), path_part("path", 1).alias("name"))
        .where((F.col("kind") == "image") & F.col("name").rlike(r"^x_.+_1\.jpg\z"))
        .select(F.regexp_extract("name", r"^x_(.+)_1\.jpg\z", 1).alias("ad_id"))
    )
    batch_ids = batch.select("ad_id").where(F.col("ad_id").isNotNull())
    on_disk = first.join(F.broadcast(batch_ids), "ad_id", "left_semi").distinct()
    return batch.join(on_disk, "ad_id", "left_anti").select("seq", "page_id", "ad_id", "date")
