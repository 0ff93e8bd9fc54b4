"""Incremental versions of the queue refresh, the cataloging and the file measuring.

All three read a table as a file stream and keep their progress in a
streaming checkpoint, so a stopped job restarts where it left off.  Their
state lives in tables, not in a state store:

* every micro-batch writes its outputs under ``epoch=<batch id>`` exactly
  once: a replayed micro-batch finds its finished outputs and keeps them, so
  a replay never writes a row twice;
* each stream has a folder of its own in the store, for its progress and its
  tables; when its input is exhausted it publishes one new version of the
  queue, which starts from the newest one that any job published.

Each ``stream_*`` function taking ``(spark, tables_root)`` runs its stream
to the end of the available input (``availableNow``) in a new folder under
the checkpoint folder and returns the final result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.operators import collection, queue, store, visits
from adstash.operators.conform import export_catalog_text, typed_queue
from adstash.plans.queue_jobs import queue_of
from adstash.sources import workspace
from adstash.sources.catalog import latest_per_run
from adstash.sources.collected import collected_ads, keep_collected
from adstash.sources.tables import SCHEMAS, read_table, stream_table

RUN_DATE = dt.date(2024, 1, 1)
QUEUE_SCHEMA = "page_id string, ad_id string, date date"


def _run(stream: DataFrame, work: str, handler=None, sink_path: str | None = None) -> None:
    writer = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True)
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").start(sink_path)
    query.awaitTermination()


# ------------------------------------------------------------ queue refresh


def _last_epoch(spark: SparkSession, base: str, prefix: str) -> int:
    """The last micro-batch whose rows a published queue version holds, -1 before any."""
    steps = (v.step for v in workspace.finished_versions(spark, base))
    return max((int(s.removeprefix(prefix)) for s in steps if s.startswith(prefix)), default=-1)


def run_queue_stream(spark: SparkSession, tables_root: str, store_root: str,
                     run_date: dt.date = RUN_DATE, max_files: int | None = None) -> DataFrame:
    """Take in arriving master ads until the input is exhausted, then publish the queue once.

    A micro-batch only keeps its own distinct ads.  Afterwards those that no
    published version holds yet are folded into the newest queue.
    """
    work, base = f"{store_root.rstrip('/')}/queue_stream", f"{store_root.rstrip('/')}/ad_queue"

    def handle(batch: DataFrame, epoch: int) -> None:
        stamped = queue.latest_per_pair(queue.stamp_master(batch, run_date))
        workspace.write_once(stamped, f"{work}/arrived/epoch={int(epoch)}")

    since = max(workspace.list_versions(spark, base), default=0)
    _run(stream_table(spark, tables_root, "master_ads", max_files), work, handle)
    arrived, last = None, -1
    if workspace.path_exists(spark, f"{work}/arrived"):
        arrived = spark.read.schema(QUEUE_SCHEMA + ", epoch int").parquet(f"{work}/arrived").where(
            F.col("epoch") > _last_epoch(spark, base, "master-"))
        last = arrived.agg(F.max("epoch")).first()[0]

    def folded(newest: workspace.Version | None) -> tuple[DataFrame, None]:
        candidates = typed_queue(queue_of(spark, tables_root, newest))
        if arrived is not None:
            candidates = candidates.unionByName(arrived.drop("epoch"))
        pairs = queue.latest_per_pair(queue.drop_collected(candidates, collected_ads(spark, tables_root, store_root)))
        removed = workspace.removed_since(spark, base, since, "ad_id string")
        return queue.dequeue(pairs, removed).select("page_id", "ad_id", "date"), None

    if last is None or last < 0:  # nothing new arrived
        versions = workspace.finished_versions(spark, base)
        return folded(versions[-1] if versions else None)[0]
    return spark.read.schema(QUEUE_SCHEMA).parquet(workspace.publish_change(spark, base, folded, f"master-{last}"))


def stream_queue_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The queue after folding the whole master list in as a stream."""
    return run_queue_stream(spark, root, workspace.scratch_dir(spark, "queue_stream"))


# ------------------------------------------------------------ file measuring


def run_file_measuring(spark: SparkSession, tables_root: str, store_root: str,
                       max_files: int | None = None) -> DataFrame:
    """Measure stored files as they land; the file sink commits each batch once."""
    files = stream_table(spark, tables_root, "media_files", max_files)
    work = f"{store_root.rstrip('/')}/file_stream"
    out = f"{work}/measurements"
    _run(store.measure_files(files), work, sink_path=out)
    return spark.read.parquet(out).select(
        "path", "kind", "month", "file_name", "size", "checksum", "format", "width", "height",
        "duration")


def stream_file_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every stored file, produced by a stream."""
    return run_file_measuring(spark, root, workspace.scratch_dir(spark, "file_stream"))


# ------------------------------------------------------------ cataloging


MEASURED_SCHEMA = (
    "path string, kind string, month string, file_name string, size bigint, checksum string, "
    "format string, width int, height int, duration double, epoch int"
)


def _measured(spark: SparkSession, manifest: DataFrame, tables_root: str, work: str, epoch: int,
              scratch: workspace.Scratch) -> DataFrame:
    """Measurements of the files that the manifest asks for; each file is read in one micro-batch only."""
    files = read_table(spark, tables_root, "media_files")
    base = f"{work}/measured"
    wanted = collection.wanted_paths(files, manifest)
    if workspace.path_exists(spark, base):
        known = spark.read.schema(MEASURED_SCHEMA).parquet(base).where(F.col("epoch") != epoch)
        wanted = wanted.join(known, "path", "left_anti")
    new = store.files_at(files, scratch.table(wanted, "wanted_paths"))
    workspace.write_once(store.measure_files(new), f"{base}/epoch={epoch}")
    return spark.read.schema(MEASURED_SCHEMA).parquet(base).drop("epoch")


PARSED_SCHEMA = (
    "ad_id string, url string, fetched_at timestamp_ntz, position struct<file_path: string, row_index: bigint>, "
    "cutoff boolean, rate_limited boolean, links array<string>, images array<string>, video_src string, "
    "all_urls string, epoch int, run_id bigint"
)


def _parsed_pages(spark: SparkSession, landed: DataFrame, work: str, epoch: int) -> DataFrame:
    """What all pages landed so far hold; a page is parsed in the micro-batch that brings it and never again."""
    base = f"{work}/parsed"
    new = landed.where((F.col("epoch") == epoch) & F.col("ad_id").isNotNull()).drop("epoch")
    workspace.write_once(visits.read_visits(new), f"{base}/epoch={epoch}", ["run_id"])
    return spark.read.schema(PARSED_SCHEMA).parquet(base).where(F.col("epoch") <= epoch).drop("epoch")


def catalog_epoch(spark: SparkSession, snapshots_batch: DataFrame, epoch: int, work: str,
                  tables_root: str) -> None:
    """Catalog the runs touched by one micro-batch of landed pages.

    Landed pages are kept in ``snapshots/epoch=<n>`` and what they hold in
    ``parsed/epoch=<n>``, both by run: this is the stream's state for each
    run.  For each touched run, visits, stops and catalog rows are worked out
    again from the parsed pages, so a page that arrives late or out of order
    (even one that moves the run's stop earlier) leaves the same final rows
    as the batch job.  Earlier html is read again only where two pages of an
    ad landed at the very same time.  Outputs for those runs are written
    under ``epoch=<n>``, and readers take each run from the newest epoch
    that wrote it.
    """
    snaps = f"{work}/snapshots"
    workspace.write_once(snapshots_batch, f"{snaps}/epoch={epoch}", ["run_id"])
    # Both tables are partitioned by epoch and run, so reading the touched
    # runs' pages prunes folders (dynamic partition pruning on run_id).
    landed = visits.positioned(spark.read.schema(SCHEMAS["ad_snapshots"] + ", epoch int").parquet(snaps)) \
        .where(F.col("epoch") <= epoch)
    touched = landed.where(F.col("epoch") == epoch).select("run_id").distinct()
    runs = read_table(spark, tables_root, "scrape_runs")
    batches = read_table(spark, tables_root, "run_batches").join(touched, "run_id", "left_semi")
    pages = landed.drop("epoch").join(touched, "run_id", "left_semi")
    parsed = _parsed_pages(spark, landed, work, epoch).join(touched, "run_id", "left_semi")
    scratch = workspace.Scratch(spark)
    try:
        contents = parsed.drop("run_id", "ad_id", "fetched_at")
        full = visits.with_stops(scratch.table(visits.join_chosen(batches, pages, contents, scratch), "parsed_visits"))
        manifest = visits.asset_manifest(full, runs)
        keyed = collection.measured_by_key(_measured(spark, manifest, tables_root, work, epoch, scratch))
        rows = scratch.table(collection.catalog_rows(full, manifest, keyed), "catalog_rows")
        for name, df in (
            ("catalog", rows),
            ("catalog_text", export_catalog_text(rows, keep=["run_id"])),
            ("log", collection.batch_messages(full, rows)),
            ("stops", full.select("run_id", "stop_seq", "stop_reason").distinct()),
            ("processed", full.where("processed").select("run_id", "ad_id")),
        ):
            workspace.write_once(df, f"{work}/{name}/epoch={epoch}")
            workspace.write_once(touched, f"{work}/{name}_runs/epoch={epoch}")
    finally:
        scratch.release()


def run_catalog_stream(spark: SparkSession, tables_root: str, store_root: str,
                       max_files: int | None = None) -> DataFrame:
    """Catalog ads as their pages land, then publish the remaining queue once; returns the catalog rows."""
    work, base = f"{store_root.rstrip('/')}/catalog_stream", f"{store_root.rstrip('/')}/ad_queue"

    def handle(batch: DataFrame, epoch: int) -> None:
        catalog_epoch(spark, batch, int(epoch), work, tables_root)

    _run(stream_table(spark, tables_root, "ad_snapshots", max_files), work, handle)
    processed = latest_per_run(spark, f"{work}/processed", "run_id bigint, ad_id string, epoch int")
    if processed is None:
        return spark.createDataFrame([], collection.CATALOG_ROW_SCHEMA)
    last = spark.read.parquet(f"{work}/processed_runs").agg(F.max("epoch")).first()[0]
    if last is not None and last > _last_epoch(spark, base, "pages-"):
        ids = processed.select("ad_id").distinct()
        workspace.publish_change(
            spark, base, lambda newest: (collection.dequeue_ids(queue_of(spark, tables_root, newest), ids), ids), f"pages-{last}")
    keep_collected(spark, tables_root, store_root)
    rows = latest_per_run(spark, f"{work}/catalog", collection.CATALOG_ROW_SCHEMA + ", epoch int")
    return rows.select(*collection.CATALOG_ROW_COLUMNS)


def stream_media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of every run, produced by streaming the landed pages."""
    return run_catalog_stream(spark, root, workspace.scratch_dir(spark, "catalog_stream"))
