"""Collection jobs: from landed pages and files to catalog rows, log rows and queue.

Parsed visits feed the manifest, the catalog rows, the messages and the
queue, so jobs that use them more than once materialize them first (a
parquet scratch table in the session's shared checkpoint folder): each page
is parsed once, and the lineage behind later steps is cut.  The writing job
removes its scratch tables once its outputs are written; the query functions
keep theirs, since the DataFrames they return read them.

:func:`run_collection` is the whole job with its writes, in the order that
keeps a failure safe: catalog rows, then log rows, then the new queue.
Each run's outputs go to their own ``run_id=<id>`` folders and a rerun
replaces them, so rerunning never doubles rows.  A failed write raises
before the queue is touched.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.functions.columns import asset_path
from adstash.operators import collection, store, visits
from adstash.operators.conform import export_catalog_text as to_text
from adstash.sources import workspace
from adstash.sources.catalog import RUN_TEXT_SCHEMA
from adstash.sources.collected import keep_collected
from adstash.sources.tables import read_table


class Landed(NamedTuple):
    """What collection reads: the runs, their batches and the pages that landed for them.

    ``media`` names the media store's folder, whose files are then opened by
    path; without it they come from the ``media_files`` table.
    """

    runs: DataFrame
    batches: DataFrame
    pages: DataFrame
    media: str | None = None


def landed(spark: SparkSession, root: str) -> Landed:
    """All runs of the tables folder."""
    return Landed(
        read_table(spark, root, "scrape_runs"), read_table(spark, root, "run_batches"),
        visits.positioned(read_table(spark, root, "ad_snapshots")),
    )


def landed_day(spark: SparkSession, root: str, day: dt.date) -> Landed:
    """The runs of one day, as the tables folder lists them.  A day has few runs, so their ids are broadcast."""
    source = landed(spark, root)
    runs = source.runs.where(F.col("run_date") == F.lit(day))
    of_day = lambda df: df.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")
    return Landed(runs, of_day(source.batches), of_day(source.pages))


def landed_runs(spark: SparkSession, root: str, store_root: str, run_ids: list[int]) -> Landed:
    """Several runs of the tables folder, with the batches that were stored for them or else the folder's."""
    from adstash.plans.queue_jobs import read_stored_batches

    source = Landed(*(df.where(F.col("run_id").isin(run_ids)) for df in landed(spark, root)[:3]))
    stored, batches = read_stored_batches(spark, store_root, run_ids)
    if batches is None:
        return source
    others = source.batches.where(~F.col("run_id").isin(stored))
    return source._replace(batches=others.unionByName(batches))


def landed_run(spark: SparkSession, root: str, store_root: str, run_id: int, run_date: dt.date | None) -> Landed:
    """One run, with the batch that was stored for it.

    The tables folder serves what the store lacks: the batch, and without
    ``run_date`` the date of the run.
    """
    from adstash.plans.queue_jobs import read_stored_batch

    tables = Landed(*(df.where(F.col("run_id") == run_id) for df in landed(spark, root)[:3]))
    runs, batch = tables.runs, read_stored_batch(spark, store_root, run_id)
    if run_date is not None:
        runs = spark.range(1).select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(run_date).alias("run_date"))
    if batch is None:
        return tables._replace(runs=runs)
    return tables._replace(runs=runs, batches=batch.withColumn("run_id", F.lit(run_id).cast("bigint")))


def _full(spark: SparkSession, root: str, scratch: workspace.Scratch, source: Landed | None = None) -> DataFrame:
    """Parsed visits with their runs' stops.

    The parsed pages (no html) are written once as a scratch table, and the
    stops are computed from that copy: each page is read and parsed a
    single time however many later steps read them.
    """
    source = source or landed(spark, root)
    read = visits.read_visits(visits.visits(source.batches, source.pages, scratch))
    return visits.with_stops(scratch.table(read, "parsed_visits"))


def _measured(spark: SparkSession, root: str, manifest: DataFrame, scratch: workspace.Scratch, hashed: bool = True,
              media: str | None = None) -> DataFrame:
    """Measurements of the stored files that the pages ask for; ``hashed=False`` leaves out their checksums."""
    if media:
        path = asset_path("type", "month", "file_name", media).alias("path")
        paths = scratch.table(manifest.select(path).where("path is not null").distinct(), "wanted_paths")
        return scratch.table(store.measure_paths(paths, media, hashed), "measured_files")
    files = read_table(spark, root, "media_files")
    paths = scratch.table(collection.wanted_paths(files, manifest), "wanted_paths")
    measured = store.measure_files(store.files_at(files, paths))
    if not hashed:
        measured = measured.withColumn("checksum", F.lit(None).cast("string"))
    return scratch.table(measured, "measured_files")


def _rows(spark: SparkSession, root: str, full: DataFrame, scratch: workspace.Scratch,
          partial: bool = False, measurements: DataFrame | None = None,
          source: Landed | None = None, hashed: bool = True) -> DataFrame:
    """Catalog rows; without ``measurements`` only the files that the pages ask for are measured."""
    source = source or landed(spark, root)
    manifest = visits.asset_manifest(full, source.runs)
    if measurements is None:
        measurements = _measured(spark, root, manifest, scratch, hashed, source.media)
    return collection.catalog_rows(full, manifest, collection.measured_by_key(measurements), partial)


class Results(NamedTuple):
    """What collected runs yield: their visits, and the catalog rows of these."""

    visits: DataFrame
    rows: DataFrame

    def of_runs(self, run_ids: list[int]) -> Results:
        return Results(*(df.where(F.col("run_id").isin(run_ids)) for df in self))


#: What the log rows, the runs' stops and the queue need of a visit.
VISIT_COLUMNS = ["run_id", "seq", "ad_id", "fetched_at", "processed", "stop_seq", "stop_reason"]


def collect_results(spark: SparkSession, root: str, scratch: workspace.Scratch) -> Results:
    """Read the pages and files of all runs of the tables folder once; later steps take single runs from it."""
    full = _full(spark, root, scratch)
    return Results(scratch.table(full.select(*VISIT_COLUMNS), "visits_by_run", by="run_id"),
                   scratch.table(_rows(spark, root, full, scratch), "catalog_rows_by_run", by="run_id"))


def _kept(spark: SparkSession) -> workspace.Scratch:
    """Scratch tables that a returned DataFrame reads, so they are never released."""
    return workspace.Scratch(spark)


def parsed_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with its stop flags, run stop, processed flag, links and media counts."""
    return visits.parsed_visits(_full(spark, root, _kept(spark)))


def visit_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of every visited page, with resolved link and host."""
    return visits.visit_links(_full(spark, root, _kept(spark)))


def collect_links_skip_missing(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's links with anchors lacking href skipped."""
    return visits.links_skip_missing(_full(spark, root, _kept(spark)))


def asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every media file each visited page asks for."""
    return visits.asset_manifest(_full(spark, root, _kept(spark)), read_table(spark, root, "scrape_runs"))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per run: fetch span, visits and visits per hour."""
    return visits.run_throughput(read_table(spark, root, "run_batches"), read_table(spark, root, "ad_snapshots"))


def missing_screenshots(spark: SparkSession, root: str) -> DataFrame:
    """Visits whose screenshot file did not land."""
    expected = visits.screenshot_paths(_full(spark, root, _kept(spark)), read_table(spark, root, "scrape_runs"))
    return store.missing_screenshots(expected, read_table(spark, root, "media_files"))


def process_batch(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of every run's processed visits (all-or-nothing images)."""
    kept = _kept(spark)
    return _rows(spark, root, _full(spark, root, kept), kept)


def process_batch_partial_images(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows, keeping each good image even when others fail."""
    kept = _kept(spark)
    return _rows(spark, root, _full(spark, root, kept), kept, partial=True)


def batch_messages(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of the runs: no-media ads and rate-limit stops."""
    kept = _kept(spark)
    full = _full(spark, root, kept)
    return collection.batch_messages(full, _rows(spark, root, full, kept, hashed=False))


def remaining_queue(spark: SparkSession, root: str) -> DataFrame:
    """The queue after removing every processed ad."""
    return collection.remaining_queue(read_table(spark, root, "ad_queue"), _full(spark, root, _kept(spark)))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: batch size, visits, processed, with and without media, still queued."""
    kept = _kept(spark)
    full = _full(spark, root, kept)
    return collection.run_summary(read_table(spark, root, "scrape_runs"),
                                  read_table(spark, root, "run_batches"), full,
                                  _rows(spark, root, full, kept, hashed=False))


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows left unprocessed, with the reason."""
    return collection.resume_stopped_runs(read_table(spark, root, "run_batches"), _full(spark, root, _kept(spark)))


def failed_media_requests(spark: SparkSession, root: str) -> DataFrame:
    """Images and videos to download again, with the reason why each is listed."""
    kept = _kept(spark)
    full = _full(spark, root, kept)
    manifest = visits.asset_manifest(full, read_table(spark, root, "scrape_runs"))
    return collection.failed_requests(full, manifest, _measured(spark, root, manifest, kept, hashed=False))


def run_failed_media_requests(spark: SparkSession, tables_root: str, target: str) -> str:
    """Write the download list where the downloader reads it; returns the new folder."""
    return workspace.write_attempt(failed_media_requests(spark, tables_root), target)


def export_catalog_text(spark: SparkSession, root: str) -> DataFrame:
    """The runs' catalog rows in the legacy all-text layout."""
    return to_text(process_batch(spark, root))


# ---------------------------------------------------------------- writes


#: Columns of the outputs of :func:`run_collection`, by folder name.
OUTPUT_SCHEMAS = {
    "catalog": collection.CATALOG_ROW_SCHEMA + ", attempt string",
    "catalog_text": RUN_TEXT_SCHEMA,
    "log": "run_id bigint, seq int, msg_time timestamp_ntz, message string, attempt string",
    "stops": "run_id bigint, stop_seq int, stop_reason string, attempt string",
    "processed": "run_id bigint, seq int, ad_id string, attempt string",
}


def read_run_outputs(spark: SparkSession, base: str) -> DataFrame:
    """One output of :func:`run_collection` (catalog, log, ...), newest attempt per run."""
    return workspace.read_keyed_latest(spark, base, "run_id", OUTPUT_SCHEMAS[base.rstrip("/").rpartition("/")[2]])


def run_collection(spark: SparkSession, tables_root: str, store_root: str,
                   partial: bool = False, measurements: DataFrame | None = None,
                   run_id: int | None = None, step: str | list[str] | None = None,
                   run_date: dt.date | None = None, media: str | None = None,
                   run_ids: list[int] | None = None, results: Results | None = None) -> dict[str, str]:
    """Catalog, log and dequeue the landed pages of a run; returns the written paths.

    ``run_id`` names the run, whose stored batch is used; ``run_date`` fixes its
    month folder when the runs table does not list it yet.  Without ``run_id``
    the runs that the tables folder lists are collected: those of ``run_date``,
    or all.  ``run_ids`` names several listed runs, which are collected together
    from their stored batches.  ``results`` may hold what the runs to collect
    yield, from :func:`collect_results`; then no page or file is read.

    ``measurements`` may name the table the file-measuring stream keeps
    (``measure_media_files`` columns); then files measured as they landed
    are joined instead of reading the media store again.  ``media`` may name
    the media store's folder (``<media>/<kind>/<month>/<file>``); then only the
    files that the run's pages ask for are opened, by path.

    Outputs per run: ``catalog/run_id=<id>``, ``log/run_id=<id>`` (and the
    legacy text catalog ``catalog_text/run_id=<id>``); the run's stop and its
    processed visits are stored with them in ``stops`` and ``processed``.  Each write is a new attempt
    that replaces the run's earlier one for readers (``read_run_outputs``),
    so a rerun never doubles rows.  Then the remaining queue is published as
    a new complete version, named after ``step`` if given.  Other jobs may
    publish at the same time: the removal applies to whatever queue is newest
    then.  The collected ids are kept for later batches.  The run's scratch tables are removed at the end.
    """
    out = store_root.rstrip("/")
    scratch = workspace.Scratch(spark)
    try:
        if results is not None:
            return _write_results(spark, tables_root, out, results, step)
        if run_ids is not None:
            source = landed_runs(spark, tables_root, out, run_ids)
        elif run_id is not None:
            source = landed_run(spark, tables_root, out, run_id, run_date)
        elif run_date is not None:
            source = landed_day(spark, tables_root, run_date)
        else:
            source = landed(spark, tables_root)
        return _collect(spark, tables_root, out, partial, measurements, scratch, source._replace(media=media), step)
    finally:
        scratch.release()


def _collect(spark: SparkSession, tables_root: str, out: str, partial: bool, measurements: DataFrame | None,
             scratch: workspace.Scratch, source: Landed, step: str | list[str] | None) -> dict[str, str]:
    full = _full(spark, tables_root, scratch, source)
    rows = scratch.table(_rows(spark, tables_root, full, scratch, partial, measurements, source),
                         "catalog_rows")
    return _write_results(spark, tables_root, out, Results(full, rows), step)


def _write_results(spark: SparkSession, tables_root: str, out: str, results: Results,
                   step: str | list[str] | None) -> dict[str, str]:
    full, rows = results
    messages = collection.batch_messages(full, rows)
    stops = full.select("run_id", "stop_seq", "stop_reason").distinct()
    covered = full.select("run_id").distinct()
    workspace.write_keyed_attempt(rows, f"{out}/catalog", "run_id", covered)
    workspace.write_keyed_attempt(to_text(rows, keep=["run_id"]), f"{out}/catalog_text", "run_id", covered)
    workspace.write_keyed_attempt(messages, f"{out}/log", "run_id", covered)
    workspace.write_keyed_attempt(stops, f"{out}/stops", "run_id", covered)
    workspace.write_keyed_attempt(full.where("processed").select("run_id", "seq", "ad_id"),
                                  f"{out}/processed", "run_id", covered)
    from adstash.plans.queue_jobs import queue_of

    processed = full.where("processed").select("ad_id").distinct()

    def without_processed(newest: workspace.Version | None) -> tuple[DataFrame, DataFrame]:
        return collection.dequeue_ids(queue_of(spark, tables_root, newest), processed), processed

    version = workspace.publish_change(spark, f"{out}/ad_queue", without_processed, step)
    keep_collected(spark, tables_root, out)
    return {"catalog": f"{out}/catalog", "catalog_text": f"{out}/catalog_text",
            "log": f"{out}/log", "stops": f"{out}/stops", "processed": f"{out}/processed", "queue": version}


# ------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of the results that need no HTML parsing, used by
# the tests.

VISIT_FLAGS_SQL = """
WITH s AS (
  SELECT run_id, ad_id, fetched_at, html FROM ad_snapshots WHERE ad_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, ad_id ORDER BY fetched_at, html) = 1),
v AS (
  SELECT b.run_id, b.seq, b.page_id, b.ad_id, s.fetched_at,
         hour(s.fetched_at) = 21 AND minute(s.fetched_at) < 5 AS cutoff,
         coalesce(contains(s.html, 'too many requests'), false) AS rate_limited
  FROM run_batches b JOIN s ON s.run_id = b.run_id AND s.ad_id = b.ad_id),
st AS (
  SELECT run_id, seq AS stop_seq, CASE WHEN cutoff THEN 'cutoff' ELSE 'rate_limit' END AS stop_reason
  FROM v WHERE cutoff OR rate_limited
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1)
SELECT v.*, st.stop_seq, st.stop_reason,
       st.stop_seq IS NULL OR v.seq < st.stop_seq AS processed
FROM v LEFT JOIN st USING (run_id)
"""

REMAINING_QUEUE_SQL = f"""
SELECT page_id, ad_id,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(date AS DATE) END AS date
FROM ad_queue q
WHERE ad_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM ({VISIT_FLAGS_SQL}) v WHERE v.processed AND v.ad_id = q.ad_id)
"""

RESUME_STOPPED_RUNS_SQL = f"""
WITH st AS (SELECT DISTINCT run_id, stop_seq, stop_reason FROM ({VISIT_FLAGS_SQL})
            WHERE stop_seq IS NOT NULL),
v AS (SELECT run_id, seq FROM ({VISIT_FLAGS_SQL}))
SELECT b.run_id, b.seq, b.page_id, b.ad_id,
       CASE WHEN st.stop_seq IS NOT NULL AND b.seq >= st.stop_seq THEN st.stop_reason
            ELSE 'no_snapshot' END AS reason
FROM run_batches b LEFT JOIN st USING (run_id)
WHERE (st.stop_seq IS NOT NULL AND b.seq >= st.stop_seq)
   OR NOT EXISTS (SELECT 1 FROM v WHERE v.run_id = b.run_id AND v.seq = b.seq)
"""

RUN_THROUGHPUT_SQL = f"""
SELECT run_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS n_visits,
       date_diff('microsecond', min(fetched_at), max(fetched_at)) / 1e6 AS span_seconds,
       CASE WHEN max(fetched_at) > min(fetched_at)
            THEN count(*) * 3600.0 / (date_diff('microsecond', min(fetched_at), max(fetched_at)) / 1e6)
       END AS visits_per_hour
FROM ({VISIT_FLAGS_SQL}) GROUP BY run_id
"""

MISSING_SCREENSHOTS_SQL = f"""
SELECT v.run_id, v.seq, v.ad_id,
       'file:/srv/adstore/screenshots/' || strftime(r.run_date, 'm%m_%Y') || '/x_' || v.ad_id || '.png'
         AS expected_path
FROM ({VISIT_FLAGS_SQL}) v LEFT JOIN scrape_runs r USING (run_id)
WHERE NOT EXISTS (SELECT 1 FROM media_files f WHERE f.path =
  'file:/srv/adstore/screenshots/' || strftime(r.run_date, 'm%m_%Y') || '/x_' || v.ad_id || '.png')
"""
