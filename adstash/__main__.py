"""Command line for the jobs that write: ``python -m adstash <job> [options]``.

Each job reads the tables under ``--tables`` (``<name>.parquet`` each) and
writes under ``--store``.  Dates are always given; nothing reads the clock.

    refresh-queue  --run-date D            publish the refreshed queue as its next version
    next-batch     --run-id N [--size --offset]  store the next batch of run N
    shards         --first-run-id N [--size --workers]  store all shards at once
    daily-cycle    --run-date D --run-id N refresh, publish, then store the batch
    page-requests  --run-id N --run-date D --out P  write the request table of run N's stored batch
    collect        --run-id N [--run-date D] [--partial] [--media M]  catalog, log and dequeue run N's
                                           landed pages; without N, those of every run in the tables;
                                           with M, open the files of the media store in that folder
    conform        --table T --out P       typed rows plus a quarantine table
    current-catalog [--run-id N]           publish the deduplicated current catalog view;
                                           with N, upsert run N's collected rows into it
    media-layout   --out P                 store media partitioned by kind, month
    stream-queue | stream-catalog | stream-files   run a stream to the end of input
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from adstash.plans import collection_jobs, queue_jobs, reports, store_jobs
from adstash.streaming import jobs as streams


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="adstash")
    p.add_argument("job")
    p.add_argument("--tables", required=True)
    p.add_argument("--store")
    p.add_argument("--out")
    p.add_argument("--run-date", type=_date)
    p.add_argument("--run-id", type=int)
    p.add_argument("--first-run-id", type=int)
    p.add_argument("--size", type=int, default=queue_jobs.BATCH_SIZE)
    p.add_argument("--offset", type=int, default=0)
    p.add_argument("--workers", type=int, default=queue_jobs.WORKERS)
    p.add_argument("--table", default="media_catalog")
    p.add_argument("--partial", action="store_true")
    p.add_argument("--media")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"adstash-{a.job}").getOrCreate()
    t = a.tables
    if a.job == "refresh-queue":
        print(queue_jobs.run_refresh_queue(spark, t, a.store, a.run_date))
    elif a.job == "next-batch":
        queue_jobs.run_next_batch(spark, t, a.store, a.run_id, a.size, a.offset)
    elif a.job == "shards":
        print(queue_jobs.run_shards(spark, t, a.store, a.first_run_id, a.size, a.workers))
    elif a.job == "daily-cycle":
        queue_jobs.run_daily_cycle(spark, t, a.store, a.run_date, a.run_id, a.size)
    elif a.job == "page-requests":
        queue_jobs.run_page_requests(spark, a.store, a.run_id, a.run_date, a.out)
    elif a.job == "collect":
        print(collection_jobs.run_collection(spark, t, a.store, partial=a.partial, run_id=a.run_id, run_date=a.run_date,
                                             media=a.media))
    elif a.job == "conform":
        reports.run_conform(spark, t, a.out, a.table)
    elif a.job == "current-catalog":
        new_rows = None
        if a.run_id is not None:
            cataloged = collection_jobs.read_run_outputs(spark, f"{a.store.rstrip('/')}/catalog")
            new_rows = cataloged.where(cataloged["run_id"] == a.run_id)
        print(reports.run_current_catalog(spark, t, a.store, new_rows))
    elif a.job == "media-layout":
        store_jobs.store_media_layout(spark, t, a.out)
    elif a.job == "stream-queue":
        streams.run_queue_stream(spark, t, a.store, a.run_date or streams.RUN_DATE)
    elif a.job == "stream-catalog":
        streams.run_catalog_stream(spark, t, a.store)
    elif a.job == "stream-files":
        streams.run_file_measuring(spark, t, a.store)
    else:
        p.error(f"unknown job {a.job}")


if __name__ == "__main__":
    main()
