"""Streaming jobs end equal to their batch jobs, however the input is split or replayed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adstash.plans import collection_jobs, store_jobs
from adstash.sources.tables import SCHEMAS, read_table
from adstash.streaming import jobs
from tests.compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def split_copy(spark, src_root, dst_root, name, parts, order):
    """Copy the tables to ``dst_root``, writing ``name`` as ``parts`` files in ``order``."""
    for table in SCHEMAS:
        if table != name:
            read_table(spark, src_root, table).write.mode("overwrite").parquet(f"{dst_root}/{table}.parquet")
    df = read_table(spark, src_root, name).withColumn("_k", order)
    target = f"{dst_root}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    bounds = df.select(F.percentile_approx("_k", [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_k") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_k") <= edges[i + 1])
        chunk = df.where(cond).drop("_k").coalesce(1)
        chunk.write.mode("overwrite").parquet(f"{dst_root}/_parts/{i}")
        for f in os.listdir(f"{dst_root}/_parts/{i}"):
            if f.endswith(".parquet"):
                os.replace(f"{dst_root}/_parts/{i}/{f}", f"{target}/part-{i:04d}.parquet")
                t = 1_700_000_000 + i
                os.utime(f"{target}/part-{i:04d}.parquet", (t, t))
    return dst_root


def test_file_stream_equals_batch(spark, odd, scratch):
    root = split_copy(spark, odd, scratch + "/tables", "media_files", 3, F.xxhash64("path"))
    got = jobs.run_file_measuring(spark, root, scratch + "/store")
    assert rows(got) == rows(store_jobs.measure_media_files(spark, odd))
    again = jobs.run_file_measuring(spark, root, scratch + "/store")
    assert again.count() == got.count() == again.select("path").distinct().count()


def test_catalog_stream_equals_batch(spark, sf001, odd):
    for root in (sf001, odd):
        got = jobs.stream_media_catalog(spark, root)
        assert rows(got) == rows(collection_jobs.process_batch(spark, root))


def test_catalog_stream_out_of_order(spark, sf001, scratch):
    # Pages land newest first, so stops and re-fetches arrive after later rows.
    root = split_copy(spark, sf001, scratch + "/tables", "ad_snapshots", 5, -F.unix_micros(
        F.col("fetched_at").cast("timestamp")))
    got = jobs.run_catalog_stream(spark, root, scratch + "/store", max_files=1)
    # No file is measured in two micro-batches, and none that no page asks for.
    measured = [r.path for r in spark.read.parquet(f"{scratch}/store/catalog_stream/measured").collect()]
    wanted = {r.path for r in collection_jobs.asset_manifest(spark, sf001).collect()}
    assert len(measured) == len(set(measured)) > 0 and set(measured) <= wanted
    assert rows(got) == rows(collection_jobs.process_batch(spark, sf001))


def test_collection_from_streamed_measurements(spark, sf001, scratch):
    measured = jobs.run_file_measuring(spark, sf001, scratch + "/files")
    out = collection_jobs.run_collection(spark, sf001, scratch + "/store", measurements=measured)
    got = collection_jobs.read_run_outputs(spark, out["catalog"]).select(
        *collection_jobs.process_batch(spark, sf001).columns)
    assert rows(got) == rows(collection_jobs.process_batch(spark, sf001))
