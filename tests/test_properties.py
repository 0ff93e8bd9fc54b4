"""Properties of the queue jobs over generated inputs, and plan shape checks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adstash.operators import queue, store
from adstash.plans import collection_jobs
from adstash.sources.tables import SCHEMAS, read_table

ids = st.sampled_from(["1", "2", "3", "10", "9007199254740993", "9007199254740992", None])
pages = st.sampled_from(["p1", "p2", None])
dates = st.sampled_from(["2023-07-01", "2023-07-02", "2023-02-30", "bad", None])
times = st.sampled_from(["2023-07-01 10:00:00", "", None])

queue_rows = st.lists(st.tuples(pages, ids, dates), max_size=12)
master_rows = st.lists(st.tuples(ids, pages), max_size=8)
catalog_rows = st.lists(st.tuples(ids, times), max_size=8)

RUN_DATE = dt.date(2023, 8, 1)


def frames(spark, q, m, c):
    qdf = spark.createDataFrame(q, SCHEMAS["ad_queue"])
    mdf = spark.createDataFrame([(i, p, "n", "2023-06-01", dt.datetime(2023, 6, 1)) for i, p in m],
                                SCHEMAS["master_ads"])
    cdf = spark.createDataFrame([("f", "image", "u", "1", "0", "1x1", "", "", "p", a, "", t, "c") for a, t in c],
                                SCHEMAS["media_catalog"])
    return qdf, mdf, cdf


def as_text(df):
    return df.select("page_id", "ad_id", F.col("date").cast("string").alias("date"))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(q=queue_rows, m=master_rows, c=catalog_rows)
def test_refresh_laws(spark, q, m, c):
    qdf, mdf, cdf = frames(spark, q, m, c)
    out = queue.refresh_queue(qdf, mdf, cdf, RUN_DATE)
    rows = out.collect()
    collected = {a for a, t in c if a is not None and t is not None}
    # No output ad is collected; pairs are unique; master pairs not collected carry the run date.
    assert not {r.ad_id for r in rows} & collected
    assert len({(r.ad_id, r.page_id) for r in rows}) == len(rows)
    dated = {(r.page_id, r.ad_id): r.date for r in rows}
    for i, p in m:
        if i not in collected:
            assert dated[(p, i)] == RUN_DATE
    # Refreshing the refreshed queue again changes nothing.
    again = queue.refresh_queue(as_text(out), mdf, cdf, RUN_DATE).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)
    # The result does not depend on how the inputs are partitioned.
    spread = queue.refresh_queue(qdf.repartition(5), mdf.repartition(3), cdf.repartition(4), RUN_DATE)
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, rows), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(q=queue_rows, c=catalog_rows, size=st.integers(1, 4), workers=st.integers(1, 3))
def test_shards_partition_the_ranking(spark, q, c, size, workers):
    qdf, _, cdf = frames(spark, q, [], c)
    ranked = queue.next_batch(qdf, cdf, size * workers, 0).collect()
    shards = queue.shard_batches(qdf, cdf, size, workers).collect()
    assert len(shards) == len(ranked)
    assert len({(r.page_id, r.ad_id) for r in shards}) == len(shards)
    by_rank = {r.seq: (r.page_id, r.ad_id, r.date) for r in ranked}
    for r in shards:
        assert by_rank[r.shard * size + r.seq] == (r.page_id, r.ad_id, r.date)
        assert 1 <= r.seq <= size


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_exchange_carries_file_content(spark, sf001):
    files = read_table(spark, sf001, "media_files")
    paths = files.select("path").where("path like '%/image/%'")
    df = store.measure_files(store.files_at(files, paths)).groupBy("kind", "month").agg({"size": "sum"})
    df.count()
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    sections = text.split("\n\n")
    exchanges = [s for s in sections if s.lstrip().startswith("(") and ") Exchange" in s.split("\n")[0]]
    assert exchanges
    for section in exchanges:
        inputs = [line for line in section.splitlines() if line.startswith("Input")]
        assert inputs and all("content" not in line for line in inputs)
    assert "content" in text


def test_every_batch_row_ends_in_one_state(spark, sf001):
    rows = {(r.run_id, r.seq) for r in collection_jobs.process_batch(spark, sf001).collect()}
    no_media = {(r.run_id, r.seq) for r in collection_jobs.batch_messages(spark, sf001).collect()
                if r.message.endswith("did not have any media")}
    left = {(r.run_id, r.seq) for r in collection_jobs.resume_stopped_runs(spark, sf001).collect()}
    batch = {(r.run_id, r.seq) for r in spark.read.parquet(f"{sf001}/run_batches.parquet").collect()}
    assert not rows & no_media and not rows & left and not no_media & left
    assert rows | no_media | left == batch
