"""Reports over the queue, master list, log, runs and catalog.

Each function takes ``(spark, tables_root)`` and returns the report as a
DataFrame.  Reports that typed tables feed also have ``run_conform_*`` jobs
that write the typed rows and put rows that later jobs cannot use into a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstash.operators import catalog as cat
from adstash.operators import clusters, conform, histories, lookalikes, repair, reports
from adstash.sources import workspace
from adstash.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------ queue reports


def pending_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Pending pairs per page with newest and oldest queue dates."""
    return reports.pending_by_page(_t(spark, root, "ad_queue"), _t(spark, root, "media_catalog"))


def queue_backlog_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Pending pairs and distinct ads per queue date."""
    return reports.queue_backlog_by_date(_t(spark, root, "ad_queue"), _t(spark, root, "media_catalog"))


def collected_but_queued(spark: SparkSession, root: str) -> DataFrame:
    """Queue pairs of ads that are already collected."""
    return reports.collected_but_queued(_t(spark, root, "ad_queue"), _t(spark, root, "media_catalog"))


def stale_queue_entries(spark: SparkSession, root: str) -> DataFrame:
    """Queue pairs of ads no longer in the master list."""
    return reports.stale_queue_entries(_t(spark, root, "ad_queue"), _t(spark, root, "master_ads"))


def ads_under_many_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ads listed under more than one page in the master list or queue."""
    return reports.ads_under_many_pages(_t(spark, root, "master_ads"), _t(spark, root, "ad_queue"))


def page_collection_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per master page: ads collected, queued or neither."""
    return reports.page_collection_coverage(
        _t(spark, root, "master_ads"), _t(spark, root, "ad_queue"), _t(spark, root, "media_catalog"))


def collection_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from an ad's creation to its first collection."""
    return reports.collection_latency(_t(spark, root, "master_ads"), _t(spark, root, "media_catalog"))


def retry_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Ads reported as having no media, and whether they are queued or collected now."""
    return reports.retry_backlog(
        _t(spark, root, "scrape_log"), _t(spark, root, "ad_queue"), _t(spark, root, "media_catalog"))


def log_message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per day and kind."""
    return reports.log_message_summary(_t(spark, root, "scrape_log"))


def worker_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Ads placed in the batches of more than one run."""
    return reports.worker_overlap(_t(spark, root, "run_batches"), _t(spark, root, "scrape_runs"))


def approx_distinct_ads_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ads per master page."""
    return cat.approx_distinct_ads_per_page(_t(spark, root, "master_ads"))


# ------------------------------------------------------------ conforming


def conform_media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog rows with the collected flag and a validity flag."""
    return conform.conform_media_catalog(_t(spark, root, "media_catalog"))


def conform_scrape_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows: time, kind and the ad named by no-media messages."""
    return conform.conform_scrape_log(_t(spark, root, "scrape_log"))


def run_conform(spark: SparkSession, root: str, out: str, table: str) -> tuple[str, str]:
    """Write typed rows of ``table`` and quarantine the invalid ones.

    ``table`` is ``ad_queue``, ``media_catalog`` or ``scrape_log``; the raw
    table is read with its declared all-text schema.  The typed rows are
    materialized once (checkpoint) and split into the two outputs, each a
    new attempt folder; returns the two folders.
    """
    op = {"media_catalog": conform.conform_media_catalog,
          "scrape_log": conform.conform_scrape_log,
          "ad_queue": conform.conform_queue}[table]
    workspace.checkpoint_root(spark)
    typed = op(_t(spark, root, table)).checkpoint()
    return (workspace.write_attempt(typed.where("valid"), f"{out}/{table}_typed"),
            workspace.write_attempt(typed.where("not valid"), f"{out}/{table}_quarantine"))


# ------------------------------------------------------------ catalog reports


def duplicate_media_by_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Assets repeated across catalog rows with the same content hash."""
    return cat.duplicate_media(_t(spark, root, "media_catalog"), ["checksum"])


def duplicate_media_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Assets repeated across catalog rows with the same asset URL."""
    return cat.duplicate_media(_t(spark, root, "media_catalog"), ["url"])


def duplicate_media_by_checksum_and_url(spark: SparkSession, root: str) -> DataFrame:
    """Assets repeated with the same content hash and URL."""
    return cat.duplicate_media(_t(spark, root, "media_catalog"), ["checksum", "url"])


def catalog_storage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and ads per media type and collection month."""
    return cat.catalog_storage_by_month(_t(spark, root, "media_catalog"))


def image_dims_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Image rows and ads per width and height."""
    return cat.image_dims_histogram(_t(spark, root, "media_catalog"))


def repeated_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows stored more than once."""
    return cat.repeated_catalog_rows(_t(spark, root, "media_catalog"))


def rescraped_ads(spark: SparkSession, root: str) -> DataFrame:
    """Ads the catalog holds more than one collection of."""
    return cat.rescraped_ads(_t(spark, root, "media_catalog"))


def ad_media_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cataloged ad: collections, images, video, audio and time span."""
    return cat.ad_media_summary(_t(spark, root, "media_catalog"))


def catalog_links(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's stored link list, one row per link."""
    return cat.catalog_links(_t(spark, root, "media_catalog"))


def link_domains(spark: SparkSession, root: str) -> DataFrame:
    """Links, ads and pages per linked host."""
    return cat.link_domains(_t(spark, root, "media_catalog"))


def top_link_domains(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hosts reached by the most ads."""
    return cat.top_link_domains(_t(spark, root, "media_catalog"))


def approx_top_link_domains(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hosts with the most links."""
    return cat.approx_top_link_domains(_t(spark, root, "media_catalog"))


def approx_distinct_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct contents per type and collection month."""
    return cat.approx_distinct_checksums(_t(spark, root, "media_catalog"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate audio length quantiles per collection month."""
    return cat.approx_duration_quantiles(_t(spark, root, "media_catalog"))


def asset_reuse_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Per page: image files and the share reused by other ads."""
    return cat.asset_reuse_by_page(_t(spark, root, "media_catalog"))


def current_media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The latest catalog row per ad and file."""
    return cat.current_media_catalog(_t(spark, root, "media_catalog"))


def ad_media_dataset(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The media of master ads as analysis reads it, published as a new complete version.

    ``store`` defaults to a new folder under the checkpoint folder.
    """
    store = store or workspace.scratch_dir(spark, "dataset")
    master = _t(spark, root, "master_ads")
    scratch = workspace.Scratch(spark)
    try:
        dates = scratch.table(cat.creation_dates(master), "creation_dates")
        names = scratch.table(cat.latest_page_names(master), "page_names")
        dataset = cat.ad_media_dataset(current_media_catalog(spark, root), dates, names)
        return spark.read.parquet(workspace.publish_version(dataset, f"{store.rstrip('/')}/ad_media_dataset"))
    finally:
        scratch.release()


def shared_asset_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ads grouped into clusters that share content, directly or through other ads."""
    return clusters.shared_asset_clusters(_t(spark, root, "media_catalog"))


def near_duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Cataloged images that look the same although their bytes differ, in clusters."""
    return lookalikes.near_duplicate_images(_t(spark, root, "media_catalog"), _t(spark, root, "image_pixels"))


# ------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of the reports above, used by the tests.

_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_cast({c} AS TIMESTAMP) END"
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END"
_MONTH = "strftime({c}, 'm%m_%Y')"

TYPED_QUEUE_SQL = f"SELECT page_id, ad_id, {_DATE.format(c='date')} AS date FROM ad_queue"
COLLECTED_IDS_SQL = (
    "SELECT DISTINCT ad_id FROM media_catalog WHERE import_time IS NOT NULL AND ad_id IS NOT NULL"
)
PENDING_PAIRS_SQL = f"""
SELECT page_id, ad_id, max(date) AS date FROM ({TYPED_QUEUE_SQL}) q
WHERE NOT EXISTS (SELECT 1 FROM ({COLLECTED_IDS_SQL}) k WHERE k.ad_id = q.ad_id)
GROUP BY page_id, ad_id
"""

TYPED_CATALOG_SQL = f"""
SELECT file_name, type, url,
  CASE WHEN regexp_full_match(size, '[0-9]+') THEN try_cast(size AS BIGINT) END AS size,
  CASE WHEN regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?') THEN try_cast(duration AS DOUBLE) END AS duration,
  dims,
  CASE WHEN regexp_full_match(dims, '[0-9]+x[0-9]+')
        AND try_cast(split_part(dims, 'x', 2) AS INTEGER) IS NOT NULL
       THEN try_cast(split_part(dims, 'x', 1) AS INTEGER) END AS width,
  CASE WHEN regexp_full_match(dims, '[0-9]+x[0-9]+')
        AND try_cast(split_part(dims, 'x', 1) AS INTEGER) IS NOT NULL
       THEN try_cast(split_part(dims, 'x', 2) AS INTEGER) END AS height,
  text_content1, text_content2, page_id, ad_id, all_urls,
  {_TS.format(c='import_time')} AS import_time,
  import_time IS NOT NULL AS is_imported,
  checksum
FROM media_catalog
"""

CONFORM_MEDIA_CATALOG_SQL = f"""
SELECT *, coalesce(type IN ('video', 'audio', 'image'), false) AND ad_id IS NOT NULL
          AND size IS NOT NULL AS valid
FROM ({TYPED_CATALOG_SQL})
"""

_NO_MEDIA = (
    "message LIKE 'Ad %' AND message LIKE '% did not have any media' "
    "AND length(message) > length('Ad  did not have any media')"
)
_RATE_LIMIT = "'Got the message about being suspended for too many requests. Terminating...'"

CONFORM_SCRAPE_LOG_SQL = f"""
SELECT msg_time, message, kind, ad_id, msg_time IS NOT NULL AND kind <> 'other' AS valid FROM (
  SELECT {_TS.format(c='msg_time')} AS msg_time, message,
    CASE WHEN {_NO_MEDIA} THEN 'no_media' WHEN message = {_RATE_LIMIT} THEN 'rate_limit'
         ELSE 'other' END AS kind,
    CASE WHEN {_NO_MEDIA} THEN substr(message, 4, length(message) - 3 - 23) END AS ad_id
  FROM scrape_log)
"""

PENDING_BY_PAGE_SQL = f"""
SELECT page_id, count(*) AS n_pairs, max(date) AS newest_date, min(date) AS oldest_date
FROM ({PENDING_PAIRS_SQL}) GROUP BY page_id
"""

QUEUE_BACKLOG_BY_DATE_SQL = f"""
SELECT date, count(*) AS n_pairs, count(DISTINCT ad_id) AS n_ads
FROM ({PENDING_PAIRS_SQL}) GROUP BY date
"""

COLLECTED_BUT_QUEUED_SQL = f"""
WITH k AS (SELECT ad_id, min({_TS.format(c='import_time')}) AS first_import
           FROM media_catalog WHERE ad_id IN ({COLLECTED_IDS_SQL}) GROUP BY ad_id)
SELECT q.ad_id, q.page_id, max(q.date) AS queued_date, any_value(k.first_import) AS first_import
FROM ({TYPED_QUEUE_SQL}) q JOIN k ON k.ad_id = q.ad_id
GROUP BY q.ad_id, q.page_id
"""

STALE_QUEUE_ENTRIES_SQL = f"""
SELECT ad_id, page_id, max(date) AS date, count(*) AS n_rows
FROM ({TYPED_QUEUE_SQL}) q
WHERE ad_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM master_ads m WHERE m.id = q.ad_id)
GROUP BY ad_id, page_id
"""

ADS_UNDER_MANY_PAGES_SQL = """
WITH p AS (
  SELECT id AS ad_id, page_id, true AS m, false AS q FROM master_ads
  UNION ALL SELECT ad_id, page_id, false, true FROM ad_queue)
SELECT ad_id, count(DISTINCT page_id) AS n_pages,
       list_sort(list_distinct(list(page_id))) AS pages, bool_or(m) AS in_master, bool_or(q) AS in_queue
FROM p WHERE ad_id IS NOT NULL AND page_id IS NOT NULL
GROUP BY ad_id HAVING count(DISTINCT page_id) >= 2
"""

PAGE_COLLECTION_COVERAGE_SQL = f"""
WITH a AS (SELECT DISTINCT page_id, id AS ad_id FROM master_ads WHERE page_id IS NOT NULL),
f AS (SELECT a.page_id, a.ad_id,
        a.ad_id IN ({COLLECTED_IDS_SQL}) AS c,
        a.ad_id IN (SELECT ad_id FROM ad_queue WHERE ad_id IS NOT NULL) AS q
      FROM a)
SELECT page_id, count(ad_id) AS n_ads,
  count(*) FILTER (WHERE ad_id IS NOT NULL AND c) AS n_collected,
  count(*) FILTER (WHERE ad_id IS NOT NULL AND NOT c AND q) AS n_queued,
  count(ad_id) - count(*) FILTER (WHERE ad_id IS NOT NULL AND c)
    - count(*) FILTER (WHERE ad_id IS NOT NULL AND NOT c AND q) AS n_neither,
  CASE WHEN count(ad_id) > 0
       THEN (count(*) FILTER (WHERE ad_id IS NOT NULL AND c)) / count(ad_id) END AS share_collected
FROM f GROUP BY page_id
"""

COLLECTION_LATENCY_SQL = f"""
WITH c AS (SELECT id AS ad_id, min({_DATE.format(c='ad_creation_date')}) AS created
           FROM master_ads WHERE id IS NOT NULL GROUP BY id),
k AS (SELECT ad_id, min(t) AS first_import FROM (
        SELECT ad_id, {_TS.format(c='import_time')} AS t FROM media_catalog)
      WHERE ad_id IS NOT NULL AND t IS NOT NULL GROUP BY ad_id)
SELECT c.ad_id, created, first_import,
       CAST(date_diff('day', created, CAST(first_import AS DATE)) AS INTEGER) AS latency_days
FROM c JOIN k ON c.ad_id = k.ad_id
"""

RETRY_BACKLOG_SQL = f"""
WITH m AS (SELECT ad_id, count(*) AS n_messages, min(msg_time) AS first_time, max(msg_time) AS last_time
           FROM ({CONFORM_SCRAPE_LOG_SQL}) WHERE kind = 'no_media' GROUP BY ad_id)
SELECT m.*, m.ad_id IN (SELECT ad_id FROM ad_queue WHERE ad_id IS NOT NULL) AS queued,
       m.ad_id IN ({COLLECTED_IDS_SQL}) AS collected
FROM m
"""

LOG_MESSAGE_SUMMARY_SQL = f"""
SELECT CAST(msg_time AS DATE) AS day, kind, count(*) AS n_messages,
       count(DISTINCT CASE WHEN kind = 'no_media' THEN ad_id END) AS n_ads
FROM ({CONFORM_SCRAPE_LOG_SQL}) GROUP BY ALL
"""

WORKER_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT b.ad_id, b.run_id, s.run_date FROM run_batches b
           LEFT JOIN scrape_runs s ON s.run_id = b.run_id WHERE b.ad_id IS NOT NULL)
SELECT ad_id, count(*) AS n_runs, list_sort(list(run_id)) AS runs,
       count(run_date) > count(DISTINCT run_date) AS same_day
FROM r GROUP BY ad_id HAVING count(*) >= 2
"""

_DUP = """
SELECT type, {keys}, count(*) AS n_rows, count(DISTINCT ad_id) AS n_ads, min(file_name) AS first_file
FROM media_catalog WHERE {where} GROUP BY type, {keys} HAVING count(*) > 1
"""
DUPLICATE_MEDIA_BY_CHECKSUM_SQL = _DUP.format(keys="checksum", where="checksum <> ''")
DUPLICATE_MEDIA_BY_URL_SQL = _DUP.format(keys="url", where="url <> ''")
DUPLICATE_MEDIA_BY_CHECKSUM_AND_URL_SQL = _DUP.format(
    keys="checksum, url", where="checksum <> '' AND url <> ''")

CATALOG_STORAGE_BY_MONTH_SQL = f"""
SELECT type, {_MONTH.format(c='import_time')} AS month, count(*) AS n_rows,
       coalesce(sum(size), 0) AS total_bytes, count(DISTINCT ad_id) AS n_ads
FROM ({TYPED_CATALOG_SQL}) GROUP BY ALL
"""

IMAGE_DIMS_HISTOGRAM_SQL = f"""
SELECT width, height, count(*) AS n_rows, count(DISTINCT ad_id) AS n_ads,
  CASE WHEN width > height THEN 'landscape' WHEN width < height THEN 'portrait' ELSE 'square' END
    AS orientation
FROM ({TYPED_CATALOG_SQL}) WHERE type = 'image' AND width IS NOT NULL AND height IS NOT NULL
GROUP BY width, height
"""

REPEATED_CATALOG_ROWS_SQL = """
SELECT *, count(*) AS copies FROM media_catalog GROUP BY ALL HAVING count(*) > 1
"""

RESCRAPED_ADS_SQL = f"""
WITH t AS (SELECT ad_id, count(DISTINCT import_time) AS n_collections,
                  min({_TS.format(c='import_time')}) AS first_import,
                  max({_TS.format(c='import_time')}) AS last_import
           FROM media_catalog WHERE ad_id IS NOT NULL AND import_time <> '' GROUP BY ad_id
           HAVING count(DISTINCT import_time) >= 2),
p AS (SELECT ad_id, list_sort(list(DISTINCT page_id)) AS pages FROM media_catalog
      WHERE ad_id IS NOT NULL AND page_id IS NOT NULL GROUP BY ad_id)
SELECT t.*, coalesce(p.pages, []) AS pages FROM t LEFT JOIN p USING (ad_id)
"""

AD_MEDIA_SUMMARY_SQL = f"""
SELECT ad_id, count(DISTINCT import_time) AS n_collections,
  count(DISTINCT CASE WHEN type = 'image' THEN file_name END) AS n_image_files,
  coalesce(bool_or(type = 'video'), false) AS has_video,
  max(CASE WHEN type = 'audio' THEN duration END) AS audio_duration,
  min(import_time) AS first_import, max(import_time) AS last_import,
  count(DISTINCT page_id) AS n_pages
FROM ({TYPED_CATALOG_SQL}) WHERE ad_id IS NOT NULL GROUP BY ad_id
"""

CATALOG_LINKS_SQL = """
WITH c AS (SELECT DISTINCT ad_id, page_id, import_time, all_urls FROM media_catalog
           WHERE all_urls IS NOT NULL AND all_urls <> ''),
e AS (SELECT ad_id, page_id, import_time,
             list_filter(string_split(all_urls, ' '), lambda x: x <> '') AS urls FROM c)
SELECT ad_id, page_id, import_time, CAST(i AS INTEGER) AS pos, urls[i] AS url
FROM e, range(1, len(urls) + 1) r(i)
"""

_HOST = """
CASE WHEN regexp_matches(lower(url), '^https?://') THEN nullif(lower(
  CASE WHEN contains(hostinfo, '[') THEN regexp_extract(hostinfo, '\\[([^\\]]*)', 1)
       ELSE split_part(hostinfo, ':', 1) END), '') END
"""

LINK_HOSTS_SQL = f"""
SELECT ad_id, page_id, {_HOST} AS host FROM (
  SELECT ad_id, page_id, url,
    regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '^.*@', '')
      AS hostinfo
  FROM ({CATALOG_LINKS_SQL}))
"""

LINK_DOMAINS_SQL = f"""
SELECT host, count(*) AS n_links, count(DISTINCT ad_id) AS n_ads, count(DISTINCT page_id) AS n_pages
FROM ({LINK_HOSTS_SQL}) WHERE host IS NOT NULL GROUP BY host
"""

TOP_LINK_DOMAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ads DESC, n_links DESC, host) AS INTEGER) AS rank,
       host, n_ads, n_links
FROM ({LINK_DOMAINS_SQL}) QUALIFY rank <= 20
"""

ASSET_REUSE_BY_PAGE_SQL = """
WITH f AS (SELECT DISTINCT page_id, ad_id, file_name, checksum FROM media_catalog
           WHERE type = 'image' AND page_id IS NOT NULL AND ad_id IS NOT NULL AND checksum <> ''),
s AS (SELECT checksum FROM f GROUP BY checksum HAVING count(DISTINCT ad_id) > 1)
SELECT page_id, count(*) AS n_images,
       count(*) FILTER (WHERE checksum IN (SELECT checksum FROM s)) AS n_reused,
       (count(*) FILTER (WHERE checksum IN (SELECT checksum FROM s))) / count(*) AS share_reused
FROM f GROUP BY page_id
"""

CURRENT_MEDIA_CATALOG_SQL = f"""
SELECT ad_id, type, file_name, page_id, url, size, duration, width, height, all_urls,
       import_time, checksum
FROM ({TYPED_CATALOG_SQL})
QUALIFY row_number() OVER (
  PARTITION BY ad_id, type, file_name
  ORDER BY import_time DESC NULLS LAST, checksum ASC NULLS FIRST, url ASC NULLS FIRST,
           page_id ASC NULLS FIRST, size ASC NULLS FIRST, duration ASC NULLS FIRST,
           width ASC NULLS FIRST, height ASC NULLS FIRST, all_urls ASC NULLS FIRST) = 1
"""

AD_MEDIA_DATASET_SQL = f"""
SELECT c.ad_id, c.type, c.file_name, c.page_id,
       (SELECT first(page_name ORDER BY pulled_at DESC, page_name) FROM master_ads n
        WHERE n.page_id = c.page_id AND page_name IS NOT NULL) AS page_name,
       (SELECT min(CASE WHEN regexp_full_match(ad_creation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        THEN try_cast(ad_creation_date AS DATE) END)
        FROM master_ads a WHERE a.id = c.ad_id) AS ad_creation_date,
       c.url, c.size, c.duration, c.width, c.height, c.all_urls, c.import_time, c.checksum
FROM ({CURRENT_MEDIA_CATALOG_SQL}) c
WHERE c.ad_id IN (SELECT id FROM master_ads)
"""


def ad_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ad from its creation to its collection, step by step."""
    names = ("master_ads", "ad_queue", "run_batches", "ad_snapshots", "scrape_log", "media_catalog")
    return histories.ad_history(*[_t(spark, root, name) for name in names])


AD_HISTORY_SQL = f"""
WITH e AS (
  SELECT id AS ad_id, 1 AS place, 'created' AS event, CAST({_DATE.format(c='ad_creation_date')} AS TIMESTAMP) AS at,
         CAST(NULL AS BIGINT) AS run_id FROM master_ads
  UNION SELECT id, 2, 'listed', date_trunc('second', min(pulled_at)), NULL FROM master_ads GROUP BY id
  UNION SELECT ad_id, 3, 'queued', CAST(date AS TIMESTAMP), NULL FROM ({TYPED_QUEUE_SQL})
  UNION SELECT ad_id, 3, 'queued', CAST(date AS TIMESTAMP), NULL FROM run_batches
  UNION SELECT s.ad_id, 4, 'visited', date_trunc('second', min(s.fetched_at)), s.run_id
        FROM ad_snapshots s JOIN run_batches b ON b.run_id = s.run_id AND b.ad_id = s.ad_id GROUP BY s.ad_id, s.run_id
  UNION SELECT ad_id, 5, 'no_media', msg_time, NULL FROM ({CONFORM_SCRAPE_LOG_SQL}) WHERE kind = 'no_media'
  UNION SELECT ad_id, 6, 'collected', import_time, NULL FROM ({TYPED_CATALOG_SQL}))
SELECT ad_id, CAST(row_number() OVER (PARTITION BY ad_id ORDER BY "at", place, run_id) AS INTEGER) AS step, event, "at", run_id
FROM e WHERE ad_id IS NOT NULL AND "at" IS NOT NULL
"""


def advertiser_destinations(spark: SparkSession, root: str) -> DataFrame:
    """The sites that each advertiser's ads lead to, with redirects followed."""
    return cat.advertiser_destinations(_t(spark, root, "media_catalog"))


def repair_media_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The catalog with old spellings and missing checksums repaired, published as a new complete version.

    ``store`` defaults to a new folder under the checkpoint folder.
    """
    store = store or workspace.scratch_dir(spark, "repaired_catalog")
    scratch = workspace.Scratch(spark)
    try:
        rows = repair.repair_media_catalog(_t(spark, root, "media_catalog"), _t(spark, root, "media_files"), scratch)
        return spark.read.parquet(workspace.publish_version(rows, f"{store.rstrip('/')}/repaired_catalog"))
    finally:
        scratch.release()


REPAIR_MEDIA_CATALOG_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(size, '[0-9]+[.]0+') THEN split_part(size, '.', 1) ELSE size END AS s,
         CASE WHEN regexp_full_match(dims, '[0-9]+ *x *[0-9]+') THEN replace(dims, ' ', '') ELSE dims END AS d,
         'file:/srv/adstore/' || type || '/' || strftime({_TS.format(c='import_time')}, 'm%m_%Y') || '/' || file_name AS path
  FROM media_catalog),
f AS (SELECT path, octet_length(content) AS n, min(sha256(content)) AS h FROM media_files GROUP BY ALL),
r AS (SELECT c.*, CASE WHEN coalesce(checksum, '') = '' THEN coalesce(f.h, checksum) ELSE checksum END AS k
      FROM c LEFT JOIN f ON f.path = c.path AND regexp_full_match(c.s, '[0-9]+') AND f.n = try_cast(c.s AS BIGINT))
SELECT file_name, type, url, s AS size, duration, d AS dims, text_content1, text_content2, page_id, ad_id, all_urls,
       import_time, k AS checksum,
       list_filter([CASE WHEN k IS DISTINCT FROM checksum THEN 'checksum' END, CASE WHEN d IS DISTINCT FROM dims THEN 'dims' END,
                    CASE WHEN s IS DISTINCT FROM size THEN 'size' END], lambda x: x IS NOT NULL) AS repaired
FROM r
"""


def asset_timeline(spark: SparkSession, root: str) -> DataFrame:
    """How many ads and advertisers used each image or video, from when to when, and who first."""
    return cat.asset_timeline(_t(spark, root, "media_catalog"), _t(spark, root, "master_ads"))


ASSET_TIMELINE_SQL = """
WITH uses AS (SELECT * FROM media_catalog
              WHERE type IN ('image', 'video') AND ad_id IS NOT NULL AND checksum IS NOT NULL AND checksum <> ''),
made AS (SELECT id, min(CASE WHEN regexp_full_match(ad_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN try_cast(ad_creation_date AS DATE) END) AS created
         FROM master_ads GROUP BY id),
ads AS (SELECT type, checksum, ad_id, min(page_id) AS page_id, min(created) AS created
        FROM uses LEFT JOIN made ON id = ad_id GROUP BY type, checksum, ad_id),
firsts AS (SELECT type, checksum, ad_id, page_id FROM ads
           QUALIFY row_number() OVER (PARTITION BY type, checksum ORDER BY created NULLS LAST, ad_id) = 1)
SELECT u.type, u.checksum, count(DISTINCT u.ad_id) AS n_ads, count(DISTINCT u.page_id) AS n_pages,
       min(m.created) AS first_created, max(m.created) AS last_created,
       any_value(f.ad_id) AS first_ad_id, any_value(f.page_id) AS first_page_id
FROM uses u LEFT JOIN made m ON m.id = u.ad_id JOIN firsts f ON f.type = u.type AND f.checksum = u.checksum
GROUP BY u.type, u.checksum
"""


# ------------------------------------------------------------ writes


CURRENT_SCHEMA = (
    "ad_id string, type string, file_name string, page_id string, url string, size bigint, "
    "duration double, width int, height int, all_urls string, import_time timestamp_ntz, "
    "checksum string"
)


def run_current_catalog(spark: SparkSession, tables_root: str, store: str,
                        new_rows: DataFrame | None = None) -> str:
    """Publish the current catalog view as a new complete version.

    Without ``new_rows`` the view is rebuilt from the whole catalog table.
    With ``new_rows`` (typed catalog rows of a run, as ``process_batch``
    makes them) they are upserted on ``(ad_id, type, file_name)`` into the
    newest published version: the later row of each key wins, by the same
    rule as the full rebuild, so upserting every run gives the same view as
    rebuilding from all rows.  Only the keys the run touches are decided
    again; the rest of the view is copied into the new version.

    Rows of several runs are upserted run after run, and the view after each
    of them can be read whole (:func:`read_view_after`).  These views share the
    rows in which they agree, so their number hardly adds to the data.
    """
    base = f"{store.rstrip('/')}/current_media_catalog"
    rebuilt = lambda: cat.current_media_catalog(_t(spark, tables_root, "media_catalog"))
    if new_rows is None:
        return workspace.publish_version(rebuilt(), base)
    scratch = workspace.Scratch(spark)
    try:
        new = scratch.table(_typed_new(new_rows, "run_id"), "current_catalog_new_rows")

        def upserted(newest: workspace.Version | None) -> tuple[DataFrame, DataFrame]:
            current = spark.read.schema(CURRENT_SCHEMA).parquet(newest.path) if newest else rebuilt()
            steps = scratch.table(cat.upsert_steps(current, new), "current_catalog_steps")
            return cat.upsert_current(current, steps.where("until_run IS NULL")), steps

        return workspace.publish_change(spark, base, upserted)
    finally:
        scratch.release()


def read_view_after(spark: SparkSession, version: str, run_id: int) -> DataFrame:
    """The complete view after ``run_id``, one of the runs upserted into the version at this path."""
    steps = spark.read.schema(f"since_run bigint, until_run bigint, {CURRENT_SCHEMA}").parquet(f"{version}/{workspace.REMOVED}")
    return cat.view_after(spark.read.schema(CURRENT_SCHEMA).parquet(version), steps, run_id)


def _typed_new(rows: DataFrame, *more: str) -> DataFrame:
    from pyspark.sql import functions as F

    from adstash.functions import columns as C
    return rows.select(
        *more, "ad_id", "type", "file_name", "page_id", "url", "size", "duration",
        C.dims_width("dims").alias("width"), C.dims_height("dims").alias("height"),
        "all_urls", "import_time", F.col("checksum"),
    )
