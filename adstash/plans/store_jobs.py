"""Media store jobs: measure files, inventory the layout, check against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.operators import store
from adstash.sources import workspace
from adstash.sources.tables import read_table


def measure_media_files(spark: SparkSession, root: str) -> DataFrame:
    """Size, SHA-256, format, dimensions and duration of every stored file."""
    return store.measure_files(read_table(spark, root, "media_files"))


def media_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored files checked against the folder and naming rules."""
    return store.media_file_inventory(read_table(spark, root, "media_files"))


def orphan_media_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored media files that no catalog row describes."""
    return store.orphan_media_files(read_table(spark, root, "media_catalog"),
                                    read_table(spark, root, "media_files"))


def catalog_missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files missing from the store in every month folder."""
    return store.catalog_missing_files(read_table(spark, root, "media_catalog"),
                                       read_table(spark, root, "media_files"))


def checksum_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose bytes no longer match the recorded checksum."""
    files = read_table(spark, root, "media_files")
    recorded = store.recorded_checksums(read_table(spark, root, "media_catalog"), files)
    return store.checksum_mismatch(workspace.Scratch(spark).table(recorded, "recorded_checksums"), files)


def size_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose length differs from the recorded size."""
    return store.size_mismatch(read_table(spark, root, "media_catalog"),
                               read_table(spark, root, "media_files"))


def store_media_layout(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the store partitioned by kind and month, and read it back.

    ``target`` defaults to a new folder under the checkpoint folder.  Files
    that it holds already are not copied again, so writing the same input twice
    leaves the same rows.
    """
    target = target or workspace.scratch_dir(spark, "media_layout")
    store.write_media_layout(read_table(spark, root, "media_files"), target)
    return store.read_media_layout(spark, target)


PATH_MAP_SCHEMA = "path string, size bigint, checksum string, kept_path string"


def deduplicate_media_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep each distinct file content once and map every stored path to the kept copy.

    Writes the kept files to ``<target>/files`` and the map to ``<target>/paths``,
    each as a new attempt, and returns the map.  ``target`` defaults to a new
    folder under the checkpoint folder.  :func:`read_stored_content` finds the
    bytes of any old path.
    """
    target = (target or workspace.scratch_dir(spark, "distinct_media")).rstrip("/")
    files = read_table(spark, root, "media_files")
    scratch = workspace.Scratch(spark)
    try:
        hashed = scratch.table(files.select(
            "path", "modification_time", F.octet_length("content").cast("bigint").alias("size"),
            C.sha256_hex("content").alias("checksum")), "hashed_files")
        # Written before the join, so that the files of a very common content can be split over tasks.
        kept = scratch.table(store.kept_copies(hashed), "kept_copies")
        content = store.files_at(files, kept.select(F.col("kept_path").alias("path")))
        workspace.write_attempt(content, f"{target}/files")
        paths = hashed.join(kept, "checksum").select("path", "size", "checksum", "kept_path")
        written = workspace.write_attempt(paths, f"{target}/paths")
    finally:
        scratch.release()
    return spark.read.schema(PATH_MAP_SCHEMA).parquet(written)


def read_stored_content(spark: SparkSession, target: str, paths: DataFrame) -> DataFrame:
    """``(path, content)`` of old ``paths`` from a store made by :func:`deduplicate_media_store`."""
    files, by_path = (spark.read.parquet(workspace.latest_attempt_path(spark, f"{target.rstrip('/')}/{name}"))
                      for name in ("files", "paths"))
    wanted = by_path.join(paths.select("path").distinct(), "path").select("path", "kept_path")
    return wanted.join(files.select(F.col("path").alias("kept_path"), "content"), "kept_path").select("path", "content")


# ------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of the store checks, used by the tests.

_PARTS = """
split_part(path, '/', -3) AS kind, split_part(path, '/', -2) AS month,
split_part(path, '/', -1) AS file_name
"""

_TS = (
    "CASE WHEN regexp_full_match(import_time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_cast(import_time AS TIMESTAMP) END"
)

MEDIA_FILE_INVENTORY_SQL = f"""
WITH f AS (SELECT path, {_PARTS}, length AS size, modification_time FROM media_files),
w AS (SELECT *,
  coalesce(CASE kind
    WHEN 'video' THEN regexp_full_match(file_name, 'x_[^/]+\\.mp4')
    WHEN 'audio' THEN regexp_full_match(file_name, 'x_[^/]+\\.wav')
    WHEN 'screenshots' THEN regexp_full_match(file_name, 'x_[^/]+\\.png')
    WHEN 'image' THEN regexp_full_match(file_name, 'x_[^/]+_[1-9][0-9]*\\.jpg')
    ELSE false END
    AND regexp_full_match(month, 'm(0[1-9]|1[0-2])_[0-9]{{4}}'), false) AS well_named
  FROM f)
SELECT path, kind, month, file_name, well_named,
  CASE WHEN well_named THEN CASE WHEN kind = 'image'
       THEN regexp_extract(file_name, '^x_(.+)_[0-9]+\\.jpg$', 1)
       ELSE regexp_extract(file_name, '^x_(.+)\\.[a-z0-9]+$', 1) END END AS ad_id,
  CASE WHEN well_named AND kind = 'image'
       THEN try_cast(regexp_extract(file_name, '_([0-9]+)\\.jpg$', 1) AS INTEGER) END AS n,
  size, modification_time
FROM w
"""

DEDUPLICATE_MEDIA_STORE_SQL = """
SELECT path, octet_length(content) AS size, sha256(content) AS checksum,
       first_value(path) OVER (PARTITION BY sha256(content) ORDER BY modification_time, path) AS kept_path
FROM media_files
"""

ORPHAN_MEDIA_FILES_SQL = f"""
SELECT path, kind, month, file_name, size FROM (
  SELECT path, {_PARTS}, length AS size FROM media_files) f
WHERE kind IN ('audio', 'image', 'video')
  AND NOT EXISTS (SELECT 1 FROM media_catalog c WHERE c.type = f.kind AND c.file_name = f.file_name)
"""

CATALOG_MISSING_FILES_SQL = f"""
SELECT ad_id, type, file_name, count(*) AS n_rows FROM media_catalog c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT {_PARTS} FROM media_files) f
                  WHERE f.kind = c.type AND f.file_name = c.file_name)
GROUP BY ad_id, type, file_name
"""

CHECKSUM_MISMATCH_SQL = f"""
SELECT DISTINCT f.path, c.ad_id, c.checksum AS catalog_checksum, f.file_checksum
FROM (SELECT ad_id, type, file_name, checksum, strftime({_TS}, 'm%m_%Y') AS month
      FROM media_catalog) c
JOIN (SELECT path, {_PARTS}, sha256(content) AS file_checksum FROM media_files) f
  ON f.kind = c.type AND f.month = c.month AND f.file_name = c.file_name
WHERE c.checksum <> '' AND c.checksum <> f.file_checksum
"""

SIZE_MISMATCH_SQL = f"""
SELECT DISTINCT f.path, c.ad_id, c.catalog_size, f.file_size
FROM (SELECT ad_id, type, file_name, strftime({_TS}, 'm%m_%Y') AS month,
             CASE WHEN regexp_full_match(size, '[0-9]+') THEN try_cast(size AS BIGINT) END
               AS catalog_size
      FROM media_catalog) c
JOIN (SELECT path, {_PARTS}, octet_length(content) AS file_size FROM media_files) f
  ON f.kind = c.type AND f.month = c.month AND f.file_name = c.file_name
WHERE c.catalog_size IS NOT NULL AND c.catalog_size <> f.file_size
"""
