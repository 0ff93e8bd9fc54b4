"""The media store: measuring, inventory and checks against the catalog.

Stored files are listed with their bytes; each is reduced to its size,
hash, format and measures right where it is read, and the content never
crosses a shuffle.  Every comparison with the catalog is an equi-join on
``(kind, file_name)`` or ``(kind, month, file_name)`` after both sides are
reduced to the keys they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.functions.media import measure_at, measure_content, store_parts
from adstash.sources import workspace

MEDIA_KINDS = ["audio", "image", "video"]
STORE_KINDS = ["audio", "image", "screenshots", "video"]


#: Paths that select files to read are broadcast up to this number (about 100 MB).
BROADCAST_PATHS = 1_000_000
#: Files that one task opens by path.
FILES_PER_TASK = 200


def files_at(files: DataFrame, paths: DataFrame, bound: int = BROADCAST_PATHS) -> DataFrame:
    """The stored files at ``paths``, a table written before.

    Up to ``bound`` paths are broadcast, so a file's bytes stay on the task that
    reads them; beyond it both sides are shuffled.
    """
    few = paths.count() <= bound
    return files.join(F.broadcast(paths) if few else paths, "path", "left_semi")


def measure_files(files: DataFrame) -> DataFrame:
    """Per stored file: folder parts, size, SHA-256, format, dimensions and duration."""
    parts = files.select("path", *store_parts("path"), "content")
    return measure_content(parts).select(
        "path", "kind", "month", "file_name", "size", "checksum", "format",
        "width", "height", "duration",
    )


def measure_paths(paths: DataFrame, root: str, hashed: bool = True) -> DataFrame:
    """:func:`measure_files` for the files at ``paths``, a table written before, under the store folder ``root``.

    Each file is opened by its path: the store is not listed, no other file is
    touched, and a file may have any size.  Paths without a file give no row.
    """
    tasks = -(-paths.count() // FILES_PER_TASK)
    spread = paths.select("path").repartition(max(tasks, 1))
    return spread.withColumn("m", measure_at("path", root.rstrip("/"), hashed)).where("m.size is not null").select(
        "path", *store_parts("path"), "m.*")


def media_file_inventory(files: DataFrame) -> DataFrame:
    """Files checked against the store's folder and naming rules, with their ad id."""
    base = files.select("path", *store_parts("path"), F.col("length").alias("size"),
                        "modification_time")
    kind, name = F.col("kind"), F.col("file_name")
    single = {"video": r"^x_([^/]+)\.mp4\z", "audio": r"^x_([^/]+)\.wav\z",
              "screenshots": r"^x_([^/]+)\.png\z"}
    image_re = r"^x_([^/]+)_([1-9][0-9]*)\.jpg\z"
    name_ok = (
        F.when(kind == "video", name.rlike(single["video"]))
        .when(kind == "audio", name.rlike(single["audio"]))
        .when(kind == "screenshots", name.rlike(single["screenshots"]))
        .when(kind == "image", name.rlike(image_re))
        .otherwise(F.lit(False))
    )
    month_ok = F.col("month").rlike(r"^m(0[1-9]|1[0-2])_[0-9]{4}\z")
    well = F.coalesce(name_ok & month_ok, F.lit(False))
    ad_id = (
        F.when(kind == "image", F.regexp_extract(name, image_re, 1))
        .otherwise(F.regexp_extract(name, r"^x_([^/]+)\.[a-z0-9]+\z", 1))
    )
    n = F.when(kind == "image", F.regexp_extract(name, image_re, 2).try_cast("int"))
    return base.select(
        "path", "kind", "month", "file_name", well.alias("well_named"),
        F.when(well, ad_id).alias("ad_id"),
        F.when(well, n).alias("n"),
        "size", "modification_time",
    )


def orphan_media_files(catalog_raw: DataFrame, files: DataFrame) -> DataFrame:
    """Stored audio, image and video files that no catalog row describes."""
    listed = files.select("path", *store_parts("path"), F.col("length").alias("size")) \
        .where(F.col("kind").isin(*MEDIA_KINDS))
    described = catalog_raw.select(F.col("type").alias("kind"), "file_name") \
        .where("kind is not null and file_name is not null").distinct()
    return listed.join(described, ["kind", "file_name"], "left_anti").select(
        "path", "kind", "month", "file_name", "size"
    )


def catalog_missing_files(catalog_raw: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog (ad, type, file) entries with no stored file in any month folder."""
    stored = files.select(C.path_part("path", 3).alias("type"),
                          C.path_part("path", 1).alias("file_name")).distinct()
    entries = catalog_raw.groupBy("ad_id", "type", "file_name").agg(F.count("*").alias("n_rows"))
    on = (entries["type"] == stored["type"]) & (entries["file_name"] == stored["file_name"])
    return entries.join(stored, on, "left_anti").select("ad_id", "type", "file_name", "n_rows")


def _catalog_file_keys(catalog_raw: DataFrame) -> DataFrame:
    return catalog_raw.select(
        "ad_id", "type", "file_name", "checksum", "size",
        C.month_folder(C.parse_timestamp("import_time")).alias("month"),
    ).where(F.col("month").isNotNull())


def recorded_checksums(catalog_raw: DataFrame, files: DataFrame) -> DataFrame:
    """``(path, ad_id, catalog_checksum)`` of stored files that the catalog has a checksum for."""
    rows = (
        _catalog_file_keys(catalog_raw)
        .where(F.col("checksum").isNotNull() & (F.col("checksum") != ""))
        .select(F.col("type").alias("kind"), "month", "file_name", "ad_id",
                F.col("checksum").alias("catalog_checksum"))
        .distinct()
    )
    stored = files.select("path", *store_parts("path"))
    return rows.join(stored, ["kind", "month", "file_name"]).select("path", "ad_id", "catalog_checksum")


def checksum_mismatch(recorded: DataFrame, files: DataFrame) -> DataFrame:
    """Stored files whose bytes no longer hash to the checksum the catalog recorded.

    ``recorded`` is the written table of :func:`recorded_checksums`; only its files are hashed.
    """
    hashed = files_at(files, recorded.select("path").distinct()).select(
        "path", C.sha256_hex("content").alias("file_checksum"))
    return (
        recorded.join(hashed, "path")
        .where(F.col("catalog_checksum") != F.col("file_checksum"))
        .select("path", "ad_id", "catalog_checksum", "file_checksum")
        .distinct()
    )


def size_mismatch(catalog_raw: DataFrame, files: DataFrame) -> DataFrame:
    """Stored files whose byte length differs from the size the catalog recorded."""
    rows = (
        _catalog_file_keys(catalog_raw)
        .select(F.col("type").alias("kind"), "month", "file_name", "ad_id",
                C.parse_long("size").alias("catalog_size"))
        .where(F.col("catalog_size").isNotNull())
        .distinct()
    )
    stored = files.select("path", *store_parts("path"),
                          F.col("length").alias("file_size"))
    return (
        rows.join(stored, ["kind", "month", "file_name"])
        .where(F.col("catalog_size") != F.col("file_size"))
        .select("path", "ad_id", "catalog_size", "file_size")
        .distinct()
    )


def kept_copies(hashed: DataFrame) -> DataFrame:
    """Per content ``checksum``, the ``kept_path`` of the file that was stored first.

    Later files never change it; of files stored at the same time the smallest path is kept.
    """
    return hashed.groupBy("checksum").agg(
        F.min(F.struct("modification_time", "path")).getField("path").alias("kept_path"))


def missing_screenshots(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Visits whose screenshot did not land at the expected path."""
    stored = files.select(F.col("path").alias("expected_path"))
    return expected.join(stored, "expected_path", "left_anti").select(
        "run_id", "seq", "ad_id", "expected_path"
    )


#: The rows of a stored layout, and its list of the store's files with the attempt that copied each.
LAYOUT_SCHEMA = "path string, size bigint, content binary, attempt string, kind string, month string"
LISTING_SCHEMA = "path string, length bigint, modification_time timestamp_ntz, attempt string"


def write_media_layout(files: DataFrame, target: str) -> str:
    """Bring the copy of the store under ``target``, partitioned by kind and month, up to date.

    Only files that are not there yet, or whose length or modification time
    changed, are read and copied, as a new attempt in ``<target>/files``.
    ``<target>/listings`` then gets a new complete list of the store; readers go
    by the newest one, so an unfinished write, a file's earlier content and a
    file that has left the store are never seen.  Returns the new list's folder.
    """
    spark, base = files.sparkSession, target.rstrip("/")
    scratch = workspace.Scratch(spark)
    try:
        known = workspace.latest_attempt_path(spark, f"{base}/listings")
        listed = files.select("path", "length", "modification_time")
        if known:
            stored = spark.read.schema(LISTING_SCHEMA).parquet(known)
            listed = listed.join(stored, ["path", "length", "modification_time"], "left")
        else:
            listed = listed.withColumn("attempt", F.lit(None).cast("string"))
        listed = scratch.table(listed, "listed_files")
        new = listed.where("attempt is null").select("path")
        if not new.isEmpty():
            copied = files_at(files, new).select(
                "path", F.octet_length("content").cast("bigint").alias("size"), "content", *store_parts("path")[:2])
            attempt = workspace.write_attempt(copied, f"{base}/files", ["kind", "month"]).rpartition("attempt=")[2]
            listed = listed.withColumn("attempt", F.coalesce("attempt", F.lit(attempt)))
        return workspace.write_attempt(listed, f"{base}/listings")
    finally:
        scratch.release()


def read_media_layout(spark: SparkSession, target: str, kind: str | None = None, month: str | None = None,
                      bound: int = BROADCAST_PATHS) -> DataFrame:
    """Read the stored layout; a kind and month filter prunes to those folders.

    Copies that the newest list no longer names are left out.  Up to ``bound``
    of them are broadcast, so the content is not shuffled.
    """
    base = target.rstrip("/")
    listing = spark.read.schema(LISTING_SCHEMA).parquet(workspace.latest_attempt_path(spark, f"{base}/listings"))
    if not workspace.path_exists(spark, f"{base}/files"):
        return spark.createDataFrame([], "kind string, month string, file_name string, size bigint, content binary")
    copies = spark.read.schema(LAYOUT_SCHEMA).parquet(f"{base}/files")
    if kind is not None:
        copies = copies.where(F.col("kind") == kind)
    if month is not None:
        copies = copies.where(F.col("month") == month)
    old = copies.select("path", "attempt").join(listing, ["path", "attempt"], "left_anti")
    few = old.count() <= bound
    return copies.join(F.broadcast(old) if few else old, ["path", "attempt"], "left_anti").select(
        "kind", "month", C.path_part("path", 1).alias("file_name"), "size", "content")
