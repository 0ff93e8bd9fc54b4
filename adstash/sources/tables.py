"""Declared schemas of the collection tables and their readers.

The queue, catalog and log keep every column as text, as the legacy store
does; readers always pass these schemas so that nothing is inferred and a
file with a drifting type fails loudly instead of silently changing meaning.
Ids (``page_id``, ``ad_id``, ``id``) are decimal text that can exceed 2^53
and are therefore never read as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column layout of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "master_ads": (
        "id string, page_id string, page_name string, ad_creation_date string, "
        "pulled_at timestamp_ntz"
    ),
    "ad_queue": "page_id string, ad_id string, date string",
    "media_catalog": (
        "file_name string, type string, url string, size string, duration string, "
        "dims string, text_content1 string, text_content2 string, page_id string, "
        "ad_id string, all_urls string, import_time string, checksum string"
    ),
    "scrape_log": "msg_time string, message string",
    "scrape_runs": (
        "run_id bigint, worker int, run_date date, batch_offset int, batch_size int, "
        "started_at timestamp_ntz"
    ),
    "run_batches": "run_id bigint, seq int, page_id string, ad_id string, date date",
    "ad_snapshots": (
        "run_id bigint, ad_id string, url string, html string, fetched_at timestamp_ntz"
    ),
    "media_files": (
        "path string, modification_time timestamp_ntz, length bigint, content binary"
    ),
    "image_pixels": "checksum string, width int, height int, pixels binary",
}

# The thirteen text columns of the legacy media catalog, in stored order.
CATALOG_COLUMNS: list[str] = [
    "file_name", "type", "url", "size", "duration", "dims", "text_content1",
    "text_content2", "page_id", "ad_id", "all_urls", "import_time", "checksum",
]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a file stream, oldest files first.

    The table may be one file or a folder of files; new files that land
    under it are picked up by later micro-batches.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("latestFirst", "false")
        .option("basePath", root.rstrip("/"))
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table_path(root, name) + "*")


def read_media_store(spark: SparkSession, root: str, kinds: list[str] | None = None,
                     months: list[str] | None = None) -> DataFrame:
    """List and read a media store laid out as ``<root>/<kind>/<month>/<file>``.

    Returns the same columns as the ``media_files`` table.  ``kinds`` and
    ``months`` restrict the listing to those folders, so only they are read.
    The content column is read lazily: a plan that drops it reads no bytes.
    """
    base = root.rstrip("/")
    kind_glob = "{" + ",".join(kinds) + "}" if kinds else "*"
    month_glob = "{" + ",".join(months) + "}" if months else "*"
    return (
        spark.read.format("binaryFile")
        .load(f"{base}/{kind_glob}/{month_glob}/*")
        .selectExpr("path", "cast(modificationTime as timestamp_ntz) as modification_time",
                    "length", "content")
    )


def read_snapshot_files(spark: SparkSession, root: str,
                        render_url: str = "https://render.adlibrary.example/render_ad/?id=") -> DataFrame:
    """Read rendered pages saved as files ``<root>/run_id=<n>/<ad_id>.html``.

    Returns the ``ad_snapshots`` columns: each file is one page read whole,
    ``fetched_at`` is the file's modification time and ``url`` the render URL
    of the ad (the base that the page's relative links resolve against).
    """
    from pyspark.sql import functions as F

    from adstash.functions.columns import request_url

    pages = (
        spark.read.text(f"{root.rstrip('/')}/run_id=*/*.html", wholetext=True)
        .select(
            F.col("value").alias("html"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
    )
    ad_id = F.regexp_extract("path", r"/([^/]+)\.html$", 1)
    return pages.select(
        F.regexp_extract("path", r"/run_id=([0-9]+)/", 1).cast("bigint").alias("run_id"),
        ad_id.alias("ad_id"),
        request_url(ad_id, render_url).alias("url"),
        "html",
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
    )


def digit_ranges(column: str, digits: int = 1) -> list[str]:
    """SQL conditions that divide a table by the last ``digits`` digits of an id kept as text.

    Every row meets exactly one; the last condition takes ids that are null or
    do not end in so many digits.  Last digits are spread evenly even where one
    advertiser's ids, or one day's, lie close together.
    """
    ends = [f"{column} LIKE '%{i:0{digits}d}'" for i in range(10**digits)]
    return [*ends, f"{column} IS NULL OR NOT ({' OR '.join(ends)})"]


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    split_by: str | None = None, digits: int = 1) -> DataFrame:
    """Read one of the tables from a database, cast to its declared schema.

    The legacy store keeps every column as text; casting here gives the
    same columns and types as the Parquet readers, so every job runs on it.
    With ``split_by``, a text column of decimal ids, as many tasks as
    :func:`digit_ranges` gives conditions read the table at once.
    """
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SCHEMAS[name])
    parts = digit_ranges(split_by, digits) if split_by else None
    df = spark.read.jdbc(url, name, predicates=parts, properties=properties)
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[
        df[cols[f.name.lower()]].try_cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def append_jdbc(df: DataFrame, url: str, name: str, properties: dict[str, str]) -> None:
    """Append rows to a database table in its all-text layout."""
    text = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    text.write.mode("append").jdbc(url, name, properties=properties)
