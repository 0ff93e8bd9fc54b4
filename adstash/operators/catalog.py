"""Reports over the media catalog: duplicates, storage, links, reuse.

The catalog is the largest table and grows without bound.  Every report
here is a single aggregation (or two) with map-side partial aggregation, so
a hot checksum, URL or page never concentrates raw rows on one reducer.
Nothing here broadcasts the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.functions.redirects import link_destination
from adstash.operators.conform import conform_media_catalog
from adstash.sources.tables import CATALOG_COLUMNS

# Precision of the HyperLogLog sketches behind the approximate counts:
# 2^14 buckets give about 0.8% relative standard error, and small sets are
# counted exactly while the sketch is still a list of coupons.
HLL_LG_K = 14


def duplicate_media(catalog_raw: DataFrame, by: list[str]) -> DataFrame:
    """Groups of rows sharing ``type`` and the ``by`` columns, more than one row each.

    Null or empty key values are ignored; ``type`` is always part of the key
    because an audio row repeats its video's URL.
    """
    keep = F.lit(True)
    for c in by:
        keep = keep & F.col(c).isNotNull() & (F.col(c) != "")
    return (
        catalog_raw.where(keep)
        .groupBy("type", *by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ad_id").alias("n_ads"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_storage_by_month(catalog_raw: DataFrame) -> DataFrame:
    """Rows, bytes and ads per media type and collection month."""
    typed = conform_media_catalog(catalog_raw)
    return typed.groupBy("type", C.month_folder("import_time").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_distinct("ad_id").alias("n_ads"),
    )


def image_dims_histogram(catalog_raw: DataFrame) -> DataFrame:
    """Image rows and distinct ads per width and height, with orientation."""
    typed = conform_media_catalog(catalog_raw).where(
        (F.col("type") == "image") & F.col("width").isNotNull() & F.col("height").isNotNull()
    )
    orientation = (
        F.when(F.col("width") > F.col("height"), "landscape")
        .when(F.col("width") < F.col("height"), "portrait")
        .otherwise("square")
    )
    return typed.groupBy("width", "height").agg(
        F.count("*").alias("n_rows"), F.count_distinct("ad_id").alias("n_ads")
    ).withColumn("orientation", orientation)


def repeated_catalog_rows(catalog_raw: DataFrame) -> DataFrame:
    """Full rows stored more than once, with their copy count; nulls equal nulls."""
    return (
        catalog_raw.groupBy(*CATALOG_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def rescraped_ads(catalog_raw: DataFrame) -> DataFrame:
    """Ads with two or more distinct non-empty import times, and their pages."""
    per_ad = catalog_raw.where(F.col("ad_id").isNotNull())
    times = (
        per_ad.where(F.col("import_time").isNotNull() & (F.col("import_time") != ""))
        .select("ad_id", "import_time").distinct()
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("n_collections"),
            F.min(C.parse_timestamp("import_time")).alias("first_import"),
            F.max(C.parse_timestamp("import_time")).alias("last_import"),
        )
        .where(F.col("n_collections") >= 2)
    )
    pages = (
        per_ad.where(F.col("page_id").isNotNull())
        .select("ad_id", "page_id").distinct()
        .groupBy("ad_id")
        .agg(F.sort_array(F.collect_list("page_id")).alias("pages"))
    )
    return times.join(pages, "ad_id", "left").select(
        "ad_id", "n_collections", "first_import", "last_import",
        F.coalesce("pages", F.array().cast("array<string>")).alias("pages"),
    )


def ad_media_summary(catalog_raw: DataFrame) -> DataFrame:
    """Per ad: collections, image files, video, audio length and time span."""
    typed = conform_media_catalog(catalog_raw).where(F.col("ad_id").isNotNull())
    return typed.groupBy("ad_id").agg(
        F.count_distinct("import_time").alias("n_collections"),
        F.count_distinct(F.when(F.col("type") == "image", F.col("file_name"))).alias("n_image_files"),
        F.max(F.coalesce(F.col("type") == "video", F.lit(False))).alias("has_video"),
        F.max(F.when(F.col("type") == "audio", F.col("duration"))).alias("audio_duration"),
        F.min("import_time").alias("first_import"),
        F.max("import_time").alias("last_import"),
        F.count_distinct("page_id").alias("n_pages"),
    )


def catalog_links(catalog_raw: DataFrame) -> DataFrame:
    """One row per stored link of each distinct collection, in stored order."""
    collections = (
        catalog_raw.where(F.col("all_urls").isNotNull() & (F.col("all_urls") != ""))
        .select("ad_id", "page_id", "import_time", "all_urls")
        .distinct()
    )
    pieces = collections.select(
        "ad_id", "page_id", "import_time",
        F.filter(F.split("all_urls", " "), lambda u: u != "").alias("urls"),
    )
    return pieces.select(
        "ad_id", "page_id", "import_time",
        F.posexplode("urls").alias("p", "url"),
    ).select("ad_id", "page_id", "import_time", (F.col("p") + 1).cast("int").alias("pos"), "url")


def link_hosts(catalog_raw: DataFrame) -> DataFrame:
    """Stored links with their host; links that are not absolute http(s) are dropped."""
    return (
        catalog_links(catalog_raw)
        .select("ad_id", "page_id", C.url_host("url").alias("host"))
        .where(F.col("host").isNotNull())
    )


def link_domains(catalog_raw: DataFrame) -> DataFrame:
    """Links, distinct ads and distinct pages per linked host."""
    return link_hosts(catalog_raw).groupBy("host").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("ad_id").alias("n_ads"),
        F.count_distinct("page_id").alias("n_pages"),
    )


def advertiser_destinations(catalog_raw: DataFrame) -> DataFrame:
    """Per page and linked site: links, how many of them went through a redirect, ads and their share.

    A link counts for the site it finally leads to.
    """
    to = link_destination(F.col("url"))
    links = (
        catalog_links(catalog_raw).where(F.col("page_id").isNotNull())
        .select("page_id", "ad_id", "url", to.alias("to"))
        .select("page_id", "ad_id", F.col("to").isNotNull().alias("redirected"), C.url_host(F.coalesce("to", "url")).alias("host"))
        .where(F.col("host").isNotNull())
        # One row per ad first, so that distinct ads are counted without another shuffle of all links.
        .groupBy("page_id", "host", "ad_id")
        .agg(F.count("*").alias("n"), F.count_if("redirected").alias("r"))
    )
    # An ad counts for its page at its first site only, so the page's ads are a sum over its sites.
    at_first = F.row_number().over(Window.partitionBy("page_id", "ad_id").orderBy("host")) == 1
    sites = links.withColumn("new_ad", at_first & F.col("ad_id").isNotNull()).groupBy("page_id", "host").agg(
        F.sum("n").alias("n_links"), F.sum("r").alias("n_redirected"), F.count("ad_id").alias("n_ads"),
        F.count_if("new_ad").alias("new_ads"))
    all_ads = F.sum("new_ads").over(Window.partitionBy("page_id"))
    return sites.withColumn("all_ads", all_ads).select(
        "page_id", "host", "n_links", "n_redirected", "n_ads",
        F.when(F.col("all_ads") > 0, F.col("n_ads") / F.col("all_ads")).alias("share_ads"))


def top_link_domains(catalog_raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts reached by the most distinct ads."""
    order = [F.col("n_ads").desc(), F.col("n_links").desc(), F.col("host").asc()]
    top = link_domains(catalog_raw).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host", "n_ads", "n_links",
    )


def approx_top_link_domains(catalog_raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most links, by link count.

    A per-host count is a map-side-combined sum, which costs no more than a
    sketch would and carries no error, so the approximate ranking is taken
    from exact counts.
    """
    counts = link_hosts(catalog_raw).groupBy("host").agg(F.count("*").cast("double").alias("approx_links"))
    order = [F.col("approx_links").desc(), F.col("host").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host", "approx_links",
    )


def approx_distinct(col: F.Column | str) -> F.Column:
    """HyperLogLog estimate of the distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_checksums(catalog_raw: DataFrame) -> DataFrame:
    """Estimated distinct non-empty checksums per type and collection month."""
    month = C.month_folder(C.parse_timestamp("import_time"))
    return (
        catalog_raw.where(F.col("checksum").isNotNull() & (F.col("checksum") != ""))
        .groupBy("type", month.alias("month"))
        .agg(approx_distinct("checksum").alias("approx_distinct"))
    )


def approx_duration_quantiles(catalog_raw: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of audio length per collection month."""
    typed = conform_media_catalog(catalog_raw).where(
        (F.col("type") == "audio") & F.col("duration").isNotNull() & F.col("import_time").isNotNull()
    )
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], 10000)
    return (
        typed.groupBy(C.month_folder("import_time").alias("month"))
        .agg(F.count("*").alias("n_rows"), q.alias("q"))
        .select("month", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_distinct_ads_per_page(master_raw: DataFrame) -> DataFrame:
    """Estimated distinct ads per advertiser page of the master list.

    Sketches skip empty text, so ids get a prefix and an empty id counts.
    """
    return (
        master_raw.where(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(approx_distinct(F.concat(F.lit("id:"), "id")).alias("approx_ads"))
    )


def asset_reuse_by_page(catalog_raw: DataFrame) -> DataFrame:
    """Per page: image files, and those whose content another ad also has."""
    files = (
        catalog_raw.where(
            (F.col("type") == "image") & F.col("page_id").isNotNull() & F.col("ad_id").isNotNull()
            & F.col("checksum").isNotNull() & (F.col("checksum") != "")
        )
        .select("page_id", "ad_id", "file_name", "checksum")
        .distinct()
    )
    # A checksum is shared when two different ads have it: its min and max
    # ad differ.  Each checksum is reduced to one row before the join back.
    shared = (
        files.groupBy("checksum")
        .agg(F.min("ad_id").alias("lo"), F.max("ad_id").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("checksum", F.lit(True).alias("reused"))
    )
    # A page's files with one checksum are counted first, so the most common
    # checksum brings one row per page to the join, not one per file.
    per_page = files.groupBy("page_id", "checksum").agg(F.count("*").alias("n"))
    return (
        per_page.join(shared, "checksum", "left")
        .groupBy("page_id")
        .agg(
            F.sum("n").alias("n_images"),
            F.sum(F.when(F.col("reused"), F.col("n")).otherwise(0)).alias("n_reused"),
        )
        .withColumn("share_reused", F.col("n_reused") / F.col("n_images"))
    )


CURRENT_COLUMNS = [
    "ad_id", "type", "file_name", "page_id", "url", "size", "duration", "width", "height",
    "all_urls", "import_time", "checksum",
]
CURRENT_KEY = ["ad_id", "type", "file_name"]


def current_rows(typed: DataFrame) -> DataFrame:
    """The latest row per ``(ad_id, type, file_name)``, nulls as values.

    Latest ``import_time`` wins (null lowest); ties go to the smallest
    checksum, url and page_id (nulls lowest).  One ``min_by`` aggregate does
    it, so a key with very many rows is reduced map-side instead of being
    sorted on one task as a window would.
    """
    return (
        typed.groupBy(*CURRENT_KEY)
        .agg(_latest().alias("r"))
        .select(*CURRENT_KEY, "r.*")
        .select(*CURRENT_COLUMNS)
    )


def _latest() -> Column:
    """The values of the latest row of a key, as an aggregate."""
    never = F.lit(9_223_372_036_854_775_807)
    order_key = F.struct(
        F.coalesce(-F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', import_time)"), never
        ).alias("t"),
        F.col("checksum"), F.col("url"), F.col("page_id"),
        F.col("size"), F.col("duration"), F.col("width"), F.col("height"), F.col("all_urls"),
    )
    return F.min_by(F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c not in CURRENT_KEY]), order_key)


def current_media_catalog(catalog_raw: DataFrame) -> DataFrame:
    """Deduplicated current view of the whole catalog."""
    return current_rows(conform_media_catalog(catalog_raw))


def creation_dates(master: DataFrame) -> DataFrame:
    """Per master ad: its earliest readable creation date."""
    return master.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("ad_id")).agg(
        F.min(C.parse_date("ad_creation_date")).alias("ad_creation_date"))


def asset_timeline(catalog_raw: DataFrame, master: DataFrame) -> DataFrame:
    """Per distinct image or video: its ads and advertiser pages, when its ads were created, and the first of them.

    Rows are first reduced to distinct uses where they are read, so an asset
    that very many ads share does not burden one task with all its rows.
    """
    asset = ["type", "checksum"]
    uses = catalog_raw.where(
        F.col("type").isin("image", "video") & F.col("ad_id").isNotNull() & (F.col("checksum") != "")
    ).select(*asset, "ad_id", "page_id").distinct()
    ads = uses.groupBy(*asset, "ad_id").agg(F.min("page_id").alias("page_id")).join(creation_dates(master), "ad_id", "left")
    order = F.struct(F.col("ad_creation_date").isNull().alias("undated"), "ad_creation_date", "ad_id", "page_id")
    by_ad = ads.groupBy(*asset).agg(
        F.count(F.lit(1)).alias("n_ads"),
        F.min("ad_creation_date").alias("first_created"),
        F.max("ad_creation_date").alias("last_created"),
        F.min(order).alias("first"),
    )
    by_page = uses.where(F.col("page_id").isNotNull()).groupBy(*asset).agg(F.count_distinct("page_id").alias("n_pages"))
    return by_ad.join(by_page, asset, "left").select(
        *asset, "n_ads", F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"), "first_created", "last_created",
        F.col("first.ad_id").alias("first_ad_id"), F.col("first.page_id").alias("first_page_id"),
    )


def latest_page_names(master: DataFrame) -> DataFrame:
    """Per advertiser page: the name pulled last; of names pulled together, the smallest."""
    return (
        master.where(F.col("page_id").isNotNull() & F.col("page_name").isNotNull())
        .groupBy("page_id", "page_name").agg(F.max("pulled_at").alias("pulled_at"))
        .groupBy("page_id")
        .agg(F.min_by("page_name", F.struct(
            F.col("pulled_at").isNull().alias("undated"), -F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', pulled_at)"), "page_name"
        )).alias("page_name"))
    )


def ad_media_dataset(current: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Current media files of master ads, with the advertiser's name and the ad's creation date.

    ``dates`` and ``names`` hold one row per ad and page, so no media row is
    repeated.  Pass them as written tables: the rows of a very common page can
    then be split over tasks.
    """
    return current.join(dates, "ad_id").join(names, "page_id", "left").select(
        "ad_id", "type", "file_name", "page_id", "page_name", "ad_creation_date", "url", "size", "duration",
        "width", "height", "all_urls", "import_time", "checksum")


# Most distinct keys a run's new rows may have for them to be broadcast to
# the current view: about 100 bytes each, so at most some 100 MB.  A run's
# rows are bounded by its batch size (20,000 ads), far below this.
UPSERT_BROADCAST_KEYS = 1_000_000


def upsert_current(current: DataFrame, new_typed_rows: DataFrame,
                   broadcast_keys: int = UPSERT_BROADCAST_KEYS) -> DataFrame:
    """Fold a run's new typed rows into the current view (same keys, same rule).

    Only the keys the run touches are decided again: the view's rows of
    those keys and the new rows go through :func:`current_rows`, and every
    other row of the view passes unchanged.  The touched keys are counted
    first; when they are few enough they are broadcast, so the view is only
    scanned and filtered, never shuffled; beyond the bound both sides are
    shuffled on the key.  ``new_typed_rows`` is read twice, so callers pass
    a materialized table.
    """
    new = new_typed_rows.select(*CURRENT_COLUMNS)
    keys, same_key = _touched_keys(new, broadcast_keys)
    kept = current.select(*CURRENT_COLUMNS).join(keys, same_key, "left_anti")
    touched = current.select(*CURRENT_COLUMNS).join(keys, same_key, "left_semi")
    return kept.unionByName(current_rows(touched.unionByName(new)))


def _touched_keys(rows: DataFrame, broadcast_keys: int) -> tuple[DataFrame, list[Column]]:
    """The distinct keys of ``rows``, and the condition under which a row of the view has one of them."""
    keys = rows.select(*[F.col(k).alias(f"_new_{k}") for k in CURRENT_KEY]).distinct()
    if keys.count() <= broadcast_keys:
        keys = F.broadcast(keys)
    return keys, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in CURRENT_KEY]


def upsert_steps(current: DataFrame, new_typed_rows: DataFrame,
                 broadcast_keys: int = UPSERT_BROADCAST_KEYS) -> DataFrame:
    """What the rows of several runs change in the current view, one run (``run_id``) after the other.

    Holds every row that a touched key has on the way: ``since_run`` put it into the view
    (null: it was there before) and ``until_run`` replaced it (null: none did).  Each run's
    rows are first reduced on their own; then each key goes through the runs that touch it,
    so all runs are applied at once and the view's other rows are not copied for any of them.
    """
    keys, same_key = _touched_keys(new_typed_rows, broadcast_keys)
    before = current.select(F.lit(None).cast("bigint").alias("run_id"), *CURRENT_COLUMNS).join(keys, same_key, "left_semi")
    of_run = new_typed_rows.groupBy("run_id", *CURRENT_KEY).agg(_latest().alias("r")).select("run_id", *CURRENT_KEY, "r.*")
    runs = Window.partitionBy(*CURRENT_KEY).orderBy(F.col("run_id").asc_nulls_first())
    views = before.unionByName(of_run).select(
        "run_id", *CURRENT_KEY, _latest().over(runs.rowsBetween(Window.unboundedPreceding, 0)).alias("r"))
    changed = views.withColumn("old", F.lag("r").over(runs)).where(~F.col("r").eqNullSafe(F.col("old")))
    return changed.select(
        F.col("run_id").alias("since_run"), F.lead("run_id").over(runs).alias("until_run"), *CURRENT_KEY, "r.*"
    ).select("since_run", "until_run", *CURRENT_COLUMNS)


def view_after(current: DataFrame, steps: DataFrame, run_id: int) -> DataFrame:
    """The whole view as it was after ``run_id``, from the view after all runs and its :func:`upsert_steps`."""
    keys, same_key = _touched_keys(steps, UPSERT_BROADCAST_KEYS)
    then = steps.where(F.coalesce(F.col("since_run") <= run_id, F.lit(True)) & F.coalesce(F.col("until_run") > run_id, F.lit(True)))
    return current.join(keys, same_key, "left_anti").unionByName(then.select(*CURRENT_COLUMNS))
