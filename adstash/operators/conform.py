"""Typed views of the all-text tables, and the way back to text.

The legacy store keeps every column as text.  These operators parse it
strictly (see ``functions.columns``), keep the raw text where downstream
rules need it, and flag rows that later jobs cannot use so that a quarantine
table can hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.functions import columns as C

MEDIA_TYPES = ["video", "audio", "image"]


def conform_queue(raw: DataFrame) -> DataFrame:
    """Queue rows with a parsed date and a ``valid`` flag; repeats kept."""
    return raw.select(
        "page_id",
        "ad_id",
        F.col("date").alias("date_text"),
        C.parse_date("date").alias("date"),
    ).withColumn("valid", F.col("ad_id").isNotNull() & F.col("date").isNotNull())


def typed_queue(raw: DataFrame) -> DataFrame:
    """``(page_id, ad_id, date)`` with the date parsed, repeats kept."""
    return raw.select("page_id", "ad_id", C.parse_date("date").alias("date"))


def conform_media_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with numbers, dimensions and times parsed.

    ``is_imported`` keeps the collected flag of the raw text: any non-null
    ``import_time`` counts, even one that does not parse.
    """
    size = C.parse_long("size")
    return raw.select(
        "file_name",
        "type",
        "url",
        size.alias("size"),
        C.parse_decimal("duration").alias("duration"),
        "dims",
        F.when(C.dims_height("dims").isNotNull(), C.dims_width("dims")).alias("width"),
        F.when(C.dims_width("dims").isNotNull(), C.dims_height("dims")).alias("height"),
        "text_content1",
        "text_content2",
        "page_id",
        "ad_id",
        "all_urls",
        C.parse_timestamp("import_time").alias("import_time"),
        F.col("import_time").isNotNull().alias("is_imported"),
        "checksum",
        (
            F.coalesce(F.col("type").isin(*MEDIA_TYPES), F.lit(False))
            & F.col("ad_id").isNotNull()
            & size.isNotNull()
        ).alias("valid"),
    )


def conform_scrape_log(raw: DataFrame) -> DataFrame:
    """Log rows with a parsed time, the message kind and the named ad."""
    msg = F.col("message")
    inner = F.expr(
        "substring(message, 4, length(message) - 3 - length(' did not have any media'))"
    )
    is_no_media = (
        msg.startswith(C.NO_MEDIA_PREFIX)
        & msg.endswith(C.NO_MEDIA_SUFFIX)
        & (F.length(msg) > len(C.NO_MEDIA_PREFIX) + len(C.NO_MEDIA_SUFFIX))
    )
    kind = (
        F.when(is_no_media, F.lit("no_media"))
        .when(msg == C.RATE_LIMIT_MESSAGE, F.lit("rate_limit"))
        .otherwise(F.lit("other"))
    )
    return (
        raw.select(
            C.parse_timestamp("msg_time").alias("msg_time"),
            "message",
            kind.alias("kind"),
            F.when(is_no_media, inner).alias("ad_id"),
        )
        .withColumn("valid", F.col("msg_time").isNotNull() & (F.col("kind") != "other"))
    )


def double_text(c) -> F.Column:
    """Shortest decimal text of a double, '.0' kept on whole numbers.

    Spark writes doubles as Java does: shortest digits, but in scientific
    notation (``1.0E7``, ``1.0E-4``) at or above 1e7 and below 1e-3.  Those
    digits are moved around the decimal point to give plain decimal text.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = c.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(plain, sci, 1)
    digits = F.concat(F.regexp_extract(plain, sci, 2),
                      F.regexp_replace(F.regexp_extract(plain, sci, 3), "0+$", ""))
    exp = F.regexp_extract(plain, sci, 4).try_cast("int")
    n = F.length(digits)
    whole = F.when(
        n <= exp + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rebuilt = F.concat(sign, F.when(exp >= 0, whole).otherwise(small))
    return F.when(plain.rlike(sci), rebuilt).otherwise(plain)


def export_catalog_text(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed catalog rows written back in the legacy all-text layout.

    ``keep`` names extra columns (such as ``run_id``) carried in front.
    """
    return rows.select(
        *(keep or []),
        "file_name",
        "type",
        "url",
        F.col("size").cast("string").alias("size"),
        F.when(F.col("type") == "image", F.lit("0"))
        .otherwise(double_text("duration")).alias("duration"),
        "dims",
        "text_content1",
        "text_content2",
        "page_id",
        "ad_id",
        "all_urls",
        C.second_text("import_time").alias("import_time"),
        "checksum",
    )
