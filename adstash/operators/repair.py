"""Repairing stored catalog rows: old spellings of numbers, and checksums that were never recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.functions import columns as C
from adstash.operators.store import files_at
from adstash.sources.tables import CATALOG_COLUMNS
from adstash.sources.workspace import Scratch


def _respelled(catalog_raw: DataFrame) -> DataFrame:
    """Sizes without a zero fraction (``12044.0``) and dimensions without blanks (``1080 x 1080``)."""
    size, dims = F.col("size"), F.col("dims")
    return catalog_raw.select(
        *CATALOG_COLUMNS,
        F.when(size.rlike(r"^[0-9]+\.0+\z"), F.substring_index(size, ".", 1)).otherwise(size).alias("new_size"),
        F.when(dims.rlike(r"^[0-9]+ *x *[0-9]+\z"), F.replace(dims, F.lit(" "), F.lit(""))).otherwise(dims).alias("new_dims"),
    )


def repair_media_catalog(catalog_raw: DataFrame, files: DataFrame, scratch: Scratch,
                         root: str = C.STORE_ROOT) -> DataFrame:
    """Every catalog row with its repaired values and the names of the columns that changed.

    A missing checksum is taken from the row's stored file, if that has the recorded
    size.  Only files of such rows are opened, and only these rows are joined.  A second
    repair changes nothing.
    """
    rows = _respelled(catalog_raw)
    unknown = F.coalesce(F.col("checksum") == "", F.lit(True))
    month = C.month_folder(C.parse_timestamp("import_time"))
    missing = rows.where(unknown).withColumn("path", C.asset_path("type", month, "file_name", root)) \
        .withColumn("n_bytes", C.parse_long("new_size"))
    wanted = scratch.table(missing.where(F.col("path").isNotNull() & F.col("n_bytes").isNotNull()).select("path").distinct(), "wanted_paths")
    hashes = (
        files_at(files.select("path", "content"), wanted)
        .select("path", F.octet_length("content").cast("bigint").alias("n_bytes"), C.sha256_hex("content").alias("found"))
        .groupBy("path", "n_bytes").agg(F.min("found").alias("found"))
    )
    filled = missing.join(hashes, ["path", "n_bytes"], "left").withColumn("new_checksum", F.coalesce("found", "checksum"))
    kept = rows.where(~unknown).withColumn("new_checksum", F.col("checksum"))
    both = filled.select(*kept.columns).unionByName(kept)
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in ("checksum", "dims", "size")]
    repaired = ("size", "dims", "checksum")
    return both.select(*[F.col(f"new_{c}").alias(c) if c in repaired else F.col(c) for c in CATALOG_COLUMNS],
                       F.array_compact(F.array(*changed)).alias("repaired"))
