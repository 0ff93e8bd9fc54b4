"""Writing small hand-made tables in the declared layouts."""

from __future__ import annotations

from adstash.sources.tables import SCHEMAS


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<root>/<name>.parquet``; missing tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
