"""Removal of repeated lines by overlapping three-line windows.

Three consecutive lines with text form a window; blank lines between them belong
to it but are not compared.  Each window is hashed, and of the windows with equal
hashes in the whole corpus the first occurrence stays: the one with the smallest
document id, then text hash, then position.  The lines covered by later occurrences are removed, so a
passage of three or more lines survives once and single common lines survive
everywhere.

Only hashes and positions are grouped, with a partial minimum on each task, so a
window that a third of all documents share costs one row per task there.  Texts
cross the network once, to meet their line numbers.

Null texts, empty texts and texts under three lines with text have no window and
stay as they are.  Rows equal in id and text count as one document and lose the
same lines.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstash.llm.columns import let, unused_name
from adstash.sources.workspace import checkpoint_root

WINDOW = 3


def line_windows(text: Column) -> Column:
    """``(hash, other_hash, first, last)`` of each window; line numbers start at 0."""
    def build(lines: Column) -> Column:
        def window(i: Column) -> Column:
            part = [F.get(lines, i + k) for k in range(WINDOW)]
            words = [p["line"] for p in part]
            return F.struct(
                F.xxhash64(*words).alias("hash"),
                F.xxhash64(F.lit(1), *words).alias("other_hash"),
                part[0]["at"].alias("first"),
                part[-1]["at"].alias("last"),
            )

        starts = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW))
        return F.transform(starts, window)

    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    return let(F.filter(numbered, lambda p: p["line"].rlike(r"\S")), build)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", removed: str = "n_removed"
) -> DataFrame:
    """``docs`` without the lines of passages that occur earlier in the corpus.

    The column ``removed`` counts the lines taken from each text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    windows = docs.select(
        F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text]).alias("text")).alias("doc"),
        F.explode(line_windows(docs[text])).alias("w"),
    ).select("doc", "w.*")
    place = F.struct("doc", "first")
    repeated = (
        windows.groupBy("hash", "other_hash")
        .agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .where("kept != latest")
        .drop("latest")
        .checkpoint()
    )
    later = (
        windows.join(repeated, ["hash", "other_hash"])
        .where(F.struct("doc", "first") != F.col("kept"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    doc, spans, covered = (unused_name(docs, n) for n in ("doc_key", "spans", "covered"))
    later = later.select(F.col("doc").alias(doc), F.col("spans").alias(spans))
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text]).alias("text"))
    joined = docs.withColumn(doc, key).join(later, doc, "left")
    numbers = F.array_distinct(
        F.flatten(F.transform(F.col(spans), lambda s: F.sequence(s["first"], s["last"])))
    )
    def without(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")

    return (
        joined.withColumn(covered, F.coalesce(F.size(numbers), F.lit(0)))
        .withColumn(text, F.when(F.col(covered) > 0, let(F.split(F.col(text), "\n"), without)).otherwise(F.col(text)))
        .withColumn(removed, F.col(covered))
        .select(*(c for c in docs.columns if c != removed), removed)
    )
