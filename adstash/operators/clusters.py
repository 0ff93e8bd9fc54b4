"""Clusters of ads that share media content, directly or through other ads.

Ads and checksums form a bipartite graph; clusters are its connected
components over the ads.  Components are found by min-label propagation
with pointer jumping, all as DataFrame aggregations and joins:

1. each checksum takes the smallest label among its ads (``groupBy``
   checksum, partially aggregated, so a checksum shared by a third of all
   ads is still reduced map-side);
2. each ad takes the smallest label among its checksums;
3. each ad jumps to its label's label (a join of the label table with
   itself), which halves the remaining distance each round.

No pair of ads is ever materialized, so a hot checksum costs one row per
ad, not one per pair.  The reduced side of each join is materialized first:
adaptive execution then splits the rows of a hot checksum or giant cluster,
which it cannot do while an aggregate on the join key is part of the plan.  Each round's labels are checkpointed into the
session's checkpoint folder, cutting the lineage; the loop stops when a
round changes no label, which happens after a number of rounds that grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.sources.workspace import checkpoint_root


def ad_checksum_pairs(catalog_raw: DataFrame) -> DataFrame:
    """Distinct ``(ad_id, checksum)`` of rows with an ad and a non-empty checksum."""
    return (
        catalog_raw.where(
            F.col("ad_id").isNotNull() & F.col("checksum").isNotNull() & (F.col("checksum") != "")
        )
        .select("ad_id", "checksum")
        .distinct()
    )


def connected_labels(pairs: DataFrame, member: str = "ad_id", shared: str = "checksum") -> DataFrame:
    """``(member, label)``: the smallest member of each one's component; members are joined by what they share."""
    checkpoint_root(pairs.sparkSession)
    labels = pairs.select(member).distinct().withColumn("label", F.col(member)).checkpoint(eager=True)
    while True:
        per_checksum = pairs.join(labels, member).groupBy(shared).agg(F.min("label").alias("cl")).checkpoint()
        stepped = (
            pairs.join(per_checksum, shared)
            .groupBy(member)
            .agg(F.min("cl").alias("step"))
            .checkpoint()
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.step") == F.col(f"t.{member}"))
            .select(F.col(f"s.{member}").alias(member),
                    F.least(F.col("s.step"), F.col("t.step")).alias("label"))
        )
        new = jumped.checkpoint(eager=True)
        changed = (
            new.alias("n").join(labels.alias("o"), member)
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def shared_asset_clusters(catalog_raw: DataFrame) -> DataFrame:
    """One row per ad with a checksum: its cluster id, cluster size and cluster checksums."""
    checkpoint_root(catalog_raw.sparkSession)
    pairs = ad_checksum_pairs(catalog_raw).checkpoint()
    labels = connected_labels(pairs)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    checksums = (
        pairs.join(labels, "ad_id")
        .groupBy("label")
        .agg(F.count_distinct("checksum").alias("n_checksums"))
    )
    clusters = sizes.join(checksums, "label").checkpoint()
    return labels.join(clusters, "label").select(
        "ad_id", F.col("label").alias("cluster_id"), "cluster_size", "n_checksums"
    )
