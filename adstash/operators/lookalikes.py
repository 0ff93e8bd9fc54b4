"""Images that look the same although their bytes differ: resized or re-encoded copies.

A picture is described by where its brightness rises from left to right and from top to
bottom, 64 places each.  Two pictures are linked when either description differs in at most
two places, and linked pictures form clusters.

No pairs of pictures are compared one by one.  The distinct descriptions of each direction
are joined with themselves as near-duplicate texts are, three rows for each, which yields
only the links that hold groups together.  Clusters are the connected components over these
links and over pictures that share a description, as pairs of numbers.  Pictures with equal
descriptions enter once, so a picture with very many copies costs little more than one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.functions.pictures import picture_steps
from adstash.sources.workspace import checkpoint_root

#: Places in which the descriptions of two linked pictures may differ.
MAX_PLACES = 2


def _links(looks: DataFrame, direction: str) -> list[DataFrame]:
    """Pairs ``(a, b)`` of looks whose descriptions in this direction are equal or close."""
    from adstash.llm.simhash import close_fingerprints

    described = looks.where(F.col(direction).isNotNull()).select("number", F.col(direction).alias("fingerprint"))
    first = described.groupBy("fingerprint").agg(F.min("number").alias("first")).checkpoint()
    equal = described.join(first, "fingerprint").where("number != first").select(F.col("number").alias("a"), F.col("first").alias("b"))
    found = close_fingerprints(first.select("fingerprint"), MAX_PLACES)
    close = (
        found.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a")), "a")
        .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b")), "b")
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    )
    return [equal, close]


def near_duplicate_images(catalog_raw: DataFrame, pictures: DataFrame) -> DataFrame:
    """One row per cataloged image that looks like another: its cluster, the cluster's size, and its ads.

    ``pictures`` has the decoded pixels by checksum.  A cluster is named by its smallest
    checksum.  Pictures without a catalog row, with cut pixel data or of one plain colour
    are left out.
    """
    # Here, so that the other reports do not need the packages of the corpus operators.
    from adstash.llm.components import component_roots

    checkpoint_root(catalog_raw.sparkSession)
    used = (
        catalog_raw.where("type = 'image' AND checksum != ''")
        .groupBy("checksum")
        .agg(F.count_distinct("ad_id").alias("n_ads"))
    )
    described = (
        pictures.select("checksum", picture_steps("pixels", "width", "height").alias("steps"))
        .select("checksum", "steps.*")
        .where("across IS NOT NULL OR down IS NOT NULL")
        .join(used, "checksum")
        .checkpoint()
    )
    # Written down before they are used, so that every step sees the same numbers.
    looks = described.groupBy("across", "down").agg(F.min("checksum").alias("look")).withColumn(
        "number", F.monotonically_increasing_id()).checkpoint()
    roots = component_roots(reduce(DataFrame.union, _links(looks, "across") + _links(looks, "down")))
    rooted = looks.join(roots, F.col("number") == F.col("node"), "left").withColumn("root", F.coalesce("root", "number")).checkpoint()
    names = rooted.groupBy("root").agg(F.min("look").alias("cluster_id")).checkpoint()
    named = rooted.join(names, "root").select(F.col("across").alias("a"), F.col("down").alias("d"), "cluster_id").checkpoint()
    same = F.col("across").eqNullSafe(F.col("a")) & F.col("down").eqNullSafe(F.col("d"))
    clustered = described.join(named, same).select("checksum", "cluster_id", "n_ads").checkpoint()
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    return clustered.join(sizes.checkpoint(), "cluster_id").select("checksum", "cluster_id", "cluster_size", "n_ads")
