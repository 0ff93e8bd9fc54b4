"""Connected components of shared content, against a brute-force union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from adstash.operators.clusters import shared_asset_clusters
from adstash.plans import reports
from tests.compare import duck_rows


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_checksum = {}
    for ad, ck in pairs:
        parent.setdefault(ad, ad)
        by_checksum.setdefault(ck, []).append(ad)
    for ads in by_checksum.values():
        for other in ads[1:]:
            a, b = find(ads[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for ad in parent:
        members.setdefault(find(ad), []).append(ad)
    out = {}
    for root, ads in members.items():
        cks = {ck for ad, ck in pairs if ad in set(ads)}
        for ad in ads:
            out[ad] = (min(ads), len(ads), len(cks))
    return out


def test_matches_union_find(spark, sf001, odd):
    for root in (sf001, odd):
        _, pairs = duck_rows(root, """
            SELECT DISTINCT ad_id, checksum FROM media_catalog
            WHERE ad_id IS NOT NULL AND checksum IS NOT NULL AND checksum <> ''""")
        expected = brute_force(pairs)
        got = {r.ad_id: (r.cluster_id, r.cluster_size, r.n_checksums)
               for r in reports.shared_asset_clusters(spark, root).collect()}
        assert got == expected


def test_long_chain_and_hot_checksum(spark):
    # Made-up ads: a chain a0-a1-...-a40 linked by consecutive checksums, and
    # one checksum shared by 200 ads.
    rows = [(f"a{i:02d}", f"c{i}") for i in range(40)] + [(f"a{i + 1:02d}", f"c{i}") for i in range(40)]
    rows += [(f"h{i:03d}", "hot") for i in range(200)] + [("solo", "s1"), ("solo", ""), (None, "c0")]
    df = spark.createDataFrame(rows, "ad_id string, checksum string")
    got = {r.ad_id: (r.cluster_id, r.cluster_size, r.n_checksums)
           for r in shared_asset_clusters(df).collect()}
    assert got["a40"] == ("a00", 41, 40)
    assert got["h199"] == ("h000", 200, 1)
    assert got["solo"] == ("solo", 1, 1)
    assert len(got) == 41 + 200 + 1
    assert df.where(F.col("ad_id").isNull()).count() == 1
