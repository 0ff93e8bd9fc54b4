"""Look-alike images against a comparison of all pairs, and on small pictures made up for the test."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstash.functions.pictures import brightness_steps
from adstash.operators import lookalikes
from adstash.operators.lookalikes import near_duplicate_images
from adstash.plans import reports
from adstash.sources.tables import SCHEMAS, read_table
from adstash.sources.workspace import checkpoint_root

CATALOG = "checksum string, type string, ad_id string"


def all_pairs(catalog, pictures):
    """Clusters of the rows ``(checksum, width, height, pixels)`` by comparing each two."""
    ads = {}
    for checksum, kind, ad in catalog:
        if kind == "image" and checksum:
            ads.setdefault(checksum, set()).add(ad)
    steps = {c: brightness_steps(pixels, w, h) for c, w, h, pixels in pictures if c in ads}
    steps = {c: s for c, s in steps.items() if s != (None, None)}
    cluster = {c: {c} for c in steps}
    for a, b in combinations(steps, 2):
        both = [(x, y) for x, y in zip(steps[a], steps[b]) if x is not None and y is not None]
        if any(((x ^ y) & (1 << 64) - 1).bit_count() <= 2 for x, y in both) and cluster[a] is not cluster[b]:
            cluster[a] |= cluster[b]
            for c in cluster[b]:
                cluster[c] = cluster[a]
    return {(c, min(m), len(m), len(ads[c] - {None})) for c, m in cluster.items() if len(m) > 1}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_samples_equal_all_pairs(spark, folder, request):
    root = request.getfixturevalue(folder)
    catalog = read_table(spark, root, "media_catalog").select("checksum", "type", "ad_id").collect()
    want = all_pairs(catalog, read_table(spark, root, "image_pixels").collect())
    got = [tuple(row) for row in reports.near_duplicate_images(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert want


def test_copies_are_found_and_others_left(spark):
    rng = np.random.default_rng(5)
    picture = lambda: np.kron(rng.integers(0, 256, (8, 8, 3)), np.ones((2, 2, 1))).astype(np.uint8)
    first, other = picture(), picture()
    made = {
        "a": first,
        "b": np.repeat(np.repeat(first, 2, 0), 2, 1),  # twice the size
        "c": np.clip(first.astype(int) + rng.integers(-1, 2, first.shape), 0, 255).astype(np.uint8),  # encoded again
        "d": other,
        "plain": np.full((9, 9, 3), 80, np.uint8),
        "plain too": np.full((9, 9, 3), 81, np.uint8),
        "unused": first,
    }
    rows = [(name, p.shape[1], p.shape[0], bytearray(p.tobytes())) for name, p in made.items()]
    rows += [("cut", 16, 16, bytearray(first.tobytes()[:-5])), ("empty", 0, 0, bytearray()), ("null", 3, 3, None)]
    pictures = spark.createDataFrame(rows, SCHEMAS["image_pixels"])
    names = [row[0] for row in rows if row[0] != "unused"]
    catalog = spark.createDataFrame([(n, "image", "1") for n in names] + [("a", "image", "2"), (None, "image", "3")], CATALOG)
    got = {tuple(row) for row in near_duplicate_images(catalog, pictures).collect()}
    assert got == {("a", "a", 3, 2), ("b", "a", 3, 1), ("c", "a", 3, 1)}
    assert near_duplicate_images(catalog, pictures.limit(0)).collect() == []


def test_written_data_follows_the_number_of_pictures(spark, monkeypatch):
    # Made-up descriptions: all that differ from one number in at most two places, so each is close to many.
    monkeypatch.setattr(lookalikes, "picture_steps", lambda pixels, width, height: F.struct(
        F.conv(F.hex(pixels), 16, -10).cast("long").alias("across"), F.lit(None).cast("long").alias("down")))
    steps = [0x0123456789ABCDEF ^ (1 << i | 1 << j) for i in range(64) for j in range(i + 1)]
    rows = [(f"{n:064d}", 8, 8, bytearray(s.to_bytes(8))) for n, s in enumerate(steps)]
    pictures = spark.createDataFrame(rows, SCHEMAS["image_pixels"])
    catalog = spark.createDataFrame([(row[0], "image", "1") for row in rows], CATALOG)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    written = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = written()
    got = near_duplicate_images(catalog, pictures).collect()
    assert {tuple(row) for row in got} == {(row[0], rows[0][0], len(rows), 1) for row in rows}
    assert written() - before < 500 * len(rows)
