"""Opening the files of a media store by path."""

from __future__ import annotations

import hashlib
import os

from adstash.operators import store
from adstash.plans import collection_jobs, store_jobs
from adstash.sources.tables import read_table
from tests.compare import normalized
from tests.media_bytes import png


def _written_store(spark, root: str, folder: str) -> list[str]:
    """The files of the ``media_files`` table as a store on disk."""
    paths = []
    for row in read_table(spark, root, "media_files").collect():
        paths.append(f"{folder}/" + "/".join(row.path.split("/")[-3:]))
        os.makedirs(os.path.dirname(paths[-1]), exist_ok=True)
        with open(paths[-1], "wb") as file:
            file.write(row.content)
    return paths


def test_opened_files_measure_like_the_table(spark, odd, scratch):
    paths = _written_store(spark, odd, scratch)
    wanted = spark.createDataFrame([(p,) for p in [*paths, f"{scratch}/image/m01_2023/none.jpg"]], "path string")
    got = store.measure_paths(wanted, scratch).drop("path").collect()
    want = store_jobs.measure_media_files(spark, odd).drop("path").collect()
    assert normalized([tuple(r) for r in got]) == normalized([tuple(r) for r in want])
    assert len(got) == len(paths) > 0


def test_collection_from_a_store_equals_collection_from_the_table(spark, odd, scratch):
    _written_store(spark, odd, f"{scratch}/media")
    rows = []
    for out, media in (("table", None), ("opened", f"file://{scratch}/media")):
        written = collection_jobs.run_collection(spark, odd, f"{scratch}/{out}", media=media)
        rows.append(normalized([tuple(r) for r in collection_jobs.read_run_outputs(spark, written["catalog"]).collect()]))
    assert rows[0] == rows[1] and rows[0]


def test_a_file_over_two_gigabytes(spark, scratch):
    # A made-up picture header, followed by more zeros than one value can hold.
    path, head, size = f"{scratch}/image/m07_2023/x_1_1.jpg", png(3, 4), 2**31 + 5
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as file:
        file.write(head)
        file.truncate(size)
    digest, left, zeros = hashlib.sha256(head), size - len(head), bytes(1 << 24)
    while left:
        digest.update(zeros[:left])
        left -= min(left, len(zeros))
    row = store.measure_paths(spark.createDataFrame([(path,)], "path string"), scratch).first()
    assert (row["size"], row.checksum, row.format, row.width, row.height) == (size, digest.hexdigest(), "png", 3, 4)
