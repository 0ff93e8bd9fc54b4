"""Shared working folders and versioned table publishing.

Intermediate tables, stored batches and published queue versions live in
the folder the cluster names in ``spark.checkpoint.dir``; that folder is on
shared storage, so a lost executor never takes written results with it.

A *versioned table* is a folder of complete snapshots ``v=<n>``.  A writer
prepares its snapshot in a hidden folder of its own and then gives it the
next number by one atomic rename, which fails if another writer took that
number first.  Readers take the newest number, so they see either the old
or the new table, never a mix.  A writer whose snapshot depends on the
table's present state (:func:`publish_change`) works it out again from the
newer version whenever it comes second, so writers at the same time never
undo each other.  A version remembers the step that made it, so a rerun of
the step finds its own result.

No output is deleted or overwritten (a :class:`Scratch` removes the scratch
tables it wrote itself, a writer the snapshot that came second).  A rerun of a step writes a new
``attempt=<id>`` folder (ids sort by time), and readers take the newest
finished attempt, so a rerun replaces an output for every reader without
removing the earlier one.  A step whose output is fixed by its inputs (a
numbered version, a stream's micro-batch) is written once: a finished
folder is kept as it is, and an unfinished one, left by a failed attempt
with no visible files, is written into again.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Begins the name of the empty file that names a version's step.
STEP_MARK = "_step-"
#: Rows that a version took out of its table or replaced, kept beside the rest of it.
REMOVED = "_removed"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up in local mode when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder")
            root = tempfile.mkdtemp(prefix="adstash-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Scratch tables of one job run, removed together when the run is done.

    A scratch table is a DataFrame written once as parquet in a new folder
    under the checkpoint folder and read back.  This cuts the lineage as
    ``checkpoint`` does, and the copy survives lost executors because it
    lives on shared storage; unlike a checkpoint's serialized rows it is
    columnar, so each later step reads only the columns it uses, and
    adaptive execution plans with its real size.

    Only folders this object created are ever removed, and only by
    :meth:`release`, which a job calls once its outputs are written and
    nothing it returns reads the scratch tables any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def table(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write ``df`` as a new scratch table and return it read back.

        With ``by`` the rows of each value of that column get a file of their own, which is
        all that a reader of this value opens.
        """
        path = scratch_dir(self.spark, name)
        if by:
            df.repartition(by).write.partitionBy(by).parquet(path)
        else:
            df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns) if by else self.spark.read.parquet(path)

    def release(self) -> None:
        """Remove the folders this object wrote."""
        for path in self.paths:
            _drop(self.spark, path)
        self.paths = []


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _drop(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, jpath, _ = _fs(spark, folder)
    fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


class Version(NamedTuple):
    """A finished version of a table."""

    number: int
    steps: tuple[str, ...]
    path: str

    @property
    def step(self) -> str:
        """The only or first step that made the version, '' if it has no name."""
        return self.steps[0] if self.steps else ""


def finished_versions(spark: SparkSession, base: str) -> list[Version]:
    """The versions under ``base``, ascending."""
    fs, jpath, _ = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        if m := re.fullmatch(r"v=(\d+)", st.getPath().getName()):
            names = [f.getPath().getName() for f in fs.listStatus(st.getPath())]
            if "_SUCCESS" in names:
                steps = tuple(sorted(n.removeprefix(STEP_MARK) for n in names if n.startswith(STEP_MARK)))
                out.append(Version(int(m[1]), steps, f"{base.rstrip('/')}/{m[0]}"))
    return sorted(out)


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` that finished writing, ascending."""
    return [v.number for v in finished_versions(spark, base)]


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    versions = finished_versions(spark, base)
    return versions[-1].path if versions else None


def step_version_path(spark: SparkSession, base: str, step: str) -> str | None:
    """The newest finished version that ``step`` made."""
    made = [v.path for v in finished_versions(spark, base) if step in v.steps]
    return made[-1] if made else None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` unless a finished write is already there.

    For outputs fixed by their inputs (a numbered version, a replayed
    micro-batch): the finished folder is kept; a folder left unfinished by a
    failed attempt holds no visible files and is written into.
    """
    if not is_complete(df.sparkSession, path):
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return path


def _take_name(spark: SparkSession, folder: str, name: str) -> bool:
    """Rename ``folder`` to ``name`` in one atomic step; false if something has that name already."""
    fs, source, jvm = _fs(spark, folder)
    target = jvm.org.apache.hadoop.fs.Path(name)
    if fs.getScheme() == "file":
        try:
            os.rename(source.toUri().getPath(), target.toUri().getPath())
        except OSError:
            if path_exists(spark, name):
                return False
            raise
        return True
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    try:
        files.rename(fs.makeQualified(source), fs.makeQualified(target), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _prepare(df: DataFrame, base: str, steps: Sequence[str], removed: DataFrame | None = None) -> str:
    """Write a snapshot to a hidden folder of its own."""
    folder = f"{base.rstrip('/')}/_new-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    if removed is not None:
        removed.write.parquet(f"{folder}/{REMOVED}")
    fs, _, jvm = _fs(df.sparkSession, folder)
    for step in steps:
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, STEP_MARK + step), False).close()
    return folder


def publish_version(df: DataFrame, base: str, version: int | None = None, step: str | None = None) -> str:
    """Write ``df`` as a complete version of the table at ``base``.

    Without ``version`` the next free number is taken.  With ``version`` or
    ``step`` (work that must give the same version on a rerun) an existing
    finished version is kept.  Returns the version folder.  ``df`` must not
    depend on the table's newest version; see :func:`publish_change`.
    """
    spark = df.sparkSession
    if step and (made := step_version_path(spark, base, step)):
        return made
    if version is not None and version in list_versions(spark, base):
        return f"{base.rstrip('/')}/v={version}"
    folder = _prepare(df, base, [step] if step else [])
    while True:
        target = f"{base.rstrip('/')}/v={version or max(list_versions(spark, base), default=0) + 1}"
        if _take_name(spark, folder, target):
            return target
        if version is not None:
            _drop(spark, folder)
            return target


def publish_change(spark: SparkSession, base: str, change: Callable[[Version | None], tuple[DataFrame, DataFrame | None]],
                   step: str | Sequence[str] | None = None) -> str:
    """Publish what ``change`` makes of the newest version of the table at ``base``.

    ``change`` gets the newest version, or none, and returns the new snapshot and what it takes out
    or replaces, if others need to know (:func:`removed_since`).  If another writer
    publishes in the meantime, ``change`` is applied again, to that writer's version.  A
    ``step`` that was published before is not repeated; a change that does the work of several steps
    names them all.  Returns the version folder.
    """
    steps = [step] if isinstance(step, str) else list(step or [])
    while True:
        versions = finished_versions(spark, base)
        if steps and (made := [v.path for v in versions if set(steps) <= set(v.steps)]):
            return made[-1]
        newest = versions[-1] if versions else None
        snapshot, removed = change(newest)
        folder = _prepare(snapshot, base, steps, removed)
        target = f"{base.rstrip('/')}/v={newest.number + 1 if newest else 1}"
        if _take_name(spark, folder, target):
            return target
        _drop(spark, folder)


def removed_since(spark: SparkSession, base: str, number: int, schema: str) -> DataFrame:
    """Keys of the rows that versions after ``number`` took out of the table."""
    later = [f"{v.path}/{REMOVED}" for v in finished_versions(spark, base) if v.number > number]
    tables = [spark.read.schema(schema).parquet(path) for path in later if path_exists(spark, path)]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], schema))


def attempt_id() -> str:
    """A new attempt id; ids of later attempts sort after earlier ones."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def write_attempt(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt under ``base``; returns the attempt folder."""
    target = f"{base.rstrip('/')}/attempt={attempt_id()}"
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_attempt_path(spark: SparkSession, base: str) -> str | None:
    """The newest finished ``attempt=<id>`` folder under ``base``."""
    fs, jpath, jvm = _fs(spark, base)
    if not fs.exists(jpath):
        return None
    done = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{base.rstrip('/')}/{max(done)}" if done else None


def write_keyed_attempt(df: DataFrame, base: str, key: str, covered: DataFrame) -> str:
    """Write rows partitioned by ``key`` (such as ``run_id``) as one new attempt.

    ``covered`` lists the keys this attempt speaks for, also those that now
    have no rows.  Rows go to ``<base>/attempt=<id>/<key>=<k>`` and the
    covered keys to ``<base>/_keys``, each attempt to folders of its own, so
    several jobs can write at once; :func:`read_keyed_latest` returns, for
    each key, the rows of its newest attempt, so rerunning the step for some
    keys replaces exactly those keys, emptied ones included.
    """
    attempt = f"attempt={attempt_id()}"
    df.write.partitionBy(key).parquet(f"{base.rstrip('/')}/{attempt}")
    covered.select(key).distinct().write.parquet(f"{base.rstrip('/')}/_keys/{attempt}")
    return base


def read_keyed_latest(spark: SparkSession, base: str, key: str, schema: str | None = None) -> DataFrame:
    """Rows of the newest attempt of each key under ``base``."""
    keys = spark.read.parquet(f"{base.rstrip('/')}/_keys")
    newest = keys.groupBy(key).agg(F.max("attempt").alias("attempt"))
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(base)
    return df.join(newest, [key, "attempt"], "left_semi").drop("attempt")


def read_latest(spark: SparkSession, base: str, schema: str) -> DataFrame | None:
    path = latest_version_path(spark, base)
    if path is None:
        return None
    return spark.read.schema(schema).parquet(path)
