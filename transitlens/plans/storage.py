"""Where jobs write, and how a written table is replaced atomically.

Jobs write under a workspace in the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without one gets a fresh folder of
its own, which is then also used for checkpoints; on a cluster the setting is
required, because executors share no local folder.

A published table is a folder of versions ``v=<sortable stamp>``; each
version is written completely by one Spark job, whose commit marks it with
``_SUCCESS``.  Readers take the newest committed version, so a table is
replaced in one step, a job stopped mid-write leaves the previous version in
force, and a rerun simply commits a newer version.  Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "v="


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and set as the
    checkpoint folder, so checkpoints and outputs still have a home.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    in_use = sc.getCheckpointDir()
    if in_use:
        return in_use.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="transitlens-")
    sc.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for outputs derived from ``data_dir``, keyed by its address or absolute local path."""
    address = data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(address.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "transitlens", key, *parts])


def input_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and times of change.

    Results stored under a folder named by it are found again only while the
    input they were made from is unchanged.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    )
    return hashlib.sha1(repr(tuple(files.first())).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> list[str]:
    """Versions under ``table_dir`` that hold the file ``marker``, which is written last; oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                out.append(name)
    return sorted(out)


def new_version() -> str:
    return f"{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of ``table_dir`` and return it read back."""
    path = f"{table_dir.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current (newest committed) version of a published table."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version of table {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{versions[-1]}")


def has_published(spark: SparkSession, table_dir: str) -> bool:
    return bool(committed_versions(spark, table_dir))


def batch_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    """Published sub-tables ``batch=<n>`` of an appended table, each at its newest version."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            sub = f"{table_dir.rstrip('/')}/{name}"
            versions = committed_versions(spark, sub)
            if versions:
                out.append(f"{sub}/{versions[-1]}")
    return sorted(out)
