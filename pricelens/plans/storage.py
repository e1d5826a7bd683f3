"""Writing result tables to the shared folder and reading them back."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import fresh_work_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps start from the written files,
    so a lost executor never forces the whole plan to be recomputed.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_location(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's output ``name``, below the shared folder."""
    return fresh_work_path(spark, "tables", name)


def save_output(df: DataFrame, name: str) -> DataFrame:
    """Write a job's output table ``name`` to a new folder below the shared folder and read it back."""
    return write_table(df, table_location(df.sparkSession, name))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (for example ``_COMPLETE``)."""
    fs, jpath = _fs_path(spark, path)
    fs.create(jpath, True).close()


def table_signature(spark: SparkSession, path: str) -> list:
    """(file, size, modification time) of every file of a table, through the Hadoop file system,
    so it works on any storage the session can read."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return [path, None]
    files = fs.listFiles(jpath, True)
    out = []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return [path, sorted(out)]


def inputs_fingerprint(spark: SparkSession, paths: list[str], settings: dict) -> str:
    """A short hash identifying input tables (by their files) and the settings computed with them."""
    parts = {"settings": settings, "tables": [table_signature(spark, p) for p in paths]}
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


def publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Move a fully written folder into place under its final name.

    Writers build a result under a private staging name and publish it in one
    rename, so readers never see half of it and concurrent writers of the same
    result do not mix their files. Returns False when another writer published
    first; the caller then reads that result.
    """
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, final)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def replace(spark: SparkSession, staging: str, final: str) -> None:
    """Put a fully written folder in the place of ``final``.

    What was there before is moved beside it, to a name that starts with ``replaced-``, so jobs that still read
    it can find it and its owner decides when it goes.
    """
    fs, dst = _fs_path(spark, final)
    if fs.exists(dst):
        _, aside = _fs_path(spark, f"{dst.getParent()}/replaced-{dst.getName()}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(dst, aside):
            raise OSError(f"cannot move {final} aside")
    if not publish(spark, staging, final):
        raise OSError(f"cannot put {staging} in the place of {final}")
