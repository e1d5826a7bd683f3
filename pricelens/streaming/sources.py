"""Streaming sources over Parquet tables that keep growing as files land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import local_path


def table_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table: a folder of files, or a single file.

    The schema is taken from the table as it is now; new files that land in
    the folder are picked up by later micro-batches. A file is read once: what is
    written later to a path that was read before is not seen.
    """
    schema = spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = local_path(table_path)
    if local is not None and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)
