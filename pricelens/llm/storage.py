"""Cutting lineage with tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricelens.session import shared_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a folder of its own below the shared folder and read it back.

    The shuffle files of the write go as soon as it is done. Otherwise executors keep them until the driver happens to
    collect its garbage, which can be after many more writes.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
