"""Tables that streams append to, each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.storage import path_exists


def append_new(rows: DataFrame, table: str, keys: list[str], part: str) -> list:
    """Append the rows whose keys ``table`` doesn't hold yet; return the values of ``part`` among ``rows``.

    The table is partitioned by ``part``, which must follow from the keys, so only the partitions
    that ``rows`` touch are read. However late a row arrives, and whether or not a micro-batch
    is written again after a stop, each key ends up in the table once.
    """
    # Read more than once, so the batch is computed once and kept meanwhile.
    fresh = rows.dropDuplicates(keys).persist()
    try:
        touched = [r[0] for r in fresh.select(part).distinct().collect()]
        if touched:
            new = fresh
            if path_exists(rows.sparkSession, table):
                known = rows.sparkSession.read.schema(rows.schema).parquet(table)
                new = fresh.join(known.where(known[part].isin(touched)).select(keys), keys, "left_anti")
            new.write.mode("append").partitionBy(part).parquet(table)
        return touched
    finally:
        fresh.unpersist()


def written(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """What a stream has written so far, with the given DDL schema; no rows before its first batch."""
    nothing = spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(table).select(nothing.columns) if path_exists(spark, table) else nothing
