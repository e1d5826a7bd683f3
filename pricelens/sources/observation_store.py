"""A raw observation store that merges feed files exactly once.

The store keeps one row per (source_file, source_line). Loads may present the
same file twice (a redelivered file, a rerun, a restart after a stop); merging
is an upsert on the source key, and the store never holds a key twice.

Layout below the store folder:

* ``data/batch=<id>/file_bucket=<n>/`` - the rows each load added, split by a
  hash bucket of the source file so that the key check of a later load reads
  only the buckets of the files it brings;
* ``ledger/`` - one row per batch and file that it brought rows of. A batch
  counts as written only once its ledger rows are written, so rows of a load
  that stopped half-way are never read, and the rerun writes them again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.tables import SOURCE_KEY

FILE_BUCKETS = 64


class ObservationStore:
    def __init__(self, spark: SparkSession, path: str, buckets: int = FILE_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def ledger(self) -> DataFrame:
        """(source_file, batch, rows, loaded_at): how many new rows each batch brought of each file."""
        if not self._exists(self.ledger_path):
            return self.spark.createDataFrame([], "source_file string, batch string, rows bigint, loaded_at timestamp")
        return self.spark.read.parquet(self.ledger_path)

    def _committed(self) -> DataFrame | None:
        if not self._exists(self.data_path) or not self._exists(self.ledger_path):
            return None
        batches = self.ledger().select("batch").distinct()
        data = self.spark.read.parquet(self.data_path)
        return data.join(batches, on="batch", how="left_semi")

    def rows(self) -> DataFrame | None:
        """The store's rows (without the bookkeeping columns), or None when empty."""
        data = self._committed()
        return None if data is None else data.drop("batch", "file_bucket")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("source_file"), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame) -> str:
        """Add the observations of ``batch`` that the store lacks, whole files or parts of them; returns the batch id."""
        # Copies agree in every column, so one row per source key is enough.
        fresh = batch.dropDuplicates(SOURCE_KEY).withColumn("file_bucket", self._bucket())
        existing = self._committed()
        if existing is not None:
            buckets = [r.file_bucket for r in fresh.select("file_bucket").distinct().collect()]
            keys = existing.where(F.col("file_bucket").isin(buckets)).select("file_bucket", *SOURCE_KEY)
            fresh = fresh.join(keys, on=["file_bucket", *SOURCE_KEY], how="left_anti")
        batch_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        target = f"{self.data_path}/batch={batch_id}"
        # Large buckets are split over tasks and small ones share one, so files have a useful size.
        fresh.hint("rebalance", "file_bucket").write.mode("errorifexists").partitionBy("file_bucket").parquet(target)
        # An explicit schema also reads a batch that added no rows.
        written = self.spark.read.schema(fresh.schema).parquet(target)
        per_file = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        entries = per_file.select("source_file", F.lit(batch_id).alias("batch"), F.col("rows").cast("bigint").alias("rows"),
                                  F.current_timestamp().alias("loaded_at"))
        entries.coalesce(1).write.mode("append").parquet(self.ledger_path)
        return batch_id
