"""Scoring price requests as they arrive, with the saved models, exactly once per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.requests import validate_requests
from pricelens.plans.models import FittedModels, fitted_models
from pricelens.plans.scoring import SCORED_COLUMNS, score_requests
from pricelens.sources.tables import PRICE_REQUESTS, table_path
from pricelens.streaming.listings import run_batches, stream_folder
from pricelens.streaming.sinks import append_new
from pricelens.streaming.sources import table_stream

REQUEST_BUCKETS = 64


def start_request_scoring(spark: SparkSession, source: DataFrame, models: FittedModels, sink: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the scored requests of a stream to the Parquet table ``sink``, each request once."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod("request_id", F.lit(REQUEST_BUCKETS)).cast("int")
        scored = score_requests(validate_requests(batch.dropDuplicates(["request_id"])), models).select(*SCORED_COLUMNS)
        append_new(scored.withColumn("bucket", bucket), sink, ["request_id"], "bucket")

    return run_batches(source, publish, checkpoint, available_now)


def stream_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price_requests as a stream with the models saved for ``data_dir``; return the scored table."""
    models = fitted_models(spark, data_dir)
    folder = stream_folder(spark, "scored_requests", data_dir)
    source = table_stream(spark, table_path(data_dir, PRICE_REQUESTS))
    query = start_request_scoring(spark, source, models, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table").select(*SCORED_COLUMNS)
