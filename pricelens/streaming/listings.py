"""Streaming jobs over listing observations as their files land.

* ``clean_listings_stream``: valid observations, once per source row, appended
  to a Parquet table.
* ``category_daily_prices_stream``: per category and landing day, counts and
  price statistics kept up to date as files land.

Rows may land in any order and more than once: each micro-batch is compared with
what is already written, so nothing depends on how late a row is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.functions.rules import KeywordRule, keyword_category, load_keyword_rules
from pricelens.operators.cleaning import filter_valid_prices, parse_listing_fields, with_discount
from pricelens.session import work_path
from pricelens.plans.preparation import RATED_LISTINGS_SQL
from pricelens.sources.tables import CATEGORY_RULES, LISTING_PRICES, SOURCE_KEY, read_table, table_path
from pricelens.streaming.sinks import append_new, written
from pricelens.streaming.sources import table_stream

CLEAN_STREAM_SCHEMA = ("source_file string, source_line long, id string, ingested_at timestamp, actual_price double, "
                       "discounted_price double, discount_percentage double, category_clean string")
CLEAN_STREAM_COLUMNS = [c.split()[0] for c in CLEAN_STREAM_SCHEMA.split(", ")]
DAILY_SCHEMA = ("category_clean string, day date, observations long, mean_price double, min_price double, "
                "max_price double, mean_discount double")
FILE_BUCKETS = 64


def clean_observations(observations: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    """Valid, categorized observations, one per source row."""
    unique = observations.select(*SOURCE_KEY, "id", "ingested_at", "prices_amount_max", "prices_amount_min",
                                 "categories").dropDuplicates(SOURCE_KEY)
    parsed = with_discount(parse_listing_fields(unique))
    labeled = parsed.withColumn("category_clean", keyword_category("categories_raw", rules))
    return filter_valid_prices(labeled).select(*CLEAN_STREAM_COLUMNS)


def stream_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{name}-{tag}")


def start_clean_listings(spark: SparkSession, source: DataFrame, rules: list[KeywordRule], sink: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean observations of a stream to the Parquet table ``sink``, each source row once."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS)).cast("int")
        append_new(clean_observations(batch, rules).withColumn("file_bucket", bucket), sink, SOURCE_KEY, "file_bucket")

    return run_batches(source, publish, checkpoint, available_now)


def run_batches(source: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing_prices into the clean observations table and return the table.

    Runs until the files present now are processed; a rerun resumes from the
    checkpoint and only processes files that landed since.
    """
    folder = stream_folder(spark, "clean_listings", data_dir)
    rules = load_keyword_rules(read_table(spark, data_dir, CATEGORY_RULES))
    source = table_stream(spark, table_path(data_dir, LISTING_PRICES))
    query = start_clean_listings(spark, source, rules, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return written(spark, f"{folder}/table", CLEAN_STREAM_SCHEMA)


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def daily_prices(clean: DataFrame) -> DataFrame:
    """Per category and UTC landing day: observations, mean/min/max price and mean discount."""
    return clean.groupBy("category_clean", utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("discounted_price").alias("mean_price"),
        F.min("discounted_price").alias("min_price"), F.max("discounted_price").alias("max_price"),
        F.avg("discount_percentage").alias("mean_discount"))


def start_category_daily_prices(spark: SparkSession, source: DataFrame, rules: list[KeywordRule], table: str,
                                checkpoint: str, available_now: bool = True,
                                figures: Callable[[DataFrame], DataFrame] = daily_prices) -> StreamingQuery:
    """Keep the daily figures up to date in the folder ``table``.

    The clean observations are kept by landing day. Each micro-batch adds its new ones, computes the
    days it touches afresh and appends their figures, marked with its number; ``daily_figures``
    reads the latest of each day. ``figures`` computes one row per category_clean and day.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        clean = clean_observations(batch, rules).withColumn("day", utc_day("ingested_at"))
        days = append_new(clean, f"{table}/observations", SOURCE_KEY, "day")
        if days:
            kept = batch.sparkSession.read.schema(clean.schema).parquet(f"{table}/observations")
            (figures(kept.where(kept["day"].isin(days))).withColumn("batch", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(f"{table}/figures"))

    return run_batches(source, publish, checkpoint, available_now)


def daily_figures(spark: SparkSession, table: str, schema: str = DAILY_SCHEMA) -> DataFrame:
    """The latest figures per category and day that ``start_category_daily_prices`` has written to ``table``."""
    figures = written(spark, f"{table}/figures", f"{schema}, batch long")
    values = [c for c in figures.columns if c not in ("category_clean", "day", "batch")]
    return (figures.groupBy("category_clean", "day").agg(F.max_by(F.struct(*values), "batch").alias("latest"))
            .select("category_clean", "day", "latest.*"))


def stream_category_daily_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing_prices into the per-category daily figures and return them."""
    folder = stream_folder(spark, "category_daily_prices", data_dir)
    rules = load_keyword_rules(read_table(spark, data_dir, CATEGORY_RULES))
    source = table_stream(spark, table_path(data_dir, LISTING_PRICES))
    query = start_category_daily_prices(spark, source, rules, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return daily_figures(spark, f"{folder}/table")


STREAM_CLEAN_LISTINGS_SQL = f"""
SELECT DISTINCT source_file, source_line, id, ingested_at, actual_price, discounted_price, discount_percentage,
       category_clean
FROM ({RATED_LISTINGS_SQL}) r
WHERE actual_price IS NOT NULL AND discounted_price IS NOT NULL AND discount_percentage IS NOT NULL
  AND discounted_price <= actual_price
"""

STREAM_CATEGORY_DAILY_PRICES_SQL = f"""
SELECT category_clean, CAST(timezone('UTC', ingested_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS observations,
       avg(discounted_price) AS mean_price, min(discounted_price) AS min_price, max(discounted_price) AS max_price,
       avg(discount_percentage) AS mean_discount
FROM ({STREAM_CLEAN_LISTINGS_SQL}) s GROUP BY 1, 2
"""
