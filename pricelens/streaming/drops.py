"""Price drops reported as listing observations land."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.price_drops import MAX_GAP_DAYS, drops, price_steps, sightings
from pricelens.operators.price_history import OFFER
from pricelens.plans.preparation import VALID_LISTINGS_SQL, sql_na, sql_strip
from pricelens.sources.tables import LISTING_PRICES, SOURCE_KEY, table_path
from pricelens.streaming.listings import run_batches, stream_folder, utc_day
from pricelens.streaming.sinks import append_new, written
from pricelens.streaming.sources import table_stream

_OFFER_SCHEMA = "id string, merchant string, condition string, currency string, seen_at timestamp, price double"
DROPS_SCHEMA = f"{_OFFER_SCHEMA}, previous_price double, previous_seen_at timestamp"
LATEST_SCHEMA = f"{_OFFER_SCHEMA}, batch long, seen_day date"


def latest_sightings(spark: SparkSession, table: str, batch_id: int, since: datetime.date, offers: DataFrame) -> DataFrame:
    """The last news of each of ``offers`` from batches before ``batch_id``, unless it is from before ``since``."""
    kept = written(spark, f"{table}/latest", LATEST_SCHEMA).where((F.col("seen_day") >= F.lit(since)) & (F.col("batch") < batch_id)).alias("kept")
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"offers.{c}")) for c in OFFER]
    touched = kept.join(offers.select(*OFFER).distinct().alias("offers"), reduce(lambda a, b: a & b, same), "left_semi")
    return touched.groupBy(*OFFER).agg(F.max(F.struct("seen_at", "price")).alias("last")).select(*OFFER, "last.*")


def start_price_drops(spark: SparkSession, source: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each price drop in a stream of raw observations to the folder ``table``, once.

    Files must arrive in landing order. Every micro-batch stores the last news of the offers that it touches, by the day it was
    seen, and reads only the days that its own rows can be compared with: older offers are forgotten. A batch that is
    repeated after a stop ignores what it stored before and finds the same drops again, which are then already there.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = sightings(batch).persist()
        try:
            oldest = seen.agg(F.min(utc_day("seen_at"))).first()[0]
            if oldest is None:
                return
            known = latest_sightings(spark, table, batch_id, oldest - datetime.timedelta(days=MAX_GAP_DAYS + 1), seen)
            steps = price_steps(seen.unionByName(known, allowMissingColumns=True)).where(F.col("landed").isNotNull())
            steps = steps.withColumn("seen_day", utc_day("seen_at")).persist()
            try:
                found = drops(steps).select(*OFFER, "seen_at", "price", "previous_price", "previous_seen_at",
                                            *[F.col(f"landed.{c}").alias(c) for c in SOURCE_KEY], "seen_day")
                append_new(found, f"{table}/drops", SOURCE_KEY, "seen_day")
                last = steps.groupBy(*OFFER).agg(F.max(F.struct("seen_at", "price", "seen_day")).alias("last"))
                (last.select(*OFFER, "last.*", F.lit(batch_id).cast("long").alias("batch"))
                 .write.mode("append").partitionBy("seen_day").parquet(f"{table}/latest"))
            finally:
                steps.unpersist()
        finally:
            seen.unpersist()

    return run_batches(source, publish, checkpoint, available_now)


def reported_drops(spark: SparkSession, table: str) -> DataFrame:
    """All price drops that ``start_price_drops`` has written to ``table``."""
    return written(spark, f"{table}/drops", DROPS_SCHEMA)


def stream_price_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the price drops table up to date with listing_prices and return it."""
    folder = stream_folder(spark, "price_drops", data_dir)
    source = table_stream(spark, table_path(data_dir, LISTING_PRICES))
    start_price_drops(spark, source, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return reported_drops(spark, f"{folder}/table")


STREAM_PRICE_DROPS_SQL = f"""
WITH v AS (
  SELECT DISTINCT id, {sql_strip(sql_na('prices_merchant'))} AS merchant, condition, upper({sql_strip(sql_na('prices_currency'))}) AS currency,
         discounted_price AS price, ingested_at, source_file, source_line,
         timezone('UTC', (SELECT max(try_strptime(x, '%Y-%m-%dT%H:%M:%SZ')) FROM unnest(string_split(prices_date_seen, ',')) AS t(x)
                          WHERE regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z'))) AS seen_at
  FROM ({VALID_LISTINGS_SQL}) l
),
timely AS (SELECT * FROM v WHERE merchant IS NOT NULL AND epoch_us(ingested_at) - epoch_us(seen_at) <= 7 * 86400000000),
marked AS (SELECT *, max(seen_at) OVER (PARTITION BY id, merchant, condition, currency ORDER BY ingested_at, source_file, source_line
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM timely),
steps AS (SELECT *, lag(price) OVER o AS previous_price, lag(seen_at) OVER o AS previous_seen_at FROM marked WHERE newest IS NULL OR seen_at > newest
          WINDOW o AS (PARTITION BY id, merchant, condition, currency ORDER BY ingested_at, source_file, source_line))
SELECT id, merchant, condition, currency, seen_at, price, previous_price, previous_seen_at FROM steps
WHERE price < previous_price AND epoch_us(seen_at) - epoch_us(previous_seen_at) <= 30 * 86400000000
"""
