"""Price histories kept up to date as feed files land."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.price_history import OFFER, joined_history, period, period_runs, price_quotes, reduced_quotes
from pricelens.plans.preparation import VALID_LISTINGS_SQL, sql_na, sql_strip
from pricelens.sources.tables import LISTING_PRICES, table_path
from pricelens.streaming.listings import run_batches, stream_folder
from pricelens.streaming.sinks import written
from pricelens.streaming.sources import table_stream

_OFFER_SCHEMA = "id string, merchant string, condition string, currency string"
QUOTES_SCHEMA = (f"{_OFFER_SCHEMA}, seen_at timestamp, price double, "
                 "told struct<ingested_at: timestamp, source_file: string, source_line: bigint>, period int")
RUNS_SCHEMA = f"{_OFFER_SCHEMA}, period int, price double, valid_from timestamp, last_seen timestamp, load bigint"


def start_price_history(spark: SparkSession, source: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the price histories below the folder ``table`` up to date with a stream of raw observations.

    Each micro-batch adds its quotes, then computes afresh the periods of the offers that it says something
    about, however old these are. Quotes may be added twice, as only the latest word on an instant counts, so a batch
    that is repeated after a stop changes nothing. ``maintained_history`` reads each period's newest runs.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        quotes = price_quotes(batch).withColumn("period", period("seen_at")).persist()
        try:
            periods = [r.period for r in quotes.select("period").distinct().collect()]
            if periods:
                quotes.write.mode("append").partitionBy("period").parquet(f"{table}/quotes")
                known = written(spark, f"{table}/quotes", QUOTES_SCHEMA).where(F.col("period").isin(periods)).alias("known")
                touched = quotes.select(*OFFER, "period").distinct().alias("touched")
                same = [F.col(f"known.{c}").eqNullSafe(F.col(f"touched.{c}")) for c in (*OFFER, "period")]
                runs = period_runs(reduced_quotes(known.join(touched, reduce(lambda a, b: a & b, same), "left_semi")))
                runs.withColumn("load", F.lit(time.time_ns())).write.mode("append").parquet(f"{table}/runs")
        finally:
            quotes.unpersist()

    return run_batches(source, publish, checkpoint, available_now)


def maintained_history(spark: SparkSession, table: str) -> DataFrame:
    """The price history of every offer that ``start_price_history`` has written to ``table``."""
    newest = F.max("load").over(Window.partitionBy(*OFFER, "period"))
    runs = written(spark, f"{table}/runs", RUNS_SCHEMA).withColumn("newest", newest).where("load = newest")
    return joined_history(runs)


def maintain_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the price history table up to date with listing_prices and return it.

    A rerun only takes in files that landed since.
    """
    folder = stream_folder(spark, "price_history", data_dir)
    source = table_stream(spark, table_path(data_dir, LISTING_PRICES))
    start_price_history(spark, source, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return maintained_history(spark, f"{folder}/table")


MAINTAIN_PRICE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT id, {sql_strip(sql_na('prices_merchant'))} AS merchant, condition, upper({sql_strip(sql_na('prices_currency'))}) AS currency,
         discounted_price AS price, prices_date_seen, ingested_at, source_file, source_line
  FROM ({VALID_LISTINGS_SQL}) l
),
q AS (
  SELECT id, merchant, condition, currency, price, timezone('UTC', try_strptime(part, '%Y-%m-%dT%H:%M:%SZ')) AS seen_at, ingested_at, source_file, source_line
  FROM (SELECT *, unnest(string_split(prices_date_seen, ',')) AS part FROM v WHERE merchant IS NOT NULL) p
  WHERE regexp_full_match(part, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
),
latest AS (
  SELECT * FROM q WHERE seen_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, merchant, condition, currency, seen_at ORDER BY ingested_at DESC, source_file DESC, source_line DESC) = 1
),
marked AS (SELECT *, lag(price) OVER o IS DISTINCT FROM price AS first_of_run FROM latest WINDOW o AS (PARTITION BY id, merchant, condition, currency ORDER BY seen_at)),
numbered AS (SELECT *, count(*) FILTER (WHERE first_of_run) OVER (PARTITION BY id, merchant, condition, currency ORDER BY seen_at) AS run FROM marked),
runs AS (SELECT id, merchant, condition, currency, any_value(price) AS price, min(seen_at) AS valid_from, max(seen_at) AS last_seen FROM numbered GROUP BY id, merchant, condition, currency, run)
SELECT *, lead(valid_from) OVER (PARTITION BY id, merchant, condition, currency ORDER BY valid_from) AS valid_to FROM runs
"""
