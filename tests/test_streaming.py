"""Streaming jobs resume exactly once after a stop, and agree with the batch computation."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.functions.rules import load_keyword_rules
from pricelens.plans.models import fitted_models
from pricelens.sources.tables import read_table
from pricelens.streaming.listings import (
    clean_observations, daily_figures, daily_prices, start_category_daily_prices, start_clean_listings,
)
from pricelens.streaming.requests import start_request_scoring
from pricelens.streaming.sources import table_stream

from .frames import assert_same_rows


def test_clean_stream_resumes_exactly_once(spark, small_dir, scratch):
    rules = load_keyword_rules(read_table(spark, small_dir, "category_rules"))
    raw = read_table(spark, small_dir, "listing_prices")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    raw.where(raw.source_file.isin(first)).write.parquet(f"{landing}/part=1")
    source = table_stream(spark, landing)
    sink, checkpoint = f"{scratch}/clean", f"{scratch}/checkpoint"
    start_clean_listings(spark, source, rules, sink, checkpoint).awaitTermination()
    # New files land, and one of the earlier files is delivered again; then the job restarts.
    raw.where(raw.source_file.isin(rest)).write.parquet(f"{landing}/part=2")
    raw.where(raw.source_file == first[0]).write.parquet(f"{landing}/part=3")
    start_clean_listings(spark, table_stream(spark, landing), rules, sink, checkpoint).awaitTermination()
    got = spark.read.parquet(sink).drop("file_bucket").toPandas()
    want = clean_observations(raw, rules).toPandas()
    assert_same_rows(got[sorted(got.columns)], want[sorted(want.columns)])


def test_daily_figures_stream_matches_batch(spark, small_dir, scratch):
    rules = load_keyword_rules(read_table(spark, small_dir, "category_rules"))
    raw = read_table(spark, small_dir, "listing_prices")
    raw.write.parquet(f"{scratch}/landing/part=1")
    table, checkpoint = f"{scratch}/daily", f"{scratch}/checkpoint"
    start_category_daily_prices(spark, table_stream(spark, f"{scratch}/landing"), rules, table,
                                checkpoint).awaitTermination()
    raw.write.parquet(f"{scratch}/landing/part=2")   # the same rows again: nothing may count twice
    start_category_daily_prices(spark, table_stream(spark, f"{scratch}/landing"), rules, table,
                                checkpoint).awaitTermination()
    got = daily_figures(spark, table).toPandas()
    want = daily_prices(clean_observations(raw, rules)).toPandas()
    assert_same_rows(got[sorted(got.columns)], want[sorted(want.columns)])


def _land_newest_first(raw, landing):
    """Two deliveries, the later half of the landing times first."""
    middle = raw.select(F.percentile_approx(F.unix_seconds("ingested_at"), 0.5)).first()[0]
    newest = F.unix_seconds("ingested_at") > middle
    yield raw.where(newest).write.parquet(f"{landing}/part=1")
    yield raw.where(~newest).write.parquet(f"{landing}/part=2")


def test_old_files_that_land_late_are_not_lost(spark, small_dir, scratch):
    rules = load_keyword_rules(read_table(spark, small_dir, "category_rules"))
    raw = read_table(spark, small_dir, "listing_prices")
    for _ in _land_newest_first(raw, f"{scratch}/landing"):
        source = table_stream(spark, f"{scratch}/landing")
        start_clean_listings(spark, source, rules, f"{scratch}/clean", f"{scratch}/c1").awaitTermination()
        start_category_daily_prices(spark, source, rules, f"{scratch}/daily", f"{scratch}/c2").awaitTermination()
    want = clean_observations(raw, rules)
    got = spark.read.parquet(f"{scratch}/clean").select(want.columns)
    assert_same_rows(got.toPandas(), want.toPandas())
    assert_same_rows(daily_figures(spark, f"{scratch}/daily").toPandas(), daily_prices(want).toPandas())


def test_every_request_is_scored_once_whatever_lands_first(spark, small_dir, scratch):
    models = fitted_models(spark, small_dir)
    requests = read_table(spark, small_dir, "price_requests")
    landing = f"{scratch}/landing"
    for part, rows in enumerate((requests.where("request_id % 2 = 1"), requests.where("request_id % 3 > 0"), requests)):
        rows.write.parquet(f"{landing}/part={part}")
        start_request_scoring(spark, table_stream(spark, landing), models, f"{scratch}/scored", f"{scratch}/c").awaitTermination()
    got = sorted(r.request_id for r in spark.read.parquet(f"{scratch}/scored").collect())
    assert got == sorted(r.request_id for r in requests.select("request_id").distinct().collect())
