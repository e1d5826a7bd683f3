"""Price ranges from stored sketches against the exact ranks of all prices in the window."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.functions.rules import load_keyword_rules
from pricelens.sources.tables import read_table
from pricelens.streaming.listings import clean_observations, utc_day
from pricelens.streaming.trends import category_price_trend_job, daily_summaries, period_price_ranges, price_trend


def assert_near(row, prices):
    """The row's quantiles have ranks within 1% of the right ones."""
    n = len(prices)
    assert row.listings == n and row.p10 <= row.median <= row.p90
    for value, share in ((row.p10, 0.1), (row.median, 0.5), (row.p90, 0.9)):
        lowest, highest = (prices < value).sum() + 1, (prices <= value).sum()
        assert lowest <= highest and lowest - max(1, 0.01 * n) <= share * n <= highest + max(1, 0.01 * n)


def test_trend_of_the_odd_table(spark, odd_dir):
    found = category_price_trend_job(spark, odd_dir).toPandas()
    rules = load_keyword_rules(read_table(spark, odd_dir, "category_rules"))
    clean = clean_observations(read_table(spark, odd_dir, "listing_prices"), rules).withColumn("day", utc_day("ingested_at")).toPandas()
    assert len(found) == len(clean[["category_clean", "day"]].drop_duplicates())
    for row in found.sample(150, random_state=1).itertuples():
        inside = (clean.category_clean == row.category_clean) & (clean.day <= row.day) & (clean.day > row.day - datetime.timedelta(days=28))
        assert_near(row, clean.discounted_price[inside])


@pytest.mark.parametrize("days", [1, 28])
def test_accuracy_does_not_suffer_from_merging(spark, days):
    rows = spark.range(200_000).select(F.lit("Audio").alias("category_clean"), (F.pmod(F.xxhash64("id"), F.lit(10 ** 6)) / 7).alias("discounted_price"),
                                       F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") % days * 86400).alias("ingested_at"))
    summaries = daily_summaries(rows)
    prices = rows.toPandas().discounted_price
    last = price_trend(summaries).toPandas().sort_values("day").tail(1)
    assert_near(next(last.itertuples()), prices)
    year = period_price_ranges(summaries, datetime.date(2026, 1, 1), datetime.date(2026, 12, 31)).toPandas()
    assert_near(next(year.itertuples()), prices)
