"""Price drops in any batch size and across restarts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.operators.price_drops import drops, price_steps, sightings
from pricelens.sources.tables import read_table
from pricelens.streaming.drops import reported_drops, start_price_drops
from pricelens.streaming.sources import table_stream

from .frames import assert_same_rows
from .test_price_history import SCHEMA


def observation(line, price, seen, landed=None, merchant="Shop", condition="New"):
    landed = landed or seen
    return "f", line, "p", datetime.datetime(2026, *landed), "99", str(price), merchant, condition, "usd", f"2026-{seen[0]:02}-{seen[1]:02}T00:00:00Z"


def found(spark, rows):
    steps = price_steps(sightings(spark.createDataFrame(rows, SCHEMA)))
    return [(r.previous_price, r.price) for r in drops(steps).orderBy("seen_at").collect()]


def test_only_steps_down_are_drops(spark):
    week = [observation(i, price, (1, 1 + i)) for i, price in enumerate([10, 8, 8, 9, 7])]
    assert found(spark, week) == [(10, 8), (9, 7)]
    assert found(spark, week + week) == [(10, 8), (9, 7)]


def test_late_old_and_distant_observations(spark):
    first = observation(1, 10, (1, 1))
    # Lands eight days after it was seen, so it doesn't stand between the others.
    assert found(spark, [first, observation(2, 5, (1, 2), (1, 10)), observation(3, 9, (1, 12))]) == [(10, 9)]
    # Seen before the last one that landed.
    assert found(spark, [first, observation(2, 12, (1, 5)), observation(3, 4, (1, 4), (1, 6)), observation(4, 11, (1, 7))]) == [(12, 11)]
    assert found(spark, [first, observation(2, 5, (1, 31))]) == [(10, 5)]
    assert found(spark, [first, observation(2, 5, (2, 1))]) == []
    assert found(spark, [first, observation(2, 5, (1, 2), merchant=None), observation(3, 6, (1, 3), condition=None)]) == []
    assert found(spark, []) == []


@pytest.mark.parametrize("files", [1, 3])
def test_batches_and_restarts_give_the_same_drops(spark, odd_dir, scratch, files):
    raw = read_table(spark, odd_dir, "listing_prices")
    times = [r[0] for r in raw.select(F.unix_micros("ingested_at")).distinct().orderBy(F.unix_micros("ingested_at")).collect()]
    cuts = [times[len(times) * i // 5] for i in range(1, 5)]
    landed = F.unix_micros("ingested_at")
    for i, (low, high) in enumerate(zip([times[0], *cuts], [*cuts, times[-1] + 1])):
        raw.where((landed >= low) & (landed < high)).coalesce(1).write.parquet(f"{scratch}/landing/part={i}")
        if i in (1, 4):
            source = table_stream(spark, f"{scratch}/landing", max_files_per_trigger=files)
            start_price_drops(spark, source, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    got = reported_drops(spark, f"{scratch}/table")
    want = drops(price_steps(sightings(raw))).select(got.columns)
    assert want.count() > 10
    assert_same_rows(got.toPandas(), want.toPandas())
    # Without its checkpoint, the stream takes in everything once more.
    start_price_drops(spark, table_stream(spark, f"{scratch}/landing"), f"{scratch}/table", f"{scratch}/other").awaitTermination()
    assert_same_rows(reported_drops(spark, f"{scratch}/table").toPandas(), want.toPandas())
