"""Price histories under any order of loads, and prices next to rivals'."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.operators.price_history import price_competition, price_history
from pricelens.sources.tables import read_table
from pricelens.streaming.prices import maintained_history, start_price_history
from pricelens.streaming.sources import table_stream

from .frames import assert_same_rows

SCHEMA = ("source_file string, source_line long, id string, ingested_at timestamp, prices_amount_max string, prices_amount_min string, "
          "prices_merchant string, prices_condition string, prices_currency string, prices_date_seen string")


def observation(line, price, seen, landed=1, merchant="Shop", condition="New", currency="usd"):
    days = ",".join(f"2026-{d}T00:00:00Z" for d in seen)
    return "f", line, "p", datetime.datetime(2026, 7, landed), "99", str(price), merchant, condition, currency, days


@pytest.mark.parametrize("parts", [1, 7])
def test_loads_in_any_order_give_one_history(spark, odd_dir, scratch, parts):
    raw = read_table(spark, odd_dir, "listing_prices")
    shuffled = F.pmod(F.xxhash64("source_file", "source_line", F.lit(parts)), F.lit(parts))
    for part in range(parts):
        # Each delivery repeats some rows of the one before.
        raw.where((shuffled == part) | ((shuffled == part - 1) & (F.col("source_line") % 3 == 0))).write.parquet(f"{scratch}/landing/part={part}")
        if part % 3 == 0 or part == parts - 1:
            source = table_stream(spark, f"{scratch}/landing", max_files_per_trigger=2)
            start_price_history(spark, source, f"{scratch}/history", f"{scratch}/checkpoint").awaitTermination()
    # Without its checkpoint, the stream takes in everything once more.
    start_price_history(spark, table_stream(spark, f"{scratch}/landing"), f"{scratch}/history", f"{scratch}/other").awaitTermination()
    assert_same_rows(maintained_history(spark, f"{scratch}/history").toPandas(), price_history(raw).toPandas())


def test_late_rows_correct_earlier_prices(spark):
    first = [observation(1, 10, ["01-01", "02-20"]), observation(2, 10, ["04-05"]), observation(3, 12, ["05-01"])]
    late = [observation(4, 8, ["02-20"], landed=2), observation(5, 9, ["03-01", "bad"], landed=3), observation(6, 7, ["03-01"], landed=2)]

    def history(rows):
        found = price_history(spark.createDataFrame(rows, SCHEMA)).orderBy("valid_from").collect()
        day = lambda t: t and f"{t:%m-%d}"
        return [(r.price, day(r.valid_from), day(r.last_seen), day(r.valid_to)) for r in found]

    # One run may last over several periods.
    assert history(first) == [(10.0, "01-01", "04-05", "05-01"), (12.0, "05-01", "05-01", None)]
    assert history(first + late) == [(10.0, "01-01", "01-01", "02-20"), (8.0, "02-20", "02-20", "03-01"), (9.0, "03-01", "03-01", "04-05"),
                                     (10.0, "04-05", "04-05", "05-01"), (12.0, "05-01", "05-01", None)]


def test_rivals_share_ranks(spark):
    rows = [observation(1, 10, ["01-01"], merchant="A"), observation(2, 10, ["01-02"], merchant="B"), observation(3, 12, ["01-03"], merchant="C"),
            observation(4, 5, ["01-01"], merchant="A", condition=None), observation(5, 1, ["01-01"], merchant=None),
            observation(6, 1, ["01-01"], merchant="C"), observation(7, 6, ["01-01"], merchant="B", condition="NA")]
    found = {(r.merchant, r.condition): (r.price, r.rivals, r.lowest_rival_price, r.price_rank)
             for r in price_competition(price_history(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found == {("A", "new"): (10.0, 2, 10.0, 1), ("B", "new"): (10.0, 2, 10.0, 1), ("C", "new"): (12.0, 2, 10.0, 3),
                     ("A", None): (5.0, 1, 6.0, 1), ("B", None): (6.0, 1, 5.0, 2)}
    alone = price_competition(price_history(spark.createDataFrame(rows[:1], SCHEMA))).first()
    assert (alone.rivals, alone.lowest_rival_price, alone.price_rank) == (0, None, 1)
