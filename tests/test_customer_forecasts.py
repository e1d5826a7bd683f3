"""Forecasts from customers' ratings, their ranges, and drift of requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.operators.drift import distribution_gaps, label_gaps
from pricelens.plans.customer_forecasts import FORECAST_FEATURES, compare_feature_sets, customer_features, error_bound, price_intervals
from pricelens.plans.models import ModelParams, train_test_split

SMALL_FOREST = ModelParams(forest_trees=8, forest_depth=8, forest_parts=2)


def test_feature_sets_share_rows_and_differ_in_ratings(spark, small_dir):
    found = compare_feature_sets(customer_features(spark, small_dir), SMALL_FOREST).toPandas()
    assert len(found) == 6 and (found.rmse >= found.mae).all() and (found.r2_train_pct <= 100).all()
    linear = found[found.model == "linear_regression"].set_index("feature_set").r2_train_pct
    assert linear["customer"] >= linear["listing"] - 1e-6


def test_bound_is_an_order_statistic(spark):
    def bound(errors):
        return error_bound(spark.createDataFrame([(float(e),) for e in errors], "error double"))
    assert bound(range(1, 20)) == 18 and bound(range(1, 9)) == 8 and bound([3, 3, 3]) == 3 and bound([]) is None


def test_nine_in_ten_prices_lie_in_their_range(spark):
    noise = F.pmod(F.xxhash64("id", F.lit("noise")), F.lit(1000)) / 1000
    price = (F.pmod(F.xxhash64("id"), F.lit(50_000)) / 100 + 5).alias("actual_price")
    rows = (spark.range(8000).select(F.concat(F.lit("l"), "id").alias("listing_id"), price, noise.alias("noise"))
            .withColumn("label", F.col("actual_price") * (0.5 + F.col("noise") / 2)).withColumn("log_actual_price", F.log1p("actual_price")))
    for column in set(FORECAST_FEATURES) - {"actual_price", "log_actual_price"}:
        rows = rows.withColumn(column, F.lit(1.0))
    unpriced = rows.limit(20).withColumn("listing_id", F.concat(F.lit("u"), "listing_id"))
    found = price_intervals(train_test_split(rows), unpriced, SMALL_FOREST).toPandas()
    assert len(found) == 1620 and found.discounted_price.isna().sum() == 20
    assert ((0 <= found.lower) & (found.lower <= found.prediction) & (found.prediction <= found.upper)).all()
    known = found[found.discounted_price.notna()]
    assert 0.86 <= known.discounted_price.between(known.lower, known.upper).mean() <= 0.94


def test_drift_of_small_groups(spark):
    requests = spark.createDataFrame([("m", 1.0, "A"), ("m", 2.0, "A"), ("n", 9.0, "B"), ("n", None, None)], "month string, x double, label string")
    listings = spark.createDataFrame([(2.0, "A"), (3.0, "B"), (None, "B"), (None, "C")], "x double, label string")

    def found(gaps):
        return {r.month: r.drift for r in gaps.collect()}

    assert found(distribution_gaps(requests, listings, "month", ["x"])) == {"m": 0.5, "n": 1.0}
    assert found(label_gaps(requests, listings, "month", "label")) == pytest.approx({"m": 0.75, "n": 0.5})
    assert found(distribution_gaps(requests, listings.where("false"), "month", ["x"])) == {"m": None, "n": None}
    assert found(label_gaps(requests, listings.where("false"), "month", "label")) == {"m": None, "n": None}
