"""Metrics and request validation on small built rows."""

from __future__ import annotations

import math

from pricelens.operators.evaluation import compare_models, regression_metrics
from pricelens.operators.requests import resolve_categories, validate_requests


def test_metrics_small_case(spark):
    df = spark.createDataFrame([("m", "test", 100.0, 110.0), ("m", "test", 200.0, 180.0)],
                               "model string, split string, label double, prediction double")
    r = regression_metrics(df, ["model"]).first()
    assert math.isclose(r.r2_pct, 90.0) and math.isclose(r.mae, 15.0)
    assert math.isclose(r.rmse, math.sqrt(250.0)) and math.isclose(r.mape_pct, 10.0)


def test_r2_on_constant_labels(spark):
    df = spark.createDataFrame([("p", "train", 5.0, 5.0), ("p", "train", 5.0, 5.0),
                                ("q", "train", 5.0, 5.0), ("q", "train", 5.0, 6.0)],
                               "model string, split string, label double, prediction double")
    got = {r.model: r.r2_train_pct for r in compare_models(df).collect()}
    assert got == {"p": 100.0, "q": 0.0}


def test_validation_order_and_parsing(spark):
    # Made-up requests for the test, several with deliberately malformed inputs.
    rows = [
        (1, "3", "200", "90", "4.5", "10"),      # valid
        (2, "3", "200", "91", "4.5", "10"),      # discount above 90
        (3, "3", "200", "20", "4.5", "3.5"),     # fractional count
        (4, "0", "abc", "20", "4.5", "1"),       # first failure wins
        (5, " 4 ", "1,200", "20", "4.5", "1"),   # thousands separator
        (6, "4.0", "10", "20", "4.5", "1"),      # whole number required
        (7, "2", "10", "20", "NaN", "1"),
        (8, "2", "10", "20", "5.1", "1"),
        (9, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "request_id long, category_number string, actual_price string, "
                                     "discount_percentage string, rating string, rating_count string")
    got = {r.request_id: r.reject_reason for r in validate_requests(df).collect()}
    assert got == {1: None, 2: "bad_discount_percentage", 3: "bad_rating_count", 4: "bad_category_number",
                   5: "bad_actual_price", 6: "bad_category_number", 7: "bad_rating", 8: "bad_rating",
                   9: "bad_category_number"}


def test_category_number_past_the_end_takes_the_last_label(spark):
    labels = ["Cameras", "Gaming", "Wearables"]
    cats = spark.createDataFrame([(c, i + 1) for i, c in enumerate(labels)], "category string, category_number long")
    req = spark.createDataFrame([(1, 99), (2, 2)], "request_id long, category_number long")
    got = {r.request_id: (r.category, r.category_encoded) for r in resolve_categories(req, cats).collect()}
    assert got == {1: ("Wearables", 2), 2: ("Gaming", 1)}
