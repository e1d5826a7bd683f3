"""Price forecasts with real customer ratings in the place of the synthetic ones, and ranges around them."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.rules import DEFAULT_BASE_RATING
from pricelens.operators.evaluation import compare_models
from pricelens.operators.ordering import CUM_BEFORE, WEIGHT, cumulative_counts
from pricelens.operators.reviews import with_customer_ratings
from pricelens.plans.forecasts import FORECAST_FEATURES, fit_forecasts, unpriced_listings
from pricelens.plans.models import ModelParams, assemble_price_features, category_codes, feature_vector, fit_forest, train_test_split
from pricelens.plans.preparation import landed_listings
from pricelens.plans.storage import save_output
from pricelens.sources.tables import PRODUCT_REVIEWS, read_table

#: What the models know about a listing, without and with its customers' ratings.
FEATURE_SETS = {
    "listing": [c for c in FORECAST_FEATURES if c not in ("rating", "rating_count")],
    "customer": FORECAST_FEATURES,
}
COVERAGE = 0.9
#: Draws the training rows that measure errors; another seed than that of the test rows.
ERROR_SEED = 43


def rated(spark: SparkSession, data_dir: str, listings: DataFrame) -> DataFrame:
    """Listings with their customers' ratings, and the default rating where there are none."""
    return with_customer_ratings(listings, read_table(spark, data_dir, PRODUCT_REVIEWS)).fillna(DEFAULT_BASE_RATING, "rating")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models' features and split for every clean listing, with customers' ratings."""
    clean = landed_listings(spark, data_dir)
    rows = save_output(assemble_price_features(rated(spark, data_dir, clean), category_codes(clean)), "customer_feature_rows")
    return save_output(train_test_split(rows), "customer_features")


def compare_feature_sets(features: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """How well each model forecasts selling prices from each of ``FEATURE_SETS``."""
    compared = None
    for name, columns in FEATURE_SETS.items():
        predictions = save_output(fit_forecasts(features, params, columns).predict(features), "customer_predictions")
        one = compare_models(predictions).select(F.lit(name).alias("feature_set"), "*")
        compared = one if compared is None else compared.unionByName(one)
    return compared


def customer_rating_price_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether real customer ratings help to forecast selling prices."""
    return compare_feature_sets(customer_features(spark, data_dir))


def error_bound(errors: DataFrame, coverage: float = COVERAGE) -> float | None:
    """The error that a new row stays within with probability ``coverage``, from the column ``error`` of rows not fitted on.

    That is the k-th smallest of m errors with k = ceil(coverage * (m + 1)), or the largest.
    """
    m = errors.count()
    k = min(m, math.ceil(round(coverage * (m + 1), 6)))
    found = cumulative_counts(errors, "error").where((F.col(CUM_BEFORE) < k) & (F.col(CUM_BEFORE) + F.col(WEIGHT) >= k)).first()
    return found and found["error"]


def price_intervals(features: DataFrame, unpriced: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """Forecasts with a lower and an upper bound for the test rows of ``features`` and for all ``unpriced`` rows.

    A fifth of the training rows is not fitted on; its errors, relative to the list price, set the width.
    """
    train = train_test_split(features.where("split = 'train'").drop("split"), seed=ERROR_SEED)
    forest = fit_forest(train.where("split = 'train'"), replace(params, forest_features=str(len(FORECAST_FEATURES) - 1)), FORECAST_FEATURES)

    def forecast(rows: DataFrame) -> DataFrame:
        return forest.transform(feature_vector(rows, FORECAST_FEATURES), "features", "prediction")

    error = F.abs(F.col("label") - F.col("prediction")) / F.abs("actual_price")
    bound = error_bound(save_output(forecast(train.where("split = 'test'")).select(error.alias("error")), "forecast_errors"))
    wanted = ["listing_id", "label", *FORECAST_FEATURES]
    rows = features.where("split = 'test'").select(wanted).unionByName(unpriced.withColumn("label", F.lit(None).cast("double")).select(wanted))
    width = F.lit(bound).cast("double") * F.abs("actual_price")

    def floored(price: F.Column) -> F.Column:
        return F.when(price.isNotNull(), F.greatest(price, F.lit(0.0)))

    price = F.col("prediction")
    return forecast(rows).select("listing_id", "actual_price", F.col("label").alias("discounted_price"), floored(price).alias("prediction"),
                                 floored(price - width).alias("lower"), floored(price + width).alias("upper"))


def price_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range around each forecast selling price that holds the real one nine times in ten."""
    missing = rated(spark, data_dir, unpriced_listings(spark, data_dir)).where("category_encoded IS NOT NULL")
    unpriced = save_output(missing.select("listing_id", *[F.col(c).cast("double").alias(c) for c in FORECAST_FEATURES]), "unpriced_features")
    return save_output(price_intervals(customer_features(spark, data_dir), unpriced), "price_intervals")
