"""Forecasting selling prices from what is known without them.

The study's models also see two features that are computed from the selling price. The models here do without
these, so their errors say how well prices can be forecast, and they can price listings that show no selling price.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.regression import DecisionTreeRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.evaluation import regression_metrics
from pricelens.operators.forest import Forest, load_forest
from pricelens.plans.models import (
    FEATURES, MODEL_NAMES, PRICE_DERIVED, ModelParams, assemble_price_features, category_codes, encode_categories, fit_forest,
    fit_linear, fit_tree, fitted_models, model_folder, predict_all, scaling_stats, standardize,
)
from pricelens.plans.preparation import (
    MODEL_COLUMNS, clean_listings, landed_listings, load_inputs, rated_listings, with_derived_features,
)
from pricelens.plans.storage import path_exists, publish, save_output, touch

FORECAST_FEATURES = [c for c in FEATURES if c not in PRICE_DERIVED]


class ForecastModels(NamedTuple):
    """The three price models over ``columns``, and the scaling of the linear one."""

    scaling: dict[str, tuple[float, float]]
    linear: LinearRegressionModel
    tree: DecisionTreeRegressionModel
    forest: Forest
    columns: list[str] = FORECAST_FEATURES

    def predict(self, features: DataFrame) -> DataFrame:
        """Predictions in long form, as ``predict_all`` gives them."""
        return predict_all(features, self.scaling, self.linear, self.tree, self.forest, self.columns)


def fit_forecasts(features: DataFrame, params: ModelParams = ModelParams(), columns: list[str] = FORECAST_FEATURES) -> ForecastModels:
    """Fit the three models to ``columns`` of the training rows of ``features`` (listing_id, split, label and the model features).

    The forest tries all columns but one at each split.
    """
    params = replace(params, forest_features=str(len(columns) - 1))
    scaling = scaling_stats(features, columns)
    train = features.where(F.col("split") == "train").cache()
    try:
        return ForecastModels(scaling, fit_linear(standardize(train, scaling), columns),
                              fit_tree(train, params, columns), fit_forest(train, params, columns), columns)
    finally:
        train.unpersist()


def forecast_models(spark: SparkSession, data_dir: str, params: ModelParams | None = None) -> ForecastModels:
    """The forecast models for the tables of ``data_dir``: fitted once per version of the tables, then read back."""
    params = params or ModelParams()
    folder = f"{model_folder(spark, data_dir, params)}-forecasts"
    if not path_exists(spark, f"{folder}/_COMPLETE"):
        staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
        fitted = fit_forecasts(fitted_models(spark, data_dir, params).features, params)
        fitted.linear.write().save(f"{staging}/linear")
        fitted.tree.write().save(f"{staging}/tree")
        fitted.forest.save(f"{staging}/forest")
        spark.createDataFrame([(c, *stats) for c, stats in fitted.scaling.items()], "feature string, mean double, sd double").write.parquet(f"{staging}/scaling")
        touch(spark, f"{staging}/_COMPLETE")
        publish(spark, staging, folder)
    scaling = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{folder}/scaling").collect()}
    return ForecastModels({c: scaling[c] for c in FORECAST_FEATURES}, LinearRegressionModel.load(f"{folder}/linear"),
                          DecisionTreeRegressionModel.load(f"{folder}/tree"),
                          load_forest(f"{folder}/forest", min(params.forest_parts, params.forest_trees)))


def first_of_month(instant: str) -> F.Column:
    """The first day of an instant's UTC calendar month."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
    return F.trunc(day, "month")


def landing_month() -> F.Column:
    return first_of_month("ingested_at")


def monthly_backtest(listings: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """(month, model, train_rows, test_rows, mae, rmse, mape_pct) for every month of clean listings but the first.

    Each month is forecast by models that have seen earlier months only. ``list_price`` quotes the list price.
    While one month is forecast, the models for the next are already fitted.
    """
    spark = listings.sparkSession
    codes = category_codes(listings)
    months = listings.select("listing_id", landing_month().alias("month"))
    features = save_output(assemble_price_features(listings, codes).join(months, "listing_id"), "backtest_features")
    rows = {r.month: r["count"] for r in features.groupBy("month").count().collect()}

    def errors(month, models: ForecastModels, test: DataFrame) -> list[tuple]:
        forecasts = models.predict(test).select("model", "label", "prediction")
        quoted = test.select(F.lit("list_price").alias("model"), "label", F.col("actual_price").alias("prediction"))
        earlier = sum(n for m, n in rows.items() if m < month)
        # Four rows a month.
        return [(month, r.model, earlier, rows[month], r.mae, r.rmse, r.mape_pct)
                for r in regression_metrics(forecasts.unionByName(quoted), ["model"]).collect()]

    found, running = [], None
    with ThreadPoolExecutor(1) as pool:
        for month in sorted(rows)[1:]:
            split = F.when(F.col("month") < month, "train").when(F.col("month") == month, "test")
            known = features.withColumn("split", split).where(F.col("split").isNotNull())
            models = fit_forecasts(known, params)
            # Two months' models are held at most.
            found += running.result() if running else []
            running = pool.submit(inheritable_thread_target(errors), month, models, known.where(F.col("split") == "test"))
        found += running.result() if running else []
    return spark.createDataFrame(found, "month date, model string, train_rows bigint, test_rows bigint, mae double, rmse double, mape_pct double")


def monthly_price_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's selling prices are from forecasts by models of earlier months."""
    return monthly_backtest(landed_listings(spark, data_dir))


def unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a list price above 0 but no usable selling price, with the forecast models' features.

    Categories that no clean listing has have no code.
    """
    rated = rated_listings(load_inputs(spark, data_dir), raw_columns=[*MODEL_COLUMNS, "id", "ingested_at"])
    missing = with_derived_features(rated.where(F.col("discounted_price").isNull() & (F.col("actual_price") > 0)))
    return encode_categories(missing, category_codes(clean_listings(spark, data_dir)))


def estimate_missing_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling prices estimated for listings that show a list price only."""
    listings = save_output(unpriced_listings(spark, data_dir).select("listing_id", "id", "category_clean", *FORECAST_FEATURES), "unpriced_listings")
    known = listings.where(F.col("category_encoded").isNotNull())
    rows = known.select("listing_id", F.lit("test").alias("split"), F.lit(None).cast("double").alias("label"),
                        *[(F.col(c) if c in FORECAST_FEATURES else F.lit(0.0)).cast("double").alias(c) for c in FEATURES])
    estimates = (forecast_models(spark, data_dir).predict(rows).groupBy("listing_id")
                 .pivot("model", MODEL_NAMES).agg(F.greatest(F.first("prediction"), F.lit(0.0))))
    return (listings.join(estimates, "listing_id", "left")
            .select("listing_id", "id", "category_clean", "actual_price", F.col("linear_regression").alias("pred_linear"),
                    F.col("decision_tree").alias("pred_tree"), F.col("random_forest").alias("pred_forest")))


