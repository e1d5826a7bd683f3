"""Jobs of the model study: features, split, the three price models and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.draws import uniform_unit
from pricelens.operators.dependence import partial_dependence
from pricelens.operators.evaluation import compare_models, regression_metrics
from pricelens.operators.profiling import histogram, with_position
from pricelens.plans.forecasts import forecast_models
from pricelens.plans.models import (
    FEATURES, FittedModels, ModelParams, assemble_price_features, category_codes, encode_categories, fitted_models, scaling_stats,
    standardize, train_test_split,
)
from pricelens.plans.preparation import CLEAN_LISTINGS_SQL, clean_listings
from pricelens.plans.storage import save_output
from pricelens.sources.tables import read_raw_listings

RESIDUAL_BINS = 50
SAMPLE_SIZE = 200
SAMPLE_SEED = 0


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows of the written clean listings; the split's passes read the written table."""
    clean = clean_listings(spark, data_dir)
    return assemble_price_features(clean, category_codes(clean))


def encode_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean listing's category code, fitted on all clean rows before the split."""
    clean = clean_listings(spark, data_dir)
    return encode_categories(clean, category_codes(clean)).select("listing_id", "category_clean",
                                                                  "category_encoded")


ENCODE_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
codes AS (SELECT category_clean, CAST(row_number() OVER (ORDER BY category_clean) - 1 AS BIGINT) AS category_encoded
          FROM (SELECT DISTINCT category_clean FROM c) d)
SELECT c.listing_id, c.category_clean, codes.category_encoded FROM c JOIN codes USING (category_clean)
"""


def assemble_price_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and the seven model features of every clean listing."""
    clean = clean_listings(spark, data_dir)
    return assemble_price_features(clean, category_codes(clean))


_FEATURES_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
codes AS (SELECT category_clean, row_number() OVER (ORDER BY category_clean) - 1 AS category_encoded
          FROM (SELECT DISTINCT category_clean FROM c) d)
SELECT c.listing_id, c.discounted_price AS label, c.actual_price, c.discount_percentage, c.rating,
       CAST(c.rating_count AS DOUBLE) AS rating_count, CAST(codes.category_encoded AS DOUBLE) AS category_encoded,
       c.log_actual_price, c.price_disc_ratio
FROM c JOIN codes USING (category_clean)
"""

ASSEMBLE_PRICE_FEATURES_SQL = _FEATURES_SQL

_SPLIT_SQL = f"""
WITH f AS ({_FEATURES_SQL}),
d AS (SELECT *, CAST(('0x' || substr(md5(concat_ws(':', '42', 'split', listing_id)), 1, 13)) AS BIGINT)
                  / 4503599627370496.0 AS draw FROM f),
r AS (SELECT *, row_number() OVER (ORDER BY draw, listing_id) AS rn, count(*) OVER () AS n FROM d)
SELECT * EXCLUDE (draw, rn, n), CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 80/20 split of the clean listings."""
    return train_test_split(_features(spark, data_dir).select("listing_id")).select("listing_id", "split")


TRAIN_TEST_SPLIT_SQL = f"SELECT listing_id, split FROM ({_SPLIT_SQL}) s"


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features scaled by the training rows' means and population deviations."""
    features = train_test_split(_features(spark, data_dir))
    scaled = standardize(features, scaling_stats(features))
    return scaled.select("listing_id", "split", *[f"z_{c}" for c in FEATURES])


def _standardize_sql() -> str:
    stats = ", ".join(f"avg({c}) FILTER (WHERE split = 'train') AS m_{c}, "
                      f"coalesce(nullif(stddev_pop({c}) FILTER (WHERE split = 'train'), 0), 1) AS s_{c}"
                      for c in FEATURES)
    z = ", ".join(f"(s.{c} - t.m_{c}) / t.s_{c} AS z_{c}" for c in FEATURES)
    return f"""
WITH s AS ({_SPLIT_SQL}), t AS (SELECT {stats} FROM s)
SELECT s.listing_id, s.split, {z} FROM s, t
"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()


def _predictions(spark: SparkSession, data_dir: str, params: ModelParams | None = None) -> DataFrame:
    return fitted_models(spark, data_dir, params).predictions


def linear_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions for every clean listing, with the draws the fit used."""
    preds = fitted_models(spark, data_dir).predictions.where(F.col("model") == "linear_regression")
    return preds.select("listing_id", "split", "rating", "rating_count", "label", "prediction")


def decision_tree_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression-tree predictions for every clean listing."""
    return (_predictions(spark, data_dir).where(F.col("model") == "decision_tree")
            .select("listing_id", "split", "label", "prediction"))


def random_forest_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions for every clean listing."""
    return (_predictions(spark, data_dir).where(F.col("model") == "random_forest")
            .select("listing_id", "split", "label", "prediction"))


def model_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three models' predictions for every clean listing, in long form."""
    return _predictions(spark, data_dir).select("listing_id", "model", "split", "label", "prediction")


def r2_by_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared in percent per model and split."""
    return regression_metrics(_predictions(spark, data_dir), ["model", "split"]).select(
        "model", "split", "rows", "r2_pct")


def _test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _predictions(spark, data_dir).where(F.col("split") == "test")
    return regression_metrics(test, ["model"])


def test_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per model on the test split."""
    return _test_metrics(spark, data_dir).select("model", "mae")


def test_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per model on the test split."""
    return _test_metrics(spark, data_dir).select("model", "rmse")


def test_mape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error per model on the test split."""
    return _test_metrics(spark, data_dir).select("model", "mape_pct")


def compare_price_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per model."""
    return compare_models(_predictions(spark, data_dir))


def train_price_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the three models, save them, and write the model evaluation table."""
    models = fitted_models(spark, data_dir)
    return save_output(compare_models(models.predictions), "model_evaluation")


def leakage_free_price_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the models forecast selling prices that no feature gives away; compare compare_price_models."""
    features = fitted_models(spark, data_dir).features
    predictions = forecast_models(spark, data_dir).predict(features)
    return compare_models(save_output(predictions, "leakage_free_predictions"))


def forest_residuals(predictions: DataFrame) -> DataFrame:
    rf = predictions.where((F.col("model") == "random_forest") & (F.col("split") == "test"))
    return rf.select("listing_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                     (F.col("label") - F.col("prediction")).alias("residual"))


def forest_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus predicted price of the random forest for every test row."""
    return forest_residuals(_predictions(spark, data_dir))


def residual_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest's test residuals in 50 equal-width bins."""
    return histogram(forest_residuals(_predictions(spark, data_dir)), "residual", RESIDUAL_BINS)


def actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    test = predictions.where(F.col("split") == "test")
    # One row per model: broadcast back to the test rows.
    per_model = test.groupBy("model").agg(
        F.least(F.min("label"), F.min("prediction")).alias("lo"),
        F.greatest(F.max("label"), F.max("prediction")).alias("hi"))
    r2 = regression_metrics(test, ["model"]).select("model", "r2_pct")
    joined = test.join(F.broadcast(per_model.join(r2, on="model")), on="model")
    return joined.select("model", "listing_id", F.col("label").alias("actual"),
                         F.col("prediction").alias("predicted"), "lo", "hi", "r2_pct")


def actual_vs_predicted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the test pairs with the joint axis range and the test R-squared."""
    return actual_vs_predicted(_predictions(spark, data_dir))


def error_by_category(predictions: DataFrame, categories: DataFrame) -> DataFrame:
    """Per model and category: test rows, mean absolute error and mean signed error."""
    test = predictions.where(F.col("split") == "test")
    # One row per category label: a broadcast of a table bounded by the keyword rules.
    labels = categories.select(F.col("category_encoded").cast("double").alias("category_encoded"),
                                      F.col("category").alias("category_clean"))
    with_cat = test.join(F.broadcast(labels), on="category_encoded")
    return with_cat.groupBy("model", "category_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
        F.avg(F.col("prediction") - F.col("label")).alias("bias"))


def error_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's test predictions are off in each category."""
    models = fitted_models(spark, data_dir)
    return error_by_category(models.predictions, models.categories)


def feature_importance(spark: SparkSession, models: FittedModels) -> DataFrame:
    """The forest's impurity importance per feature (7 numbers held by the fitted model), ascending."""
    rows = list(zip(FEATURES, models.forest.importances(), strict=True))
    return with_position(spark.createDataFrame(rows, "feature string, importance double"), "importance", "feature")


def forest_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's impurity importance per feature, ascending."""
    return feature_importance(spark, fitted_models(spark, data_dir))


def forest_partial_dependence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's mean prediction as each feature sweeps its range; the leaking features move it most."""
    models = fitted_models(spark, data_dir)
    return save_output(partial_dependence(models.features, models.forest, FEATURES, "category_encoded"), "partial_dependence")


def sample_predictions(predictions: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable uniform sample of n forest test rows without replacement.

    Rows are ordered by a keyed draw and the first n kept: a distributed top-n.
    """
    rf = predictions.where((F.col("model") == "random_forest") & (F.col("split") == "test"))
    drawn = rf.withColumn("_draw", uniform_unit("listing_id", seed, "sample"))
    top = drawn.orderBy("_draw", "listing_id").limit(n)
    order = Window.orderBy("_draw", "listing_id")
    return top.select(F.row_number().over(order).cast("int").alias("position"), "listing_id",
                      F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def sample_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 repeatably sampled forest test predictions, for the sampled-predictions chart."""
    return sample_predictions(_predictions(spark, data_dir))


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, clean, training and test tables and the raw column count."""
    raw = read_raw_listings(spark, data_dir)
    features = train_test_split(_features(spark, data_dir).select("listing_id"))
    split_counts = features.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))
    raw_count = raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("raw").alias("stage"), "row_count", F.lit(len(raw.columns)).cast("bigint").alias("column_count"))
    clean_count = split_counts.agg(F.sum("row_count").alias("row_count")).select(
        F.lit("clean").alias("stage"), F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(None).cast("bigint").alias("column_count"))
    stages = spark.createDataFrame([("train",), ("test",)], "stage string")
    per_split = stages.join(split_counts.withColumnRenamed("split", "stage"), on="stage", how="left").select(
        "stage", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(None).cast("bigint").alias("column_count"))
    return raw_count.unionByName(clean_count).unionByName(per_split)


TABLE_SHAPE_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count, CAST(18 AS BIGINT) AS column_count FROM listing_prices
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT) FROM c
UNION ALL SELECT 'test', CAST(ceil(0.2 * count(*)) AS BIGINT), CAST(NULL AS BIGINT) FROM c
UNION ALL SELECT 'train', CAST(count(*) - ceil(0.2 * count(*)) AS BIGINT), CAST(NULL AS BIGINT) FROM c
"""
