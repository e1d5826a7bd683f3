"""Pricing requests: validation, category resolution and batch scoring with the saved models."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.pricing import formula_price, log_price, price_discount_ratio
from pricelens.operators.requests import resolve_categories, validate_requests
from pricelens.plans.listing_jobs import distinct_categories
from pricelens.plans.models import FEATURES, FittedModels, fitted_models
from pricelens.plans.preparation import clean_listings, sql_decimal, sql_strip
from pricelens.plans.storage import save_output
from pricelens.sources.tables import PRICE_REQUESTS, read_table

SCORED_COLUMNS = ["request_id", "category", "reject_reason", "pred_linear", "pred_tree", "pred_forest",
                  "formula_price"]


def request_features(resolved: DataFrame) -> DataFrame:
    """The seven model features of a resolved request, in model order."""
    return resolved.withColumns({
        "log_actual_price": log_price("actual_price"),
        "price_disc_ratio": price_discount_ratio("actual_price", "discount_percentage"),
    }).withColumns({f: F.col(f).cast("double") for f in FEATURES})


def score_requests(validated: DataFrame, models: FittedModels) -> DataFrame:
    """Price valid requests with the three models and the formula; keep rejected ones with NULL prices.

    All rows go through one projection: features of rejected rows are NaN and
    their outputs are masked, so the requests are scanned once.
    """
    resolved = resolve_categories(validated, models.categories.select("category", "category_number"))
    feats = request_features(resolved)
    for c, (mean, sd) in models.scaling.items():
        feats = feats.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(sd))
    feats = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="z_features",
                            handleInvalid="keep").transform(feats)
    feats = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(feats)
    lin = models.linear.copy().setFeaturesCol("z_features").setPredictionCol("_p_lin")
    tree = models.tree.copy().setFeaturesCol("features").setPredictionCol("_p_tree")
    scored = models.forest.transform(tree.transform(lin.transform(feats)), "features", "_p_forest")
    valid = F.col("reject_reason").isNull()

    def floored(c: str) -> F.Column:
        return F.when(valid, F.greatest(F.col(c), F.lit(0.0)))

    return scored.select(
        "request_id", F.when(valid, F.col("category")).alias("category"), "reject_reason",
        floored("_p_lin").alias("pred_linear"), floored("_p_tree").alias("pred_tree"),
        floored("_p_forest").alias("pred_forest"),
        F.when(valid, formula_price("actual_price", "discount_percentage")).alias("formula_price"))


def validate_price_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed inputs and the first failed check of every price request."""
    return validate_requests(read_table(spark, data_dir, PRICE_REQUESTS)).select(
        "request_id", "category_number", "actual_price", "discount_percentage", "rating", "rating_count",
        "reject_reason")


def _request_sql() -> str:
    def whole(c: str) -> str:
        t = sql_strip(c)
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"
    return f"""
SELECT request_id, {whole('category_number')} AS category_number, {sql_decimal('actual_price')} AS actual_price,
       {sql_decimal('discount_percentage')} AS discount_percentage, {sql_decimal('rating')} AS rating,
       {whole('rating_count')} AS rating_count
FROM price_requests
"""


_PARSED_REQUESTS_SQL = _request_sql()

VALIDATE_PRICE_REQUESTS_SQL = f"""
SELECT *, CASE
  WHEN coalesce(category_number >= 1, false) = false THEN 'bad_category_number'
  WHEN coalesce(actual_price >= 1, false) = false THEN 'bad_actual_price'
  WHEN coalesce(discount_percentage BETWEEN 0 AND 90, false) = false THEN 'bad_discount_percentage'
  WHEN coalesce(rating BETWEEN 1 AND 5, false) = false THEN 'bad_rating'
  WHEN coalesce(rating_count >= 0, false) = false THEN 'bad_rating_count'
  END AS reject_reason
FROM ({_PARSED_REQUESTS_SQL}) p
"""


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, data_dir, PRICE_REQUESTS)).where(F.col("reject_reason").isNull())


def resolve_request_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's category label and model code."""
    models_categories = _clean_categories(spark, data_dir)
    resolved = resolve_categories(valid_requests(spark, data_dir), models_categories)
    return resolved.select("request_id", "category_number", "category", "category_encoded")


def _clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_categories(clean_listings(spark, data_dir))


def formula_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selling price implied by list price and discount, for each valid request."""
    valid = valid_requests(spark, data_dir)
    return valid.select("request_id", "actual_price", "discount_percentage",
                        formula_price("actual_price", "discount_percentage").alias("formula_price"))


FORMULA_PRICE_SQL = f"""
SELECT request_id, actual_price, discount_percentage, actual_price * (1 - discount_percentage / 100) AS formula_price
FROM ({VALIDATE_PRICE_REQUESTS_SQL}) v WHERE reject_reason IS NULL
"""


def request_rejection_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per validation outcome, with repeats counted and as distinct requests."""
    validated = validate_requests(read_table(spark, data_dir, PRICE_REQUESTS))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("valid"))
    return validated.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("request_id").alias("distinct_requests"))


REQUEST_REJECTION_SUMMARY_SQL = f"""
SELECT coalesce(reject_reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_requests
FROM ({VALIDATE_PRICE_REQUESTS_SQL}) v GROUP BY 1
"""


def score_price_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Score the requests (default: the price_requests table) with the models fitted on ``data_dir``."""
    models = fitted_models(spark, data_dir)
    requests = requests if requests is not None else read_table(spark, data_dir, PRICE_REQUESTS)
    return score_requests(validate_requests(requests), models)


def score_price_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every request with the saved models and the formula, or reject it; write the result."""
    return save_output(score_price_requests(spark, data_dir), "scored_requests")
