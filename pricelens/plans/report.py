"""The study report: one table per chart, written together and replaced on every run."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.evaluation import compare_models
from pricelens.operators.profiling import (
    category_box_outliers, category_box_stats, category_counts, category_mean_price,
    category_median_price, correlation_matrix, histogram, missing_profile,
)
from pricelens.plans.model_jobs import (
    RESIDUAL_BINS, actual_vs_predicted, feature_importance, forest_residuals, sample_predictions,
)
from pricelens.plans.models import FittedModels, fitted_models
from pricelens.plans.preparation import clean_listings
from pricelens.plans.profile_jobs import (
    CORRELATED_COLUMNS, MISSING_CATEGORICAL, MISSING_NUMERIC, MISSING_SYNTHETIC, PRICE_BINS, RATING_BINS,
)
from pricelens.plans.storage import replace
from pricelens.session import work_path
from pricelens.sources.tables import LISTING_PRICES, read_table

REPORT_TABLES = [
    "missing_value_profile", "category_counts", "price_histogram", "category_mean_price", "rating_histogram",
    "discount_price_points", "feature_correlation_matrix", "category_median_price", "category_box_stats",
    "category_box_outliers", "compare_price_models", "sample_predictions", "forest_feature_importance",
    "forest_residuals", "residual_histogram", "actual_vs_predicted",
]


def report_tables(raw: DataFrame, clean: DataFrame, models: FittedModels) -> dict[str, DataFrame]:
    """The 16 chart tables, each as its own job defines it."""
    spark = clean.sparkSession
    preds = models.predictions
    residuals = forest_residuals(preds)
    return {
        "missing_value_profile": missing_profile(raw, MISSING_NUMERIC, MISSING_CATEGORICAL, MISSING_SYNTHETIC),
        "category_counts": category_counts(clean),
        "price_histogram": histogram(clean, "discounted_price", PRICE_BINS),
        "category_mean_price": category_mean_price(clean),
        "rating_histogram": histogram(clean, "rating", RATING_BINS),
        "discount_price_points": clean.select("listing_id", "discount_percentage", "discounted_price", "rating"),
        "feature_correlation_matrix": correlation_matrix(clean, CORRELATED_COLUMNS),
        "category_median_price": category_median_price(clean),
        "category_box_stats": category_box_stats(clean),
        "category_box_outliers": category_box_outliers(clean),
        "compare_price_models": compare_models(preds),
        "sample_predictions": sample_predictions(preds),
        "forest_feature_importance": feature_importance(spark, models),
        "forest_residuals": residuals,
        "residual_histogram": histogram(residuals, "residual", RESIDUAL_BINS),
        "actual_vs_predicted": actual_vs_predicted(preds),
    }


def write_report(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table to ``out_dir/<name>``, in the place of an earlier run's, and return
    (report_table, row_count) as read back from what was written.

    All tables are written beside ``out_dir`` first and then take its place together, so readers see one run's.
    """
    spark = next(iter(tables.values())).sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}.staging-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.parquet(f"{staging}/{name}")
    replace(spark, staging, out_dir)
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.lit(name).alias("report_table"), F.count(F.lit(1)).alias("row_count"))
              for name in tables]
    return spark.createDataFrame(reduce(DataFrame.unionByName, counts).collect(), "report_table string, row_count bigint")


def report_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds the report on the tables of ``data_dir``."""
    return work_path(spark, "report", hashlib.sha256(data_dir.encode()).hexdigest()[:20])


def listing_profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 16 report tables of the listings and model study; return what was written.

    A rerun for the same ``data_dir`` replaces them. Every chart reads the written clean listings, so the
    preparation runs at most once for all of them.
    """
    raw = read_table(spark, data_dir, LISTING_PRICES)
    clean = clean_listings(spark, data_dir)
    models = fitted_models(spark, data_dir)
    return write_report(report_tables(raw, clean, models), report_folder(spark, data_dir))
