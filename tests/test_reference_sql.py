"""Jobs against their reference SQL (DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

from pricelens.plans import audit_jobs, ingest_jobs, listing_jobs, model_jobs, price_jobs, profile_jobs, review_jobs, scoring
from pricelens.streaming import drops as drop_streams
from pricelens.streaming import listings as listing_streams
from pricelens.streaming import prices as price_streams

from .conftest import run_duckdb
from .frames import assert_same_rows

CASES = [
    ("stream_price_drops", drop_streams.stream_price_drops_job, drop_streams.STREAM_PRICE_DROPS_SQL),
    ("request_drift", price_jobs.request_drift_job, price_jobs.REQUEST_DRIFT_SQL),
    ("rate_listings", review_jobs.rate_listings_job, review_jobs.RATE_LISTINGS_SQL),
    ("request_market_price", price_jobs.request_market_price_job, price_jobs.REQUEST_MARKET_PRICE_SQL),
    ("maintain_price_history", price_streams.maintain_price_history_job, price_streams.MAINTAIN_PRICE_HISTORY_SQL),
    ("current_price_competition", price_jobs.current_price_competition_job, price_jobs.CURRENT_PRICE_COMPETITION_SQL),
    ("drop_unnamed_columns", listing_jobs.drop_unnamed_columns_job, listing_jobs.DROP_UNNAMED_COLUMNS_SQL),
    ("parse_listing_fields", listing_jobs.parse_listing_fields_job, listing_jobs.PARSE_LISTING_FIELDS_SQL),
    ("listing_discount_percentage", listing_jobs.listing_discount_percentage_job,
     listing_jobs.LISTING_DISCOUNT_PERCENTAGE_SQL),
    ("classify_listing_category", listing_jobs.classify_listing_category_job,
     listing_jobs.CLASSIFY_LISTING_CATEGORY_SQL),
    ("condition_base_rating", listing_jobs.condition_base_rating_job, listing_jobs.CONDITION_BASE_RATING_SQL),
    ("synthetic_rating", listing_jobs.synthetic_rating_job, listing_jobs.SYNTHETIC_RATING_SQL),
    ("synthetic_rating_count", listing_jobs.synthetic_rating_count_job, listing_jobs.SYNTHETIC_RATING_COUNT_SQL),
    ("price_percentile_rank", listing_jobs.price_percentile_rank_job, listing_jobs.PRICE_PERCENTILE_RANK_SQL),
    ("filter_valid_prices", listing_jobs.filter_valid_prices_job, listing_jobs.FILTER_VALID_PRICES_SQL),
    ("price_outlier_bounds", listing_jobs.price_outlier_bounds_job, listing_jobs.PRICE_OUTLIER_BOUNDS_SQL),
    ("trim_price_outliers", listing_jobs.trim_price_outliers_job, listing_jobs.TRIM_PRICE_OUTLIERS_SQL),
    ("prepare_listings", listing_jobs.prepare_listings_job, listing_jobs.CLEAN_LISTINGS_SQL),
    ("derived_price_features", listing_jobs.derived_price_features_job, listing_jobs.DERIVED_PRICE_FEATURES_SQL),
    ("distinct_categories", listing_jobs.distinct_categories_job, listing_jobs.DISTINCT_CATEGORIES_SQL),
    ("clean_price_range", listing_jobs.clean_price_range_job, listing_jobs.CLEAN_PRICE_RANGE_SQL),
    ("capped_discounts", listing_jobs.capped_discounts_job, listing_jobs.CAPPED_DISCOUNTS_SQL),
    ("formula_price_recovery", listing_jobs.formula_price_recovery_job, listing_jobs.FORMULA_PRICE_RECOVERY_SQL),
    ("rejected_listings", listing_jobs.rejected_listings_job, listing_jobs.REJECTED_LISTINGS_SQL),
    ("missing_value_profile", profile_jobs.missing_value_profile_job, profile_jobs.MISSING_VALUE_PROFILE_SQL),
    ("category_counts", profile_jobs.category_counts_job, profile_jobs.CATEGORY_COUNTS_SQL),
    ("category_mean_price", profile_jobs.category_mean_price_job, profile_jobs.CATEGORY_MEAN_PRICE_SQL),
    ("category_median_price", profile_jobs.category_median_price_job, profile_jobs.CATEGORY_MEDIAN_PRICE_SQL),
    ("category_box_stats", profile_jobs.category_box_stats_job, profile_jobs.CATEGORY_BOX_STATS_SQL),
    ("category_box_outliers", profile_jobs.category_box_outliers_job, profile_jobs.CATEGORY_BOX_OUTLIERS_SQL),
    ("price_histogram", profile_jobs.price_histogram_job, profile_jobs.PRICE_HISTOGRAM_SQL),
    ("rating_histogram", profile_jobs.rating_histogram_job, profile_jobs.RATING_HISTOGRAM_SQL),
    ("feature_correlation_matrix", profile_jobs.feature_correlation_matrix_job,
     profile_jobs.FEATURE_CORRELATION_MATRIX_SQL),
    ("discount_price_points", profile_jobs.discount_price_points_job, profile_jobs.DISCOUNT_PRICE_POINTS_SQL),
    ("category_price_summary", profile_jobs.category_price_summary_job, profile_jobs.CATEGORY_PRICE_SUMMARY_SQL),
    ("brand_price_summary", profile_jobs.brand_price_summary_job, profile_jobs.BRAND_PRICE_SUMMARY_SQL),
    ("encode_categories", model_jobs.encode_categories_job, model_jobs.ENCODE_CATEGORIES_SQL),
    ("assemble_price_features", model_jobs.assemble_price_features_job, model_jobs.ASSEMBLE_PRICE_FEATURES_SQL),
    ("train_test_split", model_jobs.train_test_split_job, model_jobs.TRAIN_TEST_SPLIT_SQL),
    ("standardize_features", model_jobs.standardize_features_job, model_jobs.STANDARDIZE_FEATURES_SQL),
    ("table_shape", model_jobs.table_shape_job, model_jobs.TABLE_SHAPE_SQL),
    ("product_price_span", audit_jobs.product_price_span_job, audit_jobs.PRODUCT_PRICE_SPAN_SQL),
    ("category_rule_coverage", audit_jobs.category_rule_coverage_job, audit_jobs.CATEGORY_RULE_COVERAGE_SQL),
    ("repeated_listing_rows", audit_jobs.repeated_listing_rows_job, audit_jobs.REPEATED_LISTING_ROWS_SQL),
    ("merchant_price_dispersion", audit_jobs.merchant_price_dispersion_job,
     audit_jobs.MERCHANT_PRICE_DISPERSION_SQL),
    ("late_listing_observations", audit_jobs.late_listing_observations_job,
     audit_jobs.LATE_LISTING_OBSERVATIONS_SQL),
    ("validate_price_requests", scoring.validate_price_requests_job, scoring.VALIDATE_PRICE_REQUESTS_SQL),
    ("formula_price", scoring.formula_price_job, scoring.FORMULA_PRICE_SQL),
    ("request_rejection_summary", scoring.request_rejection_summary_job, scoring.REQUEST_REJECTION_SUMMARY_SQL),
    ("merge_listing_observations", ingest_jobs.merge_listing_observations_job,
     ingest_jobs.MERGE_LISTING_OBSERVATIONS_SQL),
    ("stream_clean_listings", listing_streams.stream_clean_listings_job, listing_streams.STREAM_CLEAN_LISTINGS_SQL),
    ("stream_category_daily_prices", listing_streams.stream_category_daily_prices_job,
     listing_streams.STREAM_CATEGORY_DAILY_PRICES_SQL),
]


# The odd tables (nulls, repeated rows and keys) run through the jobs with the most edge handling.
ODD_CASES = {"request_drift", "stream_price_drops", "rate_listings", "request_market_price", "parse_listing_fields", "brand_price_summary", "merchant_price_dispersion", "price_percentile_rank", "prepare_listings", "rejected_listings",
             "category_box_stats", "price_histogram", "category_rule_coverage", "repeated_listing_rows",
             "late_listing_observations", "validate_price_requests", "request_rejection_summary",
             "product_price_span", "stream_clean_listings", "train_test_split"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir).toPandas(), run_duckdb(small_dir, sql))


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[c[0] for c in CASES if c[0] in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).toPandas(), run_duckdb(odd_dir, sql))
