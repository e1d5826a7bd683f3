"""Jobs over the raw and clean listings, one per report or check.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.pricing import formula_price, raw_discount
from pricelens.operators.cleaning import (
    filter_valid_prices, kept_condition, outlier_bounds, rejection_reason, trim_outliers, valid_prices,
)
from pricelens.operators.synthetic import with_synthetic_rating
from pricelens.plans.preparation import (
    CLEAN_LISTINGS_SQL, PARSED_LISTINGS_SQL, PRICE_OUTLIER_BOUNDS_SQL, RATED_LISTINGS_SQL,
    VALID_LISTINGS_SQL, clean_listings, identified_listings, load_inputs,
    rated_listings, trim_bounds,
)
from pricelens.plans.storage import save_output
from pricelens.sources.tables import LISTING_PRICES, drop_unnamed_columns, read_table


def drop_unnamed_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_prices without the columns under blank CSV headers; every row kept."""
    return drop_unnamed_columns(read_table(spark, data_dir, LISTING_PRICES))


DROP_UNNAMED_COLUMNS_SQL = "SELECT * EXCLUDE (unnamed_15) FROM listing_prices"

_PARSED_COLUMNS = ["listing_id", "actual_price", "discounted_price", "condition", "availability",
                   "is_sale", "brand", "product_name", "categories_raw"]


def parse_listing_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalized fields of every raw observation, keyed by listing_id."""
    inputs = load_inputs(spark, data_dir)
    return identified_listings(inputs).select(*_PARSED_COLUMNS)


PARSE_LISTING_FIELDS_SQL = f"SELECT {', '.join(_PARSED_COLUMNS)} FROM ({PARSED_LISTINGS_SQL}) p"


def listing_discount_percentage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clipped discount of every raw observation."""
    inputs = load_inputs(spark, data_dir)
    rows = identified_listings(inputs, ["prices_amount_max", "prices_amount_min"])
    return rows.select("listing_id", "actual_price", "discounted_price", "discount_percentage")


LISTING_DISCOUNT_PERCENTAGE_SQL = f"""
SELECT listing_id, actual_price, discounted_price, discount_percentage FROM ({RATED_LISTINGS_SQL}) r
"""


def classify_listing_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword-rule category of every raw observation."""
    inputs = load_inputs(spark, data_dir)
    return identified_listings(inputs, ["categories"]).select("listing_id", "categories_raw", "category_clean")


CLASSIFY_LISTING_CATEGORY_SQL = f"SELECT listing_id, categories_raw, category_clean FROM ({RATED_LISTINGS_SQL}) r"


def condition_base_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition's base rating of every raw observation."""
    inputs = load_inputs(spark, data_dir)
    return identified_listings(inputs, ["prices_condition"]).select("listing_id", "condition", "base_rating")


CONDITION_BASE_RATING_SQL = f"SELECT listing_id, condition, base_rating FROM ({RATED_LISTINGS_SQL}) r"


def synthetic_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic rating of every raw observation."""
    inputs = load_inputs(spark, data_dir)
    return with_synthetic_rating(identified_listings(inputs, ["prices_condition"])).select("listing_id", "base_rating", "rating")


SYNTHETIC_RATING_SQL = f"SELECT listing_id, base_rating, rating FROM ({RATED_LISTINGS_SQL}) r"


def synthetic_rating_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list price's percentile rank and the synthetic review count of every raw observation."""
    inputs = load_inputs(spark, data_dir)
    rows = rated_listings(inputs, raw_columns=["prices_amount_max"])
    return rows.select("listing_id", "pct_rank", "rating_count")


SYNTHETIC_RATING_COUNT_SQL = f"SELECT listing_id, pct_rank, rating_count FROM ({RATED_LISTINGS_SQL}) r"


def price_percentile_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-tie percentile rank of every observation's list price."""
    inputs = load_inputs(spark, data_dir)
    rows = rated_listings(inputs, raw_columns=["prices_amount_max"])
    return rows.select("listing_id", "actual_price", "pct_rank")


PRICE_PERCENTILE_RANK_SQL = f"SELECT listing_id, actual_price, pct_rank FROM ({RATED_LISTINGS_SQL}) r"

_PRICE_COLUMNS = ["listing_id", "actual_price", "discounted_price", "discount_percentage"]


def filter_valid_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with both prices and a discount, selling price not above list price."""
    inputs = load_inputs(spark, data_dir)
    rows = identified_listings(inputs, ["prices_amount_max", "prices_amount_min"])
    return filter_valid_prices(rows).select(*_PRICE_COLUMNS)


FILTER_VALID_PRICES_SQL = f"SELECT {', '.join(_PRICE_COLUMNS)} FROM ({VALID_LISTINGS_SQL}) v"


def price_outlier_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of the selling price over the valid observations.

    Reference SQL: ``PRICE_OUTLIER_BOUNDS_SQL``, shared with the preparation.
    """
    inputs = load_inputs(spark, data_dir)
    return outlier_bounds(valid_prices(inputs.raw))




def trim_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations whose selling price lies within the 1st-99th percentile band."""
    inputs = load_inputs(spark, data_dir)
    q_low, q_high = trim_bounds(inputs)
    rows = filter_valid_prices(identified_listings(inputs, ["prices_amount_max", "prices_amount_min"]))
    return trim_outliers(rows, q_low, q_high).select("listing_id", "discounted_price")


TRIM_PRICE_OUTLIERS_SQL = f"SELECT listing_id, discounted_price FROM ({CLEAN_LISTINGS_SQL}) c"


def prepare_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean listings table as written below the shared folder (prepared if this version of
    the input tables has not been prepared yet)."""
    return clean_listings(spark, data_dir)


def derived_price_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log list price and price-to-discount ratio of every clean listing."""
    return clean_listings(spark, data_dir).select(
        "listing_id", "actual_price", "discount_percentage", "log_actual_price", "price_disc_ratio")


DERIVED_PRICE_FEATURES_SQL = f"""
SELECT listing_id, actual_price, discount_percentage, log_actual_price, price_disc_ratio
FROM ({CLEAN_LISTINGS_SQL}) c
"""


def distinct_categories(clean: DataFrame) -> DataFrame:
    """Sorted distinct category labels of the clean listings, numbered from 1.

    There are at most as many labels as rules plus the default, so the
    numbering window runs over a handful of aggregated rows.
    """
    labels = clean.select(F.col("category_clean").alias("category")).distinct()
    order = F.row_number().over(Window.orderBy("category"))
    return labels.withColumn("category_number", order.cast("bigint"))


def distinct_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean category labels, sorted by code point and numbered from 1."""
    return distinct_categories(clean_listings(spark, data_dir))


DISTINCT_CATEGORIES_SQL = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_number
FROM (SELECT DISTINCT category_clean AS category FROM ({CLEAN_LISTINGS_SQL}) c) d
"""


def clean_price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean row count and the lowest and highest clean selling price."""
    clean = clean_listings(spark, data_dir)
    return clean.agg(F.count(F.lit(1)).alias("clean_rows"), F.min("discounted_price").alias("min_price"),
                     F.max("discounted_price").alias("max_price"))


CLEAN_PRICE_RANGE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS clean_rows, min(discounted_price) AS min_price,
       max(discounted_price) AS max_price
FROM ({CLEAN_LISTINGS_SQL}) c
"""


def capped_discounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings whose raw discount exceeded the 95% cap."""
    clean = clean_listings(spark, data_dir)
    return (clean.withColumn("raw_discount", raw_discount("actual_price", "discounted_price"))
            .where(F.col("raw_discount") > 95)
            .select("listing_id", "actual_price", "discounted_price", "raw_discount", "discount_percentage"))


CAPPED_DISCOUNTS_SQL = f"""
SELECT listing_id, actual_price, discounted_price,
       (actual_price - discounted_price) / actual_price * 100 AS raw_discount, discount_percentage
FROM ({CLEAN_LISTINGS_SQL}) c
WHERE (actual_price - discounted_price) / actual_price * 100 > 95
"""


def formula_price_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean listings the discount formula alone prices back exactly."""
    clean = clean_listings(spark, data_dir)
    err = F.abs(formula_price("actual_price", "discount_percentage") - F.col("discounted_price"))
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.col("discounted_price"))
    out = clean.agg(F.count(F.lit(1)).alias("clean_rows"),
                    F.count_if(err <= tol).alias("recovered"))
    return out.withColumn("recovered_pct", F.try_divide(F.col("recovered") * 100.0, F.col("clean_rows")))


FORMULA_PRICE_RECOVERY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE abs(actual_price * (1 - discount_percentage / 100) - discounted_price)
                             <= 1e-6 * greatest(1.0, discounted_price)) AS BIGINT) AS recovered,
       100.0 * count(*) FILTER (WHERE abs(actual_price * (1 - discount_percentage / 100) - discounted_price)
                             <= 1e-6 * greatest(1.0, discounted_price)) / count(*) AS recovered_pct
FROM ({CLEAN_LISTINGS_SQL}) c
"""


def rejected_listings(inputs) -> DataFrame:
    """Raw observations that preparation drops, each with its first failing reason."""
    q_low, q_high = trim_bounds(inputs)
    rows = identified_listings(inputs, ["prices_amount_max", "prices_amount_min"])
    dropped = rows.where(~kept_condition(q_low, q_high))
    return dropped.select("listing_id", rejection_reason(q_low, q_high).alias("reason"), "actual_price",
                          "discounted_price")


def rejected_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of dropped observations and return it as written."""
    return save_output(rejected_listings(load_inputs(spark, data_dir)), "rejected_listings")


REJECTED_LISTINGS_SQL = f"""
SELECT listing_id,
  CASE WHEN actual_price IS NULL THEN 'missing_actual_price'
       WHEN discounted_price IS NULL THEN 'missing_discounted_price'
       WHEN actual_price = 0 THEN 'zero_actual_price'
       WHEN discounted_price > actual_price THEN 'selling_above_list'
       ELSE 'price_outlier' END AS reason,
  actual_price, discounted_price
FROM ({PARSED_LISTINGS_SQL}) p
WHERE listing_id NOT IN (SELECT listing_id FROM ({CLEAN_LISTINGS_SQL}) c)
"""
