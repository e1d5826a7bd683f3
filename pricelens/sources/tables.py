"""Reading the listing tables from a folder of Parquet tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

LISTING_PRICES = "listing_prices"
LISTING_FEED_LINES = "listing_feed_lines"
PRICE_REQUESTS = "price_requests"
PRODUCT_REVIEWS = "product_reviews"
CATEGORY_RULES = "category_rules"
CONDITION_RATINGS = "condition_ratings"

# Raw feed columns the preparation reads (snake-case feed header names).
REQUIRED_LISTING_COLUMNS = [
    "prices_amount_max", "prices_amount_min", "prices_condition", "prices_availability",
    "prices_is_sale", "prices_shipping", "prices_merchant", "brand", "name", "categories",
]

# Columns that identify one physical feed record.
SOURCE_KEY = ["source_file", "source_line"]

_BLANK_HEADER = re.compile(r"^(unnamed|_c\d+$)", re.IGNORECASE)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def blank_header_columns(df: DataFrame) -> list[str]:
    """Columns whose name marks a blank CSV header ('unnamed...' or Spark's '_cN')."""
    return [c for c in df.columns if _BLANK_HEADER.match(c)]


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns under blank headers; the name alone decides, rows are kept."""
    return df.drop(*blank_header_columns(df))


def require_columns(df: DataFrame, columns: list[str], what: str = "listings") -> DataFrame:
    """Fail early, with the missing names, when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} table lacks required columns: {', '.join(missing)}")
    return df


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_prices with blank-header columns dropped and required columns checked."""
    raw = read_table(spark, data_dir, LISTING_PRICES)
    return require_columns(drop_unnamed_columns(raw), REQUIRED_LISTING_COLUMNS)
