"""Jobs on customers' reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.identity import with_listing_id
from pricelens.operators.reviews import with_customer_ratings
from pricelens.plans.preparation import PARSED_LISTINGS_SQL, sql_decimal
from pricelens.sources.tables import LISTING_PRICES, PRODUCT_REVIEWS, SOURCE_KEY, read_table


def rate_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the customer rating and the number of reviews that its product had when it landed."""
    listings = with_listing_id(read_table(spark, data_dir, LISTING_PRICES).select(*SOURCE_KEY, "id", "ingested_at"))
    rated = with_customer_ratings(listings, read_table(spark, data_dir, PRODUCT_REVIEWS))
    return rated.select("listing_id", "id", "rating", "rating_count")


RATE_LISTINGS_SQL = f"""
WITH versions AS (SELECT DISTINCT review_id, id, written_at, {sql_decimal('rating')} AS stars FROM product_reviews
                  WHERE id IS NOT NULL AND {sql_decimal('rating')} BETWEEN 1 AND 5),
moments AS (SELECT DISTINCT id, ingested_at FROM listing_prices),
known AS (SELECT m.id, m.ingested_at, v.review_id, arg_max(v.stars, v.written_at) AS stars
          FROM moments m JOIN versions v ON v.id = m.id AND v.written_at <= m.ingested_at GROUP BY ALL),
rated AS (SELECT id, ingested_at, avg(stars) AS rating, count(*) AS rating_count FROM known GROUP BY ALL)
SELECT l.listing_id, l.id, r.rating, coalesce(r.rating_count, 0) AS rating_count
FROM ({PARSED_LISTINGS_SQL}) l LEFT JOIN rated r ON r.id = l.id AND r.ingested_at = l.ingested_at
"""
