"""Jobs on current prices: shops' next to each other, and requests next to the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.drift import distribution_gaps, label_gaps
from pricelens.operators.market import latest_comparable
from pricelens.operators.price_history import price_competition, price_history
from pricelens.operators.requests import resolve_categories
from pricelens.operators.reviews import with_customer_ratings
from pricelens.plans.forecasts import first_of_month
from pricelens.plans.listing_jobs import DISTINCT_CATEGORIES_SQL, distinct_categories
from pricelens.plans.preparation import CLEAN_LISTINGS_SQL, PARSED_LISTINGS_SQL, clean_listings, landed_listings
from pricelens.plans.review_jobs import RATE_LISTINGS_SQL
from pricelens.plans.scoring import VALIDATE_PRICE_REQUESTS_SQL, valid_requests
from pricelens.plans.storage import save_output
from pricelens.sources.tables import LISTING_PRICES, PRODUCT_REVIEWS, read_table
from pricelens.streaming.prices import MAINTAIN_PRICE_HISTORY_SQL


def current_price_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's latest price next to the latest prices of other shops."""
    return price_competition(price_history(read_table(spark, data_dir, LISTING_PRICES)))


CURRENT_PRICE_COMPETITION_SQL = f"""
WITH o AS (SELECT * FROM ({MAINTAIN_PRICE_HISTORY_SQL}) h WHERE valid_to IS NULL)
SELECT a.id, a.merchant, a.condition, a.currency, a.price, a.last_seen, count(b.merchant) AS rivals, min(b.price) AS lowest_rival_price,
       1 + count(*) FILTER (WHERE b.price < a.price) AS price_rank
FROM o a LEFT JOIN o b ON a.id = b.id AND a.merchant <> b.merchant
  AND a.condition IS NOT DISTINCT FROM b.condition AND a.currency IS NOT DISTINCT FROM b.currency
GROUP BY ALL
"""


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request once, with its category."""
    valid = valid_requests(spark, data_dir).dropDuplicates(["request_id"])
    return resolve_categories(valid, distinct_categories(clean_listings(spark, data_dir)))


def request_market_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest comparable listing known when a request came in sold for, beside each valid request."""
    requests = save_output(distinct_requests(spark, data_dir).select("request_id", "category", "actual_price", "submitted_at"), "market_requests")
    market = latest_comparable(requests, landed_listings(spark, data_dir))
    return (requests.join(market, "request_id", "left")
            .select("request_id", "category", "submitted_at", "market_price", "market_listing_id", "known_at"))


REQUEST_MARKET_PRICE_SQL = f"""
WITH labels AS ({DISTINCT_CATEGORIES_SQL}),
valid AS (SELECT DISTINCT v.request_id, v.actual_price AS p, r.submitted_at, l.category
          FROM ({VALIDATE_PRICE_REQUESTS_SQL}) v JOIN price_requests r USING (request_id)
          LEFT JOIN labels l ON l.category_number = least(v.category_number, (SELECT max(category_number) FROM labels))
          WHERE v.reject_reason IS NULL),
clean AS (SELECT c.*, p.ingested_at FROM ({CLEAN_LISTINGS_SQL}) c JOIN ({PARSED_LISTINGS_SQL}) p USING (listing_id))
SELECT v.request_id, v.category, v.submitted_at, c.discounted_price AS market_price, c.listing_id AS market_listing_id, c.ingested_at AS known_at
FROM valid v LEFT JOIN clean c ON c.category_clean = v.category AND c.ingested_at <= v.submitted_at
  AND c.actual_price BETWEEN v.p * CAST(0.9 AS DOUBLE) AND v.p * CAST(1.1 AS DOUBLE)
QUALIFY row_number() OVER (PARTITION BY v.request_id ORDER BY c.ingested_at DESC NULLS LAST, abs(c.actual_price - v.p), c.discounted_price, c.listing_id) = 1
"""


COMPARED_INPUTS = ["actual_price", "discount_percentage", "rating", "rating_count"]


def request_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requests stray from the listings on sale, by feature: 0 is alike, 1 has nothing in common."""
    requests = save_output(distinct_requests(spark, data_dir).select(first_of_month("submitted_at").alias("month"), "category", *COMPARED_INPUTS),
                           "drift_requests")
    rated = with_customer_ratings(landed_listings(spark, data_dir), read_table(spark, data_dir, PRODUCT_REVIEWS))
    listings = save_output(rated.select(F.col("category_clean").alias("category"), *COMPARED_INPUTS), "drift_listings")
    gaps = label_gaps(requests, listings, "month", "category").unionByName(distribution_gaps(requests, listings, "month", COMPARED_INPUTS))
    counts = requests.groupBy("month").agg(F.count(F.lit(1)).alias("requests"))
    return gaps.join(counts, "month").select("month", "feature", "requests", "drift")


REQUEST_DRIFT_SQL = f"""
WITH labels AS ({DISTINCT_CATEGORIES_SQL}),
r AS (SELECT DISTINCT v.request_id, CAST(date_trunc('month', timezone('UTC', p.submitted_at)) AS DATE) AS month, l.category,
             v.actual_price, v.discount_percentage, v.rating, CAST(v.rating_count AS DOUBLE) AS rating_count
      FROM ({VALIDATE_PRICE_REQUESTS_SQL}) v JOIN price_requests p USING (request_id)
      LEFT JOIN labels l ON l.category_number = least(v.category_number, (SELECT max(category_number) FROM labels)) WHERE v.reject_reason IS NULL),
o AS (SELECT c.category_clean AS category, c.actual_price, c.discount_percentage, k.rating, CAST(k.rating_count AS DOUBLE) AS rating_count
      FROM ({CLEAN_LISTINGS_SQL}) c JOIN ({RATE_LISTINGS_SQL}) k USING (listing_id)),
months AS (SELECT month, count(*) AS requests FROM r GROUP BY month),
asked AS (SELECT month, feature, value, count(*) AS n FROM (UNPIVOT (SELECT * EXCLUDE (request_id, category) FROM r)
          ON actual_price, discount_percentage, rating, rating_count INTO NAME feature VALUE value) GROUP BY ALL),
offered AS (SELECT feature, value, count(*) AS n FROM (UNPIVOT (SELECT * EXCLUDE (category) FROM o)
            ON actual_price, discount_percentage, rating, rating_count INTO NAME feature VALUE value) GROUP BY ALL),
points AS (SELECT m.month, m.requests, v.feature, v.value, coalesce(a.n, 0) AS asked, coalesce(f.n, 0) AS offered
           FROM months m CROSS JOIN (SELECT DISTINCT feature, value FROM (FROM offered UNION ALL SELECT feature, value, n FROM asked) u) v
           LEFT JOIN asked a ON a.month = m.month AND a.feature = v.feature AND a.value = v.value
           LEFT JOIN offered f ON f.feature = v.feature AND f.value = v.value),
shares AS (SELECT month, requests, feature, sum(asked) OVER w / sum(asked) OVER (PARTITION BY month, feature)
                  - sum(offered) OVER w / sum(offered) OVER (PARTITION BY month, feature) AS gap
           FROM points WINDOW w AS (PARTITION BY month, feature ORDER BY value))
SELECT m.month, 'category' AS feature, m.requests, sum(abs(coalesce(a.n, 0) / m.requests - coalesce(f.n, 0) / (SELECT count(*) FROM o))) / 2 AS drift
FROM months m CROSS JOIN labels l
LEFT JOIN (SELECT month, category, count(*) AS n FROM r GROUP BY ALL) a ON a.month = m.month AND a.category = l.category
LEFT JOIN (SELECT category, count(*) AS n FROM o GROUP BY ALL) f ON f.category = l.category
GROUP BY ALL
UNION ALL SELECT month, feature, requests, max(abs(gap)) FROM shares GROUP BY ALL
"""
