"""Audit jobs over the raw observations and the keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from pricelens.functions.text import null_if_na_token, strip_text
from pricelens.operators.audits import (
    late_observations, merchant_price_dispersion, product_price_span, repeated_rows, rule_coverage,
)
from pricelens.operators.cleaning import filter_valid_prices, parse_prices, with_discount
from pricelens.plans.preparation import (
    RATED_LISTINGS_SQL, _SQL_NA_TOKENS, load_inputs, sql_strip,
)
from pricelens.plans.storage import save_output
from pricelens.sources.tables import CATEGORY_RULES, LISTING_PRICES, read_table


def product_price_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: valid observations, selling price range and mean, and distinct shops."""
    raw = read_table(spark, data_dir, LISTING_PRICES).select(
        "id", "prices_amount_max", "prices_amount_min", "prices_merchant")
    return product_price_span(filter_valid_prices(with_discount(parse_prices(raw))))


PRODUCT_PRICE_SPAN_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS observations, min(discounted_price) AS min_price,
       max(discounted_price) AS max_price, avg(discounted_price) AS mean_price,
       CAST(count(DISTINCT CASE WHEN prices_merchant IN ({_SQL_NA_TOKENS}) THEN NULL
                              ELSE {sql_strip('prices_merchant')} END) AS BIGINT) AS merchants
FROM ({RATED_LISTINGS_SQL}) r
WHERE actual_price IS NOT NULL AND discounted_price IS NOT NULL AND discount_percentage IS NOT NULL
  AND discounted_price <= actual_price
GROUP BY id
"""


def category_rule_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword rule: listings it matches and how many an earlier-priority label takes."""
    inputs = load_inputs(spark, data_dir)
    texts = inputs.raw.select(strip_text(null_if_na_token("categories")).alias("categories_raw"))
    return rule_coverage(texts, inputs.rules, read_table(spark, data_dir, CATEGORY_RULES))


CATEGORY_RULE_COVERAGE_SQL = f"""
WITH r AS ({RATED_LISTINGS_SQL}),
lp AS (SELECT label, min(priority) AS label_priority FROM category_rules GROUP BY label)
SELECT cr.rule_id, cr.priority, cr.label, cr.keyword,
       CAST(count(r.listing_id) AS BIGINT) AS matches,
       CAST(count(r.listing_id) FILTER (WHERE lp.label_priority < cr.priority) AS BIGINT) AS shadowed
FROM category_rules cr
LEFT JOIN r ON contains(lower(r.categories_raw), cr.keyword)
LEFT JOIN lp ON lp.label = r.category_clean
GROUP BY 1, 2, 3, 4
"""


def repeated_listing_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows delivered more than once, with their number of copies."""
    return repeated_rows(read_table(spark, data_dir, LISTING_PRICES))


REPEATED_LISTING_ROWS_SQL = """
SELECT source_file, source_line, id, CAST(count(*) AS BIGINT) AS copies
FROM listing_prices GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

MAX_LAG_HOURS = 7 * 24.0


def late_listing_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of rows that landed more than 7 days after last seen; return it."""
    raw = read_table(spark, data_dir, LISTING_PRICES)
    return save_output(late_observations(raw, MAX_LAG_HOURS), "late_listing_observations")


LATE_LISTING_OBSERVATIONS_SQL = """
WITH d AS (SELECT DISTINCT source_file, source_line, id, prices_date_seen, ingested_at FROM listing_prices),
p AS (SELECT source_file, source_line, id, ingested_at,
             (SELECT max(try_strptime(x, '%Y-%m-%dT%H:%M:%SZ'))
              FROM unnest(string_split(prices_date_seen, ',')) AS t(x)
              WHERE regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')) AS seen_at
      FROM d)
SELECT source_file, source_line, id, timezone('UTC', seen_at) AS seen_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(timezone('UTC', seen_at))) / 3.6e9 AS lag_hours
FROM p WHERE (epoch_us(ingested_at) - epoch_us(timezone('UTC', seen_at))) / 3.6e9 > 168
"""




def merchant_price_dispersion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and landing day, how far selling prices spread across shops."""
    raw = read_table(spark, data_dir, LISTING_PRICES).select(
        "source_file", "source_line", "id", "ingested_at", "prices_merchant", "prices_amount_max",
        "prices_amount_min")
    return merchant_price_dispersion(filter_valid_prices(with_discount(parse_prices(raw))))


MERCHANT_PRICE_DISPERSION_SQL = f"""
WITH v AS (
  SELECT DISTINCT source_file, source_line, id, ingested_at, discounted_price,
         CASE WHEN prices_merchant IN ({_SQL_NA_TOKENS}) THEN NULL ELSE {sql_strip('prices_merchant')} END AS merchant
  FROM ({RATED_LISTINGS_SQL}) r
  WHERE actual_price IS NOT NULL AND discounted_price IS NOT NULL AND discount_percentage IS NOT NULL
    AND discounted_price <= actual_price
)
SELECT id, CAST(timezone('UTC', ingested_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT merchant) AS BIGINT) AS merchants, min(discounted_price) AS min_price,
       max(discounted_price) AS max_price, avg(discounted_price) AS mean_price,
       CASE WHEN max(discounted_price) = 0 THEN NULL
            ELSE (max(discounted_price) - min(discounted_price)) / max(discounted_price) * 100 END AS spread_pct
FROM v GROUP BY 1, 2
"""
