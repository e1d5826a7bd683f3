"""Profile jobs: the tables behind the charts of the listings study.

Each job reads the tables of a folder, prepares the clean listings and
aggregates them. ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.rules import keyword_category
from pricelens.functions.text import strip_text, null_if_na_token
from pricelens.operators.cleaning import (
    filter_valid_prices, parse_prices, trim_outliers, with_discount,
)
from pricelens.operators.ordering import exact_quantiles
from pricelens.operators.profiling import (
    category_box_outliers, category_box_stats, category_counts, category_mean_price,
    category_median_price, category_price_summary, correlation_matrix, histogram, missing_profile,
)
from pricelens.plans.preparation import (
    CLEAN_LISTINGS_SQL, _SQL_NA_TOKENS, clean_listings, identified_listings,
    load_inputs,
)
from pricelens.sources.tables import LISTING_PRICES, read_table

PRICE_BINS = 60
RATING_BINS = 20
CORRELATED_COLUMNS = ["discounted_price", "actual_price", "discount_percentage", "rating", "rating_count",
                      "log_actual_price", "price_disc_ratio"]
MISSING_NUMERIC = ["prices_amount_max", "prices_amount_min", "prices_shipping"]
MISSING_SYNTHETIC = ["rating", "rating_count"]
MISSING_CATEGORICAL = ["categories", "prices_is_sale", "prices_merchant", "prices_condition",
                       "prices_availability"]


def missing_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw listing column, for the data-quality chart."""
    raw = read_table(spark, data_dir, LISTING_PRICES)
    return missing_profile(raw, MISSING_NUMERIC, MISSING_CATEGORICAL, MISSING_SYNTHETIC)


def _missing_sql() -> str:
    parts = []
    for c in MISSING_NUMERIC:
        parts.append(f"SELECT '{c}' AS raw_column, 'numeric' AS kind, "
                     f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_SQL_NA_TOKENS})) AS BIGINT) AS missing "
                     f"FROM listing_prices")
    for c in MISSING_SYNTHETIC:
        parts.append(f"SELECT '{c}', 'numeric', CAST(count(*) AS BIGINT) FROM listing_prices")
    for c in MISSING_CATEGORICAL:
        parts.append(f"SELECT '{c}', 'categorical', "
                     f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_SQL_NA_TOKENS})) AS BIGINT) "
                     f"FROM listing_prices")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings per category, smallest first."""
    return category_counts(clean_listings(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
SELECT category_clean, listings,
       CAST(row_number() OVER (ORDER BY listings, category_clean) AS INTEGER) AS position
FROM (SELECT category_clean, CAST(count(*) AS BIGINT) AS listings FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1) t
"""


def category_mean_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average clean selling price per category, lowest first: the study's headline answer."""
    return category_mean_price(clean_listings(spark, data_dir))


CATEGORY_MEAN_PRICE_SQL = f"""
SELECT category_clean, mean_price,
       CAST(row_number() OVER (ORDER BY mean_price, category_clean) AS INTEGER) AS position
FROM (SELECT category_clean, avg(discounted_price) AS mean_price FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1) t
"""


def category_median_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median clean selling price per category, lowest first."""
    return category_median_price(clean_listings(spark, data_dir))


CATEGORY_MEDIAN_PRICE_SQL = f"""
SELECT category_clean, median_price,
       CAST(row_number() OVER (ORDER BY median_price, category_clean) AS INTEGER) AS position
FROM (SELECT category_clean, quantile_cont(discounted_price, 0.5) AS median_price
      FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1) t
"""


def category_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of the clean selling price per category."""
    return category_box_stats(clean_listings(spark, data_dir))


_BOX_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
q AS (
  SELECT category_clean, quantile_cont(discounted_price, 0.25) AS q1,
         quantile_cont(discounted_price, 0.5) AS median, quantile_cont(discounted_price, 0.75) AS q3
  FROM c GROUP BY 1
),
w AS (
  SELECT q.category_clean, q.q1, q.median, q.q3,
    min(c.discounted_price) FILTER (WHERE c.discounted_price >= q.q1 - 1.5e0 * (q.q3 - q.q1)) AS lo,
    max(c.discounted_price) FILTER (WHERE c.discounted_price <= q.q3 + 1.5e0 * (q.q3 - q.q1)) AS hi
  FROM q JOIN c ON c.category_clean = q.category_clean
  GROUP BY 1, 2, 3, 4
),
box AS (
  SELECT category_clean, q1, median, q3,
         CASE WHEN lo IS NULL OR lo > q1 THEN q1 ELSE lo END AS lower_whisker,
         CASE WHEN hi IS NULL OR hi < q3 THEN q3 ELSE hi END AS upper_whisker
  FROM w
)
"""

CATEGORY_BOX_STATS_SQL = _BOX_SQL + "SELECT * FROM box"


def category_box_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings beyond their category's box-plot whiskers."""
    return category_box_outliers(clean_listings(spark, data_dir))


CATEGORY_BOX_OUTLIERS_SQL = _BOX_SQL + """
SELECT c.listing_id, c.category_clean, c.discounted_price
FROM c JOIN box b ON b.category_clean = c.category_clean
WHERE c.discounted_price < b.lower_whisker OR c.discounted_price > b.upper_whisker
"""


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean selling prices in 60 equal-width bins."""
    return histogram(clean_listings(spark, data_dir), "discounted_price", PRICE_BINS)


def histogram_sql(source_sql: str, col: str, bins: int) -> str:
    """Reference SQL: count values in bins by comparing against the edges directly."""
    return f"""
WITH v AS (SELECT {col} AS x FROM ({source_sql}) s WHERE {col} IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
e AS (SELECT b.range AS bin, r.lo + b.range * ((r.hi - r.lo) / {bins}) AS bin_start,
             CASE WHEN b.range = {bins - 1} THEN r.hi ELSE r.lo + (b.range + 1) * ((r.hi - r.lo) / {bins}) END
               AS bin_end
      FROM range({bins}) b, r)
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_start, e.bin_end,
       CAST(count(v.x) AS BIGINT) AS rows
FROM e LEFT JOIN v ON v.x >= e.bin_start AND (v.x < e.bin_end OR (e.bin = {bins - 1} AND v.x <= e.bin_end))
GROUP BY 1, 2, 3
"""


PRICE_HISTOGRAM_SQL = histogram_sql(CLEAN_LISTINGS_SQL, "discounted_price", PRICE_BINS)


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic ratings of the clean listings in 20 equal-width bins."""
    return histogram(clean_listings(spark, data_dir), "rating", RATING_BINS)


RATING_HISTOGRAM_SQL = histogram_sql(CLEAN_LISTINGS_SQL, "rating", RATING_BINS)


def feature_correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the selling price and six numeric features, 7 x 7 in long form."""
    return correlation_matrix(clean_listings(spark, data_dir), CORRELATED_COLUMNS)


def _corr_sql() -> str:
    pairs = []
    for a in CORRELATED_COLUMNS:
        for b in CORRELATED_COLUMNS:
            if a == b:
                expr = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                        f"THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END")
            pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM c")
    return f"WITH c AS ({CLEAN_LISTINGS_SQL})\n" + "\nUNION ALL\n".join(pairs)


FEATURE_CORRELATION_MATRIX_SQL = _corr_sql()


def discount_price_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount, selling price and rating of every clean listing."""
    clean = clean_listings(spark, data_dir)
    return clean.select("listing_id", "discount_percentage", "discounted_price", "rating")


DISCOUNT_PRICE_POINTS_SQL = f"""
SELECT listing_id, discount_percentage, discounted_price, rating FROM ({CLEAN_LISTINGS_SQL}) c
"""


def category_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category: count, mean, median, extremes and mean discount of clean prices."""
    return category_price_summary(clean_listings(spark, data_dir))


CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT category_clean, CAST(count(*) AS BIGINT) AS listings, avg(discounted_price) AS mean_price,
       quantile_cont(discounted_price, 0.5) AS median_price, min(discounted_price) AS min_price,
       max(discounted_price) AS max_price, avg(discount_percentage) AS mean_discount
FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1
"""

# Relative rank error of the approximate quantile sketches: 1 / accuracy.
APPROX_ACCURACY = 10_000


def approx_price_outlier_bounds(valid: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 1st and 99th percentiles from a mergeable sketch (bounded memory per task)."""
    q = F.percentile_approx("discounted_price", [0.01, 0.99], accuracy)
    return valid.agg(q.alias("_q")).select(F.col("_q")[0].alias("q_low"), F.col("_q")[1].alias("q_high"))


def _valid_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, LISTING_PRICES)
    return filter_valid_prices(with_discount(parse_prices(raw)))


def approx_price_outlier_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate trim bounds of the selling price, for very large inputs."""
    return approx_price_outlier_bounds(_valid_raw_prices(spark, data_dir))


def approx_trim_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier trim of the valid observations with approximate bounds."""
    inputs = load_inputs(spark, data_dir)
    bounds = approx_price_outlier_bounds(_valid_raw_prices(spark, data_dir)).first()
    rows = filter_valid_prices(identified_listings(inputs, ["prices_amount_max", "prices_amount_min"]))
    return trim_outliers(rows, bounds["q_low"], bounds["q_high"]).select("listing_id", "discounted_price")


def approx_category_median_price_job(spark: SparkSession, data_dir: str,
                                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median clean selling price per category with exact counts."""
    clean = clean_listings(spark, data_dir)
    return clean.groupBy("category_clean").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("discounted_price", 0.5, accuracy).alias("approx_median"))


def approx_distinct_products_per_category_job(spark: SparkSession, data_dir: str,
                                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per category among valid observations (HyperLogLog++)."""
    inputs = load_inputs(spark, data_dir)
    valid = filter_valid_prices(with_discount(parse_prices(inputs.raw.select("id", "prices_amount_max",
                                                                            "prices_amount_min", "categories"))))
    labeled = valid.withColumn("category_clean",
                               keyword_category(strip_text(null_if_na_token("categories")), inputs.rules))
    return labeled.groupBy("category_clean").agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("id", rsd).alias("products"))




def brand_price_summary(clean: DataFrame) -> DataFrame:
    """Per brand (case-folded, since feeds spell one brand in several cases): listings, mean and median
    selling price, and mean discount. Listings without a brand form one group with a NULL brand.

    Brands are many, so the medians come from the distributed exact quantiles and are joined back
    without a broadcast.
    """
    keyed = clean.withColumn("brand", F.lower("brand"))
    stats = keyed.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("discounted_price").alias("mean_price"),
        F.avg("discount_percentage").alias("mean_discount"))
    medians = exact_quantiles(keyed, "discounted_price", [0.5], ["brand"], names=["median_price"])
    medians = medians.withColumnRenamed("brand", "_median_brand")
    joined = stats.join(medians, stats["brand"].eqNullSafe(medians["_median_brand"]), how="left")
    return joined.select("brand", "listings", "mean_price", "median_price", "mean_discount")


def brand_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary per brand of the clean listings."""
    return brand_price_summary(clean_listings(spark, data_dir))


BRAND_PRICE_SUMMARY_SQL = f"""
SELECT lower(brand) AS brand, CAST(count(*) AS BIGINT) AS listings, avg(discounted_price) AS mean_price,
       quantile_cont(discounted_price, 0.5) AS median_price, avg(discount_percentage) AS mean_discount
FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1
"""
