"""From raw price observations to the clean listings table.

Order of work, as the study defines it:

1. parse the feed fields and compute the clipped discount;
2. classify the category path by the keyword rules; look up the condition's
   base rating;
3. synthetic rating and review count: the percentile rank of the list price
   and the draws are taken over *all* raw rows, before any filter;
4. drop rows missing a price or the discount, keep selling <= list price;
5. drop rows whose selling price lies outside its 1st-99th percentile band,
   computed over the rows left after step 4;
6. derive the log list price and the price-to-discount ratio.

Row-wise work of steps 1-2 runs once per distinct raw row (copies are
collapsed before and re-expanded after). Ranks and bounds are computed from
the distinct price pairs of the raw table, which are counted and parsed once.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.pricing import log_price, price_discount_ratio
from pricelens.functions.rules import (
    KeywordRule, condition_base_rating, keyword_category, load_condition_ratings, load_keyword_rules,
)
from pricelens.operators.cleaning import (
    collect_bounds, filter_valid_prices, outlier_bounds, parse_listing_fields,
    parse_prices, trim_outliers, with_discount,
)
from pricelens.operators.identity import with_listing_id
from pricelens.operators.ordering import WEIGHT, percentile_rank_table
from pricelens.operators.synthetic import SEED, with_synthetic_rating, with_synthetic_rating_count
from pricelens.plans.storage import inputs_fingerprint, path_exists, publish, save_output, touch
from pricelens.session import work_path
from pricelens.sources.tables import (
    CATEGORY_RULES, CONDITION_RATINGS, LISTING_PRICES, SOURCE_KEY, read_raw_listings, read_table, table_path,
)

CLEAN_COLUMNS = [
    "listing_id", "actual_price", "discounted_price", "discount_percentage", "condition",
    "availability", "is_sale", "brand", "product_name", "categories_raw", "category_clean",
    "rating", "rating_count", "log_actual_price", "price_disc_ratio",
]
# Raw columns that the written clean table also holds, as they are.
LANDING_COLUMNS = ["id", "ingested_at"]


class ListingInputs:
    """The raw observations and the two compiled rule tables, each read when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._tables = spark, data_dir
        self.raw = read_raw_listings(spark, data_dir)

    @cached_property
    def prices(self) -> DataFrame:
        """(actual_price, discounted_price, weight): the parsed price pairs and how many raw rows show each.

        Ranks and bounds go through them several times, so they are written once. Prices written differently, such as
        ``5`` and ``5.0``, are rows of their own.
        """
        texts = self.raw.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias(WEIGHT))
        return save_output(parse_prices(texts).select("actual_price", "discounted_price", WEIGHT), "price_pairs")

    @cached_property
    def rules(self) -> list[KeywordRule]:
        return load_keyword_rules(read_table(*self._tables, CATEGORY_RULES))

    @cached_property
    def ratings(self) -> dict[str, float]:
        return load_condition_ratings(read_table(*self._tables, CONDITION_RATINGS))


def load_inputs(spark: SparkSession, data_dir: str) -> ListingInputs:
    return ListingInputs(spark, data_dir)


def row_fields(inputs: ListingInputs):
    """The per-row derivations that depend only on a row's own values."""
    def derive(df: DataFrame) -> DataFrame:
        out = with_discount(parse_listing_fields(df))
        extra = {}
        if "categories_raw" in out.columns:
            extra["category_clean"] = keyword_category("categories_raw", inputs.rules)
        if "condition" in out.columns:
            extra["base_rating"] = condition_base_rating("condition", inputs.ratings)
        return out.withColumns(extra) if extra else out
    return derive


# Raw columns the clean table is derived from.
PREPARED_RAW_COLUMNS = [
    "prices_amount_max", "prices_amount_min", "prices_condition", "prices_availability",
    "prices_is_sale", "brand", "name", "categories",
]


def identified_listings(inputs: ListingInputs, raw_columns: list[str] | None = None) -> DataFrame:
    """Every raw row, copies kept, with listing_id and the parsed per-row fields.

    Copies share their source key, so numbering them only needs the source key
    and the columns the caller uses; the projection keeps the shuffle narrow.
    """
    cols = raw_columns or PREPARED_RAW_COLUMNS
    raw = inputs.raw.select(*SOURCE_KEY, *[c for c in cols if c not in SOURCE_KEY])
    return with_listing_id(raw, row_fields(inputs))


def list_price_ranks(prices: DataFrame) -> DataFrame:
    """(actual_price, pct_rank) over all raw rows, before any filter, from their counted ``prices``."""
    return percentile_rank_table(prices, "actual_price", copies=WEIGHT)


def with_synthetic_columns(listings: DataFrame, prices: DataFrame, seed: int = SEED) -> DataFrame:
    """Add pct_rank, rating and rating_count to identified listings."""
    ranked = listings.join(list_price_ranks(prices), on="actual_price", how="left")
    if "base_rating" in ranked.columns:
        ranked = with_synthetic_rating(ranked, seed=seed)
    return with_synthetic_rating_count(ranked, seed=seed)


def with_derived_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "log_actual_price": log_price("actual_price"),
        "price_disc_ratio": price_discount_ratio("actual_price", "discount_percentage"),
    })


def trim_bounds(inputs: ListingInputs) -> tuple[float | None, float | None]:
    """The exact 1st and 99th percentiles of the selling price over valid raw rows."""
    return collect_bounds(outlier_bounds(filter_valid_prices(inputs.prices), copies=WEIGHT))


def rated_listings(inputs: ListingInputs, seed: int = SEED, raw_columns: list[str] | None = None) -> DataFrame:
    """Every raw row with its parsed fields, category, base rating, pct_rank and synthetic columns."""
    return with_synthetic_columns(identified_listings(inputs, raw_columns), inputs.prices, seed)


# Raw columns behind the clean columns that only some reports need.
PRICE_COLUMNS = ["prices_amount_max", "prices_amount_min"]
CATEGORY_COLUMNS = PRICE_COLUMNS + ["categories"]
RATING_COLUMNS = PRICE_COLUMNS + ["prices_condition"]
MODEL_COLUMNS = PRICE_COLUMNS + ["categories", "prices_condition"]


def prepare_listings(inputs: ListingInputs, seed: int = SEED, raw_columns: list[str] | None = None,
                     kept: list[str] | None = None) -> DataFrame:
    """The clean listings table (columns ``CLEAN_COLUMNS``), one row per surviving observation.

    ``raw_columns`` limits the raw columns read (the prices are always read);
    the clean columns derived from the others are then left out. Rows and the
    remaining values are the same, and the copy numbering shuffles less. ``kept`` names raw columns to
    keep as they are.
    """
    kept = kept or []
    cols = list(dict.fromkeys([*PRICE_COLUMNS, *(PREPARED_RAW_COLUMNS if raw_columns is None else raw_columns), *kept]))
    rows = rated_listings(inputs, seed, cols)
    q_low, q_high = trim_bounds(inputs)
    clean = with_derived_features(trim_outliers(filter_valid_prices(rows), q_low, q_high))
    return clean.select(*[c for c in CLEAN_COLUMNS if c in clean.columns], *kept)


# Changes whenever what the clean table holds, or how it is computed, changes.
CLEAN_TABLE_FORMAT = 2


def clean_table_folder(spark: SparkSession, data_dir: str, seed: int = SEED) -> str:
    """Where the clean table of this version of the input tables lives below the shared folder."""
    paths = [table_path(data_dir, name) for name in (LISTING_PRICES, CATEGORY_RULES, CONDITION_RATINGS)]
    tag = inputs_fingerprint(spark, paths, {"seed": seed, "format": CLEAN_TABLE_FORMAT})
    return work_path(spark, "clean", tag)


def clean_listings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The clean listings table of ``data_dir``, which every profile and model reads.

    It is prepared once per version of the input tables (identified by their
    files), written below the shared folder, and read back by every later job.
    Reading the written table also cuts the lineage, so a lost executor costs a
    re-read, not a re-preparation.
    """
    return landed_listings(spark, data_dir, seed).select(CLEAN_COLUMNS)


def landed_listings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The clean listings with their product and the time at which they landed."""
    folder = clean_table_folder(spark, data_dir, seed)
    if not path_exists(spark, f"{folder}/_COMPLETE"):
        staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
        prepare_listings(load_inputs(spark, data_dir), seed, kept=LANDING_COLUMNS).write.parquet(f"{staging}/table")
        touch(spark, f"{staging}/_COMPLETE")
        publish(spark, staging, folder)
    return spark.read.parquet(f"{folder}/table")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the preparation, used by the tests to check the
# Spark plans. Tables are views named after the Parquet tables.
# ---------------------------------------------------------------------------

_SQL_NA_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])
_SQL_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_na(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_SQL_NA_TOKENS}) THEN NULL ELSE {c} END)"


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def sql_decimal(c: str) -> str:
    t = sql_strip(sql_na(c))
    v = (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def sql_draw(key: str, low: float, high: float, seed: int, salt: str) -> str:
    unit = (f"(CAST(('0x' || substr(md5(concat_ws(':', '{seed}', '{salt}', {key})), 1, 13)) AS BIGINT)"
            f" / 4503599627370496.0)")
    return f"({low!r} + {unit} * {float(high - low)!r})"


# One row per raw observation with listing_id and the parsed per-row fields.
PARSED_LISTINGS_SQL = f"""
SELECT
  source_file || ':' || CAST(source_line AS VARCHAR) || ':' ||
    CAST(row_number() OVER (PARTITION BY source_file, source_line) AS VARCHAR) AS listing_id,
  *
FROM (
  SELECT lp.* EXCLUDE (brand),
    {sql_decimal('prices_amount_max')} AS actual_price,
    {sql_decimal('prices_amount_min')} AS discounted_price,
    lower({sql_strip(sql_na('prices_condition'))}) AS condition,
    lower({sql_strip(sql_na('prices_availability'))}) AS availability,
    lower({sql_strip(sql_na('prices_is_sale'))}) AS is_sale,
    {sql_strip(sql_na('brand'))} AS brand,
    {sql_strip(sql_na('name'))} AS product_name,
    {sql_strip(sql_na('categories'))} AS categories_raw
  FROM listing_prices lp
) p
"""

# Adds discount, category, base rating, pct_rank and the synthetic columns; no filter.
RATED_LISTINGS_SQL = f"""
WITH parsed AS ({PARSED_LISTINGS_SQL}),
disc AS (
  SELECT *,
    CASE WHEN actual_price IS NULL OR discounted_price IS NULL OR actual_price = 0 THEN NULL
         WHEN (actual_price - discounted_price) / actual_price * 100 < 0 THEN 0.0
         WHEN (actual_price - discounted_price) / actual_price * 100 > 95 THEN 95.0
         ELSE (actual_price - discounted_price) / actual_price * 100 END AS discount_percentage
  FROM parsed
),
cat AS (
  SELECT d.listing_id, arg_min(r.label, r.priority * 1000000 + r.rule_id) AS label
  FROM disc d JOIN category_rules r ON contains(lower(d.categories_raw), r.keyword)
  GROUP BY d.listing_id
),
ranked AS (
  SELECT *,
    CASE WHEN actual_price IS NULL THEN NULL ELSE
      (rank() OVER (ORDER BY actual_price)
       + (count(*) OVER (PARTITION BY actual_price) - 1) / 2.0)
      / count(actual_price) OVER () END AS pct_rank
  FROM disc
)
SELECT ranked.*,
  coalesce(cat.label, 'Other Electronics') AS category_clean,
  coalesce(cr.base_rating, 4.0) AS base_rating,
  round_even(
    CASE WHEN coalesce(cr.base_rating, 4.0) + {sql_draw('ranked.listing_id', -0.5, 0.5, 42, 'rating')} < 1 THEN 1.0
         WHEN coalesce(cr.base_rating, 4.0) + {sql_draw('ranked.listing_id', -0.5, 0.5, 42, 'rating')} > 5 THEN 5.0
         ELSE coalesce(cr.base_rating, 4.0) + {sql_draw('ranked.listing_id', -0.5, 0.5, 42, 'rating')} END
    * 10, 0) / 10 AS rating,
  CASE WHEN pct_rank IS NULL THEN NULL ELSE
    greatest(CAST(floor(((1 - pct_rank) * 5000 + 50)
                        * {sql_draw('ranked.listing_id', 0.5, 1.5, 42, 'rating_count')}) AS BIGINT), 10)
  END AS rating_count
FROM ranked
LEFT JOIN cat ON cat.listing_id = ranked.listing_id
LEFT JOIN condition_ratings cr ON cr.condition = ranked.condition
"""

VALID_LISTINGS_SQL = f"""
SELECT * FROM ({RATED_LISTINGS_SQL}) rated
WHERE actual_price IS NOT NULL AND discounted_price IS NOT NULL
  AND discount_percentage IS NOT NULL AND discounted_price <= actual_price
"""

PRICE_OUTLIER_BOUNDS_SQL = f"""
SELECT quantile_cont(discounted_price, 0.01) AS q_low, quantile_cont(discounted_price, 0.99) AS q_high
FROM ({VALID_LISTINGS_SQL}) v
"""

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id, actual_price, discounted_price, discount_percentage, condition, availability,
       is_sale, brand, product_name, categories_raw, category_clean, rating, rating_count,
       ln(1 + actual_price) AS log_actual_price,
       actual_price / (discount_percentage + 1) AS price_disc_ratio
FROM ({VALID_LISTINGS_SQL}) v, ({PRICE_OUTLIER_BOUNDS_SQL}) b
WHERE v.discounted_price BETWEEN b.q_low AND b.q_high
"""
