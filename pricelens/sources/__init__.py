"""Table readers, the raw CSV feed parser and the raw observation store."""

from pricelens.sources.tables import (
    CATEGORY_RULES, CONDITION_RATINGS, LISTING_FEED_LINES, LISTING_PRICES, PRICE_REQUESTS,
    REQUIRED_LISTING_COLUMNS, SOURCE_KEY, drop_unnamed_columns, read_raw_listings, read_table,
    require_columns,
)

__all__ = [
    "CATEGORY_RULES", "CONDITION_RATINGS", "LISTING_FEED_LINES", "LISTING_PRICES", "PRICE_REQUESTS",
    "REQUIRED_LISTING_COLUMNS", "SOURCE_KEY", "drop_unnamed_columns", "read_raw_listings",
    "read_table", "require_columns",
]
