"""Parsing, validity filters and the outlier trim of raw price observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import clip, decimal_from_trimmed
from pricelens.functions.pricing import DISCOUNT_CAP, raw_discount
from pricelens.functions.text import normalize_text, null_if_na_token, strip_text
from pricelens.operators.ordering import exact_quantiles

# (output column, raw feed column)
PRICE_FIELDS = [("actual_price", "prices_amount_max"), ("discounted_price", "prices_amount_min")]
LOWERED_FIELDS = [("condition", "prices_condition"), ("availability", "prices_availability"),
                  ("is_sale", "prices_is_sale")]
TRIMMED_FIELDS = [("brand", "brand"), ("product_name", "name"), ("categories_raw", "categories")]
PARSED_COLUMNS = [name for name, _ in PRICE_FIELDS + LOWERED_FIELDS + TRIMMED_FIELDS]

TRIM_PROBS = (0.01, 0.99)


def _parse_price_columns(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    if not fields:
        return df
    # Trim into columns first, then parse: each step refers to a column, so the
    # expression tree stays small and the trimming runs once per value.
    trimmed = df.withColumns({f"_t_{name}": strip_text(null_if_na_token(src)) for name, src in fields})
    # The prices come out of a one-element array: the optimizer would copy plain columns' parsing
    # into every comparison of a later filter, and each copy would run for each row.
    parsed = F.struct(*[decimal_from_trimmed(f"_t_{name}").alias(name) for name, _ in fields])
    return trimmed.select(*df.columns, F.inline(F.array(parsed)))


def parse_prices(raw: DataFrame, fields: list[tuple[str, str]] = PRICE_FIELDS) -> DataFrame:
    """Add actual_price and discounted_price parsed from the feed's price text."""
    return _parse_price_columns(raw, fields)


def parse_listing_fields(raw: DataFrame) -> DataFrame:
    """Add the typed, normalized listing fields.

    Prices become doubles (strict decimal text only); condition, availability
    and the sale flag are lower-cased and trimmed; brand, name and categories
    are trimmed with case kept. NA tokens become NULL first.
    """
    present = set(raw.columns)
    out = _parse_price_columns(raw, [(n, s) for n, s in PRICE_FIELDS if s in present])
    cols = {name: normalize_text(null_if_na_token(src)) for name, src in LOWERED_FIELDS if src in present}
    cols.update({name: strip_text(null_if_na_token(src)) for name, src in TRIMMED_FIELDS if src in present})
    return out.withColumns(cols)


def with_discount(df: DataFrame) -> DataFrame:
    """Add discount_percentage, clipped to [0, 95] (when both prices are present)."""
    if "actual_price" not in df.columns or "discounted_price" not in df.columns:
        return df
    staged = df.withColumn("_raw_discount", raw_discount("actual_price", "discounted_price"))
    return staged.withColumn("discount_percentage", clip("_raw_discount", 0.0, DISCOUNT_CAP)).drop("_raw_discount")


def valid_price_condition() -> F.Column:
    """Both prices and the discount present, selling price not above list price.

    The discount is present exactly when both prices are and the list price is
    not zero, and a comparison with NULL is never true, so the condition needs
    only two comparisons.
    """
    return (F.col("discounted_price") <= F.col("actual_price")) & (F.col("actual_price") != F.lit(0.0))


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Keep rows with both prices and a discount, selling price not above list price."""
    return df.where(valid_price_condition())


def valid_prices(raw: DataFrame) -> DataFrame:
    """discounted_price of the valid rows of a raw table (copies counted), for bounds."""
    parsed = with_discount(parse_prices(raw.select(*[src for _, src in PRICE_FIELDS])))
    return filter_valid_prices(parsed).select("discounted_price")


def outlier_bounds(valid: DataFrame, probs: tuple[float, float] = TRIM_PROBS, copies: str | None = None) -> DataFrame:
    """One row (q_low, q_high): exact interpolated quantiles of discounted_price.

    ``copies`` names the column with the number of observations that a row stands for, if not one.
    """
    return exact_quantiles(valid, "discounted_price", list(probs), names=["q_low", "q_high"], copies=copies)


def collect_bounds(bounds: DataFrame) -> tuple[float | None, float | None]:
    """The two bounds as Python floats (a one-row aggregate)."""
    row = bounds.first()
    if row is None:
        return None, None
    return row["q_low"], row["q_high"]


def trim_outliers(df: DataFrame, q_low: float | None, q_high: float | None,
                  col: str = "discounted_price") -> DataFrame:
    """Keep rows whose ``col`` lies within [q_low, q_high], both ends inclusive."""
    if q_low is None or q_high is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(q_low), F.lit(q_high)))


def kept_condition(q_low: float | None, q_high: float | None) -> F.Column:
    """True for rows preparation keeps: valid prices within [q_low, q_high]; never NULL."""
    if q_low is None or q_high is None:
        return F.lit(False)
    band = F.col("discounted_price").between(F.lit(q_low), F.lit(q_high))
    return F.coalesce(valid_price_condition() & band, F.lit(False))


def rejection_reason(q_low: float | None, q_high: float | None) -> F.Column:
    """The first reason preparation drops a parsed row, or NULL when it is kept."""
    a, d = F.col("actual_price"), F.col("discounted_price")
    in_band = d.between(F.lit(q_low), F.lit(q_high)) if q_low is not None and q_high is not None else F.lit(False)
    return (F.when(a.isNull(), "missing_actual_price")
            .when(d.isNull(), "missing_discounted_price")
            .when(a == 0, "zero_actual_price")
            .when(d > a, "selling_above_list")
            .when(~in_band, "price_outlier"))
