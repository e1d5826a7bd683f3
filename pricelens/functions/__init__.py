"""Column -> Column expressions, all built from Spark's native functions."""

from pricelens.functions.draws import seeded_uniform, uniform_unit
from pricelens.functions.numbers import clip, parse_decimal, parse_whole
from pricelens.functions.pricing import (
    discount_percentage, formula_price, log_price, price_discount_ratio, raw_discount,
)
from pricelens.functions.rules import (
    condition_base_rating, keyword_category, load_condition_ratings, load_keyword_rules,
)
from pricelens.functions.text import NA_TOKENS, is_na_token, normalize_text, null_if_na_token, strip_text

__all__ = [
    "NA_TOKENS", "clip", "condition_base_rating", "discount_percentage", "formula_price",
    "is_na_token", "keyword_category", "load_condition_ratings", "load_keyword_rules",
    "log_price", "normalize_text", "null_if_na_token", "parse_decimal", "parse_whole",
    "price_discount_ratio", "raw_discount", "seeded_uniform", "strip_text", "uniform_unit",
]
