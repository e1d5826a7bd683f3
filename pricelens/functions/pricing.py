"""Price arithmetic used by preparation, features and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.numbers import clip
from pricelens.functions.text import _col

DISCOUNT_CAP = 95.0


def raw_discount(actual: Column | str, discounted: Column | str) -> Column:
    """(actual - discounted) / actual * 100, unclipped; NULL when actual is 0 or NULL."""
    actual, discounted = _col(actual), _col(discounted)
    return F.try_divide(actual - discounted, actual) * F.lit(100.0)


def discount_percentage(actual: Column | str, discounted: Column | str,
                        cap: float = DISCOUNT_CAP) -> Column:
    """The discount from list to selling price in percent, clipped to [0, cap]."""
    return clip(raw_discount(actual, discounted), 0.0, cap)


def log_price(price: Column | str) -> Column:
    """ln(1 + price), the log list price feature."""
    return F.log1p(_col(price))


def price_discount_ratio(price: Column | str, discount_pct: Column | str) -> Column:
    """price / (discount + 1), with the discount on its 0-95 scale."""
    return F.try_divide(_col(price), _col(discount_pct) + F.lit(1.0))


def formula_price(price: Column | str, discount_pct: Column | str) -> Column:
    """The selling price implied by list price and discount: price * (1 - d / 100)."""
    return _col(price) * (F.lit(1.0) - _col(discount_pct) / F.lit(100.0))
