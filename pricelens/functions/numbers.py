"""Strict number parsing and bounding expressions.

Spark's ``try_cast`` accepts forms a price feed must not (``12d``, ``0x1p3``,
``inf``, ``NaN``). Text is therefore first required to consist only of
digits, signs, the decimal point and the exponent letter; ``try_cast`` then
rejects misplaced ones (``1.2.3``, ``5e``, ``+-1``). The check is a character
translation rather than a regular expression, so it stays cheap when the
optimizer copies a parsed value into several predicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import _col, strip_text

# An optionally signed decimal number with an optional exponent: 12.5, 1e3, .5, -3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits: 42, -1, +7.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


MAX_DOUBLE = 1.7976931348623157e308


DECIMAL_CHARS = "0123456789+-.eE"
WHOLE_CHARS = "0123456789+-"


def _only(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "") == F.lit("")


def decimal_from_trimmed(text: Column | str) -> Column:
    """Already trimmed text to double: decimal text (12.5, 1e3, .5) becomes its value, anything else NULL.

    The same values as the full pattern ``DECIMAL_PATTERN``; nan and inf are
    excluded, and values that overflow to infinity are NULL too, so every
    result is finite.
    """
    text = _col(text)
    value = F.when(_only(text, DECIMAL_CHARS), text).try_cast("double")
    return F.when(F.abs(value) <= MAX_DOUBLE, value)


def parse_decimal(c: Column | str) -> Column:
    """Text to double: trimmed decimal text becomes its value, anything else NULL.

    For wide tables prefer trimming into a column first and then calling
    ``decimal_from_trimmed`` on it, which keeps the expression tree small.
    """
    return decimal_from_trimmed(strip_text(_col(c)))


def whole_from_trimmed(text: Column | str) -> Column:
    """Already trimmed text to bigint: optionally signed digits, else NULL (also on overflow)."""
    text = _col(text)
    return F.when(_only(text, WHOLE_CHARS), text).try_cast("bigint")


def parse_whole(c: Column | str) -> Column:
    """Text to bigint: trimmed optionally signed digits, else NULL (also on overflow)."""
    return whole_from_trimmed(strip_text(_col(c)))


def clip(c: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Bound a value on one or both sides; NULL stays NULL."""
    c = _col(c)
    out = c
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(out)
    return out
