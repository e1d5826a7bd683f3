"""Text cleanup expressions for feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a lenient CSV reader treats as missing, matched exactly (case and
# spaces included). These are the default NA markers of the pandas CSV reader.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: Column | str) -> Column:
    """True when the value is NULL or exactly one of the NA tokens."""
    c = _col(c)
    return c.isNull() | c.isin(NA_TOKENS)


def null_if_na_token(c: Column | str) -> Column:
    """NULL for NULL and NA-token values; other text unchanged."""
    c = _col(c)
    return F.when(~is_na_token(c), c)


def strip_text(c: Column | str) -> Column:
    """Trim all Unicode white space from both ends, keeping case and inner space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_text(c: Column | str) -> Column:
    """Lower-case (Unicode) and trim all Unicode white space from both ends."""
    return F.lower(strip_text(c))
