"""Repeatable pseudo-random draws keyed by a row key.

``rand(seed)`` depends on the partitioning and on task retries, so it cannot
give the same value to the same row on every run. Instead a draw is computed
from a hash of (seed, purpose, key): the first 13 hex digits (52 bits) of the
MD5 digest, scaled to [0, 1). Each purpose uses its own salt, which keeps
draws for different purposes independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import _col

_TWO_POW_52 = float(2 ** 52)


def uniform_unit(key: Column | str, seed: int, salt: str) -> Column:
    """A uniform draw on [0, 1) that depends only on (seed, salt, key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), _col(key).cast("string")))
    top52 = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return top52.cast("double") / F.lit(_TWO_POW_52)


def seeded_uniform(key: Column | str, low: float, high: float, seed: int, salt: str) -> Column:
    """A uniform draw on [low, high) that depends only on (seed, salt, key)."""
    return F.lit(float(low)) + uniform_unit(key, seed, salt) * F.lit(float(high - low))
