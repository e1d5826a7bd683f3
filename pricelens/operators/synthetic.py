"""Synthetic rating columns.

The listings carry no customer ratings, so the study fills in two synthetic
columns: a rating around the base rating of the item's condition, and a review
count that falls with the list price's percentile rank. Both use repeatable
draws keyed by listing_id, so every run and partitioning gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.draws import seeded_uniform
from pricelens.functions.numbers import clip

SEED = 42
RATING_SALT = "rating"
COUNT_SALT = "rating_count"


def rating_noise(key: str = "listing_id", seed: int = SEED) -> F.Column:
    """u on [-0.5, 0.5)."""
    return seeded_uniform(key, -0.5, 0.5, seed, RATING_SALT)


def count_noise(key: str = "listing_id", seed: int = SEED) -> F.Column:
    """v on [0.5, 1.5), independent of the rating draw."""
    return seeded_uniform(key, 0.5, 1.5, seed, COUNT_SALT)


def with_synthetic_rating(df: DataFrame, key: str = "listing_id", seed: int = SEED,
                          base_col: str = "base_rating") -> DataFrame:
    """rating = base + u, clipped to [1, 5], rounded to one decimal (halves to even)."""
    # A column of its own, so that the draw is made once and not for each bound.
    noisy = df.withColumn("_noisy", F.col(base_col) + rating_noise(key, seed))
    return noisy.withColumn("rating", F.rint(clip("_noisy", 1.0, 5.0) * F.lit(10.0)) / F.lit(10.0)).drop("_noisy")


def with_synthetic_rating_count(df: DataFrame, key: str = "listing_id", seed: int = SEED,
                                rank_col: str = "pct_rank") -> DataFrame:
    """rating_count = floor(((1 - pct_rank) * 5000 + 50) * v), at least 10."""
    base = (F.lit(1.0) - F.col(rank_col)) * F.lit(5000.0) + F.lit(50.0)
    counted = df.withColumn("_count", F.floor(base * count_noise(key, seed)).cast("bigint"))
    return counted.withColumn("rating_count", clip("_count", 10)).drop("_count")
