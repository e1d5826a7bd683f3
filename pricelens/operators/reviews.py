"""What customers had said about a product when a listing landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numbers import decimal_from_trimmed
from pricelens.functions.text import null_if_na_token, strip_text
from pricelens.operators.price_history import period
from pricelens.operators.running import running

LOWEST_RATING, HIGHEST_RATING = 1, 5


def review_changes(reviews: DataFrame) -> DataFrame:
    """(id, at, reviews, stars): by how much each moment changes the number and the sum of a product's ratings.

    The first version of a review adds a rating, later ones replace it. Versions without a product or a
    rating from 1 to 5 are left out. Sums are decimals, so they don't depend on the order of the rows.
    """
    parsed = reviews.withColumn("_text", strip_text(null_if_na_token("rating"))).withColumn("_stars", decimal_from_trimmed("_text"))
    usable = parsed.where(F.col("id").isNotNull() & F.col("_stars").between(LOWEST_RATING, HIGHEST_RATING))
    versions = usable.groupBy("id", "review_id", F.col("written_at").alias("at")).agg(F.max("_stars").cast("decimal(18,15)").alias("stars"))
    before = F.lag("stars").over(Window.partitionBy("id", "review_id").orderBy("at"))
    changes = versions.select("id", "at", F.when(before.isNull(), 1).otherwise(0).alias("reviews"),
                              (F.col("stars") - F.coalesce(before, F.lit(0))).alias("stars"))
    return changes.groupBy("id", "at").agg(F.sum("reviews").alias("reviews"), F.sum("stars").cast("decimal(28,15)").alias("stars"))


def with_customer_ratings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set ``rating`` and ``rating_count`` to the mean and the number of the product's ratings when the listing landed.

    ``listings`` holds ``id`` and ``ingested_at``. Reviews written later don't count. Without any, the rating is NULL
    and the count 0.
    """
    moments = listings.select("id", F.col("ingested_at").alias("at")).where("id IS NOT NULL AND at IS NOT NULL").distinct()
    events = (review_changes(reviews).withColumn("landed", F.lit(False))
              .unionByName(moments.withColumn("landed", F.lit(True)), allowMissingColumns=True).withColumn("period", period("at")))
    known = running(events, ["id"], "at", "period", ["reviews", "stars"]).where("landed")
    ratings = known.select("id", F.col("at").alias("ingested_at"), F.col("reviews").alias("rating_count"),
                           F.try_divide(F.col("stars").cast("double"), F.col("reviews")).alias("rating"))
    return (listings.drop("rating", "rating_count").join(ratings, ["id", "ingested_at"], "left")
            .withColumn("rating_count", F.coalesce("rating_count", F.lit(0)).cast("bigint")))
