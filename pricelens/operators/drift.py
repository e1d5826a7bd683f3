"""How far groups of requests stray from the listings on sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.ordering import BUCKET, in_ranges
from pricelens.operators.running import running


def distribution_gaps(requests: DataFrame, listings: DataFrame, group: str, features: list[str]) -> DataFrame:
    """(group, feature, drift): the largest difference, over all x, between the shares of the group's requests and of listings up to x.

    Shares of requests only change at their own values, so the difference is largest at one of these or just before it.
    NULL values are left out; without listings the drift is NULL.
    """
    values = [F.col(c).cast("double").alias(c) for c in features]
    asked = (requests.select(group, *values).unpivot([group], features, "feature", "value").where("value IS NOT NULL")
             .groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("asked")))
    offered = (listings.select(*values).unpivot([], features, "feature", "value").where("value IS NOT NULL")
               .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("offered")))
    points = (offered.unionByName(asked.select("feature", "value", F.lit(0).cast("bigint").alias("offered")))
              .groupBy("feature", "value").agg(F.sum("offered").alias("offered")).withColumn("offered_here", F.col("offered")))
    ranged = in_ranges(points, "value", int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = asked.join(ranged.select("feature", "value", BUCKET), ["feature", "value"]).withColumn("asked_here", F.col("asked"))
    below = (running(placed, [group, "feature"], "value", BUCKET, ["asked"])
             .join(running(ranged, ["feature"], "value", BUCKET, ["offered"]).drop(BUCKET), ["feature", "value"]))
    # A row for each feature, and one for each group and feature.
    everything = offered.groupBy("feature").agg(F.sum("offered").alias("all_offered"))
    whole = asked.groupBy(group, "feature").agg(F.sum("asked").alias("all_asked"))
    shares = below.join(whole, [group, "feature"]).join(everything, "feature", "left")

    def gap(asked_here: F.Column, offered_here: F.Column) -> F.Column:
        return F.abs(asked_here / F.col("all_asked") - offered_here / F.col("all_offered"))

    at = gap(F.col("asked"), F.col("offered"))
    before = gap(F.col("asked") - F.col("asked_here"), F.col("offered") - F.col("offered_here"))
    return shares.groupBy(group, "feature").agg(F.max(F.greatest(at, before)).alias("drift"))


def label_gaps(requests: DataFrame, listings: DataFrame, group: str, label: str) -> DataFrame:
    """(group, feature, drift): half the sum, over all labels, of the differences between the shares of requests and of listings."""
    offered = listings.groupBy(label).agg(F.count(F.lit(1)).alias("offered"))
    everything = offered.agg(F.sum("offered").alias("all_offered"))
    asked = requests.groupBy(group, label).agg(F.count(F.lit(1)).alias("asked"))
    whole = asked.groupBy(group).agg(F.sum("asked").alias("all_asked"))
    # ``everything`` is a single row.
    shares = asked.join(whole, group).join(offered, label, "left").join(F.broadcast(everything))
    ours, theirs = F.col("asked") / F.col("all_asked"), F.coalesce("offered", F.lit(0)) / F.col("all_offered")
    # Labels that the group never asks for differ by all of their share, so these add up to 1 less the shares of the others.
    return shares.groupBy(group).agg(((F.sum(F.abs(ours - theirs) - theirs) + 1) / 2).alias("drift")).select(group, F.lit(label).alias("feature"), "drift")
