"""Price drops of offers, found in the order in which observations land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.audits import latest_seen
from pricelens.operators.price_history import OFFER, offer_observations
from pricelens.sources.tables import SOURCE_KEY

#: Observations that land later than this after their price was last seen say nothing about drops.
MAX_LAG_DAYS = 7
#: Prices further apart than this are not compared.
MAX_GAP_DAYS = 30


def sightings(raw: DataFrame) -> DataFrame:
    """(offer, seen_at, price, landed): what each offer cost at each instant, as told by the first observation to land.

    Late observations are left out. ``landed`` orders observations by landing. Repeated rows and instants are
    reduced before the shuffle, so a shop that repeats one offer endlessly leaves few rows.
    """
    seen = offer_observations(raw).withColumn("seen_at", latest_seen(F.col("prices_date_seen")))
    timely = seen.where(F.col("ingested_at") <= F.col("seen_at") + F.make_dt_interval(days=F.lit(MAX_LAG_DAYS)))
    first = F.min(F.struct(F.struct("ingested_at", *SOURCE_KEY).alias("landed"), "price")).alias("first")
    return timely.groupBy(*OFFER, "seen_at").agg(first).select(*OFFER, "seen_at", "first.price", "first.landed")


def price_steps(seen: DataFrame) -> DataFrame:
    """The sightings that are news when they land, each with the price and instant of the one before.

    A sighting is news if its offer has none yet that was seen later. A NULL ``landed`` stands for what was known before all others.
    """
    earlier = Window.partitionBy(*OFFER).orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("seen_at").over(earlier)
    in_order = Window.partitionBy(*OFFER).orderBy("seen_at")
    return (seen.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("seen_at") > F.col("_newest"))).drop("_newest")
            .withColumns({"previous_price": F.lag("price").over(in_order), "previous_seen_at": F.lag("seen_at").over(in_order)}))


def drops(steps: DataFrame) -> DataFrame:
    """The steps to a lower price, at most ``MAX_GAP_DAYS`` after the one before."""
    recent = F.col("seen_at") <= F.col("previous_seen_at") + F.make_dt_interval(days=F.lit(MAX_GAP_DAYS))
    return steps.where((F.col("price") < F.col("previous_price")) & recent)
