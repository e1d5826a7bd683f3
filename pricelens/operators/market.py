"""The latest comparable listing known at a given moment.

A request asks for the newest listing of its category that had landed by then and whose list price lies within a
band around its own. Comparing it with every listing of the category would pair most of the table with every
request. Instead list prices are put into narrow cells, and cells into blocks of 2, 4, 8 ... cells. A band is a few
whole blocks and the two cells at its ends, whose prices are looked at one by one. In each of them, a running
maximum over time gives the newest landing before the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.price_history import period
from pricelens.operators.running import running

#: How far list prices may lie apart, as a share of the request's.
BAND = (0.9, 1.1)
#: Cells for each step of e in price; a band covers about 205.
CELLS = 1024
#: Sizes of blocks are 2 to the power of these; larger ones don't fit into a band.
LEVELS = range(8)
#: Marks a block that is one single price.
ONE_PRICE = -1


def price_cell(price: Column) -> Column:
    return F.floor((F.ln(price) + 1) * CELLS)


def whole_blocks(first: Column, last: Column) -> Column:
    """The largest blocks that make up the cells from ``first`` to ``last``, as (level, block)."""
    found = []
    for level in LEVELS:
        size = 2 ** level
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        none = F.lit(None).cast("double")
        # A block is taken at this level if the next larger one would reach beyond the cells.
        for block, taken in ((start, start % 2 == 1), (end - 1, end % 2 == 1)):
            found.append(F.struct(F.lit(level).alias("level"), F.when((start < end) & taken, block.cast("double")).otherwise(none).alias("block")))
    return F.array_distinct(F.filter(F.array(*found), lambda b: b["block"].isNotNull()))


def asked_blocks(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """(request_id, category, at, level, block): the blocks and single prices that make up each request's band."""
    low, high = (F.col("p") * share for share in BAND)
    bands = requests.select("request_id", "category", "at", low.alias("low"), high.alias("high"),
                            price_cell(low).alias("first"), price_cell(high).alias("last"))
    inner = bands.select("request_id", "category", "at", F.inline(whole_blocks(F.col("first") + 1, F.col("last") - 1)))
    ends = bands.withColumn("cell", F.explode(F.array_distinct(F.array("first", "last")))).join(prices, ["category", "cell"])
    single = ends.where(F.col("a").between(F.col("low"), F.col("high")))
    return inner.unionByName(single.select("request_id", "category", "at", F.lit(ONE_PRICE).alias("level"), F.col("a").alias("block")))


def latest_landing(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """(request_id, known_at): when the newest comparable listing landed; requests without one are left out."""
    prices = offers.select("category", "a", price_cell(F.col("a")).alias("cell")).distinct()
    asked = asked_blocks(requests, prices)
    larger = [F.struct(F.lit(level).alias("level"), F.floor(F.col("cell") / 2 ** level).cast("double").alias("block")) for level in LEVELS]
    single = F.struct(F.lit(ONE_PRICE).alias("level"), F.col("a").alias("block"))
    landed = (offers.withColumn("cell", price_cell(F.col("a"))).select("category", "at", F.inline(F.array(single, *larger))).distinct()
              .join(asked.select("category", "level", "block").distinct(), ["category", "level", "block"], "left_semi"))
    events = (landed.withColumn("known_at", F.col("at")).unionByName(asked, allowMissingColumns=True).withColumn("period", period("at")))
    known = running(events, ["category", "level", "block"], "at", "period", ["known_at"], F.max)
    return known.where("request_id IS NOT NULL AND known_at IS NOT NULL").groupBy("request_id").agg(F.max("known_at").alias("known_at"))


def latest_comparable(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """(request_id, market_price, market_listing_id, known_at) for every request that has a comparable listing.

    ``requests`` holds request_id, category, actual_price and submitted_at, each request once; ``listings`` holds clean
    listings with category_clean and ingested_at. Of listings that landed together, the one nearest in list price
    counts, then the cheapest, then the smallest listing_id.
    """
    best = F.min(F.struct("discounted_price", "listing_id")).alias("best")
    offers = (listings.where(F.col("actual_price") > 0)
              .groupBy(F.col("category_clean").alias("category"), F.col("ingested_at").alias("at"), F.col("actual_price").alias("a")).agg(best))
    asked = requests.select("request_id", "category", F.col("actual_price").alias("p"), F.col("submitted_at").alias("at"))
    known = asked.drop("at").join(latest_landing(asked, offers), "request_id").withColumnRenamed("known_at", "at").withColumn("a", F.col("p"))
    # The nearest price is the next one below or above the request's, among those that landed at that moment.
    landed = offers.join(known.select("category", "at").distinct(), ["category", "at"], "left_semi")
    events = landed.withColumn("offer", F.struct("a", "best")).drop("best").unionByName(known, allowMissingColumns=True)
    by_price = Window.partitionBy("category", "at").orderBy("a")
    below = F.last("offer", ignorenulls=True).over(by_price.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("offer", ignorenulls=True).over(by_price.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = events.withColumns({"below": below, "above": above}).where("request_id IS NOT NULL")
    ranked = [F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(f"{side}.a") - F.col("p")).alias("distance"), F.col(f"{side}.best").alias("best")))
              for side in ("below", "above")]
    return near.withColumn("nearest", F.least(*ranked)).select(
        "request_id", F.col("nearest.best.discounted_price").alias("market_price"),
        F.col("nearest.best.listing_id").alias("market_listing_id"), F.col("at").alias("known_at"))
