"""Price histories of offers, and how offers compare.

An offer is one product at one shop in one condition and currency, where a missing condition or currency
counts as a value. Every observation says what an offer cost at the instants at which it was seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import null_if_na_token, strip_text
from pricelens.operators.audits import seen_instants
from pricelens.operators.cleaning import filter_valid_prices, parse_listing_fields
from pricelens.sources.tables import SOURCE_KEY

OFFER = ["id", "merchant", "condition", "currency"]
HISTORY_COLUMNS = [*OFFER, "price", "valid_from", "last_seen", "valid_to"]
#: Length of the periods in which histories are computed and stored.
PERIOD_DAYS = 30


def offer_observations(raw: DataFrame) -> DataFrame:
    """Valid observations with their offer and ``price``; those without a merchant are left out."""
    columns = [*SOURCE_KEY, "id", "ingested_at", "prices_amount_max", "prices_amount_min", "prices_merchant", "prices_condition",
               "prices_currency", "prices_date_seen"]
    valid = filter_valid_prices(parse_listing_fields(raw.select(*columns)))
    return (valid.withColumns({"merchant": strip_text(null_if_na_token("prices_merchant")),
                               "currency": F.upper(strip_text(null_if_na_token("prices_currency")))})
            .where(F.col("merchant").isNotNull())
            .select(*OFFER, F.col("discounted_price").alias("price"), "ingested_at", *SOURCE_KEY, "prices_date_seen"))


def price_quotes(raw: DataFrame) -> DataFrame:
    """One row per offer and instant: its price and the observation that says so.

    Where observations share an instant, the one that landed last counts, then the greatest source key. So quotes of
    parts of a table can be reduced again with ``reduced_quotes``, in any order and with repeats.
    """
    told = F.struct("ingested_at", *SOURCE_KEY).alias("told")
    quotes = offer_observations(raw).select(*OFFER, F.explode(seen_instants(F.col("prices_date_seen"))).alias("seen_at"), "price", told)
    return reduced_quotes(quotes)


def reduced_quotes(quotes: DataFrame) -> DataFrame:
    best = F.max(F.struct("told", "price")).alias("best")
    return quotes.groupBy(*OFFER, "seen_at").agg(best).select(*OFFER, "seen_at", "best.price", "best.told")


def period(instant: str) -> F.Column:
    """The number of the fixed period that an instant falls in."""
    return F.floor(F.unix_seconds(F.col(instant)) / F.lit(PERIOD_DAYS * 86400)).cast("int")


def price_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, price, valid_from, last_seen): longest runs of successive rows with equal price.

    Runs of runs are runs again, so long histories can be cut into periods first.
    """
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    same = F.lag("price").over(in_order).eqNullSafe(F.col("price"))
    numbered = (rows.withColumn("_first", F.when(same, 0).otherwise(1))
                .withColumn("_run", F.sum("_first").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "_run").agg(F.min("price").alias("price"), F.min("valid_from").alias("valid_from"),
                                                F.max("last_seen").alias("last_seen")).drop("_run"))


def period_runs(quotes: DataFrame) -> DataFrame:
    """The price runs of every offer within each period."""
    seen = quotes.select(*OFFER, period("seen_at").alias("period"), "price", F.col("seen_at").alias("valid_from"), F.col("seen_at").alias("last_seen"))
    return price_runs(seen, [*OFFER, "period"])


def joined_history(runs: DataFrame) -> DataFrame:
    """The price history of every offer from its runs by period.

    A run is valid until the next one starts; ``valid_to`` of an offer's last run is NULL.
    """
    following = F.lead("valid_from").over(Window.partitionBy(*OFFER).orderBy("valid_from"))
    return price_runs(runs, OFFER).withColumn("valid_to", following).select(*HISTORY_COLUMNS)


def price_history(raw: DataFrame) -> DataFrame:
    """The price history of every offer in a table of raw observations."""
    return joined_history(period_runs(price_quotes(raw)))


def price_competition(history: DataFrame) -> DataFrame:
    """Every offer's latest price next to those of its rivals: other shops' offers of the same product,
    condition and currency.

    ``price_rank`` is 1 plus the number of cheaper rivals. Without rivals, ``lowest_rival_price`` is NULL.
    """
    product = ["id", "condition", "currency"]
    cheapest_first = Window.partitionBy(*product).orderBy("price", "merchant")
    everyone = Window.partitionBy(*product)
    lowest = F.when(F.row_number().over(cheapest_first) == 1, F.lead("price").over(cheapest_first)).otherwise(F.min("price").over(everyone))
    return history.where(F.col("valid_to").isNull()).select(
        *OFFER, "price", "last_seen", (F.count(F.lit(1)).over(everyone) - 1).alias("rivals"), lowest.alias("lowest_rival_price"),
        F.rank().over(Window.partitionBy(*product).orderBy("price")).cast("bigint").alias("price_rank"))
