"""Price ranges over any period, from summaries that are stored once per category and day.

A summary is a KLL sketch of the day's selling prices. Sketches can be merged without losing accuracy, so a longer
period costs a few small rows instead of its listings.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.rules import load_keyword_rules
from pricelens.sources.tables import CATEGORY_RULES, LISTING_PRICES, read_table, table_path
from pricelens.streaming.listings import daily_figures, start_category_daily_prices, stream_folder, utc_day
from pricelens.streaming.sources import table_stream

#: Sketches of this size give ranks to about 0.2% of the number of prices, however many are merged.
SKETCH_SIZE = 1600
SUMMARY_SCHEMA = "category_clean string, day date, listings long, prices binary"
WINDOW_DAYS = 28


def daily_summaries(clean: DataFrame) -> DataFrame:
    """(category_clean, day, listings, prices): a sketch of each landing day's selling prices by category."""
    return clean.groupBy("category_clean", utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double("discounted_price", SKETCH_SIZE).alias("prices"))


def price_ranges(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, listings, p10, median, p90) of all summaries that share ``keys``."""
    merged = summaries.groupBy(*keys).agg(F.sum("listings").alias("listings"), F.kll_merge_agg_double("prices").alias("prices"))
    at = F.kll_sketch_get_quantile_double("prices", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return (merged.select(*keys, "listings", at.alias("at"))
            .select(*keys, "listings", *[F.col("at")[i].alias(name) for i, name in enumerate(("p10", "median", "p90"))]))


def period_price_ranges(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Each category's price range from ``first`` to ``last``, both included."""
    return price_ranges(summaries.where(F.col("day").between(first, last)), ["category_clean"])


def price_trend(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For every category and day with listings, the price range of that day and the ``days`` - 1 before it."""
    shown = summaries.select("category_clean", "day")
    served = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return price_ranges(served.join(shown, ["category_clean", "day"], "left_semi"), ["category_clean", "day"])


def category_price_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily summaries up to date with listing_prices; return each category's four-week price range by day.

    A rerun only summarizes days on which files landed since.
    """
    folder = stream_folder(spark, "price_summaries", data_dir)
    rules = load_keyword_rules(read_table(spark, data_dir, CATEGORY_RULES))
    source = table_stream(spark, table_path(data_dir, LISTING_PRICES))
    start_category_daily_prices(spark, source, rules, f"{folder}/table", f"{folder}/checkpoint", figures=daily_summaries).awaitTermination()
    return price_trend(daily_figures(spark, f"{folder}/table", SUMMARY_SCHEMA))
