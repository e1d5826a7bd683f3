"""Mixing sources to target weights.

Sizes are added up by source and bucket of the document's hash. The bucket in which a source's budget
runs out is divided again, level by level; documents below the threshold are taken. Nothing is sorted
and no document needs a decision of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 3


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: str) -> Column:
    """A document's fixed place between 0 and 2 ** (BITS * LEVELS)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - BITS * LEVELS)


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place) of every document, written once as the texts are read only here."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), place("doc_id").alias("place")), "sizes")


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_size, target, whole, threshold): what to take from each source.

    Sources in the order of their names, NULL last, weigh ``weights`` in turn. They share the size of all
    documents by weight; no target exceeds ``most`` times its source's size, and what is above is shared
    again. Each document is taken ``whole`` times, and once more if its place is below ``threshold``.
    """
    totals = stored(_targets(sizes, weights, most), "sources")
    return stored(totals.join(_thresholds(sizes, totals), F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mix")


def copies() -> Column:
    return (F.col("whole") + F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)).cast("long")


def taken_words(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document: words it has and words the mix takes.

    Reruns agree. NULL texts have no words; documents without a source are a source of their own. Other
    columns are not read.
    """
    sizes = sized(docs)
    sources = plan_sources(sizes, weights, most).withColumnRenamed("source", "of")
    return (sizes.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as they are taken."""
    sources = plan_sources(sized(docs), weights, most).select(
        F.struct(F.col("source").alias("of"), "whole", "threshold").alias("mix"))
    # As one column, a row can't clash with the plan, whatever the columns of ``docs`` are called.
    rows = docs.select(F.struct("*").alias("row")).join(sources, F.col("row.source").eqNullSafe(F.col("mix.of")))
    times = F.col("mix.whole") + F.when(place("row.doc_id") < F.col("mix.threshold"), 1).otherwise(0)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def _targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """One row per source. The level up to which weights fill is found by going through the sources from
    the one that reaches its limit first."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).cast("double"))
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .select("source", "source_size", "target", "whole",
                    (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")))


def _thresholds(sizes: DataFrame, totals: DataFrame) -> DataFrame:
    """(of, threshold): the place below which documents add up to the source's ``rest``."""
    at = totals.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("prefix"), F.col("rest").alias("left"))
    running = Window.partitionBy("of").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = (F.col("source").eqNullSafe(F.col("of"))
                  & (F.shiftright("place", shift + BITS) == F.col("prefix")))
        buckets = (sizes.join(at, inside).groupBy("of", F.shiftright("place", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
                   .withColumn("up_to", F.sum("words").over(running)).where("up_to > left"))
        at = (buckets.groupBy("of").agg(F.min_by(F.struct("bucket", "words", "up_to", "left"), "bucket").alias("cut"))
              .select("of", F.col("cut.bucket").alias("prefix"), (F.col("cut.left") - F.col("cut.up_to") + F.col("cut.words")).alias("left"),
                      F.col("cut.words").alias("words")))
    # The last bucket holds hardly more than one document; it is taken if that comes nearer to the target.
    return at.select("of", (F.col("prefix") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)).alias("threshold"))
