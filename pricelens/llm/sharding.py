"""Dealing documents into shards that each hold the mixture of the whole.

Every source is shuffled on its own. A row's rank there, as a fraction of the source's size, says how far
into the source it comes; sorted by that fraction, the sources run side by side in constant proportions, so
equal cuts give shards with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.positions import numbered, slices, text_key
from pricelens.llm.storage import stored


def interleaved(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    Shards are numbered from 0 and differ by one document at most; slots count a shard's documents from 0, in
    the order to read them. The same documents, shards and seed give the same result, whatever the order of the
    rows. ``size`` is the bytes of the text plus 1. NULL texts have no bytes and no checksum; documents without
    a source are a source of their own. Other columns are not read.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text_crc32"))
    rows = stored(docs.select("doc_id", text_key("source").alias("source"),
                              (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                              F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
                  .withColumn("draw", draw), "shard-rows")
    parts = slices(docs)
    ties = [F.col("draw"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    # The draws' 64 bits are spread evenly, so equal ranges of their first 32 hold about equal numbers of rows.
    part = F.shiftright((F.shiftright("draw", 32) + 2 ** 31) * parts, 32)
    shuffled = numbered(rows.withColumn("part", part), ["source"], "part", ties)
    fraction = (F.col("position") + 0.5) / F.col("total")
    merged = (shuffled.select("doc_id", "size", "text_crc32", "source", "draw", fraction.alias("fraction"))
              .withColumn("part", F.floor(F.col("fraction") * parts)))
    placed = numbered(stored(merged, "shard-order"), [], "part", [F.col("fraction"), F.col("source"), *ties])
    return (placed.withColumn("shard", F.expr(f"position * {int(shards)} div total").cast("int"))
            .withColumn("slot", F.expr(f"position - (shard * total + {int(shards) - 1}) div {int(shards)}"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
