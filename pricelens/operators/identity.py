"""Row identity for raw observations.

A feed may deliver a file twice and single rows may repeat; such copies are
identical in every column. Every copy is kept, and each gets its own key
``listing_id = source_file:source_line:k`` where k numbers the copies from 1.

Numbering copies with a window partitioned by the source key would put all
copies of one row into one task. Instead the copies are first collapsed with
an aggregation (map-side combined, so a row repeated a billion times costs one
row per map task), then re-expanded with their numbers. Numbers are made ``chunk`` at a time, so no
array grows with a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.tables import SOURCE_KEY

COPIES = "_copies"
COPY_NUMBER = "copy_number"
DEFAULT_CHUNK = 100_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, with the number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(collapsed: DataFrame, chunk: int = DEFAULT_CHUNK,
                  copy_col: str = COPY_NUMBER) -> DataFrame:
    """Re-expand collapsed rows into one row per copy, numbered 1..copies."""
    cols = [c for c in collapsed.columns if c != COPIES]
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(COPIES) - 1) / F.lit(chunk)).cast("bigint"))
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col(COPIES), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    return collapsed.select("*", F.explode(chunks).alias("_chunk")).select(*cols, F.explode(F.sequence(first, last)).alias(copy_col))


def number_copies(df: DataFrame, per_distinct_row: Callable[[DataFrame], DataFrame] | None = None,
                  chunk: int = DEFAULT_CHUNK, copy_col: str = COPY_NUMBER) -> DataFrame:
    """Number identical rows 1..c; ``per_distinct_row`` runs once per distinct row.

    Row-wise derivations that depend only on the row's values (parsing,
    classification) can be passed as ``per_distinct_row``; they then run once
    per distinct row instead of once per copy.
    """
    collapsed = collapse_copies(df)
    if per_distinct_row is not None:
        collapsed = per_distinct_row(collapsed)
    return expand_copies(collapsed, chunk=chunk, copy_col=copy_col)


def listing_id_expr(copy_col: str = COPY_NUMBER) -> F.Column:
    return F.concat_ws(":", F.col(SOURCE_KEY[0]), F.col(SOURCE_KEY[1]).cast("string"),
                       F.col(copy_col).cast("string"))


def with_listing_id(raw: DataFrame,
                    per_distinct_row: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``listing_id`` (source_file:source_line:k) to every raw observation."""
    numbered = number_copies(raw, per_distinct_row)
    return numbered.withColumn("listing_id", listing_id_expr()).drop(COPY_NUMBER)
