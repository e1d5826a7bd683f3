"""Numbering rows in order without sorting a whole table, or a whole group, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_key(column: str) -> Column:
    """A key that is never NULL and sorts like ``column``, by code point with NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def slices(df: DataFrame) -> int:
    """Into how many slices an order is cut: as many as shuffles have partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(rows: DataFrame, groups: list[str], part: str, order: list[Column]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's number of rows as ``total``.

    ``part`` is a column that never falls along ``order`` and cuts groups into slices. Rows are sorted within
    their slice only; the slices' sizes tell where each begins.
    """
    keys = [*groups, part]
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("inside"))
              .withColumn("start", F.coalesce(F.sum("inside").over(before), F.lit(0)))
              .withColumn("total", F.sum("inside").over(Window.partitionBy(*groups))).drop("inside"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("place", place).join(starts, keys)
            .withColumn("position", F.col("start") + F.col("place") - 1).drop("start", "place"))
