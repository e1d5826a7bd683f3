"""Running totals over long groups, computed in parts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], order: str, part: str, columns: list[str],
            total: Callable[[str], Column] = F.sum) -> DataFrame:
    """Replace each of ``columns`` by its total over the group's rows up to this one, those of equal ``order`` included.

    ``part`` numbers ranges of ``order``, in the same order. Each part of a group is totalled by itself and then raised by
    the totals of earlier parts, so a group that holds much of the table is no single task's work. ``total`` is
    ``F.sum`` or ``F.max``; keys must not be NULL.
    """
    so_far = Window.partitionBy(*keys, part).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_parts = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(*[total(c).alias(f"_{c}") for c in columns])
    earlier = parts.select(*keys, part, *[total(f"_{c}").over(earlier_parts).alias(f"_{c}") for c in columns])
    both = F.greatest if total is F.max else lambda a, b: F.coalesce(a + b, a, b)
    joined = rows.withColumns({c: total(c).over(so_far) for c in columns}).join(earlier, [*keys, part])
    return joined.withColumns({c: both(F.col(c), F.col(f"_{c}")) for c in columns}).drop(*[f"_{c}" for c in columns])
