"""Exact order statistics without a global sort in one task.

Ranks, exact quantiles and percentile ranks need to know, for every value,
how many values are smaller. A window ordered over the whole table would run
in a single task. Here the distinct values (with their counts) are cut into
ordered buckets at fixed split points; a window partitioned by bucket gives
the running count inside each bucket, and a tiny table of bucket totals gives
each bucket's offset. Every task then handles about 1/B of the distinct
values, and a hot value is one row after the first aggregation.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
WEIGHT = "weight"
CUM_BEFORE = "cum_before"
GROUP_TOTAL = "group_total"


def in_ranges(values: DataFrame, value_col: str, buckets: int) -> DataFrame:
    """Add the number of the value range that each row falls in.

    The ranges are cut once, at approximate quantiles, and are then fixed: a row gets the same
    number wherever and however often the plan computes it.
    """
    shares = [i / buckets for i in range(1, max(2, buckets))]
    cuts = values.agg(F.percentile_approx(F.col(value_col).cast("double"), shares, 10 * max(100, buckets))).first()[0]
    cutter = Bucketizer(splits=[-math.inf, *sorted(set(cuts or [0.0])), math.inf], inputCol="_value", outputCol=BUCKET)
    return cutter.transform(values.withColumn("_value", F.col(value_col).cast("double"))).drop("_value")


def cumulative_counts(df: DataFrame, value_col: str, group_cols: list[str] | tuple[str, ...] = (),
                      buckets: int | None = None, copies: str | None = None) -> DataFrame:
    """Per distinct (group, value): weight (rows), cum_before (rows with a smaller value
    in the group) and group_total (rows in the group). NULL values are ignored.
    A row of ``df`` stands for as many rows as its column ``copies`` says, or for one."""
    groups = list(group_cols)
    values = (df.where(F.col(value_col).isNotNull())
              .groupBy(*groups, value_col).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias(WEIGHT)))
    ranged = in_ranges(values, value_col, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_bucket = Window.partitionBy(BUCKET, *groups)
    ordered = in_bucket.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ranged
             .withColumn("_cum_in_bucket", F.sum(WEIGHT).over(ordered) - F.col(WEIGHT))
             .withColumn("_bucket_total", F.sum(WEIGHT).over(in_bucket)))
    totals = local.groupBy(BUCKET, *groups).agg(F.first("_bucket_total").alias("_bucket_total"))
    across = Window.partitionBy(*groups).orderBy(BUCKET) if groups else Window.orderBy(BUCKET)
    offsets = (totals
               .withColumn("_bucket_before",
                           F.sum("_bucket_total").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn(GROUP_TOTAL, F.sum("_bucket_total").over(
                   (Window.partitionBy(*groups) if groups else Window.partitionBy()) ))
               .select(BUCKET, *groups, F.coalesce(F.col("_bucket_before"), F.lit(0)).alias("_bucket_before"),
                       GROUP_TOTAL))
    if not groups:
        # At most B rows: one per bucket.
        joined = local.join(F.broadcast(offsets), on=BUCKET, how="inner")
    else:
        # Group keys may be NULL (a group of its own), so they are matched null-safely.
        renamed = offsets.select(F.col(BUCKET).alias("_o_bucket"), *[F.col(g).alias(f"_o_{g}") for g in groups],
                                 "_bucket_before", GROUP_TOTAL)
        cond = F.col(BUCKET) == F.col("_o_bucket")
        for g in groups:
            cond = cond & local[g].eqNullSafe(F.col(f"_o_{g}"))
        joined = local.join(renamed, cond, how="inner")
    return joined.select(*groups, value_col, WEIGHT,
                         (F.col("_bucket_before") + F.col("_cum_in_bucket")).alias(CUM_BEFORE),
                         GROUP_TOTAL)


def percentile_rank_table(df: DataFrame, value_col: str, out_col: str = "pct_rank",
                          buckets: int | None = None, copies: str | None = None) -> DataFrame:
    """One row per distinct non-NULL value with its average-tie percentile rank.

    Tied values share the mean of their 1-based ranks; the rank is divided by
    the number of non-NULL rows (repeats counted each time).
    """
    cum = cumulative_counts(df, value_col, buckets=buckets, copies=copies)
    return cum.select(
        value_col,
        ((F.col(CUM_BEFORE) + (F.col(WEIGHT) + F.lit(1)) / F.lit(2.0)) / F.col(GROUP_TOTAL)).alias(out_col))


def percentile_rank(df: DataFrame, value_col: str, out_col: str = "pct_rank",
                    buckets: int | None = None) -> DataFrame:
    """Add the average-tie percentile rank of ``value_col``; NULL values get NULL.

    The rank table has one row per distinct value; adaptive execution
    broadcasts it when it is small and otherwise joins it with a shuffle
    (splitting skewed partitions).
    """
    return df.join(percentile_rank_table(df, value_col, out_col, buckets), on=value_col, how="left")


def _quantile_plan(probs: list[float]):
    return [(i, float(p)) for i, p in enumerate(probs)]


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                    group_cols: list[str] | tuple[str, ...] = (), names: list[str] | None = None,
                    buckets: int | None = None, copies: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For sorted values x_0..x_(n-1) and probability p: h = (n - 1) p, i = floor(h),
    q = x_i + (h - i) (x_(i+1) - x_i). One row per group with one column per
    probability (named ``names`` or q0, q1, ...). Groups with no non-NULL value
    are absent.
    """
    groups = list(group_cols)
    names = names or [f"q{i}" for i in range(len(probs))]
    cum = cumulative_counts(df, value_col, groups, buckets=buckets, copies=copies)
    n = F.col(GROUP_TOTAL)
    lo_cum, hi_cum = F.col(CUM_BEFORE), F.col(CUM_BEFORE) + F.col(WEIGHT)
    hits = []
    aggs = []
    for idx, p in _quantile_plan(probs):
        h = (n - F.lit(1)).cast("double") * F.lit(p)
        i = F.floor(h)
        j = F.least(i + F.lit(1), n - F.lit(1))
        covers_i = (lo_cum <= i) & (i < hi_cum)
        covers_j = (lo_cum <= j) & (j < hi_cum)
        cum = cum.withColumn(f"_h{idx}", h).withColumn(f"_ci{idx}", covers_i).withColumn(f"_cj{idx}", covers_j)
        hits += [covers_i, covers_j]
        aggs += [F.max(F.when(F.col(f"_ci{idx}"), F.col(value_col))).alias(f"_xi{idx}"),
                 F.max(F.when(F.col(f"_cj{idx}"), F.col(value_col))).alias(f"_xj{idx}"),
                 F.first(F.col(f"_h{idx}")).alias(f"_h{idx}")]
    any_hit = hits[0]
    for hit in hits[1:]:
        any_hit = any_hit | hit
    picked = cum.where(any_hit)
    per_group = picked.groupBy(*groups).agg(*aggs) if groups else picked.agg(*aggs)
    outs = []
    for idx, _ in _quantile_plan(probs):
        xi, xj, h = F.col(f"_xi{idx}"), F.col(f"_xj{idx}"), F.col(f"_h{idx}")
        outs.append((xi + (h - F.floor(h)) * (xj - xi)).alias(names[idx]))
    return per_group.select(*groups, *outs)


def cut_by_uniform_draw(df: DataFrame, draw_col: str, key_col: str, k_expr: Column | int,
                        resolution: int = 1 << 16) -> tuple[float, str] | None:
    """The (draw, key) of the k-th smallest row ordered by (draw, key).

    ``draw_col`` must lie in [0, 1), so bucketing by floor(draw * resolution)
    splits rows evenly without sampling. Only the bucket histogram (at most
    ``resolution`` numbers) reaches the driver, then the boundary bucket
    (about n / resolution rows) is ranked to find the exact cut. Returns None
    when k < 1.
    """
    if isinstance(k_expr, int):
        k = k_expr
    else:
        k = int(df.agg(k_expr.alias("k")).first()["k"] or 0)
    if k < 1:
        return None
    bucket = F.floor(F.col(draw_col) * F.lit(resolution)).cast("int")
    hist = (df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c"))
            .orderBy("b").collect())
    seen = 0
    boundary, remaining = None, None
    for row in hist:
        if seen + row["c"] >= k:
            boundary, remaining = row["b"], k - seen
            break
        seen += row["c"]
    if boundary is None:
        boundary, remaining = hist[-1]["b"], hist[-1]["c"]
    rank = Window.orderBy(F.col(draw_col), F.col(key_col))
    inside = df.where(bucket == F.lit(boundary)).select(draw_col, key_col)
    row = (inside.withColumn("_rn", F.row_number().over(rank))
           .where(F.col("_rn") == F.lit(remaining)).first())
    return float(row[draw_col]), str(row[key_col])
