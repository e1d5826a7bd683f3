"""Profile tables: counts, means, quantiles, box plots, histograms, correlations.

Every operator here aggregates with map-side combining (one partial row per
task and key), so a hot category costs no more than a cold one. Results with
a "position" are small aggregated tables; only those are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import is_na_token
from pricelens.operators.ordering import exact_quantiles


def with_position(summary: DataFrame, metric: str, key: str, out_col: str = "position") -> DataFrame:
    """Number an aggregated summary 1, 2, ... by ascending ``metric``, ties by ``key``.

    Only for small aggregated tables (one row per category or feature).
    """
    order = Window.orderBy(F.col(metric).asc_nulls_first(), F.col(key).asc())
    return summary.withColumn(out_col, F.row_number().over(order).cast("int"))


def category_counts(clean: DataFrame, key: str = "category_clean") -> DataFrame:
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("listings"))
    return with_position(counts, "listings", key)


def category_mean_price(clean: DataFrame, key: str = "category_clean", col: str = "discounted_price") -> DataFrame:
    means = clean.groupBy(key).agg(F.avg(col).alias("mean_price"))
    return with_position(means, "mean_price", key)


def category_median_price(clean: DataFrame, key: str = "category_clean", col: str = "discounted_price") -> DataFrame:
    medians = exact_quantiles(clean, col, [0.5], [key], names=["median_price"])
    return with_position(medians, "median_price", key)


def category_box_stats(clean: DataFrame, key: str = "category_clean", col: str = "discounted_price",
                       whis: float = 1.5) -> DataFrame:
    """Quartiles and whiskers per category, as a box plot draws them.

    A whisker is the furthest value within ``whis`` IQRs of the box, and
    never lies inside the box.
    """
    quart = exact_quantiles(clean, col, [0.25, 0.5, 0.75], [key], names=["q1", "median", "q3"])
    quart = quart.withColumn("_iqr", F.col("q3") - F.col("q1"))
    # One row per category: the join back is a broadcast of a tiny table.
    joined = clean.select(key, col).join(F.broadcast(quart), on=key)
    low_fence = F.col("q1") - F.lit(whis) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(whis) * F.col("_iqr")
    reach = joined.groupBy(key).agg(
        F.min(F.when(F.col(col) >= low_fence, F.col(col))).alias("_lo"),
        F.max(F.when(F.col(col) <= high_fence, F.col(col))).alias("_hi"))
    out = quart.join(reach, on=key)
    lower = F.when(F.col("_lo").isNull() | (F.col("_lo") > F.col("q1")), F.col("q1")).otherwise(F.col("_lo"))
    upper = F.when(F.col("_hi").isNull() | (F.col("_hi") < F.col("q3")), F.col("q3")).otherwise(F.col("_hi"))
    return out.select(key, "q1", "median", "q3", lower.alias("lower_whisker"), upper.alias("upper_whisker"))


def category_box_outliers(clean: DataFrame, key: str = "category_clean", col: str = "discounted_price",
                          id_col: str = "listing_id", whis: float = 1.5) -> DataFrame:
    """Rows beyond their category's whiskers."""
    stats = category_box_stats(clean, key, col, whis).select(key, "lower_whisker", "upper_whisker")
    joined = clean.select(id_col, key, col).join(F.broadcast(stats), on=key)
    return (joined.where((F.col(col) < F.col("lower_whisker")) | (F.col(col) > F.col("upper_whisker")))
            .select(id_col, key, col))


def category_price_summary(clean: DataFrame, key: str = "category_clean") -> DataFrame:
    stats = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("discounted_price").alias("mean_price"),
        F.min("discounted_price").alias("min_price"), F.max("discounted_price").alias("max_price"),
        F.avg("discount_percentage").alias("mean_discount"))
    medians = exact_quantiles(clean, "discounted_price", [0.5], [key], names=["median_price"])
    return (stats.join(F.broadcast(medians), on=key, how="left")
            .select(key, "listings", "mean_price", "median_price", "min_price", "max_price", "mean_discount"))


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """(min, max) of a column as Python floats; a one-row aggregate."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """(lo, hi, step) of ``bins`` equal-width bins; a constant column widens by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """The bin of x: e_b <= x < e_(b+1) with e_b = lo + b * step; the maximum falls in the last bin.

    The first guess from arithmetic is corrected against the edges themselves,
    so a value sitting exactly on an edge always lands in the bin it starts.
    """
    step = (hi - lo) / bins
    guess = F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    def edge(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(step)

    down = F.when((guess > 0) & (x < edge(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (x >= edge(down + 1)), down + 1).otherwise(down)
    return up


def histogram(df: DataFrame, col: str, bins: int, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins over [min, max]; empty bins are kept.

    Columns: bin, bin_start, bin_end, rows.
    """
    spark = df.sparkSession
    if lo is None or hi is None:
        lo, hi = value_range(df, col)
    index = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return index.select("bin", F.lit(None).cast("double").alias("bin_start"),
                            F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("bigint").alias("rows"))
    lo, hi, step = histogram_edges(lo, hi, bins)
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(bin_index(F.col(col), lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows")))
    start = F.lit(lo) + F.col("bin").cast("double") * F.lit(step)
    end = F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(
        F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(step))
    return (index.join(F.broadcast(counts), on="bin", how="left")
            .select("bin", start.alias("bin_start"), end.alias("bin_end"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, in long form (col_a, col_b, corr).

    Each pair uses the rows where both values are present; a constant column has NULL correlations. A
    column's deviation next to one without NULLs is that over all its values, so it is computed once.
    """
    missing = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    aggs = {}

    def deviation(i: int, j: int) -> Column:
        """Of column i over the rows where column j is present as well."""
        name = f"sd__{i}__{j}" if missing[cols[j]] else f"sd__{i}"
        value = F.when(F.col(cols[j]).isNotNull(), F.col(cols[i])) if missing[cols[j]] else F.col(cols[i])
        aggs[name] = F.stddev_samp(value).alias(name)
        return F.col(name)

    pairs = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[:i + 1]):
            pairs[i, j] = deviation(i, j), deviation(j, i)
            if i != j:
                aggs[f"cov__{i}__{j}"] = F.covar_samp(a, b).alias(f"cov__{i}__{j}")
    row = df.agg(*aggs.values())
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sda, sdb = pairs[max(i, j), min(i, j)]
            if i == j:
                corr = F.when(sda > 0, F.lit(1.0))
            else:
                # Rounding can push |corr| a hair above 1; clip, but keep NULL for constants.
                ratio = F.try_divide(F.col(f"cov__{max(i, j)}__{min(i, j)}"), sda * sdb)
                corr = F.when((sda > 0) & (sdb > 0), F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0)))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return row.select(F.inline(F.array(*cells)))


def missing_profile(raw: DataFrame, numeric: list[str], categorical: list[str],
                    synthetic: list[str]) -> DataFrame:
    """Missing values per raw column (NULL or an NA token), tagged numeric or categorical.

    ``synthetic`` columns are wholly filled in later, so they report the raw row count.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in numeric + categorical:
        aggs.append(F.count_if(is_na_token(c)).alias(c))
    row = raw.agg(*aggs)
    cells = ([F.struct(F.lit(c).alias("raw_column"), F.lit("numeric").alias("kind"), F.col(c).alias("missing"))
              for c in numeric]
             + [F.struct(F.lit(c).alias("raw_column"), F.lit("numeric").alias("kind"), F.col("__rows").alias("missing"))
                for c in synthetic]
             + [F.struct(F.lit(c).alias("raw_column"), F.lit("categorical").alias("kind"), F.col(c).alias("missing"))
                for c in categorical])
    return row.select(F.inline(F.array(*cells)))
