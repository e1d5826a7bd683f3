"""Exact ranks and quantiles against brute-force computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators.ordering import (
    cumulative_counts, cut_by_uniform_draw, exact_quantiles, percentile_rank,
)


def test_percentile_rank_average_ties(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (40.0,), (None,)], "x double")
    got = sorted(((r.x, r.pct_rank) for r in percentile_rank(df, "x", buckets=3).collect()),
                 key=lambda t: (t[0] is not None, t[0]))
    assert got == [(None, None), (10.0, 0.25), (20.0, 0.625), (20.0, 0.625), (40.0, 1.0)]


def test_cumulative_counts_match_brute_force_with_hot_value(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.5, 3.0]) for _ in range(300)] + [9.0] * 400 + [rng.random() for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    cum = {r.x: (r.weight, r.cum_before, r.group_total) for r in cumulative_counts(df, "x", buckets=6).collect()}
    for v, (w, before, total) in cum.items():
        assert w == values.count(v)
        assert before == sum(1 for u in values if u < v)
        assert total == len(values)


def _numpy_quantile(xs, p):
    return float(np.quantile(np.array(xs), p, method="linear"))


def test_exact_quantiles_ungrouped_and_grouped(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), round(rng.gauss(50, 20), 2)) for _ in range(500)] + [("d", 5.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    one = exact_quantiles(df, "x", probs, buckets=4).first()
    xs = [x for _, x in rows if x is not None]
    for i, p in enumerate(probs):
        assert math.isclose(one[f"q{i}"], _numpy_quantile(xs, p), rel_tol=1e-12, abs_tol=1e-12)
    grouped = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5], ["g"], names=["q1", "med"], buckets=5).collect()}
    for g in "abcd":
        gx = [x for k, x in rows if k == g and x is not None]
        assert math.isclose(grouped[g].q1, _numpy_quantile(gx, 0.25), rel_tol=1e-12)
        assert math.isclose(grouped[g].med, _numpy_quantile(gx, 0.5), rel_tol=1e-12)


def test_quantile_small_case(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,)], "x double")
    row = exact_quantiles(df, "x", [0.01, 0.99], names=["lo", "hi"]).first()
    assert math.isclose(row.lo, 10.3) and math.isclose(row.hi, 39.7)


def test_cut_by_uniform_draw_matches_sorting(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), F.rand(11).alias("d"))
    rows = sorted((r.d, r.k) for r in df.collect())
    for k in (1, 17, 2500, 5000):
        cut = cut_by_uniform_draw(df, "d", "k", k, resolution=64)
        assert cut == (rows[k - 1][0], rows[k - 1][1])
    assert cut_by_uniform_draw(df, "d", "k", 0) is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_do_not_depend_on_reused_shuffles(spark, reuse):
    df = spark.range(150_000).select((F.col("id") % 3).alias("g"), (F.xxhash64("id") / 1e12).alias("x"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        one = exact_quantiles(df, "x", [0.01, 0.5]).first()
        grouped = {r.g: r.q0 for r in exact_quantiles(df, "x", [0.5], ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert np.allclose([one.q0, one.q1], df.select(F.percentile("x", F.array(F.lit(0.01), F.lit(0.5)))).first()[0])
    want = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("x", F.lit(0.5)).alias("m")).collect()}
    assert all(np.isclose(grouped[g], m) for g, m in want.items())
