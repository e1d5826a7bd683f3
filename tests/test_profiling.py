"""Profile operators on small built tables."""

from __future__ import annotations

import math

from pricelens.operators.profiling import (
    category_box_outliers, category_box_stats, correlation_matrix, histogram, missing_profile, with_position,
)


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    got = [(r.bin, r.rows) for r in histogram(df, "x", 5).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 1)]


def test_histogram_of_constant_column_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(df, "x", 4).orderBy("bin").collect()
    assert rows[0].bin_start == 2.5 and rows[-1].bin_end == 3.5
    assert sum(r.rows for r in rows) == 2


def test_histogram_values_on_edges(spark):
    values = [round(3.1 + 0.1 * i, 1) for i in range(19)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histogram(df, "x", 20).collect()
    assert sum(r.rows for r in rows) == len(values)
    for r in rows:
        inside = [v for v in values if r.bin_start <= v < r.bin_end or (r.bin == 19 and v == r.bin_end)]
        assert r.rows == len(inside)


def test_box_stats_and_outliers(spark):
    rows = [(f"id{i}", "c", float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(rows, "listing_id string, category_clean string, discounted_price double")
    box = category_box_stats(df).first()
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker) == (2.0, 3.0, 4.0, 1.0, 4.0)
    out = category_box_outliers(df).collect()
    assert [r.discounted_price for r in out] == [100.0]


def test_correlation_matrix_laws(spark):
    rows = [(float(i), float(2 * i + 1), 5.0, float((i * 7) % 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, k double, c double")
    cells = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "k", "c"]).collect()}
    assert len(cells) == 16
    assert cells[("a", "a")] == 1.0 and math.isclose(cells[("a", "b")], 1.0)
    assert cells[("k", "a")] is None and cells[("k", "k")] is None
    assert cells[("a", "c")] == cells[("c", "a")]


def test_missing_profile_counts_tokens(spark):
    rows = [("1", None), ("NA", "x"), (" NA", "null")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = {r.raw_column: (r.kind, r.missing) for r in missing_profile(df, ["p"], ["q"], ["rating"]).collect()}
    assert got == {"p": ("numeric", 1), "q": ("categorical", 2), "rating": ("numeric", 3)}


def test_position_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, m long")
    assert [(r.k, r.position) for r in with_position(df, "m", "k").orderBy("position").collect()] == [
        ("c", 1), ("a", 2), ("b", 3)]
