"""Physical plan checks: no Python UDFs, pruned scans, no cross joins, bounded approximations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.operators.cleaning import filter_valid_prices, parse_prices, trim_outliers
from pricelens.plans import audit_jobs, listing_jobs, preparation, profile_jobs, scoring
from pricelens.sources.feed_csv import parse_feed_lines
from pricelens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    listing_jobs.derived_price_features_job, profile_jobs.category_box_stats_job,
    profile_jobs.feature_correlation_matrix_job, audit_jobs.product_price_span_job,
    audit_jobs.category_rule_coverage_job, scoring.validate_price_requests_job,
    listing_jobs.price_percentile_rank_job, profile_jobs.price_histogram_job,
])
def test_no_python_udf_and_no_cross_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_feed_parser_stays_in_the_jvm(spark, small_dir):
    plan = _plan(parse_feed_lines(read_table(spark, small_dir, "listing_feed_lines")))
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = audit_jobs.product_price_span_job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,prices_amount_max:string,prices_amount_min:string," \
           "prices_merchant:string>" in plan


def test_filters_do_not_repeat_the_parsing_of_prices(spark):
    rows = spark.createDataFrame([("5.0", " 4 "), ("3", "4"), ("n/a", "1"), (None, None)], "prices_amount_max string, prices_amount_min string")
    parsed = parse_prices(rows)
    kept = trim_outliers(filter_valid_prices(parsed), 1.0, 9.0)
    assert _plan(kept).count("translate(") == _plan(parsed).count("translate(") > 0
    assert [(r.actual_price, r.discounted_price) for r in kept.collect()] == [(5.0, 4.0)]


def test_approximate_bounds_within_rank_error(spark, odd_dir):
    exact = listing_jobs.price_outlier_bounds_job(spark, odd_dir).first()
    approx = profile_jobs.approx_price_outlier_bounds_job(spark, odd_dir).first()
    valid = [r.discounted_price for r in listing_jobs.filter_valid_prices_job(spark, odd_dir).collect()]
    valid.sort()
    n = len(valid)

    def rank_gap(value, p):
        below = sum(1 for v in valid if v < value)
        upto = sum(1 for v in valid if v <= value)
        target = p * n
        return 0 if below <= target <= upto else min(abs(below - target), abs(upto - target))

    assert rank_gap(approx.q_low, 0.01) <= 0.001 * n + 1
    assert rank_gap(approx.q_high, 0.99) <= 0.001 * n + 1
    assert abs(approx.q_low - exact.q_low) <= abs(valid[-1] - valid[0])


def test_approximate_distinct_products_within_five_percent(spark, odd_dir):
    approx = {r.category_clean: r for r in profile_jobs.approx_distinct_products_per_category_job(
        spark, odd_dir).collect()}
    inputs = listing_jobs.load_inputs(spark, odd_dir)
    rows = listing_jobs.identified_listings(inputs, ["id", "prices_amount_max", "prices_amount_min", "categories"])
    exact = {r.category_clean: r for r in filter_valid_prices(rows).groupBy("category_clean").agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("id").alias("products")).collect()}
    assert set(approx) == set(exact)
    for cat, row in approx.items():
        assert row.observations == exact[cat].observations
        assert abs(row.products - exact[cat].products) <= 0.05 * exact[cat].products


def test_approximate_category_median_within_rank_error(spark, odd_dir):
    approx = {r.category_clean: r for r in profile_jobs.approx_category_median_price_job(spark, odd_dir).collect()}
    clean = listing_jobs.clean_listings(spark, odd_dir)
    values: dict[str, list[float]] = {}
    for r in clean.select("category_clean", "discounted_price").collect():
        values.setdefault(r.category_clean, []).append(r.discounted_price)
    assert set(approx) == set(values)
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)
        row = approx[cat]
        assert row.listings == n and row.approx_median in xs
        below = sum(1 for v in xs if v < row.approx_median)
        upto = sum(1 for v in xs if v <= row.approx_median)
        assert below - 0.01 * n - 1 <= 0.5 * n <= upto + 0.01 * n + 1


def test_price_texts_are_counted_and_parsed_once_for_ranks_and_bounds(spark, odd_dir, monkeypatch):
    parsed, parse = [], preparation.parse_prices
    monkeypatch.setattr(preparation, "parse_prices", lambda rows, *fields: parsed.append(rows.columns) or parse(rows, *fields))
    inputs = preparation.load_inputs(spark, odd_dir)
    bounds = preparation.trim_bounds(inputs)
    ranks = {r.actual_price: r.pct_rank for r in preparation.list_price_ranks(inputs.prices).collect()}
    assert parsed == [["prices_amount_max", "prices_amount_min", "weight"]]
    rows = preparation.parse_listing_fields(inputs.raw.select("prices_amount_max", "prices_amount_min")).toPandas()
    expected = rows.actual_price.rank(pct=True)
    assert len(ranks) == rows.actual_price.nunique() and all(ranks[p] == pytest.approx(r) for p, r in zip(rows.actual_price, expected) if p == p)
    valid = rows[(rows.discounted_price <= rows.actual_price) & (rows.actual_price != 0)].discounted_price
    assert bounds == pytest.approx((valid.quantile(0.01), valid.quantile(0.99)))
