"""Forecasts of selling prices: month by month, for listings without one, and by feature."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricelens.plans import forecasts
from pricelens.plans.listing_jobs import rejected_listings_job
from pricelens.plans.models import ModelParams, fitted_models
from pricelens.plans.preparation import landed_listings


def test_months_are_forecast_from_earlier_ones_only(spark, small_dir, monkeypatch):
    seen = []
    fit = forecasts.fit_forecasts

    def watched(features, params):
        train = features.where("split = 'train'")
        seen.append((train.agg(F.max("month")).first()[0], train.count(), features.where("split = 'test'").select("month").distinct().collect()))
        return fit(features, params)

    monkeypatch.setattr(forecasts, "fit_forecasts", watched)
    listings = landed_listings(spark, small_dir)
    found = forecasts.monthly_backtest(listings, ModelParams(forest_trees=4, forest_depth=6)).toPandas()
    clean = listings.select("actual_price", "discounted_price", forecasts.landing_month().alias("month")).toPandas()
    months = sorted(clean.month.unique())
    assert len(found) == 4 * (len(months) - 1) and len(seen) == len(months) - 1
    for month, (latest, rows, tested) in zip(months[1:], seen):
        assert latest < month and [r.month for r in tested] == [month] and rows == (clean.month < month).sum()
        one = found[found.month == month]
        assert set(one.train_rows) == {rows} and set(one.test_rows) == {(clean.month == month).sum()}
        error = (clean.actual_price - clean.discounted_price)[clean.month == month]
        quoted = one[one.model == "list_price"].iloc[0]
        assert quoted.mae == pytest.approx(error.abs().mean()) and quoted.rmse == pytest.approx(np.sqrt((error ** 2).mean()))
        assert (one.rmse >= one.mae).all()


def test_only_listings_without_a_selling_price_are_estimated(spark, small_dir):
    found = forecasts.estimate_missing_prices_job(spark, small_dir).toPandas()
    rejected = rejected_listings_job(spark, small_dir).toPandas()
    missing = rejected[(rejected.reason == "missing_discounted_price") & (rejected.actual_price > 0)]
    assert sorted(found.listing_id) == sorted(missing.listing_id)
    features = fitted_models(spark, small_dir).features
    codes = features.select("category_encoded").distinct().count()
    lo, hi = features.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    priced = found[found.pred_tree.notna()]
    assert len(found) > 0 and codes > 1 and len(priced) > 0
    for model in ("pred_tree", "pred_forest"):
        assert ((priced[model] == 0) | priced[model].between(lo - 1e-9, hi + 1e-9)).all()
    assert (priced.pred_linear >= 0).all() and priced.listing_id.is_unique


def test_the_next_month_is_fitted_while_one_is_forecast(spark, small_dir, monkeypatch):
    fitting, predict, fit, waited = threading.Semaphore(0), forecasts.ForecastModels.predict, forecasts.fit_forecasts, []
    monkeypatch.setattr(forecasts, "fit_forecasts", lambda *given: fitting.release() or fit(*given))
    # The forecast of the first month goes on only once the models of the second are being fitted.
    monkeypatch.setattr(forecasts.ForecastModels, "predict", lambda self, test: (waited or waited.append([fitting.acquire(timeout=60) for _ in range(2)])) and None or predict(self, test))
    landed = F.get(F.array(*[F.lit(f"2026-0{m}-15").cast("timestamp") for m in (1, 2, 3)]), F.pmod(F.hash("listing_id"), F.lit(3)))
    listings = landed_listings(spark, small_dir).withColumn("ingested_at", landed)
    assert forecasts.monthly_backtest(listings, ModelParams(forest_trees=2, forest_depth=3)).count() == 8
    assert waited == [[True, True]]
