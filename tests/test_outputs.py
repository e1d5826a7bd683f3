"""What the report and evaluation jobs return, on small predictions and on repeated runs."""

from __future__ import annotations

import os

import pytest

from pricelens.operators.profiling import histogram
from pricelens.plans import report
from pricelens.plans.audit_jobs import late_listing_observations_job
from pricelens.plans.model_jobs import actual_vs_predicted, error_by_category, forest_residuals, sample_predictions
from pricelens.plans.report import REPORT_TABLES, listing_profile_report_job, report_folder, write_report


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("a", "random_forest", "test", 10.0, 8.0, 0), ("b", "random_forest", "test", 20.0, 23.0, 1),
            ("c", "random_forest", "train", 30.0, 30.0, 1), ("a", "decision_tree", "test", 10.0, 10.0, 0),
            ("b", "decision_tree", "test", 20.0, 30.0, 1)]
    return spark.createDataFrame(rows, "listing_id string, model string, split string, label double, prediction double, category_encoded long")


def test_residuals_are_of_the_forests_test_rows(predictions):
    residuals = forest_residuals(predictions)
    assert sorted((r.listing_id, r.actual, r.predicted, r.residual) for r in residuals.collect()) == [("a", 10.0, 8.0, 2.0), ("b", 20.0, 23.0, -3.0)]
    assert sum(r["count"] if "count" in r else r[-1] for r in histogram(residuals, "residual", 50).collect()) == 2


def test_sample_holds_only_test_rows_of_the_forest(predictions):
    found = sample_predictions(predictions).collect()
    assert sorted(r.listing_id for r in found) == ["a", "b"]


def test_axes_of_actual_against_predicted(predictions):
    found = actual_vs_predicted(predictions).toPandas()
    assert len(found) == 4
    assert set(found[found.model == "random_forest"].lo) == {8.0} and set(found[found.model == "random_forest"].hi) == {23.0}


def test_errors_by_category(spark, predictions):
    labels = spark.createDataFrame([("Audio", 1, 0), ("Cameras", 2, 1)], "category string, category_number long, category_encoded long")
    found = {(r.model, r.category_clean): (r.rows, r.mae, r.bias) for r in error_by_category(predictions, labels).collect()}
    assert found["random_forest", "Cameras"] == (1, 3.0, 3.0) and found["random_forest", "Audio"] == (1, 2.0, -2.0)
    assert found["decision_tree", "Cameras"] == (1, 10.0, 10.0)


def test_results_of_earlier_runs_stay_readable(spark, small_dir, odd_dir):
    runs = [late_listing_observations_job(spark, d) for d in (small_dir, odd_dir, small_dir)]
    counts = [r.count() for r in runs]
    assert counts[0] == counts[2]


def test_a_second_report_takes_the_place_of_the_first(spark, small_dir, monkeypatch):
    folder = report_folder(spark, small_dir)
    assert {r.report_table for r in listing_profile_report_job(spark, small_dir).collect()} == set(REPORT_TABLES)
    first = spark.read.parquet(f"{folder}/price_histogram").inputFiles()
    monkeypatch.setattr(report, "PRICE_BINS", 7)
    again = {r.report_table: r.row_count for r in listing_profile_report_job(spark, small_dir).collect()}
    local = folder.removeprefix("file://").removeprefix("file:")
    assert sorted(os.listdir(local)) == sorted(REPORT_TABLES) and len(REPORT_TABLES) == 16
    assert again["price_histogram"] == spark.read.parquet(f"{folder}/price_histogram").count() == 7
    assert not set(first) & set(spark.read.parquet(f"{folder}/price_histogram").inputFiles())


def test_report_counts_what_it_wrote(spark, predictions, scratch):
    written = write_report({"all": predictions, "residuals": forest_residuals(predictions)}, scratch + "/report")
    assert {r.report_table: r.row_count for r in written.collect()} == {"all": 5, "residuals": 2}
