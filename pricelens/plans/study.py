"""The whole study end to end: ingest, clean, profile, train, evaluate, report and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.evaluation import compare_models
from pricelens.plans.ingest_jobs import observation_store
from pricelens.plans.listing_jobs import rejected_listings
from pricelens.plans.models import fitted_models
from pricelens.plans.preparation import clean_listings, load_inputs
from pricelens.plans.report import report_folder, report_tables, write_report
from pricelens.plans.scoring import score_requests
from pricelens.plans.storage import write_table
from pricelens.operators.requests import validate_requests
from pricelens.session import fresh_work_path
from pricelens.sources.feed_csv import parse_feed_lines
from pricelens.sources.tables import LISTING_FEED_LINES, LISTING_PRICES, PRICE_REQUESTS, read_table


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step and return (step, output, row_count) for what each step wrote.

    Every step writes its output below the shared folder and later steps read
    the written tables, so a lost executor costs at most the current step.
    """
    out = fresh_work_path(spark, "study")
    steps: list[tuple[str, str, DataFrame]] = []

    feed = write_table(parse_feed_lines(read_table(spark, data_dir, LISTING_FEED_LINES)), f"{out}/raw_feed_listings")
    steps.append(("ingest", "raw_feed_listings", feed))

    store = observation_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, LISTING_PRICES))
    steps.append(("merge", "observation_store", store.rows()))

    inputs = load_inputs(spark, data_dir)
    clean = clean_listings(spark, data_dir)
    steps.append(("clean", "clean_listings", clean))
    steps.append(("quarantine", "rejected_listings",
                  write_table(rejected_listings(inputs), f"{out}/rejected_listings")))

    models = fitted_models(spark, data_dir)
    steps.append(("train", "model_predictions", models.predictions))
    steps.append(("evaluate", "model_evaluation",
                  write_table(compare_models(models.predictions), f"{out}/model_evaluation")))

    report = write_report(report_tables(read_table(spark, data_dir, LISTING_PRICES), clean, models),
                          report_folder(spark, data_dir))
    steps.append(("report", "report_tables", report))

    scored = write_table(score_requests(validate_requests(read_table(spark, data_dir, PRICE_REQUESTS)), models),
                         f"{out}/scored_requests")
    steps.append(("score", "scored_requests", scored))

    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).first()["row_count"] for _, _, df in steps]
    rows = [(step, name, int(n)) for (step, name, _), n in zip(steps, counts)]
    return spark.createDataFrame(rows, "step string, output string, row_count bigint")
