"""Ingestion jobs: parsing raw CSV exports and merging observations into the store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.storage import save_output
from pricelens.session import work_path
from pricelens.sources.feed_csv import parse_feed_lines
from pricelens.sources.observation_store import ObservationStore
from pricelens.sources.tables import LISTING_FEED_LINES, LISTING_PRICES, read_table


def ingest_listing_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export lines into raw listing records; write and return the raw listings table."""
    records = parse_feed_lines(read_table(spark, data_dir, LISTING_FEED_LINES))
    return save_output(records, "raw_listings_from_feed")


def observation_store(spark: SparkSession, data_dir: str) -> ObservationStore:
    """The store that collects the observations of the tables in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return ObservationStore(spark, work_path(spark, "stores", f"listing_observations-{tag}"))


def merge_listing_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listing_prices into the raw observation store and return the store's rows.

    Rows that the store holds are skipped, so rerunning the job (or resuming it
    after a stop) neither duplicates nor loses rows.
    """
    source = read_table(spark, data_dir, LISTING_PRICES)
    store = observation_store(spark, data_dir)
    store.merge(source)
    return store.rows().select(*source.columns)


MERGE_LISTING_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM listing_prices"
