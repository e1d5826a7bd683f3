"""Customer ratings and comparable listings as they were known at a moment."""

from __future__ import annotations

import datetime
import random

from pricelens.operators.market import latest_comparable
from pricelens.operators.reviews import with_customer_ratings

LISTINGS = "listing_id string, id string, ingested_at timestamp"
REVIEWS = "review_id long, id string, rating string, written_at timestamp"


def day(n):
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)


def test_a_revised_review_counts_once(spark):
    reviews = [(1, "p", "5", day(1)), (1, "p", " 2 ", day(3)), (1, "p", "5", day(1)), (2, "q", "4.5", day(2)), (3, "q", "3", day(80)),
               (4, "q", "6", day(1)), (5, "q", None, day(1)), (6, None, "1", day(1))]
    listings = [("a", "p", day(0)), ("b", "p", day(1)), ("c", "p", day(2)), ("d", "p", day(4)), ("e", "q", day(70)), ("f", "q", day(100)),
                ("g", None, day(9)), ("h", "r", day(9)), ("i", "r", day(9))]
    rated = with_customer_ratings(spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(reviews, REVIEWS))
    assert {r.listing_id: (r.rating, r.rating_count) for r in rated.collect()} == {
        "a": (None, 0), "b": (5, 1), "c": (5, 1), "d": (2, 1), "e": (4.5, 1), "f": (3.75, 2), "g": (None, 0), "h": (None, 0), "i": (None, 0)}
    unrated = with_customer_ratings(spark.createDataFrame(listings, LISTINGS), spark.createDataFrame([], REVIEWS))
    assert {r.rating_count for r in unrated.collect()} == {0}


def test_latest_comparable_listing_matches_a_search_of_all(spark):
    draw = random.Random(3)
    cents = lambda low, high: round(draw.uniform(low, high), 2)
    listings = [(f"l{i}", draw.choice("AB"), day(draw.choice([draw.randrange(90), 40])), draw.choice([cents(1, 30), cents(95, 125), 100.0]), cents(1, 50))
                for i in range(1500)]
    listings += [("low", "C", day(1), 90.0, 1.0), ("high", "C", day(1), 110.0, 2.0), ("beyond", "C", day(2), 111.0, 3.0)]
    requests = [(i, draw.choice("AB"), cents(1, 140), day(draw.randrange(100))) for i in range(300)]
    requests += [(900, "C", 100.0, day(5)), (901, "C", 100.0, day(0)), (902, None, 100.0, day(5)), (903, "D", 1.0, day(5))]
    found = latest_comparable(spark.createDataFrame(requests, "request_id long, category string, actual_price double, submitted_at timestamp"),
                              spark.createDataFrame(listings, "listing_id string, category_clean string, ingested_at timestamp, actual_price double, discounted_price double"))
    want = {}
    for request, category, price, at in requests:
        near = [(-known.timestamp(), abs(a - price), sold, name) for name, c, known, a, sold in listings
                if c == category and known <= at and 0.9 * price <= a <= 1.1 * price]
        if near:
            want[request] = min(near)[2:]
    assert {r.request_id: (r.market_price, r.market_listing_id) for r in found.collect()} == want
    assert want[900] == (1.0, "low") and 901 not in want and len(want) > 150
