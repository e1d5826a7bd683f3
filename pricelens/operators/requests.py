"""Validation and category resolution of pricing requests.

Requests arrive as typed-in text. Each of the five inputs is parsed strictly
and range-checked in a fixed order; the first failing check becomes the
request's ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import decimal_from_trimmed, whole_from_trimmed
from pricelens.functions.text import strip_text

# (reject_reason, check) in the order they are applied.
CHECK_ORDER = [
    "bad_category_number", "bad_actual_price", "bad_discount_percentage", "bad_rating", "bad_rating_count",
]
MAX_REQUEST_DISCOUNT = 90.0


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the five inputs: whole numbers for the category and count, finite decimals otherwise."""
    inputs = ["category_number", "actual_price", "discount_percentage", "rating", "rating_count"]
    extra = [c for c in requests.columns if c == "submitted_at"]
    trimmed = requests.select("request_id", *[strip_text(c).alias(c) for c in inputs], *extra)
    return trimmed.select(
        "request_id",
        whole_from_trimmed("category_number").alias("category_number"),
        decimal_from_trimmed("actual_price").alias("actual_price"),
        decimal_from_trimmed("discount_percentage").alias("discount_percentage"),
        decimal_from_trimmed("rating").alias("rating"),
        whole_from_trimmed("rating_count").alias("rating_count"),
        *extra,
    )


def reject_reason() -> F.Column:
    """The first failed check, or NULL; an input that did not parse fails its check."""
    checks = [
        F.col("category_number") >= 1,
        F.col("actual_price") >= 1,
        F.col("discount_percentage").between(0.0, MAX_REQUEST_DISCOUNT),
        F.col("rating").between(1.0, 5.0),
        F.col("rating_count") >= 0,
    ]
    expr = None
    for reason, ok in zip(CHECK_ORDER, checks):
        failed = F.coalesce(~ok, F.lit(True))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parsed inputs plus ``reject_reason`` for every request row (repeats kept)."""
    return parse_requests(requests).withColumn("reject_reason", reject_reason())


def resolve_categories(valid: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``category`` and ``category_encoded`` to requests.

    ``categories`` holds (category, category_number) numbered from 1; a number
    past the end resolves to the last label. The label table has at most one
    row per keyword-rule label, so it is broadcast.
    """
    k = categories.agg(F.max("category_number").alias("k")).first()["k"]
    labels = categories.select("category", F.col("category_number").alias("_number"))
    number = F.least(F.col("category_number"), F.lit(k).cast("bigint")) if k is not None else F.lit(None)
    resolved = valid.withColumn("_number", number.cast("bigint"))
    return (resolved.join(F.broadcast(labels), on="_number", how="left")
            .withColumn("category_encoded", F.col("_number") - F.lit(1)).drop("_number"))
