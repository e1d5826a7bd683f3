"""Audits of the raw observations: per-product spans, rule coverage, repeats, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.rules import KeywordRule, keyword_category
from pricelens.functions.text import null_if_na_token, strip_text
from pricelens.sources.tables import SOURCE_KEY

# One instant of a dateSeen list: YYYY-MM-DDTHH:MM:SSZ (UTC).
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# X reads the trailing Z as the UTC offset, so parsing does not depend on the session time zone.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def product_price_span(valid: DataFrame) -> DataFrame:
    """Per product id: observations, min/max/mean selling price and distinct shops.

    A product holding a large share of the rows is no problem: counts and
    extremes combine map-side, and the distinct shop count is computed from
    (product, shop) pairs first.
    """
    merchant = strip_text(null_if_na_token("prices_merchant"))
    return valid.withColumn("_merchant", merchant).groupBy("id").agg(
        F.count(F.lit(1)).alias("observations"), F.min("discounted_price").alias("min_price"),
        F.max("discounted_price").alias("max_price"), F.avg("discounted_price").alias("mean_price"),
        F.countDistinct("_merchant").alias("merchants"))


def rule_coverage(texts: DataFrame, rules: list[KeywordRule], rules_df: DataFrame,
                  text_col: str = "categories_raw") -> DataFrame:
    """Per rule: rows whose lower-cased text contains its keyword, and how many of those an
    earlier-priority label takes.

    Rows are first collapsed to distinct texts with counts, so the keyword
    tests run once per distinct text, not once per row.
    """
    priority_of = {}
    for r in rules:
        priority_of[r.label] = min(priority_of.get(r.label, r.priority), r.priority)
    distinct = texts.groupBy(text_col).agg(F.count(F.lit(1)).alias("_rows"))
    labeled = distinct.withColumn("_label", keyword_category(text_col, rules))
    label_priority = F.create_map(*[x for lbl, p in sorted(priority_of.items()) for x in (F.lit(lbl), F.lit(p))])
    labeled = labeled.withColumn("_label_priority", F.try_element_at(label_priority, F.col("_label")))
    catalog = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.priority).alias("priority"),
                                 F.lit(r.keyword.lower()).alias("keyword")) for r in rules])
    lowered = F.lower(F.col(text_col))
    matched = labeled.withColumn("_hit", F.explode(F.filter(catalog, lambda r: lowered.contains(r["keyword"]))))
    counts = matched.groupBy(F.col("_hit.rule_id").alias("rule_id")).agg(
        F.sum("_rows").alias("matches"),
        F.sum(F.when(F.col("_label_priority") < F.col("_hit.priority"), F.col("_rows")).otherwise(0)).alias("shadowed"))
    base = rules_df.select("rule_id", "priority", "label", "keyword")
    return (base.join(counts, on="rule_id", how="left")
            .select("rule_id", "priority", "label", "keyword",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce(F.col("shadowed"), F.lit(0)).cast("bigint").alias("shadowed")))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """(source_file, source_line, id, copies) for source rows that occur more than once.

    Copies agree in every column, so ``id`` joins the grouping key and the
    aggregation stays a hash aggregation with map-side combining.
    """
    counts = raw.groupBy(*SOURCE_KEY, "id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def seen_instants(date_seen: F.Column) -> F.Column:
    """The well-formed instants of a comma-separated list; malformed parts are ignored."""
    parts = F.filter(F.split(date_seen, ","), lambda p: p.rlike(INSTANT_PATTERN))
    instants = F.transform(parts, lambda p: F.try_to_timestamp(p, F.lit(INSTANT_FORMAT)))
    return F.filter(instants, lambda t: t.isNotNull())


def latest_seen(date_seen: F.Column) -> F.Column:
    return F.array_max(seen_instants(date_seen))


def late_observations(raw: DataFrame, max_lag_hours: float = 7 * 24.0) -> DataFrame:
    """Distinct source rows that landed more than ``max_lag_hours`` after their price was last seen."""
    # Copies agree in every column, so a plain distinct keeps one row per source row.
    distinct = raw.select(*SOURCE_KEY, "id", "prices_date_seen", "ingested_at").distinct()
    seen = distinct.withColumn("seen_at", latest_seen(F.col("prices_date_seen")))
    lag = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("seen_at"))) / F.lit(3.6e9)
    out = seen.withColumn("lag_hours", lag)
    return (out.where(F.col("lag_hours") > F.lit(max_lag_hours))
            .select(*SOURCE_KEY, "id", "seen_at", "ingested_at", "lag_hours"))



def merchant_price_dispersion(valid: DataFrame) -> DataFrame:
    """Per product and UTC landing day: distinct source rows, shops, and the spread of selling prices.

    ``valid`` holds valid observations with the source key, ``id``, ``ingested_at``,
    ``prices_merchant`` and ``discounted_price``. Redelivered copies count once.
    spread_pct = (max - min) / max * 100, NULL when the highest price is 0.
    """
    merchant = strip_text(null_if_na_token("prices_merchant"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / F.lit(86400)).cast("int"))
    rows = valid.select(*SOURCE_KEY, "id", "ingested_at", "discounted_price", merchant.alias("_merchant")).distinct()
    out = rows.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("_merchant").alias("merchants"),
        F.min("discounted_price").alias("min_price"), F.max("discounted_price").alias("max_price"),
        F.avg("discounted_price").alias("mean_price"))
    spread = F.try_divide(F.col("max_price") - F.col("min_price"), F.col("max_price")) * F.lit(100.0)
    return out.withColumn("spread_pct", spread)
