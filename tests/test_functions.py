"""Column expressions on small literal rows, including odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricelens.functions import (
    clip, condition_base_rating, discount_percentage, formula_price, keyword_category, load_condition_ratings,
    load_keyword_rules, normalize_text, null_if_na_token, parse_decimal, parse_whole, price_discount_ratio,
    seeded_uniform, strip_text,
)
from pricelens.functions.rules import KeywordRule, deciding_rules
from pricelens.sources.tables import read_table


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    values = ["12.5", "1e3", ".5", " 7 ", "-3", "+2.", "1,299.00", "$5", "12d", "inf", "NaN", "0x1p3", None,
              "1e999", "\t42\n"]
    got = _values(spark, values, parse_decimal)
    assert got == [12.5, 1000.0, 0.5, 7.0, -3.0, 2.0, None, None, None, None, None, None, None, None, 42.0]


def test_parse_whole_rejects_fractions(spark):
    got = _values(spark, ["4", " 12 ", "-1", "4.0", "3.5", "1,200", "10e2", "two", None], parse_whole)
    assert got == [4, 12, -1, None, None, None, None, None, None]


def test_na_tokens_match_exactly(spark):
    got = _values(spark, ["NA", "na", " NA", "null", "None", "", "n/a", "x"], null_if_na_token)
    assert got == [None, "na", " NA", None, None, None, None, "x"]


def test_strip_and_normalize_unicode_space(spark):
    # Made-up values with tab, newline and no-break space padding.
    values = [" Brand New ", "new\t", " Used ", "in  stock"]
    assert _values(spark, values, strip_text) == ["Brand New", "new", "Used", "in  stock"]
    assert _values(spark, values, normalize_text) == ["brand new", "new", "used", "in  stock"]


def test_discount_percentage_clips_and_handles_zero(spark):
    rows = [(100.0, 80.0), (100.0, 100.0), (100.0, 1.0), (100.0, 120.0), (0.0, 0.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "a double, d double")
    got = [r[0] for r in df.select(discount_percentage("a", "d")).collect()]
    assert got == [20.0, 0.0, 95.0, 0.0, None, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (3.0,), (9.0,)], "x double")
    assert [r[0] for r in df.select(clip("x", 0.0, 5.0)).collect()] == [None, 0.0, 3.0, 5.0]


def test_ratio_and_formula(spark):
    df = spark.createDataFrame([(100.0, 19.0, 200.0, 25.0)], "p double, d double, p2 double, d2 double")
    row = df.select(price_discount_ratio("p", "d"), formula_price("p2", "d2")).first()
    assert row[0] == 5.0 and row[1] == 150.0


def test_keyword_rules_first_priority_wins(spark, small_dir):
    rules = load_keyword_rules(read_table(spark, small_dir, "category_rules"))
    texts = ["Audio,Headphones", "Earbuds", "Data Storage,NAS", "TV,Laptops", "Office", None, "USB Drives",
             "Panasonic", "Smart Speakers", "Nintendo Switch", "AUDIO,HEADPHONES"]
    got = _values(spark, texts, lambda c: keyword_category(c, rules))
    assert got == ["Phones", "Headphones", "Storage", "Laptops", "Other Electronics", "Other Electronics",
                   "Chargers & Cables", "Storage", "Speakers", "Networking", "Phones"]


def test_deciding_rules_keep_outcomes():
    rules = [KeywordRule(1, 1, "A", "phone"), KeywordRule(2, 2, "B", "headphone"), KeywordRule(3, 2, "B", "bud"),
             KeywordRule(4, 3, "C", "earbud"), KeywordRule(5, 3, "C", "bud")]
    kept = {r.rule_id for r in deciding_rules(rules)}
    assert kept == {1, 3}


def test_condition_rating_lookup(spark, small_dir):
    ratings = load_condition_ratings(read_table(spark, small_dir, "condition_ratings"))
    got = _values(spark, [" Brand New ", "new\t", "open box", "New other (see details)", None],
                  lambda c: condition_base_rating(normalize_text(c), ratings))
    assert got == [4.4, 4.3, 4.0, 4.0, 4.0]


def test_seeded_uniform_is_repeatable_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    draw = seeded_uniform("k", -0.5, 0.5, 42, "rating")
    a = [r[0] for r in df.repartition(7).select("k", draw.alias("u")).orderBy("k").select("u").collect()]
    b = [r[0] for r in df.coalesce(1).select("k", draw.alias("u")).orderBy("k").select("u").collect()]
    assert a == b
    assert all(-0.5 <= u < 0.5 for u in a)
    assert abs(sum(a) / len(a)) < 0.05
    other = [r[0] for r in df.select(seeded_uniform("k", -0.5, 0.5, 42, "other")).collect()]
    assert other != a and not math.isclose(sum(other), sum(a))


@pytest.mark.parametrize("text", ["laptop", "", "x" * 50_000])
def test_keyword_category_on_long_and_empty_text(spark, small_dir, text):
    rules = load_keyword_rules(read_table(spark, small_dir, "category_rules"))
    got = _values(spark, [text], lambda c: keyword_category(c, rules))[0]
    assert got == ("Laptops" if text == "laptop" else "Other Electronics")
