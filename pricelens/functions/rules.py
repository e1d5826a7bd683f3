"""Keyword category rules and the condition rating lookup as Column expressions.

Both rule tables are small, fixed reference tables. They are read once on the
driver (Spark's limit on results bounds them) and compiled into expressions, so that the
per-row work is a single codegen'd ``CASE WHEN`` or map lookup and no join of
listings against rules is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import _col

DEFAULT_CATEGORY = "Other Electronics"
DEFAULT_BASE_RATING = 4.0


@dataclass(frozen=True)
class KeywordRule:
    rule_id: int
    priority: int
    label: str
    keyword: str


def load_keyword_rules(rules: DataFrame) -> list[KeywordRule]:
    """Read (rule_id, priority, label, keyword) rows, ordered by priority then rule_id."""
    rows = rules.select("rule_id", "priority", "label", "keyword").collect()
    out = [KeywordRule(int(r.rule_id), int(r.priority), r.label, r.keyword) for r in rows]
    return sorted(out, key=lambda r: (r.priority, r.rule_id))


def deciding_rules(rules: list[KeywordRule]) -> list[KeywordRule]:
    """Drop rules that can never decide a label.

    A keyword that contains another keyword of the same or an earlier priority
    only matches text the shorter keyword already matches, so it never changes
    the outcome. Removing it shortens the per-row expression.
    """
    kept = []
    for rule in rules:
        shadowed = any(
            other is not rule and other.priority <= rule.priority and other.keyword in rule.keyword
            and (other.keyword != rule.keyword or (other.priority, other.rule_id) < (rule.priority, rule.rule_id))
            for other in rules)
        if not shadowed:
            kept.append(rule)
    return kept


def keyword_category(text: Column | str, rules: list[KeywordRule],
                     default: str = DEFAULT_CATEGORY) -> Column:
    """The label of the first rule, by priority, whose keyword occurs in the lower-cased text.

    A plain substring test, as the rules are written for. NULL text gets ``default``.
    """
    lowered = F.lower(_col(text))
    by_priority: dict[int, tuple[str, list[str]]] = {}
    for rule in deciding_rules(rules):
        by_priority.setdefault(rule.priority, (rule.label, []))[1].append(rule.keyword.lower())
    expr = None
    for priority in sorted(by_priority):
        label, keywords = by_priority[priority]
        hit = None
        for kw in keywords:
            cond = lowered.contains(kw)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def load_condition_ratings(ratings: DataFrame) -> dict[str, float]:
    """Read (condition, base_rating) rows into a dict."""
    rows = ratings.select("condition", "base_rating").collect()
    return {r.condition: float(r.base_rating) for r in rows}


def condition_base_rating(condition: Column | str, ratings: dict[str, float],
                          default: float = DEFAULT_BASE_RATING) -> Column:
    """Exact lookup of a normalized condition's base rating; others and NULL get ``default``."""
    if not ratings:
        return F.lit(float(default))
    pairs = []
    for key, value in sorted(ratings.items()):
        pairs += [F.lit(key), F.lit(float(value))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(condition)), F.lit(float(default)))
