"""Copy numbering keeps every row and numbers identical rows 1..c."""

from __future__ import annotations

from collections import Counter

from pricelens.operators.identity import expand_copies, collapse_copies, with_listing_id


def test_listing_ids_number_copies(spark):
    rows = [("f1", 2, "a")] * 3 + [("f1", 3, "b"), ("f2", 2, None), ("f2", 2, None)]
    df = spark.createDataFrame(rows, "source_file string, source_line long, v string")
    got = with_listing_id(df).collect()
    assert len(got) == len(rows)
    assert sorted(r.listing_id for r in got) == ["f1:2:1", "f1:2:2", "f1:2:3", "f1:3:1", "f2:2:1", "f2:2:2"]


def test_chunked_expansion_of_a_hot_group(spark):
    rows = [("f", 1, "hot")] * 25 + [("f", 2, "cold")]
    df = spark.createDataFrame(rows, "source_file string, source_line long, v string")
    out = expand_copies(collapse_copies(df), chunk=4).collect()
    numbers = Counter((r.source_line, r.copy_number) for r in out)
    assert len(out) == 26
    assert sorted(n for (line, n) in numbers if line == 1) == list(range(1, 26))
    assert all(c == 1 for c in numbers.values())
