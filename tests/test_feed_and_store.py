"""The CSV feed parser against pandas' lenient reader, and the observation store's merges."""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import functions as F

from pricelens.sources.feed_csv import FEED_HEADER, parse_feed_lines, read_listing_csv, snake_case
from pricelens.sources.observation_store import ObservationStore
from pricelens.sources.tables import read_table

HEADER_LINE = ",".join(FEED_HEADER)


def _record(i: int, name: str = "Plain name", cats: str = "Laptops", extra: str = "") -> str:
    # Made-up listing values for the test.
    return f"ID{i:011d},10.{i % 10}0,9.99,In Stock,New,USD,2026-01-01T00:00:00Z,true,Shop,Free,u,Brand,{name},{cats}{extra}"


def _files():
    # Made-up export files for the test, with deliberately malformed records.
    a = [
        HEADER_LINE,
        _record(1),
        _record(2, name='"Quoted, with comma"'),
        _record(3, name='"Says ""hi"" loudly"'),
        _record(4, name='"First line', cats="x"),
        'second line",Cameras,,',          # continues record 4; the record ends on this line
        "",                                # blank line: skipped
        _record(5, extra=",,"),            # values under the blank headers: kept, columns dropped
        _record(6, extra=",,surplus"),     # one field too many: dropped
        "ID00000000007,NA,null,,,,,,,,,,,",  # too few fields and NA tokens
        _record(8),
        _record(8),                        # repeated record: both kept
    ]
    b = [HEADER_LINE, _record(9, cats='"Audio,\nHeadphones\n"'), _record(10)]
    return {"a.csv": a, "b.csv": b}


def _lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_number long, line string")


def test_feed_parser_matches_pandas(spark):
    files = _files()
    got = parse_feed_lines(_lines_df(spark, files), block_lines=2).toPandas()
    frames = []
    for name, lines in files.items():
        df = pd.read_csv(io.StringIO("\n".join(lines)), on_bad_lines="skip", dtype=str, keep_default_na=True)
        df = df[[c for c in df.columns if not c.startswith("Unnamed")]]
        df.columns = [snake_case(c) for c in df.columns]
        frames.append(df.assign(source_file=name))
    want = pd.concat(frames)
    cols = [c for c in got.columns if c != "record_line"]
    a = got[cols].fillna("<NULL>").sort_values(cols).reset_index(drop=True)
    b = want[cols].fillna("<NULL>").sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    lines = dict(zip(got["id"], got["record_line"]))
    assert lines["ID00000000004"] == 5 and lines["ID00000000005"] == 8


def test_feed_parser_on_the_export_table(spark, small_dir):
    lines = read_table(spark, small_dir, "listing_feed_lines")
    got = parse_feed_lines(lines, block_lines=16)
    full = parse_feed_lines(lines)
    assert got.count() == full.count()
    assert got.exceptAll(full).count() == 0


def _observations(spark, rows):
    return spark.createDataFrame(rows, "id string, v string, source_file string, source_line long")


def test_store_merges_each_source_row_once(spark, scratch):
    store = ObservationStore(spark, f"{scratch}/store", buckets=4)
    first = [("p1", "a", "f1", 2), ("p1", "a", "f1", 2), ("p2", "b", "f1", 3)]
    store.merge(_observations(spark, first))
    second = [("p2", "b", "f1", 3), ("p3", "c", "f2", 2)]       # f1 delivered again, f2 new
    store.merge(_observations(spark, second))
    store.merge(_observations(spark, second))                      # a rerun
    rows = sorted((r.source_file, r.source_line, r.id) for r in store.rows().collect())
    assert rows == [("f1", 2, "p1"), ("f1", 3, "p2"), ("f2", 2, "p3")]
    assert sorted(r.source_file for r in store.ledger().collect()) == ["f1", "f2"]


def test_store_ignores_a_load_that_stopped_before_its_ledger(spark, scratch):
    store = ObservationStore(spark, f"{scratch}/store", buckets=4)
    store.merge(_observations(spark, [("p1", "a", "f1", 2)]))
    # A load that wrote its rows but stopped before recording its files.
    partial = _observations(spark, [("p9", "z", "f9", 2)]).withColumn("file_bucket", F.lit(0))
    partial.write.partitionBy("file_bucket").parquet(f"{store.data_path}/batch=stopped")
    assert sorted(r.id for r in store.rows().collect()) == ["p1"]
    store.merge(_observations(spark, [("p9", "z", "f9", 2), ("p1", "a", "f1", 2)]))
    assert sorted(r.id for r in store.rows().collect()) == ["p1", "p9"]


def test_csv_files_read_like_the_line_parser(spark, scratch):
    import gzip

    files = _files()
    paths = []
    for name, lines in files.items():
        path = f"{scratch}/{name}.gz"
        with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append(path)
    got = read_listing_csv(spark, paths).drop("source_file").toPandas()
    want = parse_feed_lines(_lines_df(spark, files)).drop("source_file", "record_line").toPandas()
    cols = list(want.columns)
    a = got[cols].fillna("<NULL>").sort_values(cols).reset_index(drop=True)
    b = want.fillna("<NULL>").sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_store_takes_one_file_over_several_loads(spark, scratch):
    store = ObservationStore(spark, f"{scratch}/store", buckets=4)
    store.merge(_observations(spark, [("p1", "a", "f1", 2), ("p2", "b", "f1", 3)]))
    store.merge(_observations(spark, [("p2", "b", "f1", 3), ("p3", "c", "f1", 4)]))
    assert sorted(r.id for r in store.rows().collect()) == ["p1", "p2", "p3"]
