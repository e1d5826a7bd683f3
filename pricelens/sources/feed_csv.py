"""Parsing raw CSV exports that arrive as a table of physical lines.

A shop export is a CSV file with a header. A quoted field may hold commas,
doubled quotes and line breaks, so one record can span several physical lines.
The table ``listing_feed_lines`` holds one row per physical line
(source_file, line_number, line); this module reassembles records and parses
them the way a lenient CSV reader does:

* a record starts on a line that begins outside any quoted field; whether a
  line begins inside quotes follows from the parity of the quote characters
  on all earlier lines of the file (a doubled quote counts twice, so it never
  flips the parity);
* blank lines outside quotes are skipped, the header line is skipped;
* a record with more fields than the header is dropped, one with fewer is
  padded with NULL; empty fields and NA tokens become NULL; columns under
  blank header names are dropped.

No task orders a whole file. Lines are cut into fixed-size blocks of consecutive
line numbers. From line numbers and quote counts alone, a first pass finds where
the first record of each block starts. Cut at these lines instead, every piece of
a file holds whole records, and each piece gets its lines' text in one shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import NA_TOKENS
from pricelens.plans.storage import save_output

# The export's header: 14 named columns and two blank names.
FEED_HEADER = [
    "id", "prices.amountMax", "prices.amountMin", "prices.availability", "prices.condition",
    "prices.currency", "prices.dateSeen", "prices.isSale", "prices.merchant", "prices.shipping",
    "prices.sourceURLs", "brand", "name", "categories", "", "",
]
BLOCK_LINES = 1 << 16
# A complete double-quoted CSV field (doubled quotes inside); possessive, so no backtracking.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def snake_case(name: str) -> str:
    """Feed header name to column name: prices.amountMax -> prices_amount_max."""
    name = name.replace(".", "_")
    name = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name)
    return name.lower()


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def _block(block_lines: int) -> Column:
    return F.floor((F.col("line_number") - 1) / F.lit(block_lines)).cast("bigint").alias("_block")


def record_cuts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(source_file, _block, _cut, _earlier) for every block of lines.

    ``_cut`` is the line where the block's first record starts, NULL if an earlier record runs through the
    whole block; ``_earlier`` the last block before it with such a line. No text leaves its task.
    """
    counts = lines.select("source_file", "line_number", _block(block_lines), _quote_count(F.col("line")).alias("_quotes"))
    in_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("source_file", "_block").orderBy("line_number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("source_file", "_block").agg(F.sum("_quotes").alias("_total"))
               .select("source_file", "_block", F.coalesce(F.sum("_total").over(in_file), F.lit(0)).alias("_before")))
    outside = (F.col("_before") + F.coalesce(F.col("_local"), F.lit(0))) % 2 == 0
    return (counts.withColumn("_local", F.sum("_quotes").over(in_block)).join(offsets, ["source_file", "_block"])
            .groupBy("source_file", "_block").agg(F.min(F.when(outside, F.col("line_number"))).alias("_cut"))
            .withColumn("_earlier", F.last(F.when(F.col("_cut").isNotNull(), F.col("_block")), ignorenulls=True).over(in_file)))


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(source_file, record_line, record): physical lines joined into CSV records.

    The header (line 1) and blank lines outside quotes are left out.
    """
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    cuts = save_output(record_cuts(lines, block_lines), "feed_cuts")
    piece = F.when(F.col("line_number") >= F.col("_cut"), F.col("_block")).otherwise(F.col("_earlier"))
    pieces = (lines.select("source_file", "line_number", "line", _block(block_lines)).join(cuts, ["source_file", "_block"])
              .select("source_file", "line_number", "line", piece.alias("_piece")))
    so_far = Window.partitionBy("source_file", "_piece").orderBy("line_number")
    # A piece begins outside quotes, so its own quotes tell which lines do.
    quotes_before = F.coalesce(F.sum(_quote_count(F.col("line"))).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = pieces.withColumn("_start", F.when(quotes_before % 2 == 0, F.col("line_number")))
    parts = starts.withColumn("record_line", F.max("_start").over(so_far)).where("record_line > 1")
    grouped = parts.groupBy("source_file", "_piece", "record_line").agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("_parts"))
    record = F.array_join(F.transform(F.col("_parts"), lambda p: p["line"]), "\n")
    return grouped.select("source_file", "record_line", record.alias("record")).where(F.col("record") != "")


def field_count(record: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    outside = F.regexp_replace(record, QUOTED_FIELD, "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + F.lit(1)


def parse_records(records: DataFrame, header: list[str] = FEED_HEADER) -> DataFrame:
    """Split records into the header's named columns (as strings); drop over-long records."""
    slots = [f"_f{i}" for i in range(len(header))]
    schema = ", ".join(f"{s} string" for s in slots)
    parsed = records.withColumn("_n", field_count(F.col("record"))).where(F.col("_n") <= len(header))
    parsed = parsed.withColumn("_fields", F.from_csv(F.col("record"), schema,
                                                     {"escape": '"', "mode": "PERMISSIVE"}))
    named = [(slot, snake_case(name)) for slot, name in zip(slots, header) if name.strip()]
    cols = [F.when(~F.col(f"_fields.{slot}").isin(NA_TOKENS), F.col(f"_fields.{slot}")).alias(name)
            for slot, name in named]
    return parsed.select("source_file", "record_line", *cols)


def parse_feed_lines(lines: DataFrame, header: list[str] = FEED_HEADER, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Raw listing records from a table of physical CSV lines."""
    return parse_records(assemble_records(lines, block_lines), header)


def read_listing_csv(spark, paths: str | list[str], header: list[str] = FEED_HEADER,
                     overflow_columns: int = 4) -> DataFrame:
    """Read CSV export files (plain or gzip) into raw listing records with Spark's CSV reader.

    The files carry the export header, which is skipped. Records may span lines
    inside quotes. A few extra overflow columns catch surplus fields: a record
    with a non-empty value there has more fields than the header and is
    dropped (a record whose surplus fields are all empty gets through).
    Empty fields and NA tokens become NULL; blank-header columns are dropped.
    Each gzip file is read by one task, as gzip cannot be split.
    """
    slots = [f"_f{i}" for i in range(len(header))]
    extra = [f"_x{i}" for i in range(overflow_columns)]
    schema = ", ".join(f"{c} string" for c in slots + extra)
    df = (spark.read.schema(schema)
          .options(header="true", multiLine="true", escape='"', mode="PERMISSIVE")
          .csv(paths)
          .withColumn("source_file", F.col("_metadata.file_path")))
    fits = F.lit(True)
    for c in extra:
        fits = fits & F.col(c).isNull()
    named = [(slot, snake_case(name)) for slot, name in zip(slots, header) if name.strip()]
    cols = [F.when(~F.col(slot).isin(NA_TOKENS), F.col(slot)).alias(name) for slot, name in named]
    return df.where(fits).select("source_file", *cols)
