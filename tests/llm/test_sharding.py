"""Shards of a mixture, on small made-up documents."""

from __future__ import annotations

import zlib

import pytest

from pricelens.llm import sharding

SCHEMA = "doc_id long, text string, source string, shard string, part int"


def test_every_shard_holds_the_mixture(spark):
    sources = {"hot": 4000, "b": 803, None: 90, "c": 16, "rare": 1}
    rows = [(1000 * i + n, f"é {i}", source, "x", 1) for n, (source, count) in enumerate(sources.items()) for i in range(count)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sharding.interleaved(docs, 8).toPandas()
    assert sorted(found.doc_id) == sorted(r[0] for r in rows)
    counts = found.shard.value_counts()
    assert set(counts.index) == set(range(8)) and counts.max() - counts.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    source_of = {r[0]: r[2] for r in rows}
    by = found.assign(source=found.doc_id.map(source_of).fillna("none")).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert by.shape[1] == 8 and (by.max(axis=1) - by.min(axis=1)).max() <= 2
    # Within a shard, too, the sources run side by side.
    first = found[(found.slot < 100) & (found.shard == 3)].doc_id.map(source_of)
    assert 75 <= (first == "hot").sum() <= 88
    text_of = {r[0]: r[1].encode() for r in rows}
    assert all(s == len(text_of[i]) + 1 and c == zlib.crc32(text_of[i]) for i, s, c in zip(found.doc_id, found["size"], found.text_crc32))
    again = sharding.interleaved(docs.coalesce(1).orderBy("text"), 8).toPandas()
    assert found.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()
    other = sharding.interleaved(docs, 8, seed=1).toPandas().sort_values("doc_id").shard
    assert (other.values != found.sort_values("doc_id").shard.values).mean() > 0.5


@pytest.mark.parametrize("rows", [[], [(1, None, None, "x", 1)], [(None, None, None, None, None)] * 3 + [(2, "x " * 100_000, "s", "x", 1), *[(3, "", "s", "x", 1)] * 20]])
def test_odd_and_repeated_rows_are_dealt(spark, rows):
    found = sharding.interleaved(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    assert len(found) == len(rows)
    counts = found.shard.value_counts().reindex(range(4), fill_value=0)
    assert counts.max() - counts.min() <= 1
