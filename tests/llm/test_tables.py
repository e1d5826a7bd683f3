"""Vector search, source mixing, the license scan and the pipeline on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import license_scan, mixing, topk_search


@pytest.mark.parametrize("scale", [1, 1e6])
def test_top_matches_are_exact(spark, monkeypatch, scale):
    monkeypatch.setattr(topk_search, "CANDIDATES", 70)
    draw = np.random.default_rng(3)
    made = [(int(i), (draw.normal(size=40) * scale).tolist()) for i in range(150)] + [(i, [0.5] * 40) for i in range(200, 240)]
    odd = [(500, None), (501, [None] * 40), (502, [float("nan")] * 40), (503, [float("inf")] * 40)]
    vectors = topk_search.quantized(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>"))
    found = topk_search.top_matches(vectors.where("vec_id % 20 = 0"), vectors, 20).orderBy("query_id", "rank").collect()
    whole = {i: np.array([int(x) for x in np.floor(np.array(v) * 64)], object) for i, v in made}
    want = []
    for q in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == want


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), ["a", "b", None, "c"][min(3, i % 9)], 1) for i in range(3000)] + [(5000, None, "d", 1), (5001, "", "e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    found = mixing.taken_words(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.source_size).all() and abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert ((by.taken - by.target).abs() <= 50).all() and (found.taken <= 3 * found["size"]).all()
    assert found.sort_values("doc_id").taken.tolist() == mixing.taken_words(docs.coalesce(1)).orderBy("doc_id").toPandas().taken.tolist()
    # Sources weigh 5, 2, 1, 5, 2, 1 by name; none may exceed three times its size.
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    target, free, left = {}, dict(weights), float(by["size"].sum())
    sizes = {None if s != s else s: n for s, n in by["size"].items()}
    while over := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in over:
            target[s] = 3 * sizes[s]
        for s in over:
            del free[s]
        left = float(by["size"].sum()) - sum(target.values())
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    assert all(abs(t - target[None if s != s else s]) < 1e-6 for s, t in by.target.items())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("source = 'a'").selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == by.taken["a"]


def test_license_texts_and_wrapped_headers_are_found(spark):
    mit = """MIT License\n\nCopyright (c) 2020 Someone\n
Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n
The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n"""
    gnu = """# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by
# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\ncode()"""
    text = "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\n"
    rows = [("m/LICENSE", mit), ("m/a.py", "code"), ("g.py", gnu.format("General Public License")), ("l.py", gnu.format("Lesser General Public License")),
            ("t/COPYING", text), *[(f"x/{i}", "permission is hereby granted to nobody") for i in range(20)]]
    found = {r.path: r.license for r in license_scan.licenses(spark.createDataFrame(rows, "path string, text string")).collect() if r.license}
    assert found == {"m/LICENSE": "MIT", "m/a.py": "MIT", "g.py": "GPL-3.0-or-later", "l.py": "LGPL-3.0-or-later", "t/COPYING": "GPL-3.0-only"}


def test_usual_wordings_are_found(spark):
    lines = {"# SPDX-License-Identifier: MIT": "MIT", "Licensed under the MIT License.": "MIT", "This software is released under the MIT License.": "MIT",
             "Distributed under the MIT license.": "MIT", "MIT Licence": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
             "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "This file is licensed under the GNU General Public License, version 3": "GPL-3.0-only",
             "Released under the ISC License.": "ISC", "Not licensed under any license": None, "Not released under the MIT License.": None,
             "Licensed under the GNU General Public License": None, "Licensed under the Apache License, Version 1.1": None,
             "Released under the Example License.": None, "Licensed under the license": None, "She got her license at MIT in the spring": None}
    filler = [f"Some words about the public version {i}" for i in range(50)]
    files = spark.createDataFrame([(str(i), line) for i, line in enumerate([*lines, *filler])], "path string, text string")
    found = {r.path: r.license for r in license_scan.licenses(files).collect()}
    assert {line: found[str(i)] for i, line in enumerate(lines)} == lines
    assert license_scan.licenses(files.where("false")).count() == 0


def test_licenses_are_stated_or_inherited(spark):
    mit, gpl = license_scan.STATEMENTS["MIT"], license_scan.STATEMENTS["GPL-3.0-only"]
    rows = [("a/LICENSE", f"About\n{mit}"), ("a/b/c/x.py", "code"), ("a/b/COPYING.txt", gpl.upper()), ("a/y.py", None), ("z.py", "code"),
            ("a/b/own.py", license_scan.STATEMENTS["Apache-2.0"]), (None, "code"), ("ab/v.py", "MIT")]
    files = spark.createDataFrame([(p, t, "x") for p, t in rows], "path string, text string, license string")
    found = {r.path: (r.license, r.declared_in) for r in license_scan.licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.py": ("GPL-3.0-only", "a/b"), "a/b/COPYING.txt": ("GPL-3.0-only", None),
                     "a/y.py": ("MIT", "a"), "z.py": (None, None), "a/b/own.py": ("Apache-2.0", None), None: (None, None), "ab/v.py": (None, None)}


def test_every_stage_of_the_pipeline_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.columns == docs.columns
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, small_dir, name, stage):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "some words here", "en", None, 3), (4, "x " * 50_000, "fr", "s", 1), (4, "x " * 50_000, "fr", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert stage(spark, docs, small_dir).columns == docs.columns
    stage(spark, docs, small_dir).collect()
    assert stage(spark, docs.where("false"), small_dir).count() == 0


def test_stages_keep_columns_of_any_name(spark, small_dir):
    names = ["found", "mix", "row", "hub", "train", "block"]
    docs = spark.createDataFrame([(i, f"Some words of a text with the number {i}\nshared line\n{'and more ' * i}", "en", "s", i) for i in range(60)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.lit(name).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and all(r[name] == name for r in kept.collect() for name in names)
