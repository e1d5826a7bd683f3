"""Finding the license of every file of a source tree.

Lines are compared with license statements, and wrapped headers and license texts with the passages that
licenses begin with or ask for, by the cosine of their TF-IDF vectors. Files without a statement of their own get the license that a license file declares for the
nearest directory above them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.llm.words import texts

#: SPDX identifiers and the sentence that usually states each license in a file.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}
#: (SPDX identifier, name): what lines call the licenses. Every SPDX identifier that is known here is a name too.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0 License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("GPL-2.0-only", "GNU GPL, version 2, license"), ("GPL-2.0-only", "GPL-2.0 license"), ("GPL-2.0-only", "GPLv2 license"),
    ("GPL-3.0-only", "GNU GPL, version 3, license"), ("GPL-3.0-only", "GPL-3.0 license"), ("GPL-3.0-only", "GPLv3 license"),
    ("ISC", "ISC License"), ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License 2.0"),
]
#: Words that say that something has a license, but not which one. They don't count when lines are compared.
FRAME = frozenset(b"""a and are as available be by code conditions distributed file governed identifier in is it library licensed of on package program
project provided published released software source spdx terms the these this under use used work you""".split())
_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_GNU_TEXT = "GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc."
_CC = ("Creative Commons {0} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree to be bound "
       "by the terms and conditions of this Creative Commons {0} 4.0 International Public License")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
        "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES")
#: (SPDX identifier, passage): standard headers and the openings of license texts, with those of close relatives to tell them apart.
PASSAGES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                                 "derived from this software without specific prior written permission. ")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the "
                "creation of, or owns Covered Software."),
    *[(f"CC-{short}-4.0", _CC.format(name)) for short, name in (
        ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    *[passage for short, name, version, dated in (
        ("GPL-2.0", "General Public License", "2", "2, June 1991"), ("GPL-3.0", "General Public License", "3", "3, 29 June 2007"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "2.1, February 1999"), ("LGPL-3.0", "Lesser General Public License", "3", "3, 29 June 2007"),
        ("AGPL-3.0", "Affero General Public License", "3", "3, 19 November 2007"))
      for passage in ((f"{short}-only", _GNU_TEXT.format(name, dated, dated[-4:])), (f"{short}-only", f"{_GNU.format(name)}, version {version}."),
                      (f"{short}-or-later", f"{_GNU.format(name)}, either version {version} of the License, or (at your option) any later version."))],
]
TERM = regex.compile(rb"[a-z0-9]+")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"


def terms(line: bytes) -> list[bytes]:
    return TERM.findall(line.lower())


def naming(line: bytes) -> list[bytes]:
    """The words of a line that can name a license."""
    return [t for t in terms(line) if t not in FRAME]


def numbers(found: list[bytes]) -> set[bytes]:
    return {t for t in found if t.isdigit()}


class Statements:
    """TF-IDF vectors of the statements. Words that no statement has count as the rarest."""

    def __init__(self, statements: list[tuple[str, str]], files: int, having: dict[bytes, int]):
        self.rarest = math.log(1 + files)
        self.idf = {t: math.log((1 + files) / (1 + n)) + 1e-9 for t, n in having.items()}
        named = [(name, naming(text.encode())) for name, text in statements]
        self.vectors = [(name, numbers(found), self._unit(found)) for name, found in named]
        # A line without one of a statement's words can't be like it.
        self.telling = set(self.idf)

    def _unit(self, found: list[bytes]) -> dict[bytes, float]:
        vector = {t: n * self.idf.get(t, self.rarest) for t, n in Counter(found).items()}
        length = math.sqrt(sum(v * v for v in vector.values())) or 1.0
        return {t: v / length for t, v in vector.items()}

    def best(self, text: bytes | None) -> tuple[str | None, float]:
        """The statement most like any line of a whole text, and their cosine.

        A line only states a license if it has a word for it (licensed, license, licence), doesn't say "not" and has the
        statement's numbers, as other versions are other licenses.
        """
        best, text = (None, 0.0), (text or b"").lower()
        if b"licen" not in text:
            return best
        for line in {line for line in text.split(b"\n") if b"licen" in line}:
            found = naming(line.replace(b"licence", b"license"))
            # Half of a line's words at least are a statement's wherever the cosine is high.
            if not found or b"not" in found or 2 * sum(t in self.telling for t in found) < len(found):
                continue
            own, versions = self._unit(found), numbers(found)
            for name, version, vector in self.vectors:
                cosine = sum(v * own.get(t, 0.0) for t, v in vector.items()) if version == versions else 0.0
                if cosine > best[1]:
                    best = (name, cosine)
        return best


class Passages(Statements):
    """TF-IDF vectors of passages, which are looked for wherever their first three words stand, however lines are wrapped."""

    def __init__(self, passages: list[tuple[str, str]], files: int, having: dict[bytes, int]):
        super().__init__([], files, having)
        self.starting: dict[tuple[bytes, ...], list] = {}
        for name, text in passages:
            found = terms(text.encode())
            self.starting.setdefault(tuple(found[:3]), []).append((name, len(found), self._unit(found)))
        self.start = regex.compile(rb"\b(?:" + b"|".join(rb"[^a-z0-9]+".join(s) for s in self.starting) + rb")\b")

    def best(self, text: bytes | None) -> tuple[str | None, float]:
        """The passage most like any part of a text that has its length, and their cosine."""
        best, text = (None, 0.0), (text or b"").lower()
        for match in self.start.finditer(text, overlapped=True):
            # Comment marks and indents don't count as words, so parts are cut by words.
            known = self.starting[tuple(terms(match[0]))]
            found = [m[0] for m, _ in zip(TERM.finditer(text, match.start()), range(max(n for _, n, _ in known)))]
            for name, n, vector in known:
                own = self._unit(found[:n])
                cosine = sum(v * own.get(t, 0.0) for t, v in vector.items())
                if cosine > best[1]:
                    best = (name, cosine)
        return best


def licenses(files: DataFrame, statements: dict[str, str] = STATEMENTS, least: float = 0.8) -> DataFrame:
    """(path, license, similarity, declared_in) for every row of ``files`` (path, text).

    ``similarity`` is that of the file's own statement and ``declared_in`` the directory whose license file
    the license is inherited from; each is NULL in the other case, and all are NULL where no license is found. If a
    directory has several license files, the first by name counts. NULL texts state nothing and NULL paths
    inherit nothing. Other columns are not read.
    """
    known_names = {name for name, _ in [*statements.items(), *NAMES, *PASSAGES]}
    stated = [*statements.items(), *NAMES, *((name, f"{name} license") for name in sorted(known_names))]
    stating = {t for _, text in stated for t in naming(text.encode())}
    wanted = sorted(stating.union(*(terms(text.encode()) for _, text in PASSAGES)))
    having = _files_having(files, wanted)
    count = having.pop(None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Statements(stated, count, {t: n for t, n in having.items() if t in stating}), Passages(PASSAGES, count, having)
        for batch in batches:
            found = [max((k.best(text) for k in known), key=lambda found: found[1]) for text in texts(batch["text"])]
            found = [(name, cosine) if cosine >= least else (None, None) for name, cosine in found]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array([n for n, _ in found], pa.string()),
                                              pa.array([c for _, c in found], pa.float64())], ["path", "own", "similarity"])

    scanned = (stored(files.select("path", "text").mapInArrow(scan, "path string, own string, similarity double"), "statements")
               .withColumn("folder", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
               .withColumn("name", F.regexp_extract("path", "([^/]*)$", 1)))
    declared = (scanned.where(F.col("own").isNotNull() & F.col("name").rlike(LICENSE_FILE))
                .groupBy("folder").agg(F.min_by("own", F.struct("name", "own")).alias("license")))
    steps = F.split("folder", "/")
    above = (scanned.where("path is not null").select("folder").distinct()
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
             .withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")))
    inherited = (above.join(declared.withColumnRenamed("folder", "above"), "above").groupBy("folder")
                 .agg(F.max_by(F.struct("license", "above"), "depth").alias("from")))
    return (scanned.join(inherited, "folder", "left")
            .select("path", F.coalesce("own", "from.license").alias("license"), "similarity",
                    F.when(F.col("own").isNull(), F.col("from.above")).alias("declared_in")))


def _files_having(files: DataFrame, wanted: list[bytes]) -> dict[bytes | None, int]:
    """In how many files each wanted word occurs; under None, how many files there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, files = Counter(), 0
        for batch in batches:
            files += len(batch)
            for text in texts(batch["text"]):
                having.update(set(terms(text or b"")).intersection(wanted))
        yield pa.RecordBatch.from_arrays([pa.array([None, *having], pa.binary()), pa.array([files, *having.values()], pa.int64())], ["term", "n"])

    found = files.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {None: 0} | {t: 0 for t in wanted} | {None if r.term is None else bytes(r.term): r.n for r in found}
