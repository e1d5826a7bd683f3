"""The Merkle tree against a plain recursive computation, on small made-up documents."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from pricelens.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [doc_id, source, lang, n_chars if n_chars is None else n_chars + more, text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests, and for every one the (left, right) siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for proof, i in zip(proofs, at):
            run, left = runs[i // 2], i % 2
            proof.append((run[0] if left else "", "" if left or len(run) == 1 else run[1]))
        nodes, at = [sha(*run) for run in runs], [i // 2 for i in at]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: climb([leaf(r) for r in trees[lang]]) for lang in langs}
    root, outer = climb([inner[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, outer):
        for row, below in zip(trees[lang], inner[lang][1]):
            proof = below + above
            node = leaf(row, int(row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0))
            for left, right in proof:
                node = sha(left, node, right)
            out.append((row[0], leaf(row), inner[lang][0], root, sha(*(a + b for a, b in proof)), node, node == root))
    return out


def result(spark, rows, folder):
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return [tuple(r) for r in jobs.manifest_check(spark, folder).collect()]


@pytest.mark.parametrize("levels", [2, 6])
def test_every_proof_matches_a_plain_tree(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    languages = {"en": 133, "de": 64, "é": 5, "z": 1, None: 3, "fr": 17}
    rows = [(7 * i + len(str(lang)), f"text {i} ü" * (i % 4), lang, "s" if i % 3 else None, i if i % 5 else None) for lang, n in languages.items() for i in range(n)]
    rows += [(None, None, None, None, None), (None, "t", "en", "s", 3), *[(14, "same", "en", "s", 4)] * 5, (2 ** 62, "x " * 100_000, "de", "s", 1)]
    assert sorted(map(str, result(spark, rows, scratch))) == sorted(map(str, expected(rows)))


@pytest.mark.parametrize("rows", [[], [(1, "only", "en", "s", 4)], [(1, "a", "en", "s", 1), (2, "b", "de", "s", 1)]])
def test_smallest_trees(spark, scratch, rows):
    assert sorted(result(spark, rows, scratch)) == sorted(expected(rows) if rows else [])
