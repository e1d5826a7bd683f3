"""Finding benchmark items in documents.

Around words that a document shares with an item, windows of the item's size get a SimHash fingerprint.
A multi-index over parts of the fingerprints finds every item within a Hamming radius; an exact
similarity of word shingles then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import ngram_hashes, texts, word_hashes

SHINGLE, RADIUS, BITS = 5, 19, 64
PASS_BYTES = 4 << 20
#: Windows whose fingerprints are computed at once; each takes about 800 bytes meanwhile.
WINDOWS = 1 << 15
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.translate(LOWER, PUNCTUATION).split()


def votes(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's vote of -1 or 1 for every bit of a fingerprint."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


class Items:
    """Benchmark items by their number of shingles, with an index for each size."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.items = []
        sizes = defaultdict(list)
        for item_id, text in rows:
            words = plain_words(text)
            if words:
                own = ngram_hashes(word_hashes(words), min(SHINGLE, len(words)))
                sizes[min(SHINGLE, len(words)), len(own)].append(len(self.items))
                self.items.append((item_id, np.sort(own), fingerprints(votes(own).sum(axis=0)[None])[0]))
        self.indexes = {size: MultiIndex(np.array([self.items[i][2] for i in own]), np.array(own)) for size, own in sizes.items()}
        # Which window sizes a shingle calls for.
        calls = {(int(s), size) for size, own in sizes.items() for i in own for s in self.items[i][1]}
        self.calls = {n: sorted((s, size) for s, size in calls if size[0] == n) for n in {size[0] for size in sizes}}
        self.keys = {n: np.array([s for s, _ in found], np.uint64) for n, found in self.calls.items()}
        self.distinct = {n: np.unique(keys) for n, keys in self.keys.items()}

    def found_in(self, text: bytes, least: float) -> dict[int, tuple[float, int, int]]:
        """For each item found, (similarity, first word, words) of the window most like it."""
        hashes, best = word_hashes(plain_words(text)), {}
        for n, distinct in self.distinct.items():
            grams = ngram_hashes(hashes, n)
            hits = np.flatnonzero(distinct[np.minimum(np.searchsorted(distinct, grams), len(distinct) - 1)] == grams)
            starts = defaultdict(set)
            for hit in hits.tolist():
                lo, hi = np.searchsorted(self.keys[n], grams[hit], "left"), np.searchsorted(self.keys[n], grams[hit], "right")
                for _, size in self.calls[n][lo:hi]:
                    starts[size].add(hit)
            for (_, length), near in starts.items():
                self._search(grams, n, length, np.array(sorted(near)), least, best)
        return best

    def _search(self, grams: np.ndarray, n: int, length: int, near: np.ndarray, least: float, best: dict) -> None:
        wanted = np.zeros(len(grams) + 1, np.int64)
        np.add.at(wanted, np.maximum(0, near - length + 1), 1)
        np.add.at(wanted, near + 1, -1)
        begins = np.flatnonzero(np.cumsum(wanted[:-1]))
        runs = np.split(begins, np.flatnonzero(np.diff(begins) > 1) + 1)
        for run in (run[i:i + WINDOWS] for run in runs for i in range(0, len(run), WINDOWS)):
            part = grams[run[0]:run[-1] + length]
            sums = np.concatenate([np.zeros((1, BITS), np.int64), np.cumsum(votes(part), axis=0)])
            ends = np.minimum(np.arange(len(run)) + length, len(part))
            for at, i in sorted(self.indexes[n, length].within(fingerprints(sums[ends] - sums[:len(run)]))):
                item_id, own, _ = self.items[i]
                similarity = alike(np.sort(part[at:ends[at]]), own)
                if similarity >= least and similarity > best.get(item_id, (0,))[0]:
                    best[item_id] = (similarity, int(run[at]), int(ends[at] - at) + n - 1)


class MultiIndex:
    """Fingerprints by their parts: with one part more than the radius, two that are near agree in one."""

    def __init__(self, prints: np.ndarray, labels: np.ndarray):
        cuts = [i * BITS // (RADIUS + 1) for i in range(RADIUS + 2)]
        self.parts = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.prints, self.labels, self.tables = prints, labels, []
        for shift, mask in self.parts:
            table = defaultdict(list)
            for i, value in enumerate((prints >> shift & mask).tolist()):
                table[value].append(i)
            self.tables.append({value: np.array(own) for value, own in table.items()})

    def within(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """(position, label) of all pairs no further apart than the radius."""
        found = set()
        for (shift, mask), table in zip(self.parts, self.tables):
            values = prints >> shift & mask
            for value, own in table.items():
                at = np.flatnonzero(values == value)
                near = np.argwhere(np.bitwise_count(prints[at][:, None] ^ self.prints[own]) <= RADIUS)
                found.update(zip(at[near[:, 0]].tolist(), self.labels[own[near[:, 1]]].tolist()))
        return found


def alike(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted lists of shingles, each weighted by how often it occurs."""
    values, counts = np.unique(a, return_counts=True)
    others, more = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    both = int(np.minimum(counts[i], more[j]).sum())
    return both / (len(a) + len(b) - both)


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): the benchmark items that documents contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; case and ASCII punctuation don't count.
    There is one row for each document and item with a window at least ``least`` alike. NULL and blank
    texts contain nothing and are found nowhere. A large benchmark takes several passes over the
    documents, each with a bounded part of it.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        one = _leaks_of(docs, list(zip(part["item_id"].to_pylist(), texts(part["text"]))), least)
        found = one if found is None else found.union(one)
    return found


def _leaks_of(docs: DataFrame, rows: list[tuple[int, bytes]], least: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(rows)
        for batch in batches:
            found = [(doc_id, item_id, *where) for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"]))
                     if text for item_id, where in items.found_in(text, least).items()]
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double, first_word long, n_words long")
