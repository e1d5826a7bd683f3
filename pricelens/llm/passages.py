"""Removing passages that an earlier document already has.

Shards of the hash range confirm which word windows recur and tell the first block of documents that
has each one. That block sends the passages' words to the later blocks, where an Aho-Corasick automaton
compiled from short phrases of the passages runs over every document and locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import blocks
from pricelens.llm.words import ngram_hashes, texts, word_hashes

LAST = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document of ``docs`` without the words that repeat earlier ones.

    A word goes if one of the ``window`` consecutive words around it also starts in a document with a
    smaller doc_id; this is judged on the texts as given. The words kept are joined by one space. NULL
    texts have no words. Rows that share a doc_id don't repeat each other, and a NULL doc_id comes last.
    Other columns are not read.
    """
    n_blocks, n_shards = blocks.sizes(docs)
    docs = blocks.gathered(_in_order(docs.select("doc_id", "text"), n_blocks))
    packed = blocks.packed_ngrams(docs, lambda _, text: (_windows(text.split(), window), 1), n_shards)
    recurring = packed.groupBy("shard").applyInArrow(_first_blocks, "block int, keys binary, others binary")
    passages = (docs.groupBy("block").cogroup(recurring.groupBy("block"))
                .applyInArrow(_passages(window), "block int, passage binary"))
    return (docs.groupBy("block").cogroup(passages.groupBy("block"))
            .applyInArrow(_without_repeats(window), "doc_id long, n_words long, n_removed long, text string"))


def _in_order(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Blocks of about as many documents each, in the order of doc_id."""
    cuts = docs.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.2 / n_blocks) if n_blocks > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        return docs.withColumn("block", F.lit(0))
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(
        docs.withColumn("place", F.coalesce("doc_id", F.lit(int(LAST))).cast("double")))
    return placed.select("doc_id", "text", F.col("bucket").cast("int").alias("block"))


def _windows(words: list[bytes], window: int) -> np.ndarray:
    return ngram_hashes(word_hashes(words), window) if len(words) >= window else np.empty(0, np.uint64)


def _first_blocks(shard: pa.Table) -> pa.Table:
    """For each block, the windows that it has first, each with a later block that has it too."""
    own = [blocks.unpack_keys(k) for k in shard["keys"].to_pylist()]
    keys, at = np.concatenate(own), np.repeat(shard["block"].to_numpy(), [len(k) for k in own])
    order = np.lexsort((at, keys))
    keys, at = keys[order], at[order]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    starts = np.flatnonzero(new)
    first = np.repeat(at[starts], np.diff(starts, append=len(keys)))
    later = (at != first) & (new | (np.diff(at, prepend=-1) != 0))
    keys, at, first = keys[later], at[later], first[later]
    rows = [(int(b), blocks.pack_keys(keys[first == b]), blocks.planes(at[first == b])) for b in np.unique(first)]
    columns = list(zip(*rows)) or [[]] * 3
    return pa.table({"block": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                     "others": pa.array(columns[2], pa.binary())})


class _Block:
    """The documents of a block in the order of doc_id, and the hashes of all their windows."""

    def __init__(self, docs: pa.Table, window: int):
        rows = sorted(zip((LAST if i is None else i for i in docs["doc_id"].to_pylist()), texts(docs["text"]),
                          docs["doc_id"].to_pylist()), key=lambda r: r[0])
        self.window = window
        self.places, self.texts, self.ids = (list(c) for c in zip(*rows)) if rows else ([], [], [])
        hashes = [_windows((t or b"").split(), window) for t in self.texts]
        self.starts = np.cumsum([0, *map(len, hashes)])
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.order = np.argsort(self.hashes, kind="stable")

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def passages(self, positions: np.ndarray, label: np.ndarray) -> Iterator[tuple[int, int, list[bytes]]]:
        """(label, document, words) of every run of neighbouring windows with the same label."""
        doc = self.doc_of(positions)
        order = np.lexsort((positions, label, doc))
        positions, label, doc = positions[order], label[order], doc[order]
        new = (np.diff(positions, prepend=-2) != 1) | (np.diff(label, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(positions))
        last, words = -1, []
        for begin, end in zip(begins.tolist(), ends.tolist()):
            d = int(doc[begin])
            if d != last:
                last, words = d, self.texts[d].split()
            start = int(positions[begin] - self.starts[d])
            yield int(label[begin]), d, words[start:start + end - begin + self.window - 1]


def _passages(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The words of the passages that later blocks repeat, for each of those blocks."""

    def find(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(wanted) and len(docs):
            block = _Block(docs, window)
            keys = np.concatenate([blocks.unpack_keys(k) for k in wanted["keys"].to_pylist()])
            others = np.concatenate([blocks.from_planes(o, np.int32) for o in wanted["others"].to_pylist()])
            positions = block.order[np.searchsorted(block.hashes, keys, sorter=block.order)]
            found = [(to, b" ".join(words)) for to, _, words in block.passages(positions, others)]
        to, passages = zip(*found) if found else ((), ())
        return pa.table({"block": pa.array(to, pa.int32()), "passage": pa.array(passages, pa.binary())})

    return find


def _without_repeats(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(docs: pa.Table, earlier: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        phrases = Phrases(window)
        for passage in earlier["passage"].to_pylist() if len(earlier) else []:
            phrases.add(passage.split(), -1 - LAST)
        for d, words in _own_passages(block):
            phrases.add(words, block.places[d])
        phrases.compile()
        rows = []
        for doc_id, place, text in zip(block.ids, block.places, block.texts):
            words = (text or b"").split()
            joined = b" ".join(words)
            gone = phrases.covered(words, joined, place)
            kept = b" ".join(compress(words, (~gone).tolist())) if gone.any() else joined
            rows.append((doc_id, len(words), int(gone.sum()), kept))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "n_words": pa.array(columns[1], pa.int64()),
                         "n_removed": pa.array(columns[2], pa.int64()),
                         "text": pa.array(columns[3], pa.binary()).cast(pa.string())})

    return remove


def _own_passages(block: _Block) -> Iterator[tuple[int, list[bytes]]]:
    """Passages that a later document of the same block repeats, where they come first."""
    if not len(block.hashes):
        return
    hashes = block.hashes[block.order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    last = block.order[np.append(starts[1:], len(hashes)) - 1]
    first = block.order[starts]
    places = np.asarray(block.places, np.int64)
    first = first[places[block.doc_of(first)] < places[block.doc_of(last)]]
    for _, d, words in block.passages(first, np.zeros(len(first), np.int64)):
        yield d, words


class Phrases:
    """An automaton that finds every run of ``window`` words or more that a text shares with passages.

    A passage is cut into phrases of half a window, so each window holds a whole phrase. The
    automaton finds the phrases; the words on both sides tell how far the passage goes on.
    """

    def __init__(self, window: int):
        self.window, self.words = window, (window + 1) // 2
        self.sides = window - self.words
        self.contexts: dict[bytes, dict] = {}
        self.automaton = ahocorasick.Automaton()

    def add(self, passage: list[bytes], place: int) -> None:
        for start in range(0, len(passage) - self.words + 1, self.words):
            end = start + self.words
            sides = (tuple(passage[max(0, start - self.sides):start][::-1]), tuple(passage[end:end + self.sides]))
            known = self.contexts.setdefault(b" ".join(passage[start:end]), {})
            known[sides] = min(place, known.get(sides, place))

    def compile(self) -> None:
        for phrase, sides in self.contexts.items():
            # One character for each byte, so that texts are compared byte by byte.
            self.automaton.add_word(f" {phrase.decode('latin-1')} ", list(sides.items()))
        self.automaton.make_automaton()

    def covered(self, words: list[bytes], joined: bytes, place: int) -> np.ndarray:
        """Which words of a text, given also as joined by spaces, belong to a window that a passage from before ``place`` has."""
        gone = np.zeros(len(words), bool)
        if len(words) < self.window or not self.contexts:
            return gone
        found = list(self.automaton.iter(f" {joined.decode('latin-1')} "))
        if not found:
            return gone
        spaces = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32) + 1
        last = np.searchsorted(spaces, [end for end, _ in found])
        for end, (_, contexts) in zip((last + 1).tolist(), found):
            start = end - self.words
            for (before, after), origin in contexts:
                if origin >= place:
                    continue
                left = _alike(before, words[max(0, start - self.sides):start][::-1])
                right = _alike(after, words[end:end + self.sides])
                if left + self.words + right >= self.window:
                    gone[start - left:end + right] = True
        return gone


def _alike(a: tuple[bytes, ...], b: list[bytes]) -> int:
    """How many words are the same from the start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n
