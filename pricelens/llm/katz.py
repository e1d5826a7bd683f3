"""A Katz backoff model of word pairs, learned from a corpus and used to score it.

Counts are Good-Turing discounted, those of pairs seen once too; what discounts free goes to the
words not seen after a word, in proportion to their own probability, so that the probabilities of all words
after any word add up to 1. All words not seen in training count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import blocks
from pricelens.llm.blocks import from_planes, lookup, pack_keys, planes, unpack_keys
from pricelens.llm.storage import stored
from pricelens.llm.words import COARSE, ngram_hashes, texts, word_hashes

END = word_hashes([b"\n"])
ONE, KIND, EXACT = np.uint64(1), np.uint64(63), np.uint64(0xFFFFFFFFFFFFFF00)
DISCOUNTED = 5
#: Documents are packed into blocks of about so many tokens.
BLOCK_TOKENS = 1_500_000
BLOCKS = "doc_ids array<long>, train array<boolean>, lengths binary, words binary, tokens binary, size long"
COUNTS = "shard int, block long, keys binary, counts binary"
SUMS = "shard int, block long, keys binary, given binary, taken binary"
ANSWERS = "block long, shard int, counts binary, owned binary, weights binary, tally array<long>"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(text: bytes | None) -> np.ndarray:
    return np.concatenate([word_hashes((text or b"").lower().split()), END])


@dataclass(frozen=True)
class Discounts:
    """How many tokens and distinct words there are, and the share of its count that each n-gram keeps."""

    total: int
    distinct: int
    words: np.ndarray
    pairs: np.ndarray
    unknown: float

    @staticmethod
    def of(tally: np.ndarray) -> Discounts:
        """``tally``: tokens, distinct words, then how many words, and how many pairs, have each count from 1 on."""
        total, distinct = int(tally[0]), int(tally[1])
        words, pairs = (good_turing(n) for n in tally[2:].reshape(2, -1))
        lost = sum((1 - words[r]) * r * n for r, n in enumerate(tally[2:2 + DISCOUNTED], 1))
        return Discounts(total, distinct, words, pairs, lost / total if lost else 1 / (total + 1))

    def word(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words with these counts, 0 for unknown ones."""
        seen = counts * self.words[np.minimum(counts, DISCOUNTED + 1)] / max(1, self.total)
        return np.where(counts > 0, seen, self.unknown)

    def pair(self, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        return counts * self.pairs[np.minimum(counts, DISCOUNTED + 1)] / np.maximum(1, before)


def good_turing(having: np.ndarray) -> np.ndarray:
    """The share that each count from 0 to DISCOUNTED + 1 keeps; the last stands for all above, which keep all.

    ``having`` is the number of n-grams with each count from 1 on. Where few n-grams make the estimate
    senseless, half a count is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        full = (r + 1) * having[1:] / having[:-1] / r
        floor = (DISCOUNTED + 1) * having[-1] / having[0]
        kept = (full - floor) / (1 - floor)
    return np.concatenate([[0], np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r), [1]])


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``docs`` has doc_id, text and train, which marks the documents to learn from. A text's tokens are its
    words, with A-Z in lower case, and one end; a NULL text has only the end. base_score is the log10
    probability by add-one smoothed counts of single words, score that by this model. Other columns are
    not read.

    Blocks of documents send their n-grams to the shards of the hash range, and shards answer with one
    value for each, in the same order, so that n-grams travel only once.
    """
    packed = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")).mapInArrow(_pack, BLOCKS)
    packed = stored(packed.withColumn("block", F.monotonically_increasing_id()), "tokens")
    # Pairs, which are most of the n-grams, fill half of the hash range.
    n_shards = 1 + 2 * (packed.agg(F.sum("size")).first()[0] or 0) // blocks.SHARD_KEYS
    answers = stored(packed.mapInArrow(_count(n_shards), COUNTS).groupBy("shard").applyInArrow(_merge, ANSWERS), "ngrams")
    tallies = answers.where("tally is not null").select(F.posexplode("tally").alias("i", "n")).groupBy("i").agg(F.sum("n")).orderBy("i")
    discounts = Discounts.of(np.array([n for _, n in tallies.collect()] or [0] * (2 * DISCOUNTED + 4)))
    answers = answers.where("tally is null")
    sums = packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_seen_after(discounts, n_shards), SUMS)
    answers = answers.union(sums.groupBy("shard").applyInArrow(_weights, ANSWERS))
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(discounts), SCORES)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    columns = [column.split() for column in schema.split(", ")]
    values = list(zip(*rows)) or [[]] * len(columns)
    return pa.table({name: pa.array(v, kinds[kind]) for (name, kind), v in zip(columns, values)})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: the hashes of their distinct words, and which of them each token is."""
    waiting, size = [], 0
    for batch in batches:
        for doc_id, train, text in zip(batch["doc_id"].to_pylist(), batch["train"].to_pylist(), texts(batch["text"])):
            waiting.append((doc_id, train, tokens(text)))
            size += len(waiting[-1][2])
            if size >= BLOCK_TOKENS:
                yield from _packed(waiting)
                waiting, size = [], 0
    if waiting:
        yield from _packed(waiting)


def _packed(docs: list[tuple[int, bool, np.ndarray]]) -> list[pa.RecordBatch]:
    doc_ids, train, found = zip(*docs)
    words, at, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    # Common words get small numbers, which take less room.
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(words), np.uint32)
    number[order] = np.arange(len(words), dtype=np.uint32)
    lengths = np.array([len(f) for f in found])
    return _table(BLOCKS, [(doc_ids, train, planes(lengths), pack_keys(words[order]), planes(number[at]), len(at) + len(words))]).to_batches()


class _Block:
    """The tokens of a block's documents one after the other, and its distinct n-grams.

    ``keys`` are in order, words first: the highest bit tells pairs from words. ``word`` and ``pair`` say
    which word and which pair stands at each place; ``firsts`` are the places where pairs begin.
    """

    def __init__(self, row: dict):
        self.block, self.doc_ids = row["block"], row["doc_ids"]
        self.lengths = from_planes(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trained = np.repeat(np.array(row["train"]), self.lengths)
        hashes, at = unpack_keys(row["words"]), from_planes(row["tokens"], np.uint32)
        inside = np.ones(len(at), bool)
        inside[self.starts - 1] = False
        self.firsts = np.flatnonzero(inside)
        words, word = np.unique(ngram_hashes(hashes, 1) >> ONE & EXACT, return_inverse=True)
        pairs = (ngram_hashes(hashes[at], 2) >> ONE | ONE << KIND) & COARSE
        pairs, self.pair = np.unique(pairs[self.firsts], return_inverse=True)
        self.word, self.n_words, self.keys = word[at], len(words), np.concatenate([words, pairs])

    def counts(self) -> np.ndarray:
        """How often the documents to learn from have each n-gram."""
        return np.concatenate([np.bincount(self.word, self.trained, self.n_words),
                               np.bincount(self.pair, self.trained[self.firsts], len(self.keys) - self.n_words)]).astype(np.int64)


def _answered(answers: pa.Table, column: str, dtype: type) -> np.ndarray:
    """The values that shards gave for what a block had sent, in the order of its keys."""
    rows = sorted((shard, data) for shard, data in zip(answers["shard"].to_pylist(), answers[column].to_pylist()) if data is not None)
    return np.concatenate([np.empty(0, dtype), *(from_planes(data, dtype) for _, data in rows)])


def _count(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch.slice(i, 1).to_pylist()[0])
                counts = block.counts()
                yield from _table(COUNTS, [(shard, block.block, pack_keys(block.keys[part]), planes(counts[part]))
                                           for shard, part in blocks.by_shard(block.keys, shards)]).to_batches()

    return count


def _merge(shard: pa.Table) -> pa.Table:
    """For each block, the counts of its n-grams in all blocks, and the tally of the shard.

    One block owns each pair and accounts for it.
    """
    own = sorted(zip(shard["block"].to_pylist(), shard["keys"].to_pylist(), shard["counts"].to_pylist()))
    sent = [unpack_keys(k) for _, k, _ in own]
    keys, counts = blocks.totals(np.concatenate(sent), np.concatenate([from_planes(c, np.int64) for *_, c in own]))
    pair = (keys >> KIND).astype(bool)
    having = [np.bincount(np.minimum(counts[kind], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2] for kind in (~pair, pair)]
    tally = [int(counts[~pair].sum()), int((counts[~pair] > 0).sum()), *having[0].tolist(), *having[1].tolist()]
    free = pair & (counts > 0)
    number = shard["shard"][0].as_py()
    rows = [(-1, number, None, None, None, tally)]
    for (block, *_), wanted in zip(own, sent):
        at, _ = lookup(keys, wanted)
        rows.append((block, number, planes(counts[at]), planes(free[at]), None, None))
        free[at] = False
    return _table(ANSWERS, rows)


def _seen_after(discounts: Discounts, shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each word of a block, the probability that the pairs it owns give and take, added up by first word."""

    def add_up(packed: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in packed.to_pylist():
            block, counts = _Block(row), _answered(answers, "counts", np.int64)
            words, pairs = np.split(counts, [block.n_words])
            place = np.empty(len(pairs), np.int64)
            place[block.pair] = block.firsts
            owned = _answered(answers, "owned", bool)[block.n_words:]
            before, after = block.word[place[owned]], block.word[place[owned] + 1]
            sums = [np.bincount(before, v, block.n_words) for v in (discounts.pair(pairs[owned], words[before]), discounts.word(words[after]))]
            # Only words that were seen can begin a pair that was.
            asked = words > 0
            keys, given, taken = block.keys[:block.n_words][asked], sums[0][asked], sums[1][asked]
            rows += [(shard, block.block, pack_keys(keys[part]), planes(given[part]), planes(taken[part])) for shard, part in blocks.by_shard(keys, shards)]
        return _table(SUMS, rows)

    return add_up


def _weights(shard: pa.Table) -> pa.Table:
    """For each block, the backoff weights of the words it asked for."""
    own = sorted(shard.to_pylist(), key=lambda r: r["block"])
    sent = [unpack_keys(r["keys"]) for r in own]
    keys, given = blocks.totals(np.concatenate(sent), np.concatenate([from_planes(r["given"], np.float64) for r in own]))
    _, taken = blocks.totals(np.concatenate(sent), np.concatenate([from_planes(r["taken"], np.float64) for r in own]))
    weights = (np.maximum(1e-12, 1 - given) / np.maximum(1e-12, 1 - taken)).astype(np.float32)
    return _table(ANSWERS, [(r["block"], r["shard"], None, None, planes(weights[lookup(keys, k)[0]]), None) for r, k in zip(own, sent)])


def _score(discounts: Discounts) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def evaluate(packed: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in packed.to_pylist():
            block = _Block(row)
            words, pairs = np.split(_answered(answers, "counts", np.int64), [block.n_words])
            backoff = np.ones(block.n_words)
            backoff[words > 0] = _answered(answers, "weights", np.float32)
            counts = words[block.word]
            likely = discounts.word(counts)
            # A pair that was seen has its own probability; others back off to the word's.
            seen, before = pairs[block.pair], block.word[block.firsts]
            likely[block.firsts + 1] = np.where(seen > 0, discounts.pair(seen, words[before]), backoff[before] * likely[block.firsts + 1])
            base = np.log10((counts + 1) / (discounts.total + discounts.distinct + 1))
            sums = [np.add.reduceat(v, block.starts).tolist() for v in ((counts > 0).astype(np.int64), base, np.log10(likely))]
            rows += [(doc_id, n, known, discounts.total, by_words, by_pairs)
                     for doc_id, n, known, by_words, by_pairs in zip(block.doc_ids, block.lengths.tolist(), *sums)]
        return _table(SCORES, rows)

    return evaluate
