"""Looking up corpus-wide facts about n-grams without a row for every n-gram.

Documents are dealt to blocks of bounded size. Every task packs the n-gram hashes of a block into
sorted arrays, one per shard of the hash range. A shard sees each n-gram at most a few times per
block, however often the texts repeat it, so common n-grams can't overload it. What a shard finds
out goes back to the blocks, where it meets the texts again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import texts

BLOCK_BYTES = 8 << 20
SHARD_KEYS = 2_000_000
PENDING_KEYS = 4_000_000

PACKED = "shard int, block int, keys binary, counts binary"


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first bytes first, so that equal high bytes compress."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the differences between neighbours."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The slices of sorted ``keys`` that belong to each shard of the hash range."""
    starts = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    for i in range(shards):
        if cuts[i] < cuts[i + 1]:
            yield i, slice(cuts[i], cuts[i + 1])


def sizes(docs: DataFrame, block_bytes: int = BLOCK_BYTES, keys_per_byte: float = 0.2) -> tuple[int, int]:
    """How many blocks and shards the texts of ``docs`` need."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // block_bytes, 1 + int(total * keys_per_byte) // SHARD_KEYS


def with_hash_block(docs: DataFrame, blocks: int) -> DataFrame:
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))


def gathered(docs: DataFrame) -> DataFrame:
    """``docs`` with each block's documents together, so that a block is packed once and not by every task that has some of it."""
    return docs.repartition("block").sortWithinPartitions("block")


def packed_ngrams(docs: DataFrame, features: Callable[[int, bytes], tuple[np.ndarray, np.ndarray | int]],
                  shards: int) -> DataFrame:
    """(shard, block, keys, counts): the hashes that ``features(doc_id, text)`` finds, added up by block.

    ``docs`` has doc_id, text and block, and is ``gathered``. ``features`` returns hashes and a count for each, or one for all.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, list] = defaultdict(list)
        waiting = 0
        for batch in batches:
            for block, doc_id, text in zip(batch["block"].to_pylist(), batch["doc_id"].to_pylist(), texts(batch["text"])):
                keys, counts = features(doc_id, text or b"")
                if len(keys):
                    pending[block].append((keys, np.broadcast_to(np.asarray(counts, np.int64), len(keys))))
                    waiting += len(keys)
                if waiting >= PENDING_KEYS:
                    yield from flush(pending)
                    waiting = 0
        yield from flush(pending)

    def flush(pending: dict[int, list]) -> Iterator[pa.RecordBatch]:
        while pending:
            block, found = pending.popitem()
            keys, counts = totals(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))
            rows = [(i, block, pack_keys(keys[part]), planes(counts[part])) for i, part in by_shard(keys, shards)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                ["shard", "block", "keys", "counts"])

    return docs.select("doc_id", "text", "block").mapInArrow(pack, PACKED)


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(counts[order], first)


def lookup(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would stand in ``sorted_keys``, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted
