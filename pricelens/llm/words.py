"""Words and n-gram hashes of texts, for the operators that work on arrays.

A word is a maximal run of bytes other than space and the control characters 9 to 13,
which is how ``bytes.split`` cuts. ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
#: The first 48 bits of a hash: enough, and shorter to send, where a rare false match only costs a second look.
COARSE = np.uint64(0xFFFFFFFFFFFF0000)


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for every ``n`` consecutive words, in text order."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out ^= hashes[i:i + count]
        out *= MIX
        out ^= out >> HALF
    return out


def shingles(words: list[bytes], n: int = 5) -> np.ndarray:
    """Hashes of the ``n``-word shingles; fewer words make one shingle, no words none."""
    return ngram_hashes(word_hashes(words), min(n, len(words))) if words else np.empty(0, np.uint64)
