"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a binary classifier over hashed byte trigrams tells the
languages with a 1 from those with a 0. A text gets the language whose codeword its predicted bits fit
best, each bit weighted by how sure its classifier is.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import texts

BUCKET_BITS = 14
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: A-Z in lower case; every other ASCII character that isn't a letter becomes a space.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() and c > 96 else c + 32 if chr(c).isalpha() else 32 for c in range(256))


def trigrams(text: bytes) -> np.ndarray:
    """Hash buckets of the byte trigrams of the words in ``text``."""
    data = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8)
    spaces = data == 32
    data = data[~(spaces & np.append(False, spaces[:-1]))].astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous) of a whole text; the score is the share of the best codeword."""
        if not text or not self.languages or not LETTER.search(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0, False
        found = np.bincount(trigrams(text), minlength=1 << BUCKET_BITS).astype(np.float32)
        # As if the text had 5 trigrams at most: neighbouring ones aren't independent.
        margins = (found @ self.weights) / max(1.0, found.sum() / 5)
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        return self.languages[int(losses.argmin())], float(shares.max()), bool(shares.max() < 0.6)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each language, far from all others.

    Up to five languages get every way to split them in two; more get the best of many random codes.
    """
    if languages <= 5:
        splits = [s for s in itertools.product((-1, 1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,) * languages]).T
    bits = int(np.ceil(10 * np.log2(languages)))
    draw = np.random.default_rng(seed)
    codes = [draw.choice([-1, 1], (languages, bits)) for _ in range(200)]
    apart = [bits - (c @ c.T - 2 * bits * np.eye(languages)).max() for c in codes]
    splits = codes[int(np.argmax(apart))]
    return splits[:, np.abs(splits.sum(axis=0)) < languages]


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` (text, lang) with both; nothing else is read.

    The counts are added up by Spark. The driver gets one number for each language and trigram bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"])):
                seen[lang] += np.bincount(trigrams(text), minlength=1 << BUCKET_BITS)
        for lang, counts in seen.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets)), pa.array(buckets, pa.int32()), pa.array(counts[buckets])],
                                             ["lang", "bucket", "n"])

    rows = (docs.where("text is not null and lang is not null").select("lang", "text")
            .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.ones((len(languages), 1 << BUCKET_BITS))
    at = {lang: i for i, lang in enumerate(languages)}
    counts[[at[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.ones((0, 1))
    ones, zeros = codes > 0, codes < 0
    part = lambda side: (side.T @ shares + 1e-9) / np.maximum(1, side.sum(axis=0))[:, None]
    return LanguageModel(languages, codes, np.log(part(ones) / part(zeros)).T.astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every document, from the whole text alone.

    NULL texts and texts without a letter are ``und`` with score 0. Other columns are not read.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in texts(batch["text"])]
            langs, scores, ambiguous = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double, ambiguous boolean")


def recognised(model: LanguageModel) -> Callable[[str], Column]:
    """A condition on a text column: the text has a language, and it isn't ambiguous."""

    @F.pandas_udf("boolean")
    def check(column: pd.Series) -> pd.Series:
        found = [model.predict(None if text is None else text.encode()) for text in column]
        return pd.Series([lang != UNKNOWN and not ambiguous for lang, _, ambiguous in found], dtype=bool)

    return check


def remainder(doc_id: str, divisor: int) -> Column:
    """A fixed fold for each document: crc32 of the id's digits, modulo ``divisor``."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor
