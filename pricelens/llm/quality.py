"""A document quality score from gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import texts

STATISTICS = ["log_words", "word_length", "letters", "capitals", "digits", "symbols", "distinct_words",
              "commonest_word", "repeated_lines", "short_words", "words_per_line", "sentence_ends"]
CAPITALS, SMALL, DIGITS, SPACES = (bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b" \t\n\r\v\f")


def statistics(text: bytes | None) -> list[float]:
    """The values of STATISTICS for a whole text; all 0 without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    without = lambda drop: size - len(text.translate(None, drop))
    capitals, small, digits, spaces = map(without, (CAPITALS, SMALL, DIGITS, SPACES))
    foreign = size - len(text.decode("utf-8", "replace").encode("ascii", "ignore"))
    solid = size - spaces
    seen = Counter(words)
    lines = text.split(b"\n")
    return [float(np.log1p(n)), solid / n, (capitals + small + foreign) / solid, capitals / solid, digits / solid,
            (solid - capitals - small - digits - foreign) / solid, len(seen) / n, max(seen.values()) / n,
            1 - len(set(lines)) / len(lines), sum(len(w) < 4 for w in words) / n, n / len(lines),
            (text.count(b".") + text.count(b"!") + text.count(b"?")) / n]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([statistics(t) for t in texts(batch["text"])], pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, stats array<double>")


class FlatTrees:
    """Boosted trees as arrays, so that all rows of a batch go down a tree together."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]], weights: list[float], prior: float = 0.0):
        """Each node is (feature, threshold, left, right, value); a leaf has feature -1."""
        self.trees = [tuple(map(np.array, zip(*t))) for t in trees]
        self.weights, self.prior = weights, prior

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        total = np.full(len(rows), self.prior)
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), np.int64)
            while (going := np.flatnonzero(feature[at] >= 0)).size:
                node = at[going]
                at[going] = np.where(rows[going, feature[node]] <= threshold[node], left[node], right[node])
            total += weight * value[at]
        return 1 / (1 + np.exp(-2 * total))


def fit(stats: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 20, depth: int = 4) -> FlatTrees:
    """Boost trees on the labelled documents of ``stats`` (doc_id, stats); ``labels`` has doc_id and quality.

    About ``most_rows`` of them are used, chosen by a hash of doc_id. Without both labels, every score is
    the share of label 1, or a half if there are none.
    """
    known = (stats.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id"))
    count, ones = known.agg(F.count("*"), F.sum("label")).first()
    if not count or ones in (0, count):
        share = min(max((ones or 0) / count if count else 0.5, 1e-6), 1 - 1e-6)
        return FlatTrees([], [], float(np.log(share / (1 - share)) / 2))
    part = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * most_rows / count) + 1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=1, cacheNodeIds=False).fit(
        part.select("label", array_to_vector("stats").alias("features")))
    return FlatTrees([flat(t.toDebugString) for t in model.trees], model.treeWeights)


def flat(printed: str) -> list[tuple[int, float, int, int, float]]:
    """The nodes of a tree from its printed form, in which a split's two branches follow it in turn."""
    lines = [line.strip() for line in printed.splitlines()[1:] if line.strip()]
    nodes: list = []

    def read(at: int) -> int:
        own = len(nodes)
        nodes.append(None)
        if lines[at].startswith("Predict"):
            nodes[own] = (-1, 0.0, -1, -1, float(lines[at].split()[1]))
            return at + 1
        _, _, feature, _, threshold = lines[at].strip("()").replace("(", "").split()
        left = len(nodes)
        at = read(at + 1)
        right = len(nodes)
        at = read(at + 1)
        nodes[own] = (int(feature), float(threshold), left, right, 0.0)
        return at

    read(0)
    return nodes


def score(stats: DataFrame, model: FlatTrees) -> DataFrame:
    """(doc_id, score) for every row of ``stats``: between 0 and 1, higher where label 1 is likelier."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch["stats"].values).reshape(len(batch), -1) if len(batch) else np.empty((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows), pa.float64())], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(rate, "doc_id long, score double")
