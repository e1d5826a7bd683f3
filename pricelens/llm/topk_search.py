"""Exact search for the vectors with the highest integer inner products.

Vectors are stored by dimension. A search adds up scores one block of dimensions at a time and keeps
only candidates whose score so far, plus the most that the remaining dimensions can add, still reaches
the query's current k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 16
QUERIES, CANDIDATES = 2048, 4096


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v): floor(scale * x) for every component. Vectors that are NULL or hold NULL, NaN or infinity are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ties to the smaller vec_id.

    Both tables hold (vec_id, v) with whole numbers. A query is no candidate of its own. Where lengths
    differ, the shorter vector counts as if it went on with zeros. Queries meet candidates in blocks of
    bounded size.
    """
    query_blocks = 1 + queries.count() // QUERIES
    chunks = 1 + candidates.count() // CANDIDATES
    asked = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    stored = (candidates.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    best = (asked.groupBy("part", "chunk").cogroup(stored.groupBy("part", "chunk"))
            .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        stored = stored.sort_by("vec_id")
        width = max([0, *(len(v) for t in (asked, stored) for v in t["v"])])
        q, c = _matrix(asked, width), _matrix(stored, width)
        ids = stored["vec_id"].to_numpy()
        found = branch_and_bound(asked["vec_id"].to_numpy(), q, ids, c, k) if len(q) and len(c) else []
        return pa.table({"query_id": pa.array(np.concatenate([np.full(len(i), query) for query, i, _ in found] or [[]]), pa.int64()),
                         "vec_id": pa.array(np.concatenate([ids[i] for _, i, _ in found] or [[]]), pa.int64()),
                         "score": pa.array(np.concatenate([s for *_, s in found] or [[]]), pa.int64())})

    return search


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Whole numbers as floats where those are exact, else as 64-bit integers."""
    out = np.zeros((len(rows), width), np.int64)
    for i, v in enumerate(rows["v"]):
        out[i, :len(v)] = np.asarray(v.values)
    return out


def branch_and_bound(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                     k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, scores) of the ``k`` best candidates; ``ids`` are in ascending order."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    spread = np.argsort(-(candidates.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    queries, columns = queries[:, spread].astype(kind), np.ascontiguousarray(candidates[:, spread].astype(kind).T)
    blocks = [slice(i, i + DIMENSIONS) for i in range(0, queries.shape[1], DIMENSIONS)] or [slice(0, 0)]
    # The most that dimensions from each block on can add is the product of both lengths there.
    rest = lambda m: [np.sqrt((m[b.start:].astype(np.float64) ** 2).sum(axis=0)) for b in blocks] + [np.zeros(m.shape[1])]
    left, right = rest(queries.T), rest(columns)
    first = queries[:, blocks[0]] @ columns[blocks[0]]
    found = []
    for i, query in enumerate(queries):
        scores, alive = first[i], np.flatnonzero(ids != query_ids[i])
        scores = scores[alive]
        if len(alive) > k:
            likely = alive[np.argpartition(-scores, k - 1)[:k]]
            enough = (query @ columns[:, likely]).min()
        else:
            enough = -np.inf
        for n, block in enumerate(blocks[1:], 1):
            near = np.flatnonzero(scores + left[n][i] * right[n][alive] * (1 + 1e-9) >= enough)
            alive = alive[near]
            scores = scores[near] + query[block] @ columns[block, alive]
        best = np.lexsort((alive, -scores))[:k]
        found.append((int(query_ids[i]), alive[best], scores[best].astype(np.int64)))
    return found
