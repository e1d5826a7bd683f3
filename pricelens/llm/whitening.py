"""Whitening embeddings with the leading eigenvectors of their covariance.

The covariance matrix is never built. It is applied to a few directions at a time by a pass over the
vectors, which Spark splits and sums. A Jacobi-Davidson search needs only these products: it keeps a small
basis, takes the best approximations in it, and extends it by corrections that MINRES finds from a few
more products. Pairs are locked once their residuals are down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.llm.topk_search import quantized

Product = Callable[[np.ndarray], np.ndarray]
EPS = float(np.finfo(float).eps)
#: Pairs corrected at a time, MINRES steps for each, and the widest basis before it is cut to its best directions.
PAIRS, STEPS, WIDEST = 16, 4, 96
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """What was fitted: the number of distinct vectors, their sums by dimension, and the components."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): floor(scale * x) for every component, all vectors of one length.

    Vectors that are NULL or hold NULL, NaN or infinity are left out; shorter ones go on with zeros.
    """
    rows = stored(quantized(vectors, scale), "vectors")
    shortest, longest = rows.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if shortest == longest:
        return rows
    return rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("v"))))


def fit(rows: DataFrame, components: int = 4) -> Whitening:
    """Mean and leading components of the distinct vectors of ``rows`` (vec_id, v).

    Directions without variance are no components, so equal vectors, or none, give an empty result.
    """
    blocks = stored(rows.select("v").distinct().mapInArrow(_packed, "kind string, width int, x binary"), "blocks")
    counted = _summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if len(counted) < 2:
        return Whitening(int(counted[-1]) if len(counted) else 0, [], np.empty(0), np.empty((0, 0)), 0.0, 0.0)
    *sums, n = map(int, counted)
    mean = np.array([s / n for s in sums])
    trace = float(_summed(blocks, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n

    def covariance(directions: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()
        return _summed(blocks, product).reshape(directions.shape) / n

    if trace == 0:
        return Whitening(n, sums, np.empty(0), np.empty((len(sums), 0)), 0.0, 0.0)
    values, directions = leading_eigenpairs(covariance, len(sums), components)
    real = values > len(sums) * EPS * trace
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, values, directions, trace, error)


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector of ``rows`` (vec_id, v) and component, numbered from 1.

    ``deviation`` is the exact sum over dimensions of (n * x - sum)^2; ``whitened`` the centred vector's
    projection on the component over its standard deviation; ``explained`` the component's share of all variance.
    """
    found = len(model.values)
    mean = np.array([s / model.n for s in model.sums])
    scaled = model.directions / np.sqrt(model.values)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not found or not len(batch):
                continue
            x = _matrix(batch["v"])
            columns = [pa.array(np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), found), pa.int64(), from_pandas=True),
                       pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                       pa.array(np.full(len(x) * found, model.n)),
                       pa.array([d for v in _deviations(x, model) for d in [Decimal(v)] * found], pa.decimal128(38, 0)),
                       pa.array(((x - mean) @ scaled).ravel()),
                       pa.array(np.tile(model.values / model.trace, len(x))),
                       pa.array(np.full(len(x) * found, model.identity_error))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, RESULT)


def leading_eigenpairs(multiply: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues, falling, and unit eigenvectors of the symmetric matrix that ``multiply`` applies."""
    wanted = min(wanted, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = _new_directions(np.random.default_rng(0).normal(size=(size, PAIRS)), locked)
    image, before = multiply(basis), np.inf
    while len(values) < wanted:
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image - basis * theta
        errors = np.linalg.norm(residuals, axis=0)
        scale = max(theta[0], values.max(initial=0))
        # Below the second limit, a residual that no longer falls consists of the products' own rounding errors.
        precise = (errors[0] <= size * EPS * scale) or (errors[0] <= 1e-11 * scale and errors[0] > before / 2)
        more = np.empty((size, 0))
        if not precise:
            before = errors[0]
            if basis.shape[1] > WIDEST:
                basis, image = basis[:, :2 * PAIRS], image[:, :2 * PAIRS]
            steps = corrections(multiply, locked, basis[:, :PAIRS], theta[:PAIRS], residuals[:, :PAIRS])
            more = _new_directions(steps, np.hstack([locked, basis]))
        if more.shape[1]:
            basis, image = np.hstack([basis, more]), np.hstack([image, multiply(more)])
        else:
            locked, values = np.hstack([locked, basis[:, :1]]), np.append(values, theta[0])
            basis, image, before = basis[:, 1:], image[:, 1:], np.inf
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def corrections(multiply: Product, locked: np.ndarray, ritz: np.ndarray, theta: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """For each approximate pair, the step t orthogonal to it and to ``locked`` that solves (A - theta) t = -residual there.

    MINRES: the residual is made smallest over the Krylov space of the projected matrix. All pairs share each pass.
    """
    count = len(theta)
    known = [np.hstack([locked, ritz[:, [i]]]) for i in range(count)]
    outside = lambda i, v: v - known[i] @ (known[i].T @ v)
    right = [outside(i, -residuals[:, i]) for i in range(count)]
    krylov = [[r / max(np.linalg.norm(r), np.finfo(float).tiny)] for r in right]
    images: list[list[np.ndarray]] = [[] for _ in range(count)]
    for _ in range(STEPS):
        products = multiply(np.column_stack([k[-1] for k in krylov]))
        for i in range(count):
            if len(images[i]) < len(krylov[i]):
                images[i].append(outside(i, products[:, i] - theta[i] * krylov[i][-1]))
                span = np.column_stack(krylov[i])
                following = _new_directions(images[i][-1][:, None], np.hstack([known[i], span]))
                krylov[i] += [following[:, 0]] if following.shape[1] else []
    return np.column_stack([np.column_stack(krylov[i][:len(images[i])]) @ np.linalg.lstsq(np.column_stack(images[i]), right[i], rcond=None)[0]
                            for i in range(count)])


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal ``basis``."""
    start = basis.shape[1]
    for v in vectors.T:
        length = np.linalg.norm(v)
        for _ in range(3):
            v = v - basis @ (basis.T @ v)
        if np.linalg.norm(v) > 1e-12 * length and basis.shape[1] < len(v):
            v = v / np.linalg.norm(v)
            v = v - basis @ (basis.T @ v)
            basis = np.hstack([basis, (v / np.linalg.norm(v))[:, None]])
    return basis[:, start:]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one matrix of the shortest whole numbers that hold them."""
    for batch in batches:
        if len(batch) and len(x := _matrix(batch["v"]).T):
            kind = np.result_type(np.min_scalar_type(min(x.min(), -1)), np.min_scalar_type(min(-x.max(), -1))).str
            yield pa.RecordBatch.from_pydict({"kind": [kind], "width": pa.array([len(x)], pa.int32()), "x": [x.T.astype(kind).tobytes()]})


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the numbers that ``part`` finds for one."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.to_pylist():
                x = np.frombuffer(block["x"], block["kind"]).reshape(-1, block["width"])
                total = total + part(x.astype(np.int64))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "value": total})

    sums = blocks.mapInArrow(add, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(sums)])


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """Exact sums of squares, in Python's whole numbers where 64 bits might not hold them."""
    largest = model.n * float(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if largest ** 2 * x.shape[1] < 2 ** 62 else object
    return ((x.astype(kind) * model.n - np.array(model.sums, kind)) ** 2).sum(axis=1).tolist()
