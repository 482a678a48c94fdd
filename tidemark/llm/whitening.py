"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components are found by subspace iteration. A pass over the vectors multiplies a thin
block of directions with the covariance matrix, which is never built. A Chebyshev recurrence
of such passes damps the part of the spectrum below the block; then the block is made
orthonormal and rotated to its best approximations (Rayleigh-Ritz). This repeats until the
residuals certify the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

SHIFT = 100_000
_DIRECTIONS_BESIDE = 24  # directions in a block beside the wanted ones, which speed it up
_DEGREE = 8
_FAN_IN = 256


def whole_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id, x``: the vectors as whole numbers ``floor(scale * entry)``, 64 bits each.

    Rows with a null vector or a null or non-finite entry are left out, and so are vectors of
    another length than most have (of equally many, the longest).
    """
    present = embeddings.select("vec_id", F.col(column).cast("array<double>").alias("v")).filter(
        "size(v) > 0 and forall(v, e -> e is not null and not isnan(e) and abs(e) < double('inf'))")
    most = present.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.floor(scale * batch["v"].flatten().to_numpy()).astype(np.int64)
            rows = entries.reshape(len(batch["v"]), -1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([row.tobytes() for row in rows], pa.binary())], names=["vec_id", "x"])

    return present.filter(F.size("v") == (most.size if most else 0)).selectExpr(
        "cast(vec_id as long) vec_id", "v").mapInArrow(whole, "vec_id long, x binary")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["x"].to_pylist()), np.int64).reshape(len(batch["x"]), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """The sum of ``part`` over all batches of vectors, each a matrix with a row per vector.

    Every task adds up its own batches. Many tasks' sums are added up in tasks again, so that
    the driver gets a bounded number.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch["x"]):
                more = part(_matrix(batch))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.frombuffer(t, kind) for batch in batches for t in batch["total"].to_pylist()]
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array([sum(totals).tobytes()], pa.binary())], names=["total"])

    totals = vectors.select("x").mapInArrow(own, "total binary")
    if vectors.rdd.getNumPartitions() > _FAN_IN:
        totals = totals.repartition(_FAN_IN).mapInArrow(added, "total binary")
    found = [np.frombuffer(row.total, kind) for row in totals.collect()]
    return sum(found) if found else None


@dataclass
class Components:
    """Unit ``directions`` (one per column), their ``variances``, and the moments they rest on."""

    count: int
    sums: list[int]
    trace: float
    directions: np.ndarray
    variances: np.ndarray
    identity_error: float


def principal_components(vectors: DataFrame, wanted: int = 8, tolerance: float = 1e-12,
                         most_passes: int = 2000) -> Components | None:
    """The ``wanted`` leading components of ``vec_id, x``, fewer if the vectors span fewer.

    A component is certified when the covariance matrix moves it off its line by at most
    ``tolerance`` of the largest variance. Raises ``RuntimeError`` if that takes over
    ``most_passes``. None for an empty table.
    """
    moments = summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), np.int64)
    if moments is None:
        return None
    count, size = int(moments[0]), len(moments) // 2
    sums, squares = moments[1:size + 1].tolist(), moments[size + 1:].tolist()
    trace = sum(count * q - s * s for s, q in zip(sums, squares)) / count**2
    mean = np.array(sums) / count
    passes = 0

    def times_covariance(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        if (passes := passes + 1) > most_passes:
            raise RuntimeError(f"the components were not certified in {most_passes} passes")

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(vectors, part, np.float64).reshape(block.shape) / count

    width = min(size, wanted + _DIRECTIONS_BESIDE)
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    image = times_covariance(block)
    while True:
        projected = block.T @ image
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if residuals.max() <= tolerance * max(values[0], 0):
            break
        half = values[-1] / 2
        if half <= tolerance * values[0]:  # the block holds all that varies
            block = np.linalg.qr(image)[0]
        else:
            # T_n of the covariance matrix, with 0 to the block's smallest variance as -1 to 1.
            before, now = block, image / half - block
            for _ in range(_DEGREE - 1):
                before, now = now, 2 * (times_covariance(now) / half - now) - before
            block = np.linalg.qr(now)[0]
        image = times_covariance(block)

    kept = int((values[:wanted] > 1e-9 * values[0]).sum()) if values[0] > 0 else 0
    block, values = block[:, :kept], values[:kept]
    spread = np.sqrt(values)
    seen = block.T @ image[:, :kept] / np.outer(spread, spread) - np.eye(kept)
    return Components(count, sums, trace, block, values, float(np.abs(seen).max(initial=0)))


def whiten(embeddings: DataFrame, column: str = "embedding", wanted: int = 8, scale: int = 1024) -> DataFrame:
    """The whitened coordinates of every usable vector, one row per vector and component.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``: the
    component's number from 1 by falling variance, the number of vectors, the exact sum over
    dimensions of ``(n * x - sum)^2``, the coordinate with unit variance, the component's share
    of the total variance, and how far the covariance of the coordinates is from the identity.
    Vectors are rounded down to ``1 / scale`` and shifted by a constant. :func:`whole_vectors`
    says which are left out; repeated rows count as often as they occur. Directions in which
    nothing varies are no components, so equal vectors or an empty table give no rows.
    """
    shared_root(embeddings.sparkSession)
    vectors = whole_vectors(embeddings, column, scale).checkpoint()
    found = principal_components(vectors, wanted)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if found is None or not len(found.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    n, k = found.count, len(found.variances)
    # n * x - sum is n * (x - whole) - rest, with a small rest; so the sums below stay exact.
    whole, rest = (np.array(part, np.int64) for part in zip(*(divmod(s, n) for s in found.sums)))
    mean, axes = np.array(found.sums) / n, found.directions / np.sqrt(found.variances)
    rest_squares = sum(r * r for r in rest.tolist())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch["x"]):
                continue
            x = _matrix(batch)
            near = x - whole
            deviation = [Decimal(n * n * a - 2 * n * b + rest_squares) for a, b in zip(
                (near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist())]
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)),
                 pa.array(((x - mean) @ axes).ravel()),
                 pa.array(np.tile(found.variances / found.trace, len(x))),
                 pa.array(np.full(len(rows), found.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
