"""Whitening of embeddings along the principal components of their covariance.

The covariance is summed over the tasks from centred vectors.  Its
eigenvectors are first computed in single precision and then corrected by the
iteration of Ogita and Aishima, which needs only matrix products in a higher
precision and about doubles the right digits each time.  Eigenvalues too close
to be told apart at the present precision form a cluster; their vectors are
turned by the eigenvectors of the small matrix that the cluster spans, after
which the next products part them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize, scratch_path

#: Components returned for every vector.
COMPONENTS = 8
#: Vectors are counted in steps of 1/1024 from -100000/1024.
STEPS, OFFSET = 1024, 100_000
#: Share of the trace under which an eigenvalue is rounding, not spread.
_NO_SPREAD = 1e-13
_LARGEST_LONG = 2.0**63


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """Remove what nearly orthonormal columns lack, to second order."""
    return vectors + vectors @ (np.eye(vectors.shape[1]) - vectors.T @ vectors) / 2


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    exact = matrix.astype(np.longdouble)
    scale = np.abs(exact).max() or np.longdouble(1)
    exact = exact / scale
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors = start.astype(np.longdouble)
    one = np.eye(len(exact), dtype=np.longdouble)
    norm = np.linalg.norm(exact.astype(float), 2)
    for _ in range(rounds):
        excess = one - vectors.T @ vectors
        image = vectors.T @ exact @ vectors
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(excess))
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        excess, image = excess[np.ix_(order, order)], image[np.ix_(order, order)]
        off = (image - np.diag(np.diag(image))).astype(float)
        unsure = 2 * (np.linalg.norm(off, 2) + norm * np.linalg.norm(excess.astype(float), 2))
        # The matrix itself is given in double precision, so smaller gaps mean nothing.
        unsure = max(unsure, 4e-16 * norm)
        clusters = np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > unsure) + 1)
        for cluster in (c for c in clusters if len(c) > 1):
            # Shifted by the cluster's middle, the small matrix shows differences that the whole one rounds away.
            middle = values[cluster].mean()
            span = np.ix_(cluster, cluster)
            inner = image[span] - middle * (one[span] - excess[span])
            _, turn = np.linalg.eigh(((inner + inner.T) / 2 / (np.abs(inner).max() or 1)).astype(float))
            turn = _orthonormal(turn[:, ::-1].astype(np.longdouble))
            vectors[:, cluster] = vectors[:, cluster] @ turn
            for side in (image, excess):
                side[cluster] = turn.T @ side[cluster]
                side[:, cluster] = side[:, cluster] @ turn
                side[cluster] = side[:, cluster].T
        values = np.diag(image) / (1 - np.diag(excess))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (image + values[None, :] * excess) / np.where(apart, gaps, 1), excess / 2)
        vectors = vectors + vectors @ change
        if np.abs(change).max() < 1e-17 * len(values):
            break
    vectors = _orthonormal(vectors)
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt(np.einsum("ij,ij->j", vectors, vectors))[order]
    return (values[order] * scale).astype(float), vectors.astype(float)


def _steps(column: pa.Array, width: int) -> np.ndarray:
    """Stored vectors as a matrix of longs."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(width: int, centre: np.ndarray):
    """Function from vectors to the sums of products of their centred entries, by place in the matrix."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            centred = _steps(batch.column(0), width) - centre
            sums += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(sums.ravel())], ["at", "sum"])

    return add


def _projection(width: int, n: int, sums: list[int], axes: np.ndarray, roots: np.ndarray):
    """Function from vectors to their exact deviation and whitened components."""
    mean = np.array([float(s / n) for s in map(int, sums)])
    whole = np.array([s // n for s in sums], np.int64)
    part = np.array([s % n for s in sums], np.int64)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(1), width)
            rough = ((steps - mean) ** 2).sum(axis=1) * float(n) ** 2
            scaled = n * (steps - whole) - part
            deviation = (scaled * scaled).sum(axis=1)
            white = ((steps - mean) @ axes) / np.where(roots > 0, roots, 1)
            white = pa.array(white.ravel(), mask=np.tile(roots == 0, len(steps)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(deviation, mask=rough >= 0.999 * _LARGEST_LONG),
                    pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32) * len(roots), white),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return project


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten all ``vectors`` (``vec_id``, ``embedding``) along their first principal components.

    An entry c counts as floor(1024 * c) + 100000.  Returns for every vector
    and component (from 1, by falling eigenvalue) ``vec_id``, ``component``,
    ``n`` (vectors), ``deviation`` (sum of squares of n * entry - sum of
    entries, exact; null beyond 64 bits), ``whitened`` (the centred vector on
    the component, in standard deviations), ``explained`` (share of the total
    variance) and ``identity_error`` (largest distance between the covariance
    of the whitened values, measured on all rows, and the identity).

    Vectors that are null, empty, or hold null, non-finite or (beyond 2**62
    steps) uncountable entries are left out, and so are those with another
    length than most (the greater length if equally many).  Where vectors have fewer than
    ``components`` entries there are as many components.  A component along
    which the vectors do not differ has ``whitened`` null; ``explained`` is 0
    if none differ.  Repeated rows count each time, other columns are not
    looked at, and an empty table gives an empty result.  Only sums by
    dimension pass through the driver.
    """
    spark = vectors.sparkSession
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    # A null or NaN entry makes the comparison null or false.
    countable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < 2.0**62, F.lit(False)))
    kept = materialize(
        vectors.where(countable & (F.size("embedding") > 0)).select(
            "vec_id", F.transform(steps, lambda x: x + OFFSET).alias("steps"), F.size("embedding").alias("width")
        ),
        scratch_path(spark, "vectors"),
    )
    widths = kept.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], out)
    width, n = widths["width"], widths["count"]
    kept = kept.where(F.col("width") == width)
    by_place = kept.select(F.posexplode("steps").alias("at", "x")).groupBy("at")
    sums = {r["at"]: int(r["sum"]) for r in by_place.agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).collect()}
    sums = [sums[k] for k in range(width)]

    centre = np.array([s / n for s in sums])
    products = kept.select("steps").mapInArrow(_moments(width, centre), "at long, sum double")
    products = products.groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").toPandas()["sum"].to_numpy()
    covariance = products.reshape(width, width) / n
    values, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    values, axes = values[:components], axes[:, :components]
    roots = np.sqrt(np.where(values > _NO_SPREAD * total, values, 0))

    white = materialize(
        kept.select("vec_id", "steps").mapInArrow(
            _projection(width, n, sums, axes, roots), "vec_id long, deviation long, whitened array<double>"
        ),
        scratch_path(spark, "whitened"),
    )
    spread = [k for k in range(len(roots)) if roots[k]]
    pairs = [(a, b) for a in spread for b in spread if a <= b]
    error = None
    if pairs:
        value = F.col("whitened")
        found = white.agg(*(F.covar_pop(value[a], value[b]) for a, b in pairs)).first()
        error = max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs, strict=True))
    explained = [float(v) / total if r else 0.0 for v, r in zip(values, roots, strict=True)]
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(e) for e in explained))[F.col("k")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
