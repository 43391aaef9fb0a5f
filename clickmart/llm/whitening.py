"""Whitening of embeddings by their principal components.

The covariance is summed in Spark, task by task.  Pivoted Cholesky factors it, and one-sided Jacobi
rotations make the columns of the triangular factor orthogonal: their squared lengths are the eigenvalues and
their directions the components, without forming a product that would lose digits.  Only sums as large as the
vectors are wide reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import small_batches, stored
from clickmart.sources.tables import read_table

ADDED = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
EPS = np.finfo(float).eps


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``: a row-permuted triangle with one column per rank."""
    rest, columns = matrix.astype(float), []
    least = len(matrix) * EPS * max(np.diag(matrix).max(initial=0), 0)
    while len(columns) < len(matrix):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns.

    Each round rotates disjoint pairs of columns until they are orthogonal; the pairs change as in a tournament.
    """
    columns = factor.T.copy()
    size = len(columns) + len(columns) % 2
    order = np.arange(size)
    for _ in range(sweeps if size else 0):
        worst = 0.0
        for _ in range(size - 1):
            pairs = np.stack([order[:size // 2], order[:size // 2 - 1:-1]])
            left, right = pairs[:, (pairs < len(columns)).all(axis=0)]
            a, b = columns[left], columns[right]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            worst = max(worst, np.max(np.abs(ab) / np.sqrt(aa * bb), initial=0))
            turn = np.where(ab == 0, 1, ab)
            zeta = (bb - aa) / (2 * turn)
            tangent = np.where(ab == 0, 0, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[left], columns[right] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 8 * EPS:
            break
    values = np.einsum("ij,ij->i", columns, columns)
    falling = np.argsort(-values, kind="stable")
    return values[falling], (columns[falling] / np.sqrt(values[falling])[:, None]).T


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(fit: DataFrame, moments: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``moments``, a table of numbers for each batch of vectors, over all of ``fit``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(moments(_matrix(batch["_x"])) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": list(total)})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "sums": [_matrix(rows["sums"].combine_chunks()).sum(axis=0)]})

    schema = f"row long, sums array<{kind}>"
    rows = fit.select("_x").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per usable vector and principal component, the strongest ``components`` of them.

    Entries are first rounded down to whole steps of 1/``scale``.  The components are fitted on the distinct
    vectors, so copies carry no weight.  Added columns: ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times ``n`` squared; NULL if it exceeds a long), ``whitened``
    (the vector along the component, at unit variance), ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null or hold a null or non-finite entry are left out, and so are those of another
    length than most (of equally common lengths, the greater counts).  Directions without variance are no
    components: one vector, or copies of one, give no rows, nor does an empty table.  Repeated rows stay.
    Columns that carry an added name are replaced.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    finite = F.forall(vector, lambda c: F.abs(c) < float("inf"))
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ADDED]
    usable = vectors.filter(finite & (F.size(vector) > 0)).select(F.struct(*others).alias("_row"), steps.alias("_x"))
    distinct = stored(usable.select("_x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("_x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = usable.select("_row").withColumns({
        "component": F.lit(0), "n": F.lit(0).cast("long"), "deviation": F.lit(None).cast("long"),
        "whitened": F.lit(0.0), "explained": F.lit(0.0), "identity_error": F.lit(0.0)}).schema
    if lengths is None:
        return spark.createDataFrame([], schema).select("_row.*", *ADDED)
    width, n = lengths["width"], lengths["count"]
    fit = distinct.filter(F.size("_x") == width)
    sums = _summed(fit, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _summed(fit, lambda x: centred(x).T @ centred(x), "double") / n
    values, directions = jacobi(pivoted_cholesky(covariance))
    kept = min(components, int((values > width * EPS * np.trace(covariance)).sum()))
    projection = directions[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance) if kept else values[:0]
    error = 0.0
    if kept:
        spread = _summed(fit, lambda x: (centred(x) @ projection).T @ (centred(x) @ projection), "double") / n
        error = float(np.abs(spread - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not kept:
                continue
            x = _matrix(batch["_x"])
            size = np.square(n * x.astype(float) - sums).sum(axis=1)
            deviation = pa.array(np.square(n * x - sums).sum(axis=1), mask=size > 0.999 * 2.0 ** 63)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch["_row"].take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array((centred(x) @ projection).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))], ["_row", *ADDED])

    return usable.filter(F.size("_x") == width).mapInArrow(project, schema).select("_row.*", *ADDED)


def whitened_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every stored embedding."""
    return whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding")).select("vec_id", *ADDED)
