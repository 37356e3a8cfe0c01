"""Whitening of embeddings along their leading principal components.

The components are found by subspace iteration with a Chebyshev filter.  A small basis is multiplied
with the covariance in passes over the vectors; a polynomial of these products damps all directions
that are not wanted.  The basis is then made orthonormal and turned to its best approximations of
eigenvectors, until what each of them leaves over proves it to be one.  The covariance itself is never
formed, so a pass costs a few products a vector and returns as many numbers as the basis has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.sources.workspace import saved_table

#: Vectors that lie together in one row of the table that all passes read.
BLOCK_ROWS = 4096
#: Columns of the basis beyond those wanted; they speed up the filter.
SPARE = 28


def whole_numbers(embedding: Column, scale: float) -> Column:
    """``floor(scale * c)`` of each entry, or NULL for a vector that is NULL or holds a NULL or non-finite entry.

    Values beyond the range of a bigint become its ends.
    """
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(~F.exists(embedding, odd), F.transform(embedding, lambda c: F.floor(F.lit(scale) * c.cast("double"))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole numbers as binary matrices, with the sums of their upper and lower halves."""
    for batch in batches:
        lists = batch.column(0)
        x = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
        for at in range(0, len(x), BLOCK_ROWS):
            part = x[at : at + BLOCK_ROWS]
            yield pa.RecordBatch.from_pydict({"n": [len(part)], "x": [part.tobytes()], "high": [(part >> 32).sum(axis=0)], "low": [(part & 0xFFFFFFFF).sum(axis=0)]},
                                             pa.schema({"n": pa.int64(), "x": pa.binary(), "high": pa.list_(pa.int64()), "low": pa.list_(pa.int64())}))


def exact_sums(blocks: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension, without rounding."""
    both = blocks.select(F.posexplode(F.arrays_zip("high", "low")).alias("dim", "s"))
    total = F.sum(F.col("s.high").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("s.low").cast("decimal(20,0)"))
    found = {r.dim: int(r.total) for r in both.groupBy("dim").agg(total.alias("total")).collect()}
    return blocks.agg(F.sum("n")).first()[0] or 0, [found.get(i, 0) for i in range(width)]


def covariance_product(blocks: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of all vectors times ``basis``, and its trace, in one pass."""
    width, columns = basis.shape

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, columns + 1))
        for batch in batches:
            for raw in batch["x"]:
                centred = np.frombuffer(raw, np.int64).reshape(-1, width) - mean
                total[:, :columns] += centred.T @ (centred @ basis)
                total[:, columns] += np.einsum("nd,nd->d", centred, centred)
        yield pd.DataFrame(total, columns=names).assign(dim=np.arange(width))

    names = [f"c{i}" for i in range(columns + 1)]
    parts = blocks.select("x").mapInPandas(multiply, ", ".join(f"{c} double" for c in names) + ", dim int")
    rows = parts.groupBy("dim").agg(*[F.sum(c) for c in names]).collect()
    found = np.array([r[1:] for r in sorted(rows)]).reshape(width, columns + 1) / n
    return found[:, :columns], float(found[:, columns].sum())


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a matrix from the left with a symmetric matrix without negative
    eigenvalues.  A vector counts as found when its residual is within ``tolerance`` of the largest
    eigenvalue, or when rounding keeps a residual that is nearly as small from falling further.  A basis of full width gives all
    eigenvectors at once.
    """
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, count + SPARE))))[0]
    best, stalled = np.inf, 0
    while True:
        image = product(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:count].max(initial=0)
        stalled = 0 if residual < best / 2 else stalled + 1
        best = min(best, residual)
        if len(values) == width or residual <= tolerance * values[0] or (stalled > 2 and best <= 1e3 * tolerance * values[0]):
            return values[:count], basis[:, :count]
        # The filter is small on [0, 2 * half] and grows fast beyond.  Its degree is bounded, so that
        # the largest eigenvalue doesn't drown the last one wanted.
        half = max(values[-1], 1e-14 * values[0]) / 2
        growth = np.arccosh(np.maximum(values[[0, count - 1]] / half - 1, 1))
        degree = int(np.clip(18 / max(growth[0] - growth[1], 1e-9), 2, 10))
        before, basis = basis, image / half - basis
        for _ in range(degree - 1):
            before, basis = basis, 2 * (product(basis) / half - basis) - before
        basis = np.linalg.qr(basis / np.linalg.norm(basis, axis=0))[0]


def whiten(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = 4, scale: float = 256.0) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    Entries become whole numbers x, ``floor(scale * c)``.  Mean and covariance are those of the ``n``
    distinct vectors, so copies don't pull the components towards them.  ``whitened`` is the centred vector
    along the component, divided by the component's standard deviation; ``explained`` is the component's
    share of all variance.  ``deviation`` is the sum over dimensions of (n * x - their sum)^2, exact, and
    NULL where it exceeds a bigint.  ``identity_error`` tells how far the covariance of the whitened distinct
    vectors is from the identity at most.

    Vectors that are NULL or hold a NULL or non-finite entry are left out.  Entries that a vector
    lacks against the longest one count as 0.  Repeated rows and keys and NULL keys give rows like
    any others.  Directions without variance are no components, so equal vectors or an empty table
    give no rows.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), whole_numbers(F.col(f"`{embedding}`"), scale).alias("x")).filter("x is not null")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))))
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    name = lambda df: df.withColumnRenamed("key", key)
    if not width:
        return name(vectors.sparkSession.createDataFrame([], schema))
    blocks = saved_table(rows.select("x").distinct().mapInArrow(_blocks, "n bigint, x binary, high array<bigint>, low array<bigint>"), "blocks")
    n, sums = exact_sums(blocks, width)
    mean = np.array([s / n for s in sums])  # of whole numbers, so rounded once
    values, basis = leading_eigenvectors(lambda q: covariance_product(blocks, n, mean, q)[0], width, min(components, width))
    real = values > 1e-12 * max(values[0], 1e-300)
    values, basis = values[real], basis[:, real]
    if not len(values):
        return name(vectors.sparkSession.createDataFrame([], schema))
    basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(len(values))]) / np.sqrt(values)
    image, trace = covariance_product(blocks, n, mean, basis)
    error = float(np.abs(basis.T @ image - np.eye(len(values))).max())
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"]) if len(batch) else np.zeros((0, width), np.int64)
            centred = x - mean
            # Products of whole numbers are right modulo 2^64, so right wherever the sum fits.
            off = x * np.int64(n) - wrapped
            fits = n * n * np.einsum("nd,nd->n", centred, centred) < 2.0**63
            deviation = pd.array(np.einsum("nd,nd->n", off, off), "Int64")
            deviation[~fits] = pd.NA
            many = len(values)
            yield pd.DataFrame({
                "key": batch["key"].repeat(many).array, "component": np.tile(np.arange(1, many + 1), len(x)), "n": n, "deviation": deviation.repeat(many),
                "whitened": (centred @ basis).ravel(), "explained": np.tile(values / trace, len(x)), "identity_error": error})

    return name(rows.mapInPandas(project, schema))
