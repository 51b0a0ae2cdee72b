"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix V is never formed. Each pass reads all vectors in place and sums Xc'(Xc Q) / n, where
Xc are the centred vectors and Q a few orthonormal columns; only matrices of the size of Q reach the driver.
A polynomial of V, applied by its recurrence at one pass a step, damps the directions that aren't wanted.
QR and a Rayleigh-Ritz step then give the components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import staged, table

ROUNDING = 1e-14  # of the largest eigenvalue; residuals below it are rounding errors
ROWS_IN_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """n vectors with these exact sums by dimension; the columns of components are unit eigenvectors of their
    covariance, by falling eigenvalue. trace is the total variance, identity_error how far the covariance of the
    whitened vectors is from the identity, in its worst entry."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array(self.sums, dtype=np.float64) / max(self.n, 1)

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def usual_length(vectors: DataFrame) -> int:
    """The length of most vectors, the greater of equally frequent ones; 0 without vectors."""
    most = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The column x packed into binary matrices of up to 4,096 rows, written once and read by every pass."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_IN_BLOCK):
                rows = batch["x"].slice(k, ROWS_IN_BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array([rows.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())], ["block"])

    return staged(vectors.select("x").mapInArrow(pack, "block binary"), "vector-blocks")


def summed(blocks: DataFrame, shape: tuple[int, int], product: Callable[[np.ndarray], np.ndarray], mean: np.ndarray) -> np.ndarray:
    """The sum over all blocks of product(centred block), a matrix of the given shape.

    Every task adds up its own blocks; Spark adds the tasks' matrices entry by entry.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch["block"]:
                total += product(np.frombuffer(block.as_py(), dtype=np.int64).reshape(-1, len(mean)) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    entries = blocks.mapInArrow(partial, "entry bigint, value double").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(shape)
    total.ravel()[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return total


class Spectrum:
    """A lower bound of V's eigenvalues from a few Lanczos steps, which ride along in the passes of the first filter."""

    def __init__(self, size: int, rng: np.random.Generator):
        start = rng.normal(size=size)
        self.vector, self.before = start / np.linalg.norm(start), np.zeros(size)
        self.diagonal, self.beside = [], [0.0]

    def step(self, image: np.ndarray) -> None:
        self.diagonal.append(float(self.vector @ image))
        rest = image - self.diagonal[-1] * self.vector - self.beside[-1] * self.before
        self.beside.append(float(np.linalg.norm(rest)))
        self.before, self.vector = self.vector, rest / max(self.beside[-1], 1e-300)

    def lowest(self) -> float:
        inner = self.beside[1:-1]
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
        return max(0.0, float(values[0] - self.beside[-1] * abs(vectors[-1, 0])))


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int = 32, degree: int = 12,
                       most_rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a positive semidefinite matrix and their unit vectors; times(Q) multiplies by it.

    Iterates over `block` columns with polynomials of up to `degree`. Ends when every wanted pair has a residual of the
    size of rounding errors, and raises if `most_rounds` don't suffice.
    """
    rng = np.random.default_rng(seed)
    q, spectrum, low = np.linalg.qr(rng.normal(size=(size, min(block, size))))[0], Spectrum(size, rng), None
    for _ in range(most_rounds):
        image = times(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, q, image = values[::-1], q @ turn[:, ::-1], image @ turn[:, ::-1]
        top = max(float(values[0]), 0.0)
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted].max()
        if residual <= ROUNDING * top or q.shape[1] == size:
            return values[:wanted], q[:, :wanted]
        cut = max(float(values[-1]), ROUNDING * top)
        floor = low if low is not None and low < cut else 0.0
        centre, half = (cut + floor) / 2, (cut - floor) / 2
        reach = (values[min(wanted, len(values)) - 1] - centre) / half
        growth = np.log(max(reach, 1.0) + np.sqrt(max(reach, 1.0) ** 2 - 1) + 1e-9)
        needed = np.log(residual / (ROUNDING * top)) / growth + 2
        first = scale = half / (top - centre)
        before, now = q, (image - centre * q) * (scale / half)
        for _ in range(int(min(degree, needed)) - 1 if low is not None else degree - 1):
            if low is None:
                both = times(np.column_stack([now, spectrum.vector]))
                image = both[:, :-1]
                spectrum.step(both[:, -1])
            else:
                image = times(now)
            following = 1 / (2 / first - scale)
            before, now = now, 2 * following / half * (image - centre * now) - scale * following * before
            scale = following
        low = spectrum.lowest() if low is None else low
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not certified after {most_rounds} rounds: residual {residual / top:.1e} of the largest eigenvalue")


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on every row of vectors: x, an array of long of one length, without nulls.

    Components without variance are left out, so constant or too few vectors have fewer, and no vectors none.
    """
    size = usual_length(vectors)
    totals = vectors.agg(F.count(F.lit(1)), *(F.sum(F.get("x", F.lit(k))) for k in range(size))).first()
    n, sums = totals[0], [int(s) for s in totals[1:]]
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    mean, blocks = np.array(sums, dtype=np.float64) / n, blocks_of(vectors)
    trace = float(summed(blocks, (1, 1), lambda x: np.array([[np.square(x).sum()]]), mean)[0, 0]) / n
    if not trace:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    values, q = leading_components(lambda q: summed(blocks, q.shape, lambda x: x.T @ (x @ q), mean) / n, size, components)
    used = values > 1e-12 * values[0]
    values, q = values[used], q[:, used]
    whitener, k = q / np.sqrt(values), len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([x @ whitener, np.ones(len(x))])
        return white.T @ white

    found = summed(blocks, (k + 1, k + 1), moments, mean) / n
    error = float(np.abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())
    return Whitening(n, sums, q, values, trace, error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add the column whitened to vectors: x less the mean, on each component, at unit variance."""
    mean, projection = model.mean, model.projection

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            rows = np.stack(x.to_numpy()) - mean if len(x) else np.zeros((0, len(mean)))
            yield pd.Series(list(rows @ projection))

    return vectors.withColumn("whitened", project("x"))


def usable_vectors(embeddings: DataFrame, steps: int = 1024, shift: int = 100_000) -> DataFrame:
    """vec_id and x, the embedding in whole steps: floor(steps * entry) + shift.

    Rows whose embedding is null, empty, or holds a null or non-finite entry are left out, as are those of another
    length than most.
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    rows = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("bigint") + shift).alias("x"))
    return rows.where(F.size("x") == usual_length(rows))


def whitened_components(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """One row for every usable row of embeddings and component: vec_id, component (from 1), n, deviation, whitened,
    explained and identity_error.

    deviation is the exact sum over the dimensions of (n * x - sum of x) squared, null if a long can't hold it.
    Repeated rows count and are returned as often as they stand there; an empty table gives an empty result.
    """
    vectors = staged(usable_vectors(embeddings), "vectors")
    model = fit_whitening(vectors, components)
    sums = F.array(*(F.lit(s).cast("bigint") for s in model.sums)) if model.sums else F.array().cast("array<bigint>")
    off = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    share = F.array(*map(F.lit, (model.eigenvalues / (model.trace or 1.0)).tolist())).cast("array<double>")
    return whitened(vectors, model).select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"), deviation.alias("deviation"), F.posexplode("whitened").alias("place", "value"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
             F.get(share, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table on its eight strongest components."""
    return whitened_components(table(spark, folder, "embeddings"))
