"""Whiten vectors: turn them to their principal directions, each with unit variance.

The directions come from a QR decomposition of all centred rows by Cholesky steps.  One
step adds up the rows' products over the cluster, factors the small matrix on the driver,
and the next step solves every row against that factor, which makes the columns more
nearly orthogonal.  A shift keeps the first factor defined however alike the columns are.
The composed factor holds the same spread as all rows, and its singular values and
vectors are those of the data, found without squaring its condition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import fresh_scratch_path, materialize

COMPONENTS = 8
QR_STEPS = 3
#: Vector entries become whole numbers of this resolution, so that sums are exact.
SCALE, OFFSET = 1024, 100_000
LARGEST_ENTRY = float(2**40)
LARGEST_LONG = 2**63 - 1
#: Spread below this share of the greatest is rounding.
NO_SPREAD = 1e-10
#: Entries of vectors turned at once.
BLOCK_ENTRIES = 1 << 21


def whole_vectors(table: DataFrame) -> DataFrame:
    """``id`` and ``x`` (array<long>) of every usable row of ``table`` (id, vector).

    A row is left out if its vector is null or empty, holds a null, a NaN, an infinity or
    an entry of 2**40 or more, or differs in length from the commonest vector (the longest of several such lengths).
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY))
    usable = table.where(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size("vector") == (lengths.n if lengths else 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x"))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its column x as one matrix."""
    for batch in batches:
        step = max(1, BLOCK_ENTRIES // max(1, len(batch.column("x")[0]))) if len(batch) else 1
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def add_up(rows: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``products(x)`` over all rows.  Each task adds up its own first; what
    reaches the driver is one number per entry of the result."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in matrices(batches):
            total = products(x) if total is None else total + products(x)
        if total is not None:
            flat = np.atleast_2d(total)
            yield pa.RecordBatch.from_pydict({"i": np.arange(flat.size), "v": flat.ravel()})

    found = rows.select("x").mapInArrow(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    return np.array([v for _, v in sorted(map(tuple, found))])


def upper_factor(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """An upper factor R with R'R equal to the sum of products of the centred rows."""
    d = len(mean)
    factor = np.eye(d)
    for step in range(QR_STEPS):
        solved = factor.T.copy()  # lower triangular: a row q of the orthogonal part solves  solved q = x - mean

        def gram(x: np.ndarray) -> np.ndarray:
            q = np.linalg.solve(solved, (x - mean).T)
            return q @ q.T

        products = add_up(rows, gram).reshape(d, d)
        if step < QR_STEPS - 1:
            shift = 11 * np.finfo(float).eps * d * max(np.trace(products), np.finfo(float).tiny)
            factor = np.linalg.cholesky(products + shift * np.eye(d)).T @ factor
    # The columns are orthonormal by now, but for directions without any spread.
    values, vectors = np.linalg.eigh(products)
    return (np.sqrt(values.clip(0))[:, None] * vectors.T) @ factor


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every usable vector (see ``whole_vectors``) on the directions of greatest spread.

    ``table`` has id and vector; further columns are ignored and repeated rows count as
    often as they occur.  Returns per row and component: id, component (from 1), n (rows),
    deviation (squared distance from the mean times n squared, exact; null if above the
    largest long), whitened, explained (share of all variance), identity_error (largest
    difference between the covariance of ``whitened`` and the identity, the same in every
    row).  Directions without spread are left out, so fewer than two different vectors
    give no rows.
    """
    spark = table.sparkSession
    schema = "id long, component int, n long, deviation long, whitened double"
    rows = materialize(whole_vectors(table), fresh_scratch_path(spark, "whole-vectors"))
    sums = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"), F.count("v").alias("n")).collect()
    if not sums:
        return spark.createDataFrame([], schema + ", explained double, identity_error double")
    n, total = sums[0].n, [row.v for row in sorted(sums)]
    mean = np.array([v / n for v in total])
    factor = upper_factor(rows, mean)
    _, spread, directions = np.linalg.svd(factor)
    variance = spread**2 / n
    used = int((spread[:components] > spread[0] * NO_SPREAD).sum()) if spread[0] > 0 else 0
    projection = directions[:used].T / np.sqrt(variance[:used])

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), (x - mean) @ projection])
        return white.T @ white

    products = add_up(rows, moments).reshape(used + 1, used + 1) / n
    error = float(np.abs(products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(used)).max(initial=0))

    def exact(x: np.ndarray) -> list[int | None]:
        rough = ((x - mean)**2).sum(1) * float(n)**2
        if rough.max(initial=0) < LARGEST_LONG / 4:
            return ((n * x - np.array(total))**2).sum(1).tolist()
        found = [sum((n * v - s)**2 for v, s in zip(row, total)) for row in x.tolist()]
        return [v if v <= LARGEST_LONG else None for v in found]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            white = (x - mean) @ projection
            own = np.repeat(np.arange(len(x)), used)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(own)), "component": np.tile(np.arange(1, used + 1, dtype=np.int32), len(x)),
                "n": np.full(len(own), n), "deviation": pa.array(exact(x), pa.int64()).take(pa.array(own)), "whitened": white.ravel()})

    shares = F.array(*map(F.lit, (variance[:used] / variance.sum()).tolist())) if used else F.array().cast("array<double>")
    return rows.mapInArrow(project, schema).select(
        "*", F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight directions of greatest spread."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id")
