"""Whitening of embedding vectors.

Distinct vectors, on an exact integer grid, form the list that the directions are
fitted to. Their centred rows are reduced block by block to one triangular factor
(a QR decomposition that merges the factors of all partitions), whose singular
values and right singular vectors are the spread and direction of each component.
Only sums and factors, never vectors, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bidiagonal import right_vectors
from starforge.llm.frames import merged, stored

STEPS, ORIGIN = 64, 1_000_000  # grid steps in one unit, and the grid position of 0
LARGEST = 2.0 ** 40  # beyond this, sums of grid positions would not be exact
BLOCK = 1 << 20  # numbers in the block of rows that one decomposition takes
NO_SPREAD = 1e-24  # share of the largest variance up to which a component is rounding noise


def grid(vector: Column) -> Column:
    """Each entry as a whole number of grid steps."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long") + ORIGIN)


def is_sound(vector: Column) -> Column:
    """True for a vector whose entries are all finite numbers within the grid."""
    within = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(within, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def triangle(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangular factor of all rows of ``blocks``, with one block in memory at a time."""
    factor, step = np.zeros((width, width)), max(width, BLOCK // width)
    for block in blocks:
        for at in range(0, len(block), step):
            factor = np.linalg.qr(np.vstack([factor, block[at:at + step]]), mode="r")
    return factor


def fitted(distinct: DataFrame, width: int, count: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and per-dimension sums of ``distinct.x``, all variances, and the first ``count`` directions as columns."""
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("rows"))
    by_position = sums.orderBy("pos").collect()  # one row for each dimension
    rows, total = by_position[0]["rows"], np.array([r["total"] for r in by_position])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = ((rows * matrix(b.column(0), width) - total) / rows for b in batches)
        yield pa.record_batch([pa.array([triangle(centred, width).tobytes()])], names=["factor"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = (np.frombuffer(f, float).reshape(width, width) for b in batches for f in b.column(0).to_pylist())
        yield pa.record_batch([pa.array([triangle(factors, width).tobytes()])], names=["factor"])

    factor = merged(distinct.select("x").mapInArrow(reduce, "factor binary"), merge, "whitening-factors")["factor"]
    values, directions = right_vectors(np.frombuffer(factor, float).reshape(width, width), count)
    return rows, total, values / rows, directions


def departure(distinct: DataFrame, rows: int, total: np.ndarray, projection: np.ndarray) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured on all of them."""
    width, count = projection.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((count, count))
        for batch in batches:
            whitened = (rows * matrix(batch.column(0), width) - total) / rows @ projection
            gram += whitened.T @ whitened
        yield pa.record_batch([pa.array(np.arange(count * count)), pa.array(gram.ravel())], names=["entry", "product"])

    covariance = np.zeros(count * count)
    sums = distinct.select("x").mapInArrow(products, "entry long, product double").groupBy("entry").agg(F.sum("product"))
    for entry, product in sums.collect():  # one row for each pair of components
        covariance[entry] = product / rows
    return float(np.abs(covariance.reshape(count, count) - np.eye(count)).max())


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every usable row on the first ``components`` principal directions, each scaled to variance 1.

    Returns ``vec_id``, ``component`` (from 1, falling variance), ``n`` (distinct
    vectors), ``deviation`` (exact sum over the dimensions of the squared distance from
    the mean, times n squared; NULL beyond a long), ``whitened``, ``explained`` (share of the
    whole variance) and ``identity_error``. Other columns are ignored.

    Rows are left out whose vector is NULL, holds a NULL, NaN, infinite or enormous
    entry (2**40 and more), or has another length than most (of two equally common
    lengths the longer counts). Repeated rows are all returned but fitted once.
    Components without any variance are left out, so an empty table, or one whose
    vectors are all the same, gives no rows.
    """
    sound = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(is_sound(F.col("vector")))
    common = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    gridded = sound.where(F.size("vector") == width).select("vec_id", grid(F.col("vector")).alias("x"))
    id_type = gridded.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    distinct = stored(gridded.select("x").distinct(), "whitening-distinct")
    rows, total, variances, directions = fitted(distinct, width, components)
    count = int((variances[:components] > NO_SPREAD * variances[0]).sum())
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    projection = directions[:, :count] / np.sqrt(variances[:count])
    explained, error = variances[:count] / variances.sum(), departure(distinct, rows, total, projection)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = rows * matrix(batch.column(1), width) - total
            # Products wrap around at 64 bits, so a sum that fits a long is right even then.
            deviation = pa.array((scaled * scaled).sum(axis=1),
                                 mask=(scaled.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
            row = np.repeat(np.arange(len(scaled)), count)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(scaled))),
                 pa.array(np.full(len(row), rows)), deviation.take(pa.array(row)),
                 pa.array((scaled / rows @ projection).ravel()), pa.array(np.tile(explained, len(scaled))),
                 pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return gridded.mapInArrow(project, schema)
