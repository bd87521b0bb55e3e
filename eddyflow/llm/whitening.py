"""Whitening of embeddings from exact sums of products.

Entries are rounded down to whole steps.  Each block of rows is shifted to start at zero and
cut into bit planes: one plane holds one bit of one dimension for 64 rows in a word.  The
number of rows where two planes both have a one, weighted by the planes' places, gives the
sum of products of two dimensions without rounding.  Covariances are centred as whole
numbers too, so only the eigenvectors are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.tables import column_of
from eddyflow.sources.tables import read_table

BLOCK_ROWS = 16_384
#: Sums travel as digits to the base 2**32, the last one with a sign; that is enough for
#: products of 64-bit numbers over any table.
DIGITS = 6
SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def plane_products(values: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of two columns of whole numbers from 0 up."""
    rows, dims = values.shape
    bits = max(1, int(values.max()).bit_length())
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((values >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1)
        planes[bit, :, : packed.shape[1]] = packed
    planes = planes.reshape(bits * dims, -1).view(np.uint64)
    used = np.flatnonzero(planes.any(axis=1))
    planes, bit, dim = planes[used], used // dims, used % dims
    sums = np.zeros((2 * bits - 1, dims, dims), np.int64)
    for i in range(len(planes)):
        both = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64)
        sums[bit[i] + bit[i:], dim[i], dim[i:]] += both
        sums[bit[i] + bit[i + 1 :], dim[i + 1 :], dim[i]] += both[1:]
    fits = 2 * bits + rows.bit_length() < 63
    return sum(x << place for place, x in enumerate(sums if fits else sums.astype(object)))


def in_steps(column: pa.Array, dims: int, steps: int) -> np.ndarray:
    """One row of whole steps for each vector; entries beyond 2**62 steps count as 2**62."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.floor(entries * steps).clip(-(2.0**62), 2.0**62).astype(np.int64)


@dataclass
class Moments:
    """Exact sums over all rows: their number, each dimension and each product of two."""

    rows: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        rows, least = len(values), values.min(axis=0)
        # A difference of two 64-bit numbers fits without a sign, also where it wraps around.
        shifted = (values - least).view(np.uint64)
        least = least.astype(object)
        above = np.array([int(x) for x in (shifted >> np.uint64(32)).sum(axis=0)], object) * 2**32
        above += (shifted & np.uint64(2**32 - 1)).sum(axis=0).astype(object)
        mixed = np.outer(least, above)
        products = plane_products(shifted).astype(object) + mixed + mixed.T + rows * np.outer(least, least)
        return cls(rows, above + rows * least, products)

    def plus(self, other: Moments) -> Moments:
        return Moments(self.rows + other.rows, self.sums + other.sums, self.products + other.products)

    def covariance(self) -> np.ndarray:
        centred = self.rows * self.products - np.outer(self.sums, self.sums)
        return (centred / self.rows**2).astype(float)


def moments(vectors: DataFrame, dims: int, steps: int) -> Moments:
    """Moments of a table with one column of arrays of ``dims`` doubles.

    Each task adds up its blocks; one row for each pair of dimensions reaches the driver.
    """
    upper = np.triu_indices(dims)
    names = [f"digit{i}" for i in range(DIGITS)]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = in_steps(batch.column(0), dims, steps)
            for first in range(0, len(values), BLOCK_ROWS):
                block = Moments.of(values[first : first + BLOCK_ROWS])
                total = total.plus(block) if total else block
        if total:
            numbers = np.concatenate([[total.rows], total.sums, total.products[upper]]).astype(object)
            digits = [numbers >> 32 * i & 2**32 - 1 for i in range(DIGITS - 1)] + [numbers >> 32 * (DIGITS - 1)]
            columns = [np.arange(len(numbers)), *(x.astype(np.int64) for x in digits)]
            yield pa.record_batch([pa.array(x) for x in columns], ["place", *names])

    partial = vectors.mapInArrow(added, ", ".join(f"{x} long" for x in ["place", *names]))
    rows = partial.groupBy("place").agg(*[F.sum(x).alias(x) for x in names]).collect()
    numbers = np.zeros(1 + dims + len(upper[0]), object)
    for row in rows:
        numbers[row["place"]] = sum(row[x] << 32 * i for i, x in enumerate(names))
    products = np.zeros((dims, dims), object)
    products[upper] = products.T[upper] = numbers[1 + dims :]
    return Moments(numbers[0], numbers[1 : 1 + dims], products)


def whiten(
    embeddings: DataFrame,
    components: int = 32,
    steps: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each vector along the first principal components, scaled to variance one.

    Entries are rounded down to multiples of ``1 / steps``.  One row per vector and component:
    the number ``n`` of vectors fitted; ``deviation``, the exact squared distance from the
    mean, times n squared and in steps (null beyond 64 bits); the ``whitened`` coordinate; the
    component's share of all variance; and the largest deviation of the whitened table's
    covariance from the identity matrix, computed from the exact moments.

    Vectors that are null, empty or hold a null or an entry that isn't finite are left out, and
    so are those whose length differs from the most frequent one.  Rows with a null or repeated
    id are vectors like others.  A component without variance has null coordinates.  Other
    columns are not read, and an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vector = column_of(embeddings, vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = embeddings.select(column_of(embeddings, id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    usable = usable.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    lengths = usable.groupBy(F.size("vector").alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if most is None:
        return spark.createDataFrame([], SCHEMA)
    dims = most["dims"]
    usable = usable.where(F.size("vector") == dims)

    total = moments(usable.select("vector"), dims, steps)
    covariance = total.covariance()
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    varied = variances > dims * np.finfo(float).eps * max(variances[0], 0)
    scaled = axes / np.sqrt(np.where(varied, variances, np.nan))
    error = np.abs(scaled[:, varied].T @ covariance @ scaled[:, varied] - np.eye(varied.sum())).max(initial=0)
    explained = np.where(varied, variances, 0) / (np.trace(covariance) or 1)
    n, count = total.rows, len(variances)
    mean = np.array([x / n for x in total.sums])
    wrapped_sums = np.array([x % 2**64 for x in total.sums], np.uint64)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = in_steps(batch.column(1), dims, steps)
            centred = values - mean
            # Whole numbers wrap around at 2**64, so the sum is right wherever it fits.
            apart = values.view(np.uint64) * np.uint64(n) - wrapped_sums
            deviation = (apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64)
            fits = ((centred * float(n)) ** 2).sum(axis=1) < 2.0**63 * (1 + 1e-9)
            deviation = pa.array(deviation, mask=~fits | (deviation < 0))
            row = np.repeat(np.arange(len(values)), count)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)),
                pa.array((centred @ scaled).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(values))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.record_batch(columns, [x.split()[0] for x in SCHEMA.split(", ")])

    return usable.mapInArrow(projected, SCHEMA)


def whitened_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the first 32 components."""
    return whiten(read_table(spark, folder, "embeddings"))
