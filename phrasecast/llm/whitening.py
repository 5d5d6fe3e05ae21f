"""Whitening of embeddings from exact covariances.

Each vector entry becomes an integer.  A task packs the bit planes of every dimension,
less its smallest value, across rows into 64-bit words; the ones in the AND of two
planes, weighted by the planes' powers of two, add up to exact sums of products.  Only
these sums, one for each pair of dimensions, leave the tasks.  They are centred as
integers before the eigenvectors are taken, so no digit is lost to large means.

Rows whose vector is null or empty, or holds null or non-finite entries, are dropped, as
are vectors of another length than the most frequent one (at a tie, the longest) and
those with entries beyond 2**40.  Repeated rows count each time; null ids stay null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from phrasecast.llm.frames import column
from phrasecast.session import checkpoint_dir
from phrasecast.sources.store import TableStore, new_version_name

#: Integer steps of one unit, and what is added to all of them.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Largest entry that an integer is made of.
LARGEST = 2.0 ** 40
#: Rows whose bit planes are compared at a time.
ROWS = 1 << 13
#: Share of the largest eigenvalue up to which a component counts as without spread.
NO_SPREAD = 1e-12
SUMS = "dims int, i int, j int, total decimal(38,0)"


def integers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and integer entries of the usable vectors of each length."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    start = vectors.offsets.to_numpy()
    size = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(start), 0)
    flat = vectors.values.to_numpy(zero_copy_only=False)  # null entries become NaN
    for dims in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == dims)
        found = flat[start[rows][:, None] + np.arange(dims)]
        fine = (np.abs(found) <= LARGEST).all(1)
        if fine.any():
            yield rows[fine], np.floor(found[fine] * SCALE).astype(np.int64) + SHIFT


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns of ``x`` and of the products of each two of them."""
    n, dims = x.shape
    low = x.min(0)
    above = (x - low).astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    planes = np.concatenate([(above >> np.uint64(b) & np.uint64(1)).astype(bool) for b in range(bits)], 1)
    packed = np.packbits(np.pad(planes, ((0, -n % 64), (0, 0))), axis=0, bitorder="little")
    words = np.ascontiguousarray(packed.T).view(np.uint64)  # row b * dims + d: plane b of dimension d
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    crossed, sums = np.zeros((dims, dims), kind), np.zeros(dims, kind)
    for b in range(bits):
        rest = words[b * dims:]
        sums += np.bitwise_count(rest[:dims]).sum(1, dtype=np.int64).astype(kind) << b
        ones = np.stack([np.bitwise_count(rest[d] & rest).sum(1, dtype=np.int64) for d in range(dims)]).astype(kind)
        for c in range(b, bits):
            part = ones[:, (c - b) * dims:(c - b + 1) * dims] << (b + c)
            crossed += part if b == c else part + part.T
    low, sums, crossed = low.astype(object), sums.astype(object), crossed.astype(object)
    return sums + n * low, crossed + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def scatter(rows: DataFrame) -> DataFrame:
    """Count (i, j = -1, -1), sums (-1, j) and sums of products (i <= j) of the vectors of
    each length, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in integers(batch.column(1)):
                for part in np.array_split(x, -(-len(x) // ROWS)):
                    sums, crossed = products(part)
                    table = np.block([[np.array([[len(part)]], object), sums[None]], [sums[:, None], crossed]])
                    totals[x.shape[1]] = totals.get(x.shape[1], 0) + table
        for dims, table in totals.items():
            i, j = np.triu_indices(dims + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), dims), pa.int32()), pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
                 pa.array([Decimal(int(t)) for t in table[i, j]], pa.decimal128(38))], names=["dims", "i", "j", "total"])

    return rows.mapInArrow(run, SUMS).groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))


@dataclass
class Whitener:
    """What is needed to whiten a vector; ``sums`` are exact integers."""
    n: int
    sums: np.ndarray
    vectors: np.ndarray    # one unit eigenvector a column, largest eigenvalue first
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """Squared distances from the mean times n squared (null beyond 64 bits), and
        whitened components (NaN without spread)."""
        away = x.astype(object) * self.n - self.sums
        if np.abs(away).max(initial=0) < 2 ** 62:
            away = away.astype(np.int64)
        if (away.astype(float) ** 2).sum(1).max(initial=0) >= 2.0 ** 62:
            away = away.astype(object)
        squares = (away * away).sum(1).tolist()
        with np.errstate(divide="ignore", invalid="ignore"):
            z = (away / self.n).astype(float) @ self.vectors / np.sqrt(self.variances)
        return [s if s < 2 ** 63 else None for s in squares], z


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Eigenvectors of the covariance of all vectors; None if there are no vectors.
    The driver gets one number for each pair of dimensions."""
    checkpoint_dir(rows.sparkSession)
    totals = scatter(rows).checkpoint()
    most = totals.where("i = -1 and j = -1").orderBy(F.desc("total"), F.desc("dims")).first()
    if most is None:
        return None
    table = np.zeros((most.dims + 1, most.dims + 1), object)
    for r in totals.where(F.col("dims") == most.dims).collect():
        table[r.i + 1, r.j + 1] = table[r.j + 1, r.i + 1] = int(r.total)
    n, sums = table[0, 0], table[0, 1:]
    covariance = ((n * table[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    spread = values > NO_SPREAD * max(values[0], 0)
    return Whitener(n, sums, vectors, np.where(spread, values, np.nan), np.where(spread, values, 0) / (total or 1))


def whiten(table: DataFrame, vector: str = "embedding", key: str = "vec_id",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all usable vectors, one row for each.

    ``identity_error`` is measured on the rows that come out.  Components along which
    the vectors don't differ are null and are left out of it."""
    rows = table.select(column(key).cast("bigint").alias("id"), column(vector).alias("vector"))
    model = fit(rows, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in integers(batch.column(1)):
                if x.shape[1] == len(model.sums):
                    deviation, z = model.whiten(x)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(deviation, pa.int64()),
                         pa.array(z.tolist(), pa.list_(pa.float64()))], names=["vec_id", "deviation", "z"])

    kind = "vec_id long, deviation long, z array<double>"
    spark = table.sparkSession
    if model is None:
        found, error, k = spark.createDataFrame([], kind), None, 0
    else:
        found = TableStore(spark).publish(rows.mapInArrow(run, kind), f"whitened/{new_version_name()}")
        k = len(model.variances)
        mean = [F.avg(F.col("z")[i]) for i in range(k)]
        both = found.agg(*mean, *[F.avg(F.col("z")[i] * F.col("z")[j]) for i in range(k) for j in range(k)]).first()
        error = np.abs(np.array(both[k:], float).reshape(k, k) - np.outer(both[:k], both[:k]) - np.eye(k))
        error = None if np.isnan(error).all() else float(np.nanmax(error))
    number = F.col("at") + 1
    explained = F.array(*[F.lit(float(x)) for x in (model.explained if model else [])]).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("z").alias("at", "value"))
            .select("vec_id", number.cast("int").alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
                    "deviation", F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every vector of the folder's table."""
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
