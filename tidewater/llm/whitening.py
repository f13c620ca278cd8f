"""Whitening of embeddings along their principal components.

Golub-Kahan-Lanczos bidiagonalisation: products of the centred table with a vector, and of its
transpose with the result, run on all rows in Spark, one pass for each pair of products. The small
bidiagonal matrix that remains has the table's singular values and, rotated back, its components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.tables import read_table

#: Narrower vectors always take all steps, which finds components of equal variance too; wider ones
#: stop once the leading components are exact.
SURE_STEPS = 64
BLOCK_BYTES = 1 << 20
#: Singular values below this part of the largest one are rounding errors.
NOISE = 1e-12


def to_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Write rows (id, x: integers) as blocks of many rows each: their ids, and one matrix."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                some = batch.slice(start, rows)
                x = some.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.binary())], ["ids", "x"])

    return staged(vectors.select("id", "x").mapInArrow(pack, "ids array<bigint>, x binary"), "vector-blocks")


@dataclass
class Blocks:
    """The written blocks of a table of integer vectors, with their number and sums."""

    frame: DataFrame
    width: int
    n: int = 0
    sums: np.ndarray | None = None

    def total(self, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
        """The sum of ``of(x)`` over the matrices of all blocks; only ``size`` numbers leave each task."""
        width = self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
            for batch in batches:
                for x in batch.column("x"):
                    found += of(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found)], ["i", "part"])

        parts = self.frame.select("x").mapInArrow(add, f"i bigint, part {kind}")
        return np.array([r.total for r in sorted(parts.groupBy("i").agg(F.sum("part").alias("total")).collect())])

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean off a matrix; the difference is exact before it is divided."""
        n, sums = self.n, self.sums
        return lambda x: (x * n - sums) / n


def leading_components(products: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int,
                       count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix C and their right vectors, as columns.

    ``products(q)`` returns C'Cq and the squared length of Cq. Left vectors are as long as the table and
    are never stored: each is C times a short vector, so its products with others are short sums too.
    """
    random = np.random.default_rng(width)

    def fresh(v: np.ndarray, k: int) -> np.ndarray:
        w = random.standard_normal(width)
        for _ in range(2):
            w -= v[:, :k] @ (v[:, :k].T @ w)
        return w / np.linalg.norm(w)

    right, left, back = (np.zeros((width, width)) for _ in range(3))  # left: u = C left; back: C'u
    band = np.zeros((width, width))
    right[:, 0], beta, steps = fresh(right, 0), 0.0, width
    for k in range(width):
        q = right[:, k] - (beta * left[:, k - 1] if k else 0)
        z, squared = products(q)
        again = left[:, :k].T @ z  # what is left of earlier left vectors
        q, z = q - left[:, :k] @ again, z - back[:, :k] @ again
        band[:k, k] += again
        alpha = max(squared - again @ again, 0.0) ** 0.5
        scale = max(np.abs(band).max(), alpha)
        if alpha > NOISE * scale:
            band[k, k], left[:, k], back[:, k] = alpha, q / alpha, z / alpha
        if k + 1 == width:
            break
        w = back[:, k].copy()
        for _ in range(2):
            w -= right[:, :k + 1] @ (right[:, :k + 1].T @ w)
        beta = float(np.linalg.norm(w))
        if beta > NOISE * scale:
            right[:, k + 1] = w / beta
        else:  # the directions so far are closed under C'C: go on with a new one
            right[:, k + 1], beta = fresh(right, k + 1), 0.0
        if k + 1 >= SURE_STEPS and k + 1 >= count:
            u, s, _ = np.linalg.svd(band[:k + 1, :k + 1])
            if (beta * np.abs(u[k, :count]) <= 1e-15 * s[0]).all():
                steps = k + 1
                break
        band[k, k + 1] = beta
    _, s, vt = np.linalg.svd(band[:steps, :steps])
    found = right[:, :steps] @ vt.T[:, :count]
    return s[:count], found * np.where(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])] < 0, -1, 1)


def whitened_rows(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project centred rows on their leading components, scaled to variance 1.

    ``vectors`` has an ``id`` and ``x``, an array of integers below 2^53. Returns for each row and
    component, by falling variance from 1: id, component, n (rows), deviation (the exact sum of
    (n*x - S)^2, S being the sums of all rows), whitened, explained (part of the whole variance), and
    identity_error (how far the covariance of all whitened values is from the identity matrix).
    Rows with NULL entries, and rows of another length than most have, are left out; repeated rows
    count each time. Components without variance are left out: a table of equal rows has no result.
    """
    schema = ("id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    usable = vectors.where(F.size("x") > 0).where(~F.exists("x", F.isnull))
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = lengths
    blocks = Blocks(to_blocks(usable.where(F.size("x") == width), width), width, n)
    blocks.sums = blocks.total(lambda x: x.sum(axis=0), width, "bigint")
    centred = blocks.centred()

    def products(q: np.ndarray) -> tuple[np.ndarray, float]:
        def multiply(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            y = c @ q
            return np.append(c.T @ y, y @ y)

        total = blocks.total(multiply, width + 1)
        return total[:-1], float(total[-1])

    values, directions = leading_components(products, width, min(components, width))
    real = values > NOISE * max(values[0], 1e-300)
    values, directions = values[real], directions[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled, k = directions / (values / n ** 0.5), len(values)
    variance = blocks.total(lambda x: np.array([np.square(centred(x)).sum()]), 1)[0]
    means = blocks.total(lambda x: (centred(x) @ scaled).sum(axis=0), k) / n

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled - means
        return (w.T @ w).ravel()

    error = float(np.abs(blocks.total(spread, k * k).reshape(k, k) / n - np.eye(k)).max())
    sums = blocks.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), batch.column("x")):
                x = np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width)
                far = x * n - sums
                if float(np.abs(far).max()) ** 2 * width < 2 ** 62:
                    deviation = pa.array((far * far).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([Decimal(sum(v * v for v in row)) for row in far.tolist()], pa.decimal128(38, 0))
                w = (far / n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [ids.values, deviation, pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, w.ravel())],
                    ["id", "deviation", "whitened"])

    rows = blocks.frame.mapInArrow(project, "id bigint, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(v)) for v in values ** 2 / variance])
    return rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 8) -> DataFrame:
    """Whiten all embeddings in fixed point: each entry c becomes floor(1024 c) + 100000.

    Vectors that are NULL or empty, hold NULL or non-finite entries, or entries of 2^40 or more, are
    left out. ``deviation`` is NULL where it needs more than 64 bits, as in tables of many millions of rows.
    """
    e = F.col("embedding").cast("array<double>")
    finite = F.forall(e, lambda c: F.coalesce(F.abs(c) < 2.0 ** 40, F.lit(False)) & ~F.isnan(c))
    whole = F.transform(e, lambda c: F.try_add(F.floor(c * 1024), F.lit(100000)))
    vectors = read_table(spark, sf_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("x"))
    return whitened_rows(vectors, components).withColumn("deviation", F.col("deviation").try_cast("bigint")).withColumnRenamed(
        "id", "vec_id")
