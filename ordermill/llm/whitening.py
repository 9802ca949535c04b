"""Whitens embeddings: projects them on their leading principal components, scaled to unit variance.

Vectors are first rounded down to whole steps of a grid (256 steps to a unit), so that their sums
are exact and don't depend on how rows are spread over tasks. Mean and covariance count each
distinct vector once; a vector on a third of all rows is reduced to one before it is shuffled.

The covariance is a small matrix, and its leading eigenvalues are found by slicing its spectrum:
factorising the matrix minus a shift into L D L' and counting positive entries of D tells how many
eigenvalues lie above the shift. (The matrix is made tridiagonal first, which keeps its eigenvalues
and makes a count cheap.) Bisection with these counts leaves one eigenvalue in an interval, Rayleigh
quotient iteration converges to it, and counts just above and below the result prove that it is the
k-th largest. Equal eigenvalues can't be told apart by counts; for those, any orthogonal
directions within their common space are right.

Defined results: rows whose vector is null, empty or holds a null, NaN or infinite entry are left
out, and so are rows whose vector is shorter or longer than most. Directions without variance give
no rows. Repeated rows and null ids are kept as they are. Entries beyond 2**31 grid steps raise an
error, as sums would no longer be exact. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.workspace import fresh_dir

STEPS = 256


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and its neighbour of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.astype(float)
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] += length
        if length:
            mirror /= np.linalg.norm(mirror)
            rest = a[i + 1 :, i + 1 :]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[i, i + 1] = -length
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``shift``: the number of positive entries
    of D, where the matrix minus the shift is L D L'."""
    positive, entry = 0, 1.0
    for main, squared in zip(bands[0].tolist(), [0.0, *(bands[1] ** 2).tolist()], strict=True):
        entry = main - shift - squared / entry or -1e-300
        positive += entry > 0
    return positive


def _refined(matrix: np.ndarray, low: float, high: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue, the one between two bounds if the start is good enough, and its vector, orthogonal to those in ``known``."""
    size = len(matrix)
    shift = (low + high) / 2
    vector = np.random.Generator(np.random.PCG64(size)).standard_normal(size)
    noise = np.finfo(float).eps * np.abs(matrix).sum(axis=0).max()
    for step in range(50):
        vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 2 * noise:
            break
        if step > 2 and low <= value <= high:  # the first steps use the middle, so that the quotient starts near its goal
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            shift += noise
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above zero, falling, and their unit vectors as rows."""
    size = len(matrix)
    bands = tridiagonal(matrix)
    radius = float(np.abs(matrix).sum(axis=0).max())
    close = size * np.finfo(float).eps * radius
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(k, size, count_above(bands, 4 * close)) + 1):
        low, high, wanted = 0.0, radius + close, radius / 64
        certain = False
        while not certain:
            while high - low > max(wanted, close) or (high - low > close and count_above(bands, low) - count_above(bands, high) > 1):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(bands, middle) >= number else (low, middle)
            value, vector = _refined(matrix, low, high, vectors)
            certain = count_above(bands, value + 4 * close) < number <= count_above(bands, value - 4 * close)
            if not certain and wanted < close:
                raise ArithmeticError(f"no vector found for eigenvalue {number}")
            wanted /= 1024
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors


@dataclass
class Whitening:
    """What whitening needs to know: ``n`` distinct vectors, their sums, and the components' directions."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, steps: np.ndarray) -> np.ndarray:
        centred = steps - np.array([s / self.n for s in self.sums])
        return centred @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and their sum in each dimension."""
    n, total = 0, None
    for batch in batches:
        if len(batch):
            part = _matrix(batch["steps"]).sum(axis=0)
            n, total = n + len(batch), part if total is None else total + part
    if n:
        yield pa.record_batch([pa.array([-1, *range(len(total))], pa.int64()), pa.array([n, *total.tolist()], pa.int64())], ["dimension", "total"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray | None, whitening: Whitening | None = None) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two dimensions, of centred or of whitened vectors."""
    total = None
    for batch in batches:
        if len(batch):
            x = _matrix(batch["steps"])
            x = (x - centre).astype(float) if whitening is None else np.hstack((whitening.project(x), np.ones((len(x), 1))))
            part = x.T @ x
            total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])


def _collected(distinct: DataFrame, size: int, *how) -> np.ndarray:
    rows = distinct.mapInArrow(lambda batches: _products(batches, *how), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros((size, size))
    i, j = rows["i"].to_numpy(), rows["j"].to_numpy()
    out[i, j] = out[j, i] = rows["total"].to_numpy()
    return out


def grid_steps(vector: Column) -> Column:
    """The vector in whole grid steps; null if it is empty or an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(entries) > 0), F.transform(entries, lambda x: F.floor(x * STEPS)))


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learns a whitening from a column ``steps`` of equally long vectors; None without any."""
    folder = fresh_dir(vectors.sparkSession, "whitening")
    vectors.select("steps").distinct().write.parquet(folder)
    distinct = vectors.sparkSession.read.parquet(folder)
    totals = dict(distinct.mapInArrow(_sums, "dimension long, total long").groupBy("dimension").agg(F.sum("total")).collect())
    if not totals:
        return None
    n, sums = totals[-1], [totals[i] for i in range(len(totals) - 1)]
    # Centred on the whole step next to the mean, the products are whole numbers and their sums exact.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    offset = np.array([(s - c * n) / n for s, c in zip(sums, centre, strict=True)])
    covariance = _collected(distinct, len(sums), np.array(centre)) / n - np.outer(offset, offset)
    values, directions = leading_eigenpairs(covariance, components)
    found = Whitening(n, sums, values, directions, float(np.trace(covariance)))
    if len(values):
        moments = _collected(distinct, len(values) + 1, None, found) / n
        means = moments[-1, :-1]
        found.identity_error = float(np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())
    return found


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening, reach: int) -> Iterator[pa.RecordBatch]:
    """Each vector's exact deviation and its values on the components."""
    n, sums, constant = model.n, np.array(model.sums), sum(s * s for s in model.sums)
    fits = reach * max(reach, *map(abs, model.sums)) * len(sums) < 2**63 if model.n else True
    for batch in batches:
        if len(batch):
            x = _matrix(batch["steps"])
            whole = x if fits else x.astype(object)
            squares, with_sums = (whole * whole).sum(axis=1).tolist(), (whole @ sums).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + constant) for a, b in zip(squares, with_sums, strict=True)]
            yield pa.record_batch(
                [batch["id"], pa.array(deviation, pa.decimal128(38, 0)), pa.array(model.project(x).tolist(), pa.list_(pa.float64()))], ["id", "deviation", "whitened"]
            )


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each vector and component: the id, ``component`` (from 1, falling variance), ``n``
    distinct vectors, ``deviation`` (squared distance from the mean in steps, times n squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened values is from the identity, at most)."""
    rows = embeddings.select(embeddings[id_col].alias("id"), grid_steps(embeddings[vector_col]).alias("steps")).filter("steps IS NOT NULL")
    reach = F.max(F.greatest(F.array_max("steps"), -F.array_min("steps")))
    usual = rows.groupBy(F.size("steps").alias("length")).agg(F.count("*").alias("rows"), reach.alias("reach")).orderBy(F.desc("rows"), "length").first()
    length, reach = (usual["length"], usual["reach"]) if usual else (0, 0)
    if reach > 2**31:
        raise ValueError(f"an entry lies {reach} steps from zero; whitening is exact up to {2**31}")
    rows = rows.filter(F.size("steps") == length)
    model = fit(rows, components) or Whitening(0, [], np.empty(0), np.empty((0, 0)), 0.0)
    schema = T.StructType([rows.schema["id"], T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return (
        rows.mapInArrow(lambda batches: _whitened(batches, model, reach), schema)
        .select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("i") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("i")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
