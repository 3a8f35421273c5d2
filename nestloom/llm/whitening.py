"""Whitens vectors by an eigendecomposition that grows vector by vector.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the
vectors that it has read. One more vector is a centred rank-one update: the new
eigenvalues are the roots of a secular equation, and directions that the vector
doesn't touch, or that share an eigenvalue, are deflated. The spectra of two
partitions are combined in the same way, one eigenvector at a time, in a tree of
partitions. One pass over all vectors then refines the result (Rayleigh-Ritz),
so rounding that has gathered in the updates doesn't stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm.common import stored

#: So many partitions' spectra are combined by one task.
TOGETHER = 8
#: Vectors that one task reads into a spectrum; each takes about a millisecond.
VECTORS = 10_000
#: Halvings that find a root; what they leave over is removed by the last refinement.
_HALVINGS = 32
_EPS = float(np.finfo(float).eps)


@dataclass
class Spectrum:
    """``n`` vectors with this mean; their scatter about it has these eigenvalues (rising) and eigenvectors (columns)."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Count in one more vector."""
        off = x - self.mean
        if self.n:
            self.raise_by(off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> None:
        """Count in the vectors of another spectrum."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.raise_by(np.sqrt(value) * vector)
        n, off = self.n + other.n, other.mean - self.mean
        self.raise_by(off * np.sqrt(self.n / n * other.n))
        self.mean = self.mean + off * (other.n / n)
        self.n = n

    def raise_by(self, direction: np.ndarray) -> None:
        """Add the product of ``direction`` with itself to the scatter."""
        part = self.vectors.T @ direction
        least = 8 * _EPS * max(self.values[-1], part @ part)
        self._turn_equal(part, least)
        live = np.flatnonzero(np.abs(part) * np.sqrt(part @ part) > least)
        if len(live):
            poles, part = self.values[live], part[live]
            near, offset = secular_roots(poles, part * part)
            gaps = (poles - poles[near][:, None]) - offset[:, None]  # from each root to each pole
            turned = _weights(poles, gaps, np.sign(part)) / gaps
            turned /= np.sqrt((turned * turned).sum(axis=1, keepdims=True))
            self.values[live] = poles[near] + offset
            self.vectors[:, live] = self.vectors[:, live] @ turned.T
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _turn_equal(self, part: np.ndarray, least: float) -> None:
        """Turn eigenvectors of equal value so that only the first of them keeps a share in ``part``."""
        apart = np.flatnonzero(np.diff(self.values) > least) + 1
        if len(apart) == len(self.values) - 1:
            return
        for start, stop in zip([0, *apart], [*apart, len(self.values)]):
            size = np.linalg.norm(part[start:stop])
            if stop - start > 1 and size:
                mirror = part[start:stop].copy()
                mirror[0] += np.copysign(size, mirror[0])
                own = self.vectors[:, start:stop]
                own -= np.outer(own @ mirror, mirror * (2 / (mirror @ mirror)))
                part[start] = -np.copysign(size, part[start])
                part[start + 1 : stop] = 0


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - root))``: each one's nearer pole and its distance from there.

    Poles rise, and one root lies behind each of them. All roots are halved in
    together.
    """
    k = len(poles)
    width = np.append(np.diff(poles), weights.sum())
    ahead = poles - poles[:, None]
    right = 1 + (1 / (ahead - width[:, None] / 2)) @ weights < 0
    near = np.arange(k) + right
    near[-1] = k - 1
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, width / 2)
    if right[-1]:
        low[-1], high[-1] = width[-1] / 2, width[-1] * (1 + 4 * _EPS)
    ahead = poles - poles[near][:, None]
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        below = 1 + (1 / (ahead - middle[:, None])) @ weights < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return near, (low + high) / 2


def _weights(poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The update for which the roots are exact, so that the eigenvectors made from it are at right angles."""
    k = len(poles)
    at = np.arange(k)
    other = poles[np.minimum(at[:, None] + (at[:, None] >= at), k - 1)] - poles  # each pole but the own one
    other[-1] = 1
    return signs * np.sqrt(np.abs(np.prod(-gaps / other, axis=0)))


def _matrix(column: pa.Array, size: int, dtype=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, size)


_SPECTRUM = "part long, n long, mean array<double>, `values` array<double>, vectors array<double>"


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    lists = [pa.array([x.reshape(-1)], pa.list_(pa.float64())) for x in (s.mean, s.values, s.vectors)]
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([s.n]), *lists], names=["part", "n", "mean", "values", "vectors"])


def spectrum(fit: DataFrame, size: int, column: str = "x") -> Spectrum:
    """The spectrum of all vectors in ``column``, which have ``size`` entries each."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            for x in _matrix(batch["x"], size):
                own.add(x)
        yield _row(TaskContext.get().partitionId(), own)

    def combine(rows: pa.Table) -> pa.Table:
        own = None
        for row in rows.sort_by("part").to_pylist():
            other = Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))
            if own is None or not own.n:
                own = other
            else:
                own.merge(other)
        return pa.Table.from_batches([_row(row["part"] // TOGETHER, own)])

    found = stored(fit.select(F.col(column).alias("x")).mapInArrow(fold, _SPECTRUM), "spectra")
    parts = found.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        found = found.groupBy(F.floor(F.col("part") / TOGETHER).alias("to")).applyInArrow(combine, _SPECTRUM)
        parts = -(-parts // TOGETHER)
    row = found.first()
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _products(fit: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all vectors ``x`` of ``fit``, centred first and then seen in ``basis``."""
    size, seen = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((seen, seen))
        for batch in batches:
            y = (_matrix(batch["x"], size) - centre) @ basis
            total += y.T @ y
        yield pa.record_batch({"at": np.arange(seen * seen), "v": total.reshape(-1)})

    rows = fit.mapInArrow(multiply, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros(seen * seen)
    out[rows["at"]] = rows["v"]
    return out.reshape(seen, seen) / n


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector's whitened coordinates on the first principal components, one row for each component.

    Entries are rounded down to whole numbers of 1/``steps`` first, which gives
    the vector x. Each distinct x counts once in all statistics. Columns: the
    id; ``component``, from 1 by falling variance; ``n``, the distinct vectors;
    ``deviation``, the sum of (n * x - sums)**2 over the entries, exact, or null
    if a long can't hold it; ``whitened``, with mean 0 and variance 1 over the
    distinct vectors; ``explained``, the component's share of all variance;
    ``identity_error``, how far the covariance of ``whitened`` is from the
    identity at most.

    Vectors that are null or hold null, NaN or infinite entries are left out, as
    are those that differ in length from the most common one. Components without
    variance have no rows, so a table with fewer than two distinct vectors gives
    none. Null and repeated ids keep a row for each vector.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    sound = source.where("v is not null").where(F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    rows = sound.select("id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [vec_id, *schema.replace(",", "").split()[2::2]]
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if not lengths or not lengths["size"]:
        return spark.createDataFrame([], schema).toDF(*names)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size, np.int64)
            yield pa.record_batch({"at": np.arange(size + 1), "v": np.append(x.sum(axis=0), len(x)), "most": np.append(np.abs(x).max(axis=0), 0)})

    totals = fit.mapInArrow(add_up, "at long, v long, most long").groupBy("at").agg(F.sum("v").alias("v"), F.max("most").alias("most")).orderBy("at").collect()
    sums, n, most = np.array([r["v"] for r in totals[:-1]]), totals[-1]["v"], max(r["most"] for r in totals)
    centre = sums / n
    rough = spectrum(fit.repartition(-(-n // VECTORS)), size)
    basis = np.linalg.qr(rough.vectors)[0]
    values, turn = np.linalg.eigh(_products(fit, centre, basis, n))
    whole = values.sum()
    kept = [i for i in range(size - 1, -1, -1) if values[i] > size * 4 * _EPS * whole][:components]
    if not kept:
        return spark.createDataFrame([], schema).toDF(*names)
    scaled = (basis @ turn[:, kept]) / np.sqrt(values[kept])
    error = float(np.abs(_products(fit, centre, scaled, n) - np.eye(len(kept))).max())
    explained, exact = values[kept] / whole, 2 * n * most < 1 << 62

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(kept)
        for batch in batches:
            x = _matrix(batch["x"], size, np.int64)
            white = (x - centre) @ scaled
            off = n * x - sums if exact else np.zeros_like(x)
            fits = exact & ((off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9))
            deviation = pa.array(np.where(fits, (np.where(fits[:, None], off, 0) ** 2).sum(axis=1), 0), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(each), n),
                "deviation": deviation.take(pa.array(each)), "whitened": white.reshape(-1), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error),
            })

    return rows.mapInArrow(project, schema).toDF(*names)
