"""Whitening of embeddings: their principal components, scaled to unit variance.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has read.  A further vector changes the centred scatter by one term of rank
one, so the new eigenvalues are the roots of a secular equation between the old
ones.  Spectra of tasks are combined by the same step, a few at a time.  What
comes out spans the data; one more pass over all vectors, projected on it, gives
the components to full precision (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored

#: Components x become the integers floor(SCALE * x) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Spectra that one task combines in a round.
FAN_IN = 16
_EPS = np.finfo(float).eps
_SPECTRUM = "n long, total array<long>, eigenvalues array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``pole i - root j`` for the roots of 1 + sum(weights / (poles - x)) = 0.

    Poles ascend strictly and weights are positive, so root j lies between pole
    j and the next one.  Roots are found as offsets from their nearer pole: this
    keeps small distances exact, which the eigenvectors depend on.
    """
    m = len(poles)
    upper = np.append(poles[1:], poles[-1] + 1.01 * weights.sum())
    gap = upper - poles
    below = np.arange(m)[:, None] <= np.arange(m)

    def at(distances: np.ndarray) -> tuple[np.ndarray, ...]:
        terms = weights[:, None] / distances
        slopes = terms / distances
        return 1 + terms.sum(0), 1 + np.abs(terms).sum(0), np.where(below, slopes, 0).sum(0), np.where(below, 0, slopes).sum(0)

    value = at(poles[:, None] - (poles + gap / 2))[0]
    near_upper = (value < 0) & (np.arange(m) < m - 1)
    origin = np.where(near_upper, upper, poles)
    shifted, to_upper = poles[:, None] - origin, upper - origin
    low = np.where(near_upper, -gap / 2, np.where(value < 0, gap / 2, 0))
    high = np.where(near_upper, 0, np.where(value < 0, gap, gap / 2))
    x = (low + high) / 2
    for _ in range(60):
        value, size, left, right = at(shifted - x)
        done = np.abs(value) <= 4 * m * _EPS * size
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The two sums, below and above the root, are each replaced by one pole that touches them.
        near, far = np.diagonal(shifted) - x, to_upper - x
        c = value - left * near - right * far
        a = c * (near + far) + left * near**2 + right * far**2
        root = np.sqrt(np.maximum(a * a - 4 * value * near * far * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a > 0, 2 * value * near * far / (a + root), (a - root) / (2 * c))
            step[-1] = near[-1] + left[-1] * near[-1] ** 2 / c[-1]
        new = x + step
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return shifted - x


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of the centred scatter of integer vectors."""

    def __init__(self, n: int, total: np.ndarray, eigenvalues: np.ndarray, basis: np.ndarray):
        self.n, self.total, self.eigenvalues, self.basis = n, total, eigenvalues, basis

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(0), np.zeros((width, 0)))

    def _add_rank_one(self, v: np.ndarray, factor: float) -> None:
        """Add factor * v v' to the scatter."""
        z = self.basis.T @ v
        rest = v - self.basis @ z
        again = self.basis.T @ rest  # a second pass keeps the new direction orthogonal
        z, rest = z + again, rest - self.basis @ again
        length = np.sqrt(rest @ rest)
        if length > 1e-10 * np.sqrt(v @ v) and self.basis.shape[1] < len(v):
            self.basis = np.column_stack([rest / length, self.basis])
            self.eigenvalues, z = np.insert(self.eigenvalues, 0, 0.0), np.insert(z, 0, length)
        d, norm = self.eigenvalues, z @ z
        if not norm:
            return
        slack = 8 * _EPS * max(d[-1], factor * norm)
        # Deflation: of two equal eigenvalues one can be turned away from v, and
        # eigenvectors that v doesn't touch stay as they are.
        for i in np.flatnonzero(np.diff(d) <= slack):
            r = np.hypot(z[i], z[i + 1])
            if r:
                c, s = z[i + 1] / r, z[i] / r
                self.basis[:, [i, i + 1]] = self.basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, r
        live = np.flatnonzero(factor * np.abs(z) * np.sqrt(norm) > slack)
        if not len(live):
            return
        poles = d[live]
        distances = secular_roots(poles, factor * z[live] ** 2)
        # The roots belong exactly to a vector close to z; its eigenvectors are orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        logs = np.log(np.abs(distances)).sum(1) - np.log(np.abs(between)).sum(1)
        vectors = np.copysign(np.exp(logs / 2), z[live])[:, None] / distances
        vectors /= np.sqrt((vectors**2).sum(0))
        self.basis[:, live] = self.basis[:, live] @ vectors
        d = d.copy()
        d[live] = poles - np.diagonal(distances)
        order = np.argsort(d, kind="stable")
        self.eigenvalues, self.basis = d[order], self.basis[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one vector."""
        if self.n:
            self._add_rank_one(x - self.total / self.n, self.n / (self.n + 1))
        self.n, self.total = self.n + 1, self.total + x

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        if self.n and other.n:
            self._add_rank_one(other.total / other.n - self.total / self.n, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.eigenvalues, other.basis.T, strict=True):
            if value > 0:
                self._add_rank_one(vector, value)
        self.n, self.total = self.n + other.n, self.total + other.total

    def to_batch(self) -> pa.RecordBatch:
        columns = [[self.n], [self.total], [self.eigenvalues], [self.basis.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["n", "total", "eigenvalues", "basis"])

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        total, values = np.array(row["total"], np.int64), np.array(row["eigenvalues"], float)
        return cls(row["n"], total, values, np.array(row["basis"], float).reshape(len(total), len(values)))


def integers(lists: pa.Array, width: int) -> np.ndarray:
    """floor(SCALE * x) + OFFSET of all components; shorter vectors go on with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out).astype(np.int64) + OFFSET


def fit_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows of ``vectors``: one a task, then combined ``FAN_IN`` at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            for x in integers(batch["embedding"], width):
                own.add(x)
        if own.n:
            yield own.to_batch()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            for row in batch.to_pylist():
                own.merge(Spectrum.from_row(row))
        if own.n:
            yield own.to_batch()

    spectra = stored(vectors.select("embedding").mapInArrow(read, _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        spectra = stored(spectra.repartition(-(-left // FAN_IN)).mapInArrow(combine, _SPECTRUM), "spectra")
    return Spectrum.from_row(spectra.first().asDict()) if left else Spectrum.empty(width)


def mean_product(vectors: DataFrame, width: int, centre: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The mean of y y' over all rows, where y is a row less ``centre``, projected ``onto`` columns."""
    k = onto.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((k, k))
        for batch in batches:
            y = (integers(batch["embedding"], width) - centre) @ onto
            n, total = n + len(y), total + y.T @ y
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k + 1)), pa.array(np.append(total.ravel(), n))], ["at", "value"])

    sums = vectors.select("embedding").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(k * k + 1)
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out[:-1].reshape(k, k) / out[-1]


def principal_components(vectors: DataFrame, width: int, k: int) -> tuple[Spectrum, np.ndarray, np.ndarray, float]:
    """The spectrum, up to ``k`` components as columns, their variances, and the total variance."""
    spectrum = fit_spectrum(vectors, width)
    if not spectrum.basis.shape[1]:
        return spectrum, np.zeros((width, 0)), np.zeros(0), 0.0
    basis, _ = np.linalg.qr(spectrum.basis)
    projected = mean_product(vectors, width, spectrum.total / spectrum.n, basis)
    values, turn = np.linalg.eigh(projected)
    chosen = np.argsort(-values)[:k]
    chosen = chosen[values[chosen] > width * _EPS * values.max()]
    return spectrum, basis @ turn[:, chosen], values[chosen], float(np.trace(projected))


def _usable(column: str) -> Column:
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(column).isNotNull() & F.coalesce(finite, F.lit(False))


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Each vector's values on the first ``k`` principal components, with unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns for each row and
    component: ``vec_id``, ``component`` from 1 by falling variance, ``n`` (rows
    that take part), ``deviation`` (sum of (n * x - S)^2 over the dimensions, S
    being the sum of all rows; null if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Rows with a null vector, or a component that is null or not finite, take no
    part.  Rows with a null or repeated id do.  Shorter vectors go on with zeros.
    Components without variance are left out, so equal vectors give no row, and
    neither does an empty table.  Only matrices as wide as a vector are
    collected, however many rows there are.
    """
    rows = vectors.where(_usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    spectrum, components, variances, all_variance = principal_components(rows, width, k)
    n, total, found = spectrum.n, spectrum.total, len(variances)
    centre, scaled = total / max(n, 1), components / np.sqrt(variances)
    error = float(np.abs(mean_product(rows, width, centre, scaled) - np.eye(found)).max()) if found else 0.0
    explained = variances / all_variance if found else variances

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if found else ():
            x = integers(batch["embedding"], width)
            size = len(x)
            fits = (((x - centre) * n) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            exact = ((np.where(fits[:, None], x, 0) * n - np.where(fits[:, None], total, 0)) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(size), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * found, n)),
                    pa.array(np.repeat(exact, found), mask=np.repeat(~fits, found)),
                    pa.array(((x - centre) @ scaled).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * found, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(run, schema)
