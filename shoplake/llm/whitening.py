"""Whitening vectors: their principal components, each scaled to unit variance.

Every task keeps the eigenvalues and eigenvectors of the vectors it has seen and updates them one
vector at a time: a centred vector adds a matrix of rank one, whose effect on the eigenvalues solves a
secular equation. Directions that an update does not touch, and equal eigenvalues, are left out of that
equation (deflation). The tasks' results are joined by the same updates, a few results in each task, so
neither the driver nor a task ever holds more than some matrices of dimension by dimension.

The rounding of so many updates is then repaired: all vectors are projected once more on the basis
found, and the eigenvectors within that basis (Rayleigh-Ritz) are exact to double precision, because the
basis spans the whole space.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import materialize, ship_package

#: Spectra that a task updates side by side, and updates after which their vectors are made orthogonal again.
STREAMS, ORTHOGONALISE_AFTER = 8, 64
#: Partial results that one task joins.
FAN_IN = 16
#: Variance below this share of the whole is rounding, not a component.
LEAST_VARIANCE = 1e-12
#: Largest absolute value on the grid of whole numbers.
GRID_LIMIT = 2.0**62

#: Relative change at which a root counts as found; the next step would square it.
ROOT_PRECISION = 1e-6

_TINY = 8 * np.finfo(float).eps


def to_grid(vector: Column, steps: int, offset: int) -> Column:
    """Each entry c as floor(steps * c) + offset; NULL if the vector or an entry is NULL or not finite.

    Products beyond 2^62 count as 2^62.
    """
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = F.lit(GRID_LIMIT)
    return F.when(
        usable,
        F.transform(entries, lambda c: F.floor(F.greatest(-limit, F.least(limit, c * steps))) + offset),
    )


@np.errstate(divide="ignore", invalid="ignore")
def _secular_roots(values: np.ndarray, weight: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pole the root above it, as (pole it is measured from, distance to that pole).

    The roots of 1 + sum(weight / (values - x)) lie between neighbouring live poles. Each is measured
    from the nearer one, so that no digits cancel, and found by interpolating both sides with one pole each.
    """
    n, d = values.shape
    at = np.arange(d)
    following = np.full((n, d + 1), d)
    following[:, :d] = np.where(live, at, d)
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1][:, 1:]
    last = following == d
    total = weight.sum(axis=1, keepdims=True)
    upper = np.take_along_axis(values, np.where(last, 0, following), axis=1)
    gap = np.where(last, total, upper - values)
    gap = np.where(live, gap, 1.0)
    below = weight[:, None, :] * (at[None, :] <= at[:, None])
    above = weight[:, None, :] - below
    # Poles without weight are moved out of the way.
    poles = np.where(weight == 0, np.inf, values)[:, None, :]

    def sides(apart: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, ...]:
        inverse = 1 / (apart - shift[:, :, None])
        f = 1 + np.einsum("nj,nij->ni", weight, inverse)
        inverse *= inverse
        return f, np.einsum("nij,nij->ni", below, inverse), np.einsum("nij,nij->ni", above, inverse)

    middle, _, _ = sides(poles - values[:, :, None], gap / 2)
    nearer_upper = (middle < 0) & ~last
    origin = np.where(nearer_upper, upper, values)
    low = np.where(nearer_upper, -gap / 2, np.where((middle < 0) & last, gap / 2, 0.0))
    high = np.where(nearer_upper, 0.0, np.where(last & (middle < 0), gap, gap / 2))
    to_lower, to_upper = np.where(nearer_upper, -gap, 0.0), np.where(nearer_upper, 0.0, gap)
    apart = poles - origin[:, :, None]
    shift, done = (low + high) / 2, ~live
    for _ in range(60):
        f, low_slope, high_slope = sides(apart, shift)
        low, high = np.where(f < 0, shift, low), np.where(f < 0, high, shift)
        p, q = to_lower - shift, to_upper - shift
        a = (p + q) * f - p * q * (low_slope + high_slope)
        b = p * q * f
        c = f - p * low_slope - q * high_slope
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = shift + step
        new = np.where(np.isfinite(new) & (new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
        new = np.where(done, shift, new)
        done |= np.abs(new - shift) <= ROOT_PRECISION * np.abs(new)
        shift = new
        if done.all():
            break
    return origin, shift


def add_rank_one(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectra of ``vectors diag(values) vectors' + v v'``, where ``z`` is ``v`` in terms of ``vectors``.

    A stack of problems at once: ``values`` (n, d) ascending, ``vectors`` (n, d, d) in columns, ``z`` (n, d).
    """
    z = z.copy()
    norm = np.sqrt((z * z).sum(axis=1))
    tiny = (_TINY * np.maximum(np.abs(values).max(axis=1), norm * norm))[:, None]
    live = np.abs(z) * norm[:, None] > tiny
    equal = np.diff(values, axis=1) <= tiny
    if (equal & live[:, :-1]).any():
        # Of equal eigenvalues one takes the whole of z; the others stay as they are.
        vectors = vectors.copy()
        for i in np.flatnonzero((equal & live[:, :-1]).any(axis=0)):
            of = np.flatnonzero(equal[:, i] & live[:, i])
            length = np.hypot(z[of, i], z[of, i + 1])
            c, s = (z[of, i + 1] / length)[:, None], (z[of, i] / length)[:, None]
            left, right = vectors[of, :, i], vectors[of, :, i + 1]
            vectors[of, :, i], vectors[of, :, i + 1] = c * left - s * right, s * left + c * right
            z[of, i], z[of, i + 1] = 0, length
            live[of, i], live[of, i + 1] = False, True
    z = np.where(live, z, 0.0)
    if not live.any():
        return values, vectors
    origin, shift = _secular_roots(values, z * z, live)
    apart = values[:, :, None] - origin[:, None, :] - shift[:, None, :]
    turned = z[:, :, None] / np.where(apart == 0, 1.0, apart)
    length = np.sqrt((turned * turned).sum(axis=1, keepdims=True))
    turned = np.where(live[:, None, :], turned / np.where(length == 0, 1.0, length), np.eye(values.shape[1]))
    values = np.where(live, origin + shift, values)
    vectors = vectors @ turned
    if (np.diff(values, axis=1) < 0).any():
        order = np.argsort(values, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        vectors = np.take_along_axis(vectors, order[:, None, :], axis=2)
    return values, vectors


class Spectra:
    """Scatter matrices of several sets of vectors side by side, as eigenvalues and eigenvectors."""

    def __init__(self, n: np.ndarray, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors
        self.updates = 0

    @classmethod
    def empty(cls, sets: int, d: int) -> Spectra:
        return cls(np.zeros(sets), np.zeros((sets, d)), np.zeros((sets, d)), np.tile(np.eye(d), (sets, 1, 1)))

    def _update(self, v: np.ndarray) -> None:
        z = np.matmul(v[:, None, :], self.vectors)[:, 0, :]
        self.values, self.vectors = add_rank_one(self.values, self.vectors, z)
        self.updates += 1
        if self.updates % ORTHOGONALISE_AFTER == 0:
            q, r = np.linalg.qr(self.vectors)
            self.vectors = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def add(self, x: np.ndarray, present: np.ndarray) -> None:
        """One vector ``x[i]`` to each set where ``present``."""
        weight = present * self.n / (self.n + 1)
        away = x - self.mean
        self._update(away * np.sqrt(weight)[:, None])
        self.n = self.n + present
        self.mean = self.mean + away * (present / np.maximum(self.n, 1))[:, None]

    def join(self, other: Spectra) -> None:
        """The sets of ``other`` to the sets here, one to one, by one update for each eigenvector."""
        both = np.maximum(self.n + other.n, 1)
        away = other.mean - self.mean
        self._update(away * np.sqrt(self.n * other.n / both)[:, None])
        for i in range(self.values.shape[1]):
            self._update(other.vectors[:, :, i] * np.sqrt(np.maximum(other.values[:, i], 0))[:, None])
        self.mean = self.mean + away * (other.n / both)[:, None]
        self.n = self.n + other.n

    def halves(self) -> tuple[Spectra, Spectra]:
        half = len(self.n) // 2
        parts = (self.n, self.mean, self.values, self.vectors)
        return Spectra(*[p[:half] for p in parts]), Spectra(*[p[half:] for p in parts])


def _vectors(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _sum(x: np.ndarray) -> np.ndarray:
    """Exact sums per column, as whole numbers of any size."""
    high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
    return high.astype(object) * (1 << 32) + low.astype(object)


def spectrum_of(vectors: Iterator[np.ndarray], d: int, origin: np.ndarray) -> tuple | None:
    """(n, sums, spectrum) of whole-number vectors that come in blocks; measured from ``origin``."""
    n, sums, spectra = 0, np.zeros(d, object), Spectra.empty(STREAMS, d)
    for x in vectors:
        n, sums = n + len(x), sums + _sum(x)
        steps = -(-len(x) // STREAMS)
        dealt = np.zeros((steps * STREAMS, d))
        dealt[: len(x)] = x - origin
        present = (np.arange(steps * STREAMS) < len(x)).reshape(steps, STREAMS)
        for of, there in zip(dealt.reshape(steps, STREAMS, d), present, strict=True):
            spectra.add(of, there)
    if not n:
        return None
    while len(spectra.n) > 1:
        spectra, other = spectra.halves()
        spectra.join(other)
    return n, sums, spectra


def _join_spectra(a: tuple, b: tuple) -> tuple:
    a[2].join(b[2])
    return a[0] + b[0], a[1] + b[1], a[2]


def combine(parts: DataFrame, merge: Callable):
    """All rows of ``parts`` (one pickled value each) merged into one value; None without rows."""

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for frame in frames:
            for part in map(pickle.loads, frame["part"]):
                whole = part if whole is None else merge(whole, part)
        if whole is not None:
            yield pd.DataFrame({"part": [pickle.dumps(whole)]})

    parts = materialize(parts, "parts")
    while (count := parts.count()) > 1:
        parts = materialize(parts.repartition(-(-count // FAN_IN)).mapInPandas(fold, "part binary"), "parts")
    first = parts.first()
    return None if first is None else pickle.loads(first["part"])


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, in whole numbers of any size where 64 bits do not hold them."""
    if n * max(int(x.max(initial=0)), -int(x.min(initial=0))) < 1 << 61 and max(map(abs, sums)) < 1 << 61:
        return n * x - sums.astype(np.int64)
    return n * x.astype(object) - sums


def _squares(centred: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where 64 bits do not hold it."""
    if centred.dtype != object and centred.shape[1] * float(np.abs(centred).max(initial=0)) ** 2 < 2.0**62:
        return (centred * centred).sum(axis=1).tolist()
    sums = (centred.astype(object) ** 2).sum(axis=1)
    return [int(s) if s < 1 << 63 else None for s in sums]


def _products(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors of ``fit``, centred and projected on ``basis``."""
    d = len(basis)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                y = (_centred(_vectors(batch.column(0), d), n, sums) / n).astype(float) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["part"])

    return combine(fit.mapInArrow(products, "part binary"), np.add) / n


def whiten(rows: DataFrame, keep: list[str], vector: str, components: int = 16) -> DataFrame:
    """``keep`` of every row with its value on each of the first ``components`` principal components.

    ``vector`` holds whole numbers (``array<long>``, see ``to_grid``). Each distinct vector counts once
    for the components; ``n`` is their number. Rows whose vector is NULL, is empty or has another length
    than most vectors are dropped. There are fewer components where the vectors span fewer dimensions,
    and so no rows at all when all vectors are equal. ``deviation`` is NULL if it exceeds 64 bits.
    """
    ship_package(rows.sparkSession)
    schema = T.StructType(
        [T.StructField("row", T.StructType([rows.schema[c] for c in keep]))]
        + [T.StructField(c, t) for c, t in _OUTPUT]
    )
    usable = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{vector}`").alias("x")
    ).where(F.size("x") > 0)
    distinct = materialize(usable.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return rows.sparkSession.createDataFrame([], schema).select("row.*", *[c for c, _ in _OUTPUT])
    d = length["d"]
    fit = distinct.where(F.size("x") == d)
    origin = np.array(fit.first()["x"], np.int64)

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = spectrum_of((_vectors(b.column(0), d) for b in batches if b.num_rows), d, origin)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["part"])

    n, sums, spectrum = combine(fit.mapInArrow(spectra, "part binary"), _join_spectra)
    basis, _ = np.linalg.qr(spectrum.vectors[0][:, ::-1])
    variance, turn = np.linalg.eigh(_products(fit, n, sums, basis))
    trace = variance.sum()
    variance, axes = variance[::-1][:components], (basis @ turn)[:, ::-1][:, :components]
    real = variance > LEAST_VARIANCE * trace
    variance, axes = variance[real], axes[:, real]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variance))])
    scaled, explained = axes / np.sqrt(variance), variance / trace
    k = len(variance)
    error = float(np.abs(_products(fit, n, sums, scaled) - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _centred(_vectors(batch.column(1), d), n, sums)
            every = np.repeat(np.arange(batch.num_rows), k)
            columns = [
                batch.column(0).take(pa.array(every)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(every), n, np.int64)),
                pa.array(_squares(centred), pa.int64()).take(pa.array(every)),
                pa.array(((centred / n).astype(float) @ scaled).ravel()),
                pa.array(np.tile(explained, batch.num_rows)),
                pa.array(np.full(len(every), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    placed = usable.where(F.size("x") == d).mapInArrow(project, schema)
    return placed.select("row.*", *[c for c, _ in _OUTPUT])


_OUTPUT = [
    ("component", T.IntegerType()),
    ("n", T.LongType()),
    ("deviation", T.LongType()),
    ("whitened", T.DoubleType()),
    ("explained", T.DoubleType()),
    ("identity_error", T.DoubleType()),
]
