"""Whitened principal components of vectors, from an eigendecomposition that is updated vector by vector.

Each task keeps the mean and the spectrum of the vectors it has seen. A new vector changes their covariance by one
centred rank-one term, and the new eigenvalues solve a secular equation; directions that the term does not
touch are deflated, that is, left alone. Spectra of several tasks are merged in the same way, one
rank-one term for each eigenvector and one for the distance of the means. Rounding adds up over many updates, so at the end
one distributed pass measures the covariance along the directions found, and a Rayleigh-Ritz step turns them
into eigenvectors to double precision.

Entries are rounded down to multiples of 1/64 and kept as integers, so counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus
from tabprice.sources.tables import new_run_folder, write_table

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000  # an entry c becomes floor(STEPS * c) + OFFSET
FAN_IN = 16  # spectra merged by one task
TINY = 1e-14  # relative to the largest eigenvalue: what counts as no change
ENOUGH = 1e-12  # relative change of a root after which it counts as found
NO_SPREAD = 1e-12  # relative to the whole variance: components below have no direction


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(poles) + z z'`` for rising, distinct ``poles`` and ``weights = z * z > 0``.

    Each lies between its pole and the next. Returns the nearer pole's index and the distance from it, which keeps
    the digits that the sum would lose. Steps fit a curve with the two neighbouring poles, or halve
    the interval where that leaves it.
    """
    n, total = len(poles), weights.sum()
    each, upper = np.arange(n), np.r_[poles[1:], poles[-1] + total]
    gap = upper - poles
    distance = poles[None, :] - poles[:, None]  # of every pole from root i's own
    at_middle = 1 + (weights / (distance - gap[:, None] / 2)).sum(axis=1)
    near = np.where((at_middle < 0) & (each < n - 1), each + 1, each)
    low = np.where(near > each, -gap / 2, np.where(at_middle < 0, gap / 2, 0.0))
    high = np.where(near > each, 0.0, np.where(at_middle < 0, gap, gap / 2))
    distance = poles[None, :] - poles[near][:, None]
    own, following = poles - poles[near], upper - poles[near]
    below = each[None, :] <= each[:, None]
    root = (low + high) / 2
    for _ in range(60):
        apart = distance - root[:, None]
        terms = weights / apart
        value, slopes = 1 + terms.sum(axis=1), terms / apart
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        left, right = own - root, following - root
        slope_below = np.where(below, slopes, 0).sum(axis=1)
        slope_above = slopes.sum(axis=1) - slope_below
        a = (left + right) * value - left * right * (slope_below + slope_above)
        b = left * right * value
        c = value - left * slope_below - right * slope_above
        reach = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - reach) / (2 * c), 2 * b / (a + reach))
            moved = root + step
        inside = (moved >= low) & (moved <= high) & (moved != 0)
        moved = np.where(inside, moved, (low + high) / 2)
        settled = np.abs(moved - root) <= ENOUGH * np.abs(moved)
        root = moved
        if settled.all():
            break
    return near, root


class Spectrum:
    """Count, mean and scatter (eigenvalues and eigenvectors) of the vectors seen so far."""

    def __init__(self, size: int, count: float = 0.0, mean=None, values=None, vectors=None):
        self.count = count
        self.mean = np.zeros(size) if mean is None else np.array(mean, dtype=float)
        self.values = np.zeros(size) if values is None else np.array(values, dtype=float)
        self.vectors = np.eye(size) if vectors is None else np.array(vectors, dtype=float).reshape(size, size)

    def add_term(self, v: np.ndarray) -> None:
        """Add ``v v'`` to the scatter."""
        z, d, q = v @ self.vectors, self.values, self.vectors
        scale = max(d[-1], v @ v)
        if scale == 0:
            return
        # Among equal eigenvalues any directions will do: turn them so that only one of them meets v.
        for i in np.flatnonzero(np.diff(d) <= TINY * scale):
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                turn = np.array([[z[i + 1], z[i]], [-z[i], z[i + 1]]]) / length
                q[:, i : i + 2] = q[:, i : i + 2] @ turn
                z[i], z[i + 1] = 0.0, length
        active = np.flatnonzero(z * z > TINY * TINY * scale)
        if len(active):
            poles, z = d[active], z[active]
            near, root = secular_roots(poles, z * z)
            gaps = (poles[near] - poles[:, None]) + root  # of every root from pole i
            # Weights for which these roots are exact give eigenvectors that stay orthogonal.
            between = poles[None, :] - poles[:, None]
            np.fill_diagonal(between, 1.0)
            exact = np.sqrt(np.abs(np.prod(gaps / between, axis=1)))
            turned = np.copysign(exact, z)[:, None] / gaps
            q[:, active] = q[:, active] @ (turned / np.linalg.norm(turned, axis=0))
            d[active] = poles[near] + root
            order = np.argsort(d, kind="stable")
            self.values, self.vectors = d[order], q[:, order]

    def add(self, x: np.ndarray) -> None:
        self.merge_mean(x, 1.0)

    def merge_mean(self, mean: np.ndarray, count: float) -> None:
        away = mean - self.mean
        total = self.count + count
        self.add_term(away * np.sqrt(self.count * count / total))
        self.mean += away * (count / total)
        self.count = total

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add_term(vector * np.sqrt(value))
        self.merge_mean(other.mean, other.count)

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame(
            {"part": [part], "count": [self.count], "mean": [self.mean], "values": [self.values], "vectors": [self.vectors.ravel()]}
        )


SPECTRUM = "part int, count double, mean array<double>, values array<double>, vectors array<double>"


def integer_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the entries as integers, and drop rows whose vector is NULL or holds a NULL or non-finite entry."""
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(column, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double")).cast("long") + OFFSET)
    return rows.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(usable).withColumn("x", x)


def spectrum_of(vectors: DataFrame, size: int, origin: np.ndarray) -> Spectrum:
    """Spectrum of the column ``x``, taken from ``origin``: one for each task, merged ``FAN_IN`` at a time."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spectrum, part = Spectrum(size), 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for x in batch["x"]:
                spectrum.add((x - origin).astype(float))
        if spectrum.count:
            yield spectrum.row(part)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spectra = [Spectrum(size, *values) for values in rows[["count", "mean", "values", "vectors"]].itertuples(index=False)]
        for other in spectra[1:]:
            spectra[0].merge(other)
        return spectra[0].row(int(rows["part"].iloc[0]) // FAN_IN)

    folder = new_run_folder(vectors.sparkSession, "spectra")
    parts = vectors.select("x", F.spark_partition_id().alias("part")).mapInPandas(fold, SPECTRUM)
    level, spectra = 0, write_table(parts, f"{folder}/0")
    while (left := spectra.agg(F.count("part"), F.max("part")).first())[0] > 1:
        level += 1
        merged = spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInPandas(merge, SPECTRUM)
        spectra = write_table(merged, f"{folder}/{level}")
    return Spectrum(size, *spectra.drop("part").first()) if left[0] else Spectrum(size)


def covariance_along(vectors: DataFrame, project, size: int, count: int) -> np.ndarray:
    """Mean of ``p p'`` over all vectors, where ``project`` gives the rows ``p`` of a block of vectors."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                p = project(np.stack(batch["x"]))
                total += p.T @ p
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    sums = vectors.select("x").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    out = np.zeros(size * size)
    for cell, value in sums.collect():
        out[cell] = value / count
    return out.reshape(size, size)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``vec_id, embedding`` rows, fitted on their distinct integer vectors.

    Returns for each usable row and component ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    ``n`` distinct vectors were fitted; ``deviation`` is the sum of ``(n * x - S)^2`` over the dimensions, where S
    holds their sums; ``explained`` is the component's share of the variance; ``identity_error`` tells how far the whitened
    covariance is from the identity at most. Rows whose vector is NULL, empty, or holds a NULL or non-finite entry are left out, and so
    are vectors of another length than the longest. Components without variance are not returned: a single distinct vector, or an empty
    table, gives no rows. Repeated rows count once in the fit and are all returned.
    """
    output = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    spark = rows.sparkSession
    usable = integer_vectors(rows).select("vec_id", "x")
    size = usable.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return spark.createDataFrame([], output)
    usable = usable.where(F.size("x") == size)
    distinct = write_table(usable.select("x").distinct(), new_run_folder(spark, "vectors"))
    sums = distinct.agg(F.count("x"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    count, sums = int(sums[0]), np.array(sums[1:], dtype=np.int64)
    origin = sums // count  # whole steps are taken off exactly, the rest of the mean after that
    rest = (sums - count * origin) / count

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - origin) - rest

    basis = np.linalg.qr(spectrum_of(distinct, size, origin).vectors)[0]
    values, turn = np.linalg.eigh(covariance_along(distinct, lambda x: centred(x) @ basis, size, count))
    whole = values.sum()
    used = [i for i in np.argsort(-values)[:components] if values[i] > NO_SPREAD * whole]
    if not used:
        return spark.createDataFrame([], output)
    to_white = basis @ turn[:, used] / np.sqrt(values[used])
    explained = values[used] / whole
    white = covariance_along(distinct, lambda x: centred(x) @ to_white, len(used), count)
    error = float(np.abs(white - np.eye(len(used))).max())

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x, k = np.stack(batch["x"]), len(used)
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].astype("Int64").repeat(k).array,
                    "component": np.tile(np.arange(1, k + 1), len(x)),
                    "n": count,
                    "deviation": ((count * x - sums) ** 2).sum(axis=1).repeat(k),
                    "whitened": (centred(x) @ to_white).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": error,
                }
            )

    return usable.mapInPandas(transform, output)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every vector of ``embeddings``."""
    return whiten(read_corpus(spark, data_dir, "embeddings"))
