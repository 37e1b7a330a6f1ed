"""Grid search from per-fold normal-equation statistics: one pass over the rows for every fold.

Every fold's feature vector is an affine function of one fold-independent raw design per row::

    r = [1, u_1..u_p, m_1..m_p, y, one indicator per raw level (NULL included) of each category]

where ``u_i`` is the observed number (0 when missing) and ``m_i`` flags a missing one. A fold's
median fill, standard scaling, mode fill and level dictionary only change the linear map from ``r``
to that fold's features. So one pass over the rows gives each fold's ``sum r r^T``; summing the other
folds gives its training statistics, and the fold itself gives its held-out statistics.

For each fold and candidate the elastic net is then fitted in a Spark task on the fold's centred
normal equations, so the fits no longer read the rows. They start from the ridge solution on ``d``
pseudo-rows with the same normal equations (from an eigendecomposition of the feature covariance).
A task sends back ``d`` weights, not the ``O(d^2)`` numbers it works on. The intercept follows from
the means, and the held-out RMSE of every candidate follows in closed form from the held-out
statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from tabprice.operators.counts import NAME, VALUE, value_counts
from tabprice.plans.features import FeatureState

HELD_SUMS = 1 << 24  # sums that a task holds before it hands some on: 128 MB
EIGEN_FLOOR = 1e-12  # eigenvalues below this share of the largest carry no information
EXACT = 1e-8  # relative error up to which a linear system counts as solved
RIDGE = 1e-6  # least squared penalty of the weights that a fit starts from, relative to the largest eigenvalue
MAX_STEPS = 5_000  # of the gradient method; its active set is then settled exactly
STILL = 1e-7  # relative change of the weights at which its steps end
GAP = 1e-7  # accepted distance of an objective from its minimum, relative to its value


class RawIndex:
    """Positions of the raw design entries: dense part, then each category's levels (NULL as None)."""

    def __init__(self, numeric: list[str], levels: dict[str, list]):
        self.numeric = numeric
        self.dense = ["1", *[f"u:{c}" for c in numeric], *[f"m:{c}" for c in numeric], "y"]
        self.pos = {name: i for i, name in enumerate(self.dense)}
        for c, lvls in levels.items():
            for lv in lvls:
                self.pos[(c, lv)] = len(self.pos)
        self.size = len(self.pos)


def _dense_columns(numeric: list[str]) -> list:
    one = F.lit(1.0)
    us = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]
    ms = [F.col(c).isNull().cast("double") for c in numeric]
    return [one, *us, *ms, F.coalesce(F.col(LABEL).cast("double"), F.lit(0.0))]


def gram(dense: np.ndarray, slots: np.ndarray, size: int) -> np.ndarray:
    """Upper triangle of ``sum r r^T``. A row has the numbers ``dense`` in front and ones at its ``slots``, which ascend."""
    a, b = np.triu_indices(slots.shape[1])
    out = np.bincount((slots[:, a] * size + slots[:, b]).ravel(), minlength=size * size).astype(float).reshape(size, size)
    q = dense.shape[1]
    out[:q, :q] = np.triu(dense.T @ dense)
    for i in range(q):
        out[i] += np.bincount(slots.ravel(), np.repeat(dense[:, i], slots.shape[1]), size)
    return out


def fold_statistics(
    folded: DataFrame, k: int, numeric=NUMERIC_FEATURES, categories=CATEGORY_FEATURES, levels: dict[str, list] | None = None
) -> tuple[RawIndex, np.ndarray]:
    """``sum r r^T`` per fold as an array of shape ``(k, D, D)``, from one pass over the rows.

    Each task adds up its rows and hands on the sums, of which there are no more than pairs of levels. ``levels`` holds the
    values of each category, if they are known.
    """
    if levels is None:
        levels = {c: [] for c in categories}
        for r in value_counts(folded, categories).collect():
            levels[r[NAME]].append(r[VALUE])
    index = RawIndex(list(numeric), {c: [None, *sorted(levels.get(c, []))] for c in categories})
    size, q = index.size, len(index.dense)
    held = max(1, HELD_SUMS // size**2)

    def entries(fold: int, sums: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(sums)
        return pa.RecordBatch.from_pydict({"fold": np.full(len(i), fold, "int32"), "i": i.astype("int32"), "j": j.astype("int32"), "total": sums[i, j]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            folds = batch.column(0).to_numpy()
            dense = np.column_stack([batch.column(1 + i).to_numpy() for i in range(q)])
            slots = np.empty((len(folds), len(categories)), "int64")
            for n, c in enumerate(categories):
                values = batch.column(1 + q + n)
                known = pa.array([None, *sorted(levels.get(c, []))], values.type)
                slots[:, n] = index.pos[(c, None)] + pc.index_in(values, known).to_numpy()
            for f in np.unique(folds).tolist():
                if f not in sums and len(sums) == held:
                    yield entries(*sums.popitem())
                part = gram(dense[folds == f], slots[folds == f], size)
                sums[f] = sums[f] + part if f in sums else part
        for f, part in sums.items():
            yield entries(f, part)

    rows = folded.select("fold", *[e.alias(f"_v{i}") for i, e in enumerate(_dense_columns(numeric))], *categories)
    parts = rows.mapInArrow(add_up, "fold int, i int, j int, total double")
    in_fold = [F.sum(F.when(F.col("fold") == f, F.col("total")).otherwise(0.0)) for f in range(k)]
    stats = np.zeros((k, size, size))
    for r in parts.groupBy("i", "j").agg(F.array(*in_fold).alias("totals")).collect():
        stats[:, r["i"], r["j"]] = stats[:, r["j"], r["i"]] = r["totals"]
    return index, stats


def design_map(state: FeatureState, index: RawIndex) -> np.ndarray:
    """Matrix mapping the raw design ``r`` to ``[x (state's slots), 1, y]`` for this feature state."""
    d = len(state.layout())
    out = np.zeros((d + 2, index.size))
    for i, c in enumerate(state.numeric):
        s = state.scale(c)
        out[i, index.pos["1"]] = -state.means[c] / s
        out[i, index.pos[f"u:{c}"]] = 1.0 / s
        out[i, index.pos[f"m:{c}"]] = state.medians[c] / s
    slot = len(state.numeric)
    for c in state.categories:
        for lv in state.levels[c]:
            if (c, lv) in index.pos:
                out[slot, index.pos[(c, lv)]] = 1.0
            if lv == state.modes[c] and (c, None) in index.pos:
                out[slot, index.pos[(c, None)]] = 1.0
            slot += 1
    out[d, index.pos["1"]] = 1.0
    out[d + 1, index.pos["y"]] = 1.0
    return out


def moments(gram: np.ndarray) -> dict:
    """Count, means and population (co)variances of ``[x, 1, y]`` from its Gram matrix."""
    d = gram.shape[0] - 2
    n = gram[d, d]
    mean_x, mean_y = gram[:d, d] / n, gram[d + 1, d] / n
    return {
        "n": n,
        "mean_x": mean_x,
        "mean_y": mean_y,
        "sxx": gram[:d, :d] / n - np.outer(mean_x, mean_x),
        "sxy": gram[:d, d + 1] / n - mean_x * mean_y,
        "xx": gram[:d, :d],
        "xy": gram[:d, d + 1],
        "yy": gram[d + 1, d + 1],
        "sx": gram[:d, d],
        "sy": gram[d + 1, d],
    }


def pseudo_rows(sxx: np.ndarray, sxy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``Z`` and labels ``t`` with ``Z'Z/m = sxx`` and ``Z't/m = sxy`` (``m`` = rows of ``Z``)."""
    lam, vec = np.linalg.eigh((sxx + sxx.T) / 2)
    keep = lam > max(lam.max(), 0.0) * EIGEN_FLOOR
    m = int(keep.sum())
    root = np.sqrt(lam[keep])
    z = np.sqrt(m) * root[:, None] * vec[:, keep].T
    t = np.sqrt(m) * (vec[:, keep].T @ sxy) / root
    return z, t


def equivalent_rows(spark: SparkSession, train: dict, label_std: float) -> DataFrame:
    """About two rows (``x``, ``y``) for each feature with the means and (co)variances of all training rows.

    They lie in pairs on both sides of the means. The last pair has the part of the label's variance that no feature explains.
    A least-squares fit, penalised or not, sees nothing else of its rows.
    """
    z, t = pseudo_rows(train["sxx"], train["sxy"])
    pairs = len(t) + 1
    stretch = np.sqrt(pairs / max(len(t), 1))
    rest = np.sqrt(max(pairs * label_std**2 - stretch**2 * (t @ t), 0.0))
    x, y = np.vstack([stretch * z, np.zeros(z.shape[1])]), np.append(stretch * t, rest)
    mean_x, mean_y = train["mean_x"], train["mean_y"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pair, side = batch["id"].to_numpy() // 2, 1.0 - 2.0 * (batch["id"].to_numpy() % 2)
            yield pd.DataFrame({"x": list(mean_x + side[:, None] * x[pair]), "y": mean_y + side * y[pair]})

    return spark.range(2 * pairs).mapInPandas(place, "x array<double>, y double")


def heldout_rmse(held: dict, w: np.ndarray, b: float) -> float:
    """RMSE of ``x.w + b`` on the held-out rows, from their Gram statistics."""
    sse = (
        held["yy"] - 2 * w @ held["xy"] - 2 * b * held["sy"] + w @ held["xx"] @ w + 2 * b * (w @ held["sx"]) + held["n"] * b * b
    )
    return float(np.sqrt(max(sse, 0.0) / held["n"]))


def direction(system: np.ndarray, missing: np.ndarray) -> tuple[np.ndarray, float]:
    """Where ``system @ move = missing`` leads, and how far to go: 1, or without end where the objective falls in a straight line.

    That happens along columns that add up to a constant, as the indicators of one category do.
    """
    try:
        move = np.linalg.solve(system, missing)
        if np.abs(system @ move - missing).max(initial=0.0) <= EXACT * np.abs(missing).max(initial=0.0):
            return move, 1.0
    except np.linalg.LinAlgError:
        pass
    lam, vec = np.linalg.eigh(system)
    part, solvable = vec.T @ missing, lam > lam.max() * EIGEN_FLOOR
    straight = vec[:, ~solvable] @ part[~solvable]
    if np.abs(straight).max(initial=0.0) > EXACT * np.abs(missing).max():
        return straight, np.inf
    return vec[:, solvable] @ (part[solvable] / lam[solvable]), 1.0


def settle_weights(train: dict, start: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The weights that minimise the objective, from approximate ones.

    The weights that are not zero, and their signs, form an active set. For a given set the best weights solve a linear
    system. A weight that would change its sign on the way there leaves the set, and once none does, the column whose slope
    exceeds the penalty most joins it. The end is reached when no slope exceeds it by more than a share of ``GAP``, which bounds the
    objective's distance from its minimum by that share of its value.
    """
    w, sxx, sxy = start.copy(), train["sxx"], train["sxy"]
    active, sign = w != 0, np.sign(w)
    while True:
        on = np.flatnonzero(active)
        if len(on):
            system = sxx[np.ix_(on, on)] + l2 * np.eye(len(on))
            move, reach = direction(system, sxy[on] - l1 * sign[on] - system @ w[on])
            back = move * sign[on] < 0
            crossing = np.full(len(on), np.inf)
            crossing[back] = -w[on][back] / move[back]
            first = crossing.min() if l1 > 0 else np.inf
            if first < reach:
                w[on] += first * move
                left = on[crossing <= first]
                w[left], active[left] = 0.0, False
                continue
            w[on] += move if np.isfinite(reach) else 0.0
        slope = sxy - sxx @ w
        excess = np.where(active | (np.diag(sxx) <= 0), 0.0, np.abs(slope) - l1)
        worst = int(np.argmax(excess))
        if excess[worst] <= GAP * max(l1, EXACT * np.abs(sxy).max()):
            return w
        active[worst], sign[worst] = True, np.sign(slope[worst])


def ridge_weights(z: np.ndarray, t: np.ndarray, l2: float) -> np.ndarray:
    """The minimum for pseudo-rows without the penalty on absolute weights. Rows ``z`` are at right angles to each other."""
    spread = (z * z).sum(axis=1) / len(t)
    return z.T @ (t / (spread + max(l2, RIDGE * spread.max()))) / len(t)


def approach(train: dict, start: np.ndarray, l1: float, l2: float, steepest: float) -> np.ndarray:
    """Weights near the minimum, by accelerated proximal gradient steps that start afresh when they overshoot.

    ``steepest`` is the largest eigenvalue of the covariance. The steps end when they hardly move the weights.
    """
    sxx, sxy, length = train["sxx"], train["sxy"], 1.0 / (steepest + l2)
    w, ahead, pace = start, start, 1.0
    for _ in range(MAX_STEPS):
        moved = ahead - length * (sxx @ ahead + l2 * ahead - sxy)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - l1 * length, 0.0)
        step = moved - w
        if np.abs(step).max() <= STILL * np.abs(moved).max():
            return moved
        if (ahead - moved) @ step > 0:
            ahead, pace = moved, 1.0
        else:
            faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead, pace = moved + (pace - 1) / faster * step, faster
        w = moved
    return w


def fit_on_statistics(
    spark: SparkSession, train: dict, candidates: list[tuple[int, float, float]], pool: ThreadPoolExecutor
) -> dict[int, tuple[np.ndarray, float]]:
    """Elastic-net weights and intercept per candidate, each fitted in a task of its own that sends back the weights alone."""
    z, t = pseudo_rows(train["sxx"], train["sxy"])
    steepest = float((z * z).sum(axis=1).max() / len(t))
    penalties = [(cid, alpha * l1, alpha * (1 - l1)) for cid, alpha, l1 in candidates]
    starts = pool.map(lambda p: (*p, ridge_weights(z, t, p[2]).tolist()), penalties)
    system = {name: train[name] for name in ("sxx", "sxy")}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [approach(system, w, l1, l2, steepest) for w, l1, l2 in zip(batch["w"], batch["l1"], batch["l2"])]
            batch["w"] = [settle_weights(system, w, l1, l2) for w, l1, l2 in zip(near, batch["l1"], batch["l2"])]
            yield batch

    schema = "id int, l1 double, l2 double, w array<double>"
    rows = spark.createDataFrame(list(starts), schema).repartition(len(candidates))
    weights = {r["id"]: np.array(r["w"]) for r in rows.mapInPandas(fit, schema).collect()}
    return {cid: (w, float(train["mean_y"] - train["mean_x"] @ w)) for cid, w in weights.items()}
