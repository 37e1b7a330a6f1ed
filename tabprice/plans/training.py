"""Elastic-net price model: penalties, cross-validated grid search, refit and persistence.

Objective of every fit (``n`` rows, features ``x``, label ``y``)::

    (1/2n) * sum (y - x.w - b)^2 + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|_2^2

MLlib's ``LinearRegression`` rescales the label by its standard deviation ``sigma`` internally, which
divides its L2 term by ``sigma``. Solving the same problem therefore takes
``regParam = alpha*l1_ratio + alpha*(1 - l1_ratio)*sigma`` and
``elasticNetParam = alpha*l1_ratio / regParam`` with ``standardization=False``. ``sigma`` is the
population deviation for the ``normal`` solver, which aggregates the normal equations in one pass and
takes up to 4,096 features; wider designs are refused before any fit.

Cross-validation refits the feature state on the training folds only and fits every candidate on the
normal equations of its training folds. The final model is fitted on the sum of all folds' equations.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import CATEGORY_FEATURES, ID, LABEL, NUMERIC_FEATURES
from tabprice.operators.ranking import assign_folds
from tabprice.plans.features import FEATURES_COL, FeatureState, feature_stages, fit_feature_state, fit_fold_states
from tabprice.plans.normal_equations import (
    RawIndex,
    design_map,
    equivalent_rows,
    fit_on_statistics,
    fold_statistics,
    heldout_rmse,
    moments,
)

NORMAL_SOLVER_MAX_FEATURES = 4096
MAX_ITER = 20_000  # far above what the grid needs
TOLERANCE = 1e-10
DEFAULT_FOLDS = 10


def penalty_params(alpha: float, l1_ratio: float, sigma: float) -> tuple[float, float]:
    """MLlib ``(regParam, elasticNetParam)`` that minimise the objective above for label deviation ``sigma``."""
    sigma = sigma if sigma and sigma > 0 else 1.0
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * sigma
    if reg == 0:
        return 0.0, 0.0
    return reg, alpha * l1_ratio / reg


def elastic_net(state: FeatureState, alpha: float, l1_ratio: float, prediction_col: str = "prediction") -> LinearRegression:
    """An MLlib estimator solving the objective above on vectors built from ``state``."""
    require_solvable(len(state.layout()))
    reg, mix = penalty_params(alpha, l1_ratio, state.label_std_pop or 0.0)
    return LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=LABEL,
        predictionCol=prediction_col,
        solver="normal",
        standardization=False,
        fitIntercept=True,
        regParam=reg,
        elasticNetParam=mix,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
    )


def require_solvable(n_features: int) -> None:
    """Fail before any fit when the design is too wide for the normal equations."""
    if n_features > NORMAL_SOLVER_MAX_FEATURES:
        raise ValueError(f"{n_features} features; at most {NORMAL_SOLVER_MAX_FEATURES} can be fitted")


def require_labels(df: DataFrame) -> None:
    """Fail before any fit when a training row has no price."""
    missing = df.where(F.col(LABEL).isNull() | F.isnan(LABEL)).limit(1).count()
    if missing:
        raise ValueError("training rows must all have a Price; found a row without one")


@dataclass
class FittedModel:
    """A feature state with its elastic-net fit, and the Spark ML pipeline that applies both."""

    state: FeatureState
    regression: LinearRegressionModel
    pipeline: PipelineModel
    alpha: float
    l1_ratio: float

    def weights(self) -> list[float]:
        return list(self.regression.coefficients.toArray())

    @property
    def intercept(self) -> float:
        return float(self.regression.intercept)


def fit_model(spark: SparkSession, rows: DataFrame, alpha: float, l1_ratio: float) -> FittedModel:
    """Learn the feature state from ``rows`` and fit one elastic net on them."""
    state = fit_feature_state(rows)
    stages = feature_stages(spark, state)
    vectors = PipelineModel(stages).transform(rows).select(FEATURES_COL, LABEL).persist()
    try:
        reg = elastic_net(state, alpha, l1_ratio).fit(vectors)
    finally:
        vectors.unpersist()
    return FittedModel(state, reg, PipelineModel(stages + [reg]), alpha, l1_ratio)


def fit_on_sums(spark: SparkSession, state: FeatureState, index: RawIndex, sums: np.ndarray, alpha: float, l1_ratio: float) -> FittedModel:
    """As ``fit_model``, for rows whose feature state and sums are known: the rows are not read again."""
    to_features = design_map(state, index)
    rows = equivalent_rows(spark, moments(to_features @ sums @ to_features.T), state.label_std_pop or 0.0)
    reg = elastic_net(state, alpha, l1_ratio).fit(rows.select(array_to_vector("x").alias(FEATURES_COL), F.col("y").alias(LABEL)))
    return FittedModel(state, reg, PipelineModel(feature_stages(spark, state) + [reg]), alpha, l1_ratio)


@dataclass
class CrossValidation:
    """Held-out error of every (candidate, fold), what was fitted without that fold, and the sums over all rows."""

    fold_rows: list = field(default_factory=list)  # (candidate_id, fold, n_heldout, rmse)
    states: list[FeatureState] = field(default_factory=list)  # by fold
    fits: dict = field(default_factory=dict)  # (candidate_id, fold) -> (weights, intercept)
    whole: tuple = ()  # feature state, raw index and sums of all rows

    def summary(self) -> list[tuple]:
        """``(candidate_id, mean_rmse, std_rmse)`` per candidate: unweighted over its folds."""
        by_cand: dict[int, list[float]] = {}
        for cid, _fold, _n, rmse in self.fold_rows:
            by_cand.setdefault(cid, []).append(rmse)
        out = []
        for cid, values in sorted(by_cand.items()):
            mean = sum(values) / len(values)
            std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
            out.append((cid, mean, std))
        return out

    def best(self) -> tuple[int, float]:
        """Candidate with the lowest mean RMSE, a tie going to the smaller id."""
        cid, mean, _std = min(self.summary(), key=lambda r: (r[1], r[0]))
        return cid, mean


def with_folds(rows: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Contiguous, unshuffled folds in ``listing_id`` order (``fold`` column, 0-based)."""
    return assign_folds(rows, ID, k)


def cross_validate(
    spark: SparkSession,
    folded: DataFrame,
    candidates: list[tuple[int, float, float]],
    k: int = DEFAULT_FOLDS,
    parallelism: int = 8,
) -> CrossValidation:
    """Score every candidate ``(candidate_id, alpha, l1_ratio)`` by k-fold cross-validation.

    ``folded`` holds the cleaned rows with a ``fold`` column. The k feature states (each learned
    from the other folds only) come from per-fold histograms and moments, and the folds' normal equations
    from one grouped pass over the rows. Every fit and held-out score then works from those sums (see
    ``normal_equations``), so the number of fits does not multiply the passes over the rows.
    """
    *states, whole = fit_fold_states(folded, k, whole=True)
    for state in [*states, whole]:
        require_solvable(len(state.layout()))
    levels = {c: sorted({level for level in whole.levels.get(c, [])}) for c in CATEGORY_FEATURES}
    index, stats = fold_statistics(folded, k, levels=levels)
    total = stats.sum(axis=0)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:

        def run_fold(f: int) -> list[tuple]:
            amap = design_map(states[f], index)
            held = moments(amap @ stats[f] @ amap.T)
            fits = fit_on_statistics(spark, moments(amap @ (total - stats[f]) @ amap.T), candidates, pool)
            found.fits |= {(cid, f): fit for cid, fit in fits.items()}
            return [(cid, f, int(round(held["n"])), heldout_rmse(held, *fits[cid])) for cid, _a, _r in candidates]

        found = CrossValidation(states=states, whole=(whole, index, total))
        with ThreadPoolExecutor(max_workers=4) as folds:
            found.fold_rows = [row for rows in folds.map(run_fold, range(k)) for row in rows]
        return found


def out_of_fold_predictions(folded: DataFrame, cv: CrossValidation, candidate_id: int) -> DataFrame:
    """Add ``prediction``: the price of each row by the candidate's fit on the folds without it.

    One pass: every row looks up the fills, scales and weights of its own fold, which are as small as a model.
    """
    models = [(state, *cv.fits[candidate_id, f]) for f, state in enumerate(cv.states)]

    weights = []
    for state, w, _ in models:
        by_column: dict = {}
        for (_slot, column, level), weight in zip(state.layout(), w):
            by_column.setdefault(column, {})[level] = weight
        weights.append(by_column)

    @F.pandas_udf("double")
    def price(rows: pd.DataFrame) -> pd.Series:
        prices = pd.Series(0.0, index=rows.index)
        for f, part in rows.groupby("fold"):
            state, _, intercept = models[f]
            total = pd.Series(intercept, index=part.index)
            for c in state.numeric:
                filled = part[c].astype(float).fillna(state.medians[c])
                total += (filled - state.means[c]) / state.scale(c) * weights[f][c][None]
            for c in state.categories:
                total += part[c].fillna(state.modes[c]).map(weights[f][c]).fillna(0.0).astype(float)
            prices[part.index] = total
        return prices

    return folded.withColumn("prediction", price(F.struct("fold", *NUMERIC_FEATURES, *CATEGORY_FEATURES)))


def save_model(model: FittedModel, path: str) -> None:
    """Save the fitted preprocessing and weights as a Spark ML pipeline folder, plus the feature state."""
    model.pipeline.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(model.state.to_json(), model.alpha, model.l1_ratio)], "state string, alpha double, l1_ratio double").write.mode(
        "overwrite"
    ).json(f"{path}/tabprice_state")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a model folder written by ``save_model``."""
    pipeline = PipelineModel.load(path)
    meta = spark.read.json(f"{path}/tabprice_state").first()
    state = FeatureState.from_json(meta["state"])
    reg = pipeline.stages[-1]
    return FittedModel(state, reg, pipeline, float(meta["alpha"]), float(meta["l1_ratio"]))
