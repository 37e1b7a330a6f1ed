"""Model jobs: feature state, folds, grid search, refit, predictions and coefficients.

Each public job is a function of ``(spark, data_dir)`` that reads the whole ``listings`` table (and
``search_grid`` / ``price_requests`` where named) from ``data_dir``. Jobs that need the tuned model
share one training run per session and input folder: the run cleans the listings, cross-validates
every grid candidate, refits the best on all cleaned rows and saves the model and the
cross-validation table under the work folder.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import CATEGORY_FEATURES, ID, LABEL, NUMERIC_FEATURES
from tabprice.plans import sql_parts as S
from tabprice.functions import normalize_make
from tabprice.plans.cleaning import DEFAULT_SEED, EXPORT_AS_OF, clean_listings
from tabprice.plans.features import FeatureState, feature_pipeline, fit_feature_state, idx_col, num_col
from tabprice.plans.listing_reports import assert_trainable, input_check
from tabprice.plans.request_checks import request_reason
from tabprice.plans.scoring import prepared_requests
from tabprice.sources.requests import dedup_requests
from tabprice.plans.training import (
    DEFAULT_FOLDS,
    CrossValidation,
    FittedModel,
    cross_validate,
    fit_model,
    fit_on_sums,
    load_model,
    out_of_fold_predictions,
    require_labels,
    save_model,
    with_folds,
)
from tabprice.sources.tables import new_run_folder, read_listings, read_requests, read_search_grid, table_path, write_table


# --------------------------------------------------------------------------------------------
# Cleaned rows and the feature state learned from all of them.


@dataclass
class CleanedListings:
    folder: str
    cleaned: DataFrame
    snapshot: DataFrame
    bounds: dict  # fences of the numeric columns


_CLEANED: dict = {}
_RUNS: dict = {}
_LOCK = threading.RLock()


def _key(spark: SparkSession, data_dir: str, tables: list[str], *extra) -> tuple:
    """Identifies a result by session, folder and the present files of its input tables."""
    inputs = [table_path(data_dir, name) for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(inputs)
    state = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return (spark.sparkContext.applicationId, data_dir, *tables, *state, *extra)


def cleaned_listings(
    spark: SparkSession, data_dir: str, normalize: bool = False, table: str = "listings", as_of: str = EXPORT_AS_OF
) -> CleanedListings:
    """Clean an export once per session and folder (seed 42); reused by later jobs."""
    key = _key(spark, data_dir, [table], normalize, as_of)
    with _LOCK:
        if key not in _CLEANED:
            raw = read_listings(spark, data_dir, table)
            if normalize:
                raw = raw.withColumn("manufactor", normalize_make("manufactor"))
            folder = new_run_folder(spark, "train")
            run = clean_listings(raw, f"{folder}/clean", as_of, DEFAULT_SEED)
            _CLEANED[key] = CleanedListings(folder, run.cleaned, run.snapshot, run.bounds)
        return _CLEANED[key]


def _state(spark: SparkSession, data_dir: str) -> tuple[FeatureState, DataFrame]:
    cleaned = cleaned_listings(spark, data_dir).cleaned
    return fit_feature_state(cleaned), cleaned


_NUM = S.NUMERIC
_CAT = S.CATEGORY


def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


FIT_MEDIAN_IMPUTER_SQL = f"{S.CLEANED_WITH} " + _union(
    [
        f"SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS fill_value, count(*) - count({c}) AS n_missing "
        f"FROM cleaned HAVING count({c}) > 0"
        for c in _NUM
    ]
)

FIT_STANDARD_SCALER_SQL = (
    f"{S.CLEANED_WITH}, med AS (SELECT {', '.join(f'median({c}) AS {c}' for c in _NUM)} FROM cleaned), "
    "mom AS (" + _union(
        [
            f"SELECT '{c}' AS column_name, avg(coalesce(c.{c}, m.{c})) AS mean, stddev_pop(coalesce(c.{c}, m.{c})) AS std, "
            f"count(c.{c}) AS n FROM cleaned c CROSS JOIN med m"
            for c in _NUM
        ]
    ) + ") SELECT column_name, mean, std, CASE WHEN std > 0 THEN std ELSE 1.0 END AS scale FROM mom WHERE n > 0"
)

FIT_MODE_IMPUTER_SQL = f"{S.CLEANED_WITH} " + _union(
    [
        f"SELECT '{c}' AS column_name, {S.mode_sql(c, 'cleaned')} AS fill_value, count(*) - count({c}) AS n_missing "
        f"FROM cleaned HAVING count({c}) > 0"
        for c in _CAT
    ]
)

FIT_ONE_HOT_SQL = f"{S.CLEANED_WITH} " + _union(
    [
        f"SELECT '{c}' AS column_name, level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER) AS position "
        f"FROM (SELECT DISTINCT {c} AS level FROM cleaned WHERE {c} IS NOT NULL)"
        for c in _CAT
    ]
)

FEATURE_LAYOUT_SQL = (
    f"{S.CLEANED_WITH}, slots AS ("
    + _union(
        [f"SELECT {i} AS block, 0 AS pos, '{c}' AS column_name, CAST(NULL AS VARCHAR) AS level FROM cleaned "
         f"HAVING count({c}) > 0" for i, c in enumerate(_NUM)]
        + [f"SELECT {100 + j} AS block, row_number() OVER (ORDER BY level) AS pos, '{c}', level "
           f"FROM (SELECT DISTINCT {c} AS level FROM cleaned WHERE {c} IS NOT NULL)" for j, c in enumerate(_CAT)]
    )
    + ") SELECT CAST(row_number() OVER (ORDER BY block, pos) - 1 AS INTEGER) AS slot, column_name, level FROM slots"
)

def _scaled_sql() -> str:
    med = ", ".join(f"median({c}) AS m_{c}" for c in _NUM)
    mom = ", ".join(
        f"avg(coalesce(c.{c}, st.m_{c})) AS a_{c}, stddev_pop(coalesce(c.{c}, st.m_{c})) AS s_{c}" for c in _NUM
    )
    cols = ", ".join(
        f"(coalesce(CAST(c.{c} AS DOUBLE), st.m_{c}) - mo.a_{c}) / CASE WHEN mo.s_{c} > 0 THEN mo.s_{c} ELSE 1.0 END AS {c}"
        for c in _NUM
    )
    return (
        f"{S.CLEANED_WITH}, st AS (SELECT {med} FROM cleaned), "
        f"mo AS (SELECT {mom} FROM cleaned c CROSS JOIN st) "
        f"SELECT c.listing_id, {cols} FROM cleaned c CROSS JOIN st CROSS JOIN mo"
    )


SCALED_NUMERIC_FEATURES_SQL = _scaled_sql()


def _unseen_sql() -> str:
    from tabprice.plans.request_reports import DECODED_SELECT_SQL, FIELD_REASON_SQL, RANGE_REASON_SQL

    plain = [c for c in _CAT if c not in S.SAMPLED]
    levels = " UNION ".join(
        [f"SELECT '{c}' AS column_name, {c} AS value FROM cleaned WHERE {c} IS NOT NULL" for c in plain]
        + [
            f"SELECT '{c}', p.{c} FROM parsed p WHERE p.{c} IS NOT NULL "
            f"AND p.listing_id IN (SELECT listing_id FROM cleaned)"
            for c in S.SAMPLED
        ]
    )
    return (
        f"{S.CLEANED_WITH}, lv AS ({levels}), rq AS (SELECT DISTINCT * FROM price_requests), "
        f"acc AS (SELECT {DECODED_SELECT_SQL} FROM rq WHERE coalesce({FIELD_REASON_SQL}, {RANGE_REASON_SQL}) IS NULL), "
        f"cells AS (SELECT column_name, value FROM (SELECT {', '.join(_CAT)} FROM acc) "
        f"UNPIVOT (value FOR column_name IN ({', '.join(_CAT)}))) "
        "SELECT column_name, value, count(*) AS n_requests FROM cells "
        "WHERE NOT EXISTS (SELECT 1 FROM lv WHERE lv.column_name = cells.column_name AND lv.value = cells.value) "
        "GROUP BY column_name, value"
    )


UNSEEN_REQUEST_LEVELS_SQL = _unseen_sql()

ASSIGN_FOLDS_SQL = (
    f"{S.CLEANED_WITH} SELECT listing_id, CAST(ntile(10) OVER (ORDER BY listing_id) - 1 AS INTEGER) AS fold FROM cleaned"
)


def fit_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value (exact median) and missing count of each numeric feature over the cleaned rows."""
    state, _ = _state(spark, data_dir)
    rows = [(c, float(state.medians[c]), int(state.numeric_missing[c])) for c in state.numeric]
    return spark.createDataFrame(rows, "column_name string, fill_value double, n_missing bigint")


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each filled numeric feature over the cleaned rows."""
    state, _ = _state(spark, data_dir)
    rows = [(c, state.means[c], state.stds[c], state.scale(c)) for c in state.numeric]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double")


def fit_mode_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value (mode, ties to the smallest) and missing count of each category feature."""
    state, _ = _state(spark, data_dir)
    rows = [(c, state.modes[c], int(state.category_missing[c])) for c in state.categories]
    return spark.createDataFrame(rows, "column_name string, fill_value string, n_missing bigint")


def fit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator position of every training level of each category feature, in code-point order."""
    state, _ = _state(spark, data_dir)
    rows = [(c, lv, i) for c in state.categories for i, lv in enumerate(state.levels[c])]
    return spark.createDataFrame(rows, "column_name string, level string, position int")


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and level of every slot of the assembled feature vector."""
    state, _ = _state(spark, data_dir)
    return spark.createDataFrame(state.layout(), "slot int, column_name string, level string")


def sparse_features(state: FeatureState, transformed: DataFrame, keep: list[str]) -> DataFrame:
    """Indices and values of the non-zero slots, built from the pipeline's scaled numbers and codes.

    Numeric slot ``i`` holds the scaled value; a category's slot is its block offset plus the level
    code, present only for a seen level. Ascending order follows from the slot layout. The label
    rides along when present, so callers need no join to get it back.
    """
    idx_parts, val_parts = [], []
    for i, c in enumerate(state.numeric):
        nonzero = F.col(num_col(c)) != 0
        idx_parts.append(F.when(nonzero, F.array(F.lit(i))).otherwise(F.array().cast("array<int>")))
        val_parts.append(F.when(nonzero, F.array(F.col(num_col(c)))).otherwise(F.array().cast("array<double>")))
    offset = len(state.numeric)
    for c in state.categories:
        k = len(state.levels[c])
        seen = F.col(idx_col(c)) < k
        slot = (F.lit(offset) + F.col(idx_col(c))).cast("int")
        idx_parts.append(F.when(seen, F.array(slot)).otherwise(F.array().cast("array<int>")))
        val_parts.append(F.when(seen, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>")))
        offset += k
    extra = [LABEL] if LABEL in transformed.columns and LABEL not in keep else []
    return transformed.select(*keep, F.concat(*idx_parts).alias("indices"), F.concat(*val_parts).alias("values"), *extra)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse model input of each cleaned listing (filled, scaled numbers, then indicators) and its price."""
    state, cleaned = _state(spark, data_dir)
    transformed = feature_pipeline(spark, state).transform(cleaned)
    return sparse_features(state, transformed, [ID]).select(ID, "indices", "values", F.col(LABEL))


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric inputs of each cleaned listing after median fill and scaling (NULL if unused)."""
    state, cleaned = _state(spark, data_dir)
    transformed = feature_pipeline(spark, state).transform(cleaned)
    cols = [F.col(num_col(c)) if c in state.numeric else F.lit(None).cast("double") for c in NUMERIC_FEATURES]
    return transformed.select(ID, *[e.alias(c) for e, c in zip(cols, NUMERIC_FEATURES)])


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted requests, decoded and prepared for the model."""
    rows = dedup_requests(read_requests(spark, data_dir)).where(request_reason().isNull())
    return prepared_requests(rows, EXPORT_AS_OF)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature vector of each accepted request under the state learned from all cleaned listings."""
    state, _ = _state(spark, data_dir)
    transformed = feature_pipeline(spark, state).transform(accepted_requests(spark, data_dir))
    return sparse_features(state, transformed, ["request_id"])


def unseen_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of accepted requests that never occur among the cleaned listings' observed values."""
    from tabprice.columns import SAMPLED_COLUMNS
    from tabprice.operators.profile import unpivot_text

    run = cleaned_listings(spark, data_dir)
    kept_ids = run.cleaned.select(ID)
    plain = [c for c in CATEGORY_FEATURES if c not in SAMPLED_COLUMNS]
    observed = run.snapshot.join(kept_ids, ID, "left_semi")
    levels = unpivot_text(run.cleaned, plain, value_col="value").unionByName(
        unpivot_text(observed, SAMPLED_COLUMNS, value_col="value")
    ).where(F.col("value").isNotNull()).distinct()
    cells = unpivot_text(accepted_requests(spark, data_dir), CATEGORY_FEATURES, value_col="value")
    unseen = cells.join(levels, ["column_name", "value"], "left_anti")
    return unseen.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_requests"))


# --------------------------------------------------------------------------------------------
# Folds, fits and the grid search.


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold (0-9) of each cleaned listing: ten contiguous, unshuffled folds in listing_id order."""
    return with_folds(cleaned_listings(spark, data_dir).cleaned).select(ID, "fold")


def _coefficient_rows(spark: SparkSession, model: FittedModel) -> DataFrame:
    weights = model.weights()
    rows = [(slot, c, lv, float(weights[slot])) for slot, c, lv in model.state.layout()]
    rows.append((-1, "intercept", None, model.intercept))
    return spark.createDataFrame(rows, "slot int, column_name string, level string, weight double")


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights (per slot) and intercept of one elastic net (alpha 1, l1_ratio 0.5) on all cleaned rows."""
    cleaned = cleaned_listings(spark, data_dir).cleaned
    require_labels(cleaned)
    return _coefficient_rows(spark, fit_model(spark, cleaned, 1.0, 0.5))


@dataclass
class TrainingRun:
    folder: str
    cleaned: DataFrame
    bounds: dict
    folded: DataFrame
    grid: list
    cv: CrossValidation
    best_id: int
    best_mean: float
    model: FittedModel
    model_path: str
    results_path: str

    def out_of_fold(self) -> DataFrame:
        """The cleaned rows, each priced by the chosen candidate as fitted on the folds without it."""
        return out_of_fold_predictions(self.folded, self.cv, self.best_id)


def training_run(
    spark: SparkSession,
    data_dir: str,
    normalize: bool = False,
    folds: int = DEFAULT_FOLDS,
    table: str = "listings",
    as_of: str = EXPORT_AS_OF,
) -> TrainingRun:
    """Clean an export, cross-validate every grid candidate, refit the best on all rows and save it (once per
    session, folder and choice of the arguments)."""
    key = _key(spark, data_dir, [table, "search_grid"], normalize, folds, as_of)
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = _train(spark, data_dir, normalize, folds, table, as_of)
        return _RUNS[key]


def _train(spark: SparkSession, data_dir: str, normalize: bool, folds: int, table: str, as_of: str) -> TrainingRun:
    raw = read_listings(spark, data_dir, table)
    if normalize:
        raw = raw.withColumn("manufactor", normalize_make("manufactor"))
    clean = cleaned_listings(spark, data_dir, normalize, table, as_of)
    assert_trainable(input_check(raw, folds, clean.snapshot))
    require_labels(clean.cleaned)
    folded = with_folds(clean.cleaned, folds)
    grid = [(int(r["candidate_id"]), float(r["alpha"]), float(r["l1_ratio"])) for r in read_search_grid(spark, data_dir).collect()]
    grid.sort()
    cv = cross_validate(spark, folded, grid, folds)
    best_id, best_mean = cv.best()
    alpha, l1 = next((a, r) for cid, a, r in grid if cid == best_id)
    model = fit_on_sums(spark, *cv.whole, alpha, l1)
    model_path = f"{clean.folder}/model"
    save_model(model, model_path)
    summary = {cid: (mean, std) for cid, mean, std in cv.summary()}
    rows = [(cid, a, r, summary[cid][0], summary[cid][1], cid == best_id) for cid, a, r in grid]
    results = spark.createDataFrame(
        rows, "candidate_id int, alpha double, l1_ratio double, mean_rmse double, std_rmse double, is_best boolean"
    )
    results_path = f"{clean.folder}/cv_results"
    results.write.parquet(results_path)
    return TrainingRun(
        clean.folder, clean.cleaned, clean.bounds, folded, grid, cv, best_id, best_mean, model, model_path, results_path
    )


def fold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of every grid candidate on every fold (250 rows for 25 candidates and 10 folds)."""
    run = training_run(spark, data_dir)
    return spark.createDataFrame(run.cv.fold_rows, "candidate_id int, fold int, n_heldout bigint, rmse double")


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: mean and population spread of its fold errors, and its rank (ties share a rank)."""
    run = training_run(spark, data_dir)
    summary = run.cv.summary()
    means = [m for _c, m, _s in summary]
    params = {cid: (a, r) for cid, a, r in run.grid}
    rows = [(cid, *params[cid], m, s, 1 + sum(1 for x in means if x < m)) for cid, m, s in summary]
    return spark.createDataFrame(
        rows, "candidate_id int, alpha double, l1_ratio double, mean_rmse double, std_rmse double, rank int"
    )


def select_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate with the lowest mean CV error (ties to the smaller id) and the rows its refit used."""
    run = training_run(spark, data_dir)
    alpha, l1 = next((a, r) for cid, a, r in run.grid if cid == run.best_id)
    n = run.cleaned.count()
    return spark.createDataFrame(
        [(run.best_id, alpha, l1, run.best_mean, n)],
        "candidate_id int, alpha double, l1_ratio double, mean_rmse double, n_train_rows bigint",
    )


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tuned model; returns the written cross-validation table with the chosen row."""
    run = training_run(spark, data_dir)
    return spark.read.parquet(run.results_path).select("candidate_id", "alpha", "l1_ratio", "mean_rmse", "is_best")


def train_price_model_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``train_price_model`` with make names normalised before cleaning."""
    run = training_run(spark, data_dir, normalize=True)
    return spark.read.parquet(run.results_path).select("candidate_id", "alpha", "l1_ratio", "mean_rmse", "is_best")


def tuned_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the training job on raw make spellings: the chosen alpha and l1_ratio, their mean
    cross-validated RMSE, the rows the final refit used and the number of feature slots."""
    run = training_run(spark, data_dir)
    alpha, l1 = next((a, r) for cid, a, r in run.grid if cid == run.best_id)
    return spark.createDataFrame(
        [(run.best_id, alpha, l1, run.best_mean, run.cleaned.count(), len(run.model.state.layout()))],
        "candidate_id int, alpha double, l1_ratio double, best_rmse double, n_train_rows bigint, n_features int",
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and per-slot weights of the final tuned model, named by column and level."""
    return _coefficient_rows(spark, training_run(spark, data_dir).model)


def predict_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every cleaned listing under the tuned model and its residual against the asking price."""
    run = training_run(spark, data_dir)
    scored = run.model.pipeline.transform(run.cleaned)
    return scored.select(ID, LABEL, "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))


def rmse_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold error of the chosen candidate per make (exact text, NULL its own group)."""
    preds = training_run(spark, data_dir).out_of_fold()
    err = F.col(LABEL) - F.col("prediction")
    return preds.groupBy("manufactor").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mean_error")
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every cleaned listing from the model in memory and from its saved-and-loaded copy."""
    run = training_run(spark, data_dir)
    loaded = load_model(spark, run.model_path)
    inputs = run.cleaned.columns
    before = run.model.pipeline.transform(run.cleaned).select(*inputs, F.col("prediction").alias("price_before"))
    both = loaded.pipeline.transform(before)
    return both.select(ID, "price_before", F.col("prediction").alias("price_after"))
