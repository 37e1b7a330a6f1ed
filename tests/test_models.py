"""Feature state, elastic-net optimality, cross-validation and scoring checks.

The elastic net has no SQL statement, so its fits are checked against the objective's optimality
conditions and a plain coordinate-descent solution on the collected (small) design matrix.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql import functions as F

from tabprice.columns import CATEGORY_FEATURES, NUMERIC_FEATURES
from tabprice.plans import model_reports as M
from tabprice.plans import pricing
from tabprice.plans.features import FeatureState, feature_pipeline, fit_feature_state
from tabprice.plans.scoring import score_requests
from tabprice.plans.training import cross_validate, elastic_net, fit_model, fit_on_sums, load_model, penalty_params, with_folds
from tests.conftest import run_duckdb, sf_dir

SMALL = sf_dir("0.001")


def objective(X, y, w, b, alpha, rho):
    r = y - X @ w - b
    return r @ r / (2 * len(y)) + alpha * rho * np.abs(w).sum() + alpha * (1 - rho) / 2 * w @ w


def coordinate_descent_fit(X, y, alpha, rho, sweeps=3000):
    """Plain cyclic coordinate descent on centred data (test-only brute force)."""
    n, d = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(d)
    r = yc.copy()
    sq = (Xc**2).sum(0) / n
    for _ in range(sweeps):
        delta = 0.0
        for j in range(d):
            if sq[j] == 0:
                continue
            rho_j = Xc[:, j] @ r / n + sq[j] * w[j]
            new = np.sign(rho_j) * max(abs(rho_j) - alpha * rho, 0) / (sq[j] + alpha * (1 - rho))
            if new != w[j]:
                r -= Xc[:, j] * (new - w[j])
                delta = max(delta, abs(new - w[j]))
                w[j] = new
        if delta < 1e-10:
            break
    return w, ym - xm @ w


def test_one_feature_closed_form(spark):
    schema = StructType([StructField("features", VectorUDT()), StructField("Price", DoubleType())])
    df = spark.createDataFrame([(Vectors.dense([-1.0]), 0.0), (Vectors.dense([1.0]), 10.0)], schema)
    state = FeatureState(numeric=["x"], medians={"x": 0.0}, means={"x": 0.0}, stds={"x": 1.0}, label_std_pop=5.0)
    model = elastic_net(state, 1.0, 0.5).fit(df)
    assert model.coefficients[0] == pytest.approx(3.0, abs=1e-6)
    assert model.intercept == pytest.approx(5.0, abs=1e-6)


def test_penalty_conversion_reduces_to_plain_lasso():
    assert penalty_params(2.0, 1.0, 123.0) == (2.0, 1.0)


@pytest.fixture(scope="module")
def cleaned(spark):
    return M.cleaned_listings(spark, SMALL).cleaned


@pytest.mark.parametrize("alpha,rho", [(1.0, 0.5), (0.01, 0.9), (100.0, 1.0)])
def test_fit_is_optimal(spark, cleaned, alpha, rho):
    fitted = fit_model(spark, cleaned, alpha, rho)
    rows = feature_pipeline(spark, fitted.state).transform(cleaned).select("features", "Price").collect()
    X = np.array([r.features.toArray() for r in rows])
    y = np.array([r.Price for r in rows])
    w, b = np.array(fitted.weights()), fitted.intercept
    w_ref, b_ref = coordinate_descent_fit(X, y, alpha, rho)
    got, best = objective(X, y, w, b, alpha, rho), objective(X, y, w_ref, b_ref, alpha, rho)
    assert got <= best * (1 + 1e-6)
    assert abs((y - X @ w - b).mean()) <= 1e-6 * abs(y.mean())
    never_set = np.where(np.abs(X).sum(0) == 0)[0]
    assert np.all(w[never_set] == 0)


def test_feature_state_matches_duckdb(spark, cleaned, tmp_path):
    state = fit_feature_state(cleaned)
    path = str(tmp_path / "cleaned.parquet")
    cleaned.write.parquet(path)
    con_sql = ", ".join(
        f"median({c}) AS m_{c}, avg(coalesce({c}, (SELECT median({c}) FROM t))) AS a_{c}, "
        f"stddev_pop(coalesce({c}, (SELECT median({c}) FROM t))) AS s_{c}"
        for c in NUMERIC_FEATURES
    )
    exp = run_duckdb(f"WITH t AS (SELECT * FROM read_parquet('{path}/*.parquet')) SELECT {con_sql} FROM t", SMALL).iloc[0]
    for c in state.numeric:
        assert state.medians[c] == pytest.approx(exp[f"m_{c}"], rel=1e-12)
        assert state.means[c] == pytest.approx(exp[f"a_{c}"], rel=1e-9)
        assert state.stds[c] == pytest.approx(exp[f"s_{c}"], rel=1e-9)
    for c in CATEGORY_FEATURES:
        mode = run_duckdb(
            f"SELECT {c} FROM read_parquet('{path}/*.parquet') WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
            SMALL,
        ).iloc[0, 0]
        levels = run_duckdb(
            f"SELECT DISTINCT {c} FROM read_parquet('{path}/*.parquet') WHERE {c} IS NOT NULL ORDER BY 1", SMALL
        ).iloc[:, 0].tolist()
        assert state.modes[c] == mode
        assert state.levels[c] == levels


def test_unseen_levels_encode_as_zeros(spark):
    state = FeatureState(categories=["c"], modes={"c": "a"}, levels={"c": ["a", "b", "c"]}, category_missing={"c": 0})
    other = FeatureState(categories=["c", "d"], modes={"c": "a", "d": "x"}, levels={"c": ["a", "b", "c"], "d": ["x", "y", "z", "w"]})
    for st in (state, other):
        cols = st.categories
        rows = [("a", "y"), ("c", "x"), ("zz", "q"), ("", "w"), (None, None)]
        df = spark.createDataFrame([r[: len(cols)] for r in rows], ", ".join(f"{c} string" for c in cols))
        vecs = [r.features.toArray().tolist() for r in feature_pipeline(spark, st).transform(df).collect()]
        assert vecs[0][:3] == [1.0, 0.0, 0.0]
        assert vecs[1][:3] == [0.0, 0.0, 1.0]
        assert vecs[2][:3] == [0.0, 0.0, 0.0]
        assert vecs[3][:3] == [0.0, 0.0, 0.0]
        assert vecs[4][:3] == [1.0, 0.0, 0.0]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "u double, k double")
    state = fit_feature_state(df, numeric=["u", "k"], categories=[], label=None)
    out = feature_pipeline(spark, state).transform(df).select("_num_u", "_num_k").collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_assign_folds_matches_ntile(spark, cleaned, tmp_path):
    path = str(tmp_path / "c.parquet")
    cleaned.select("listing_id").write.parquet(path)
    exp = run_duckdb(
        f"SELECT listing_id, CAST(ntile(10) OVER (ORDER BY listing_id) - 1 AS INT) AS fold FROM read_parquet('{path}/*.parquet')",
        SMALL,
    )
    got = {r.listing_id: r.fold for r in M.assign_folds(spark, SMALL).collect()}
    assert got == dict(zip(exp.listing_id, exp.fold))


def test_training_outputs(spark):
    cv = M.train_price_model(spark, SMALL).collect()
    assert len(cv) == 25 and sum(r.is_best for r in cv) == 1
    best = min(cv, key=lambda r: (r.mean_rmse, r.candidate_id))
    assert best.is_best
    folds = M.fold_rmse(spark, SMALL).collect()
    assert len(folds) == 250
    by_cand = {}
    for r in folds:
        by_cand.setdefault(r.candidate_id, []).append(r.rmse)
    for r in cv:
        assert r.mean_rmse == pytest.approx(sum(by_cand[r.candidate_id]) / 10, rel=1e-12)
    trip = M.model_round_trip(spark, SMALL)
    assert trip.where(F.abs(F.col("price_before") - F.col("price_after")) > 1e-9 * F.abs("price_before")).count() == 0
    preds = M.predict_listings(spark, SMALL).agg(F.avg("residual").alias("r"), F.avg("Price").alias("p")).first()
    assert abs(preds.r) <= 1e-6 * abs(preds.p)


def test_request_priced_alone_equals_batch(spark):
    run = M.training_run(spark, SMALL)
    model: PipelineModel = load_model(spark, run.model_path).pipeline
    from tabprice.sources.tables import read_requests

    requests = read_requests(spark, SMALL)
    batch = {r.request_id: tuple(r) for r in score_requests(model, requests, "2024-08-01 12:00:00").collect()}
    some = [r.request_id for r in requests.select("request_id").limit(5).collect()]
    for rid in some:
        alone = score_requests(model, requests.where(F.col("request_id") == rid), "2024-08-01 12:00:00").first()
        assert tuple(alone) == batch[rid]
    statuses = {v[2] for v in batch.values()}
    assert statuses <= {"ok", "invalid_prediction", "rejected"}


def test_stream_and_daily_equal_batch(spark):
    batch = pricing.score_requests(spark, SMALL)
    stream = pricing.score_request_stream(spark, SMALL)
    daily = pricing.score_requests_daily(spark, SMALL)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    assert batch.exceptAll(daily).count() == 0 and daily.exceptAll(batch).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (M.fit_median_imputer, M.FIT_MEDIAN_IMPUTER_SQL),
        (M.fit_standard_scaler, M.FIT_STANDARD_SCALER_SQL),
        (M.fit_mode_imputer, M.FIT_MODE_IMPUTER_SQL),
        (M.fit_one_hot, M.FIT_ONE_HOT_SQL),
        (M.feature_layout, M.FEATURE_LAYOUT_SQL),
        (M.assign_folds, M.ASSIGN_FOLDS_SQL),
        (M.scaled_numeric_features, M.SCALED_NUMERIC_FEATURES_SQL),
        (M.unseen_request_levels, M.UNSEEN_REQUEST_LEVELS_SQL),
    ],
    ids=[
        "fit_median_imputer", "fit_standard_scaler", "fit_mode_imputer", "fit_one_hot", "feature_layout",
        "assign_folds", "scaled_numeric_features", "unseen_request_levels",
    ],
)
def test_state_jobs_match_sql(spark, job, sql):
    from tests.conftest import assert_same_rows

    assert_same_rows(job(spark, SMALL), run_duckdb(sql, SMALL))


def test_grid_search_from_statistics_matches_direct_fits(spark, cleaned, tmp_path):
    from tabprice.plans.training import cross_validate, with_folds

    folded = with_folds(cleaned)
    path = str(tmp_path / "folded")
    folded.write.parquet(path)
    folded = spark.read.parquet(path)
    grid = [(1, 0.01, 0.1), (2, 1.0, 0.5), (3, 10.0, 0.9), (4, 100.0, 1.0)]
    found = {(r[0], r[1]): r for r in cross_validate(spark, folded, grid).fold_rows}
    assert len(found) == 40
    for fold in (0, 4):
        train, held = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        for cid, alpha, rho in grid:
            scored = fit_model(spark, train, alpha, rho).pipeline.transform(held)
            n, rmse = scored.agg(F.count("*"), F.sqrt(F.avg((F.col("Price") - F.col("prediction")) ** 2))).first()
            assert found[cid, fold][2] == n
            assert found[cid, fold][3] == pytest.approx(rmse, rel=1e-3)


def test_fold_sums_equal_those_of_each_row(spark, monkeypatch):
    from tabprice.plans import normal_equations

    rows = [(i % 3, float(i) if i % 4 else None, 10.0 * i, "ab"[i % 2], "xyz"[i % 5] if i % 5 < 3 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "fold int, u double, Price double, a string, b string").repartition(3)
    monkeypatch.setattr(normal_equations, "HELD_SUMS", 1)  # a task then holds the sums of one fold at a time
    index, stats = normal_equations.fold_statistics(df, 3, ["u"], ["a", "b"])
    expected = np.zeros_like(stats)
    for fold, u, price, a, b in rows:
        r = np.zeros(index.size)
        r[:4] = 1.0, u or 0.0, u is None, price
        r[index.pos["a", a]] = r[index.pos["b", b]] = 1.0
        expected[fold] += np.outer(r, r)
    assert np.allclose(stats, expected, rtol=1e-12)


def duality_gap(train, w, l1, l2):
    """How far the objective at ``w`` may be above its minimum, as a share of it, from a feasible point of the dual problem."""
    sxx = train["sxx"] + l2 * np.eye(len(w))
    variance = train["yy"] / train["n"] - train["mean_y"] ** 2
    loss = variance - 2 * w @ train["sxy"] + w @ sxx @ w
    shrink = min(1.0, l1 / np.abs(train["sxy"] - sxx @ w).max())
    value = loss / 2 + l1 * np.abs(w).sum()
    return (value - shrink * (variance - w @ train["sxy"]) + shrink**2 * loss / 2) / value


def test_every_candidate_reaches_its_minimum(spark, cleaned):
    from concurrent.futures import ThreadPoolExecutor

    from tabprice.plans.normal_equations import design_map, fit_on_statistics, fold_statistics, moments
    from tabprice.plans.training import with_folds

    folded = with_folds(cleaned).persist()
    index, stats = fold_statistics(folded, 10)
    amap = design_map(fit_feature_state(folded.where(F.col("fold") != 4)), index)
    train = moments(amap @ (stats.sum(axis=0) - stats[4]) @ amap.T)
    values = [(a, r) for a in (0.01, 0.1, 1.0, 10.0, 100.0) for r in (0.1, 0.5, 0.7, 0.9, 1.0)]
    grid = [(i, a, r) for i, (a, r) in enumerate(values)]
    with ThreadPoolExecutor(8) as pool:
        fits = fit_on_statistics(spark, train, grid, pool)
    for cid, alpha, rho in grid:
        assert duality_gap(train, fits[cid][0], alpha * rho, alpha * (1 - rho)) <= 1e-6
    folded.unpersist()


def test_candidates_are_fitted_in_one_job_each_at_its_minimum(spark):
    from concurrent.futures import ThreadPoolExecutor

    from tabprice.plans.normal_equations import fit_on_statistics

    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40))
    x[:, 7] = x[:, 3] + x[:, 5]  # makes the covariance singular
    y = x[:, :9].sum(axis=1) * 100 + rng.normal(size=400)
    x, y = x - x.mean(0), y - y.mean()
    train = {"sxx": x.T @ x / 400, "sxy": x.T @ y / 400, "mean_x": np.zeros(40), "mean_y": 5.0, "n": 1, "yy": 25 + y @ y / 400}
    grid = [(i, a, r) for i, (a, r) in enumerate((a, r) for a in (0.01, 1.0, 100.0) for r in (0.1, 0.5, 1.0))]
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = jobs()
    with ThreadPoolExecutor(4) as pool:
        fits = fit_on_statistics(spark, train, grid, pool)
    assert jobs() - before < len(grid)  # a job for each candidate would send all normal equations to the driver each time
    for cid, alpha, rho in grid:
        assert duality_gap(train, fits[cid][0], alpha * rho, alpha * (1 - rho)) <= 1e-6 and fits[cid][1] == 5.0


def test_statistics_pseudo_rows_reproduce_moments():
    from tabprice.plans.normal_equations import pseudo_rows

    rng = np.random.default_rng(7)
    X = rng.normal(size=(200, 6))
    X[:, 5] = X[:, 4]  # a repeated column makes the covariance singular
    y = X @ np.arange(6.0) + rng.normal(size=200)
    xc, yc = X - X.mean(0), y - y.mean()
    sxx, sxy = xc.T @ xc / 200, xc.T @ yc / 200
    z, t = pseudo_rows(sxx, sxy)
    m = len(t)
    assert np.allclose(z.T @ z / m, sxx, atol=1e-10)
    assert np.allclose(z.T @ t / m, sxy, atol=1e-10)


def test_prediction_summary_by_make_adds_up(spark):
    summary = pricing.prediction_summary_by_make(spark, SMALL).collect()
    batch = pricing.score_requests(spark, SMALL)
    assert sum(r.n_requests for r in summary) == batch.count()
    for r in summary:
        assert r.n_ok + r.n_invalid + r.n_rejected == r.n_requests
    assert sum(r.n_ok for r in summary) == batch.where("status = 'ok'").count()


def test_fold_states_equal_states_fitted_per_fold(spark, cleaned):
    from tabprice.plans.features import fit_fold_states
    from tabprice.plans.training import with_folds

    folded = with_folds(cleaned).cache()
    states = fit_fold_states(folded, 10)
    for f in (0, 4, 9):
        direct = fit_feature_state(folded.where(F.col("fold") != f))
        got = states[f]
        assert got.n_rows == direct.n_rows
        assert got.numeric == direct.numeric and got.categories == direct.categories
        assert got.medians == direct.medians
        assert got.modes == direct.modes and got.levels == direct.levels
        assert got.numeric_missing == direct.numeric_missing and got.category_missing == direct.category_missing
        for c in got.numeric:
            assert got.means[c] == pytest.approx(direct.means[c], rel=1e-9)
            assert got.stds[c] == pytest.approx(direct.stds[c], rel=1e-9)
        assert got.label_std_pop == pytest.approx(direct.label_std_pop, rel=1e-9)
        assert got.label_std_sample == pytest.approx(direct.label_std_sample, rel=1e-9)


def test_sparse_features_equal_pipeline_vectors(spark, cleaned):
    from tabprice.plans.model_reports import accepted_requests, sparse_features

    state = fit_feature_state(cleaned)
    pipeline = feature_pipeline(spark, state)
    for rows, key in [(cleaned, "listing_id"), (accepted_requests(spark, SMALL), "request_id")]:
        transformed = pipeline.transform(rows)
        sparse = {r[key]: (list(r.indices), list(r["values"])) for r in sparse_features(state, transformed, [key]).collect()}
        for r in transformed.select(key, "features").collect():
            dense = r.features.toArray()
            nz = [i for i, v in enumerate(dense) if v != 0]
            assert sparse[r[key]][0] == nz
            assert sparse[r[key]][1] == pytest.approx([dense[i] for i in nz], rel=1e-12)


def test_changed_listings_are_cleaned_again(spark, tmp_path):
    rows = spark.read.parquet(f"{SMALL}/listings.parquet")
    spark.read.parquet(f"{SMALL}/search_grid.parquet").write.parquet(str(tmp_path / "search_grid.parquet"))
    table = str(tmp_path / "listings.parquet")
    rows.write.parquet(table)
    before = M.cleaned_listings(spark, str(tmp_path)).cleaned.count()
    rows.where(F.col("listing_id") % 2 == 0).write.mode("overwrite").parquet(table)
    assert 0 < M.cleaned_listings(spark, str(tmp_path)).cleaned.count() < before


def test_out_of_fold_prices_equal_separate_fits(spark):
    run = M.training_run(spark, SMALL)
    rmse = F.sqrt(F.avg((F.col("Price") - F.col("prediction")) ** 2))
    found = {r[0]: r[1:] for r in run.out_of_fold().groupBy("fold").agg(F.count("*"), rmse).collect()}
    expected = {fold: (n, error) for cid, fold, n, error in run.cv.fold_rows if cid == run.best_id}
    assert found.keys() == expected.keys()
    for fold, (n, error) in expected.items():
        assert found[fold] == (n, pytest.approx(error, rel=1e-6))
    by_make = M.rmse_by_make(spark, SMALL).collect()
    squares = sum(r.n_listings * r.rmse**2 for r in by_make)
    assert squares == pytest.approx(sum(n * e * e for n, e in expected.values()), rel=1e-6)


def test_search_summaries_follow_from_the_fold_errors(spark):
    errors = {}
    for r in M.fold_rmse(spark, SMALL).collect():
        errors.setdefault(r.candidate_id, []).append(r.rmse)
    means = {c: np.mean(e) for c, e in errors.items()}
    best = min(means, key=lambda c: (means[c], c))
    for r in M.grid_search_cv(spark, SMALL).collect():
        assert r.mean_rmse == pytest.approx(means[r.candidate_id]) and r.std_rmse == pytest.approx(np.std(errors[r.candidate_id]))
        assert r["rank"] == 1 + sum(m < means[r.candidate_id] for m in means.values())
    chosen = M.select_best_params(spark, SMALL).first()
    summary = M.tuned_model_summary(spark, SMALL).first()
    assert chosen.candidate_id == summary.candidate_id == best
    assert chosen.mean_rmse == summary.best_rmse == pytest.approx(means[best])
    weights = {r.slot: r.weight for r in M.model_coefficients(spark, SMALL).collect()}
    assert summary.n_features == len(weights) - 1
    run = M.training_run(spark, SMALL)
    row = run.model.pipeline.transform(run.cleaned).first()
    dense = row.features.toArray()
    assert row.prediction == pytest.approx(weights[-1] + sum(weights[i] * v for i, v in enumerate(dense)), rel=1e-9)


def test_refit_from_sums_equals_the_fit_on_all_rows(spark, cleaned):
    cv = cross_validate(spark, with_folds(cleaned), [(0, 0.1, 0.5)])
    found, expected = fit_on_sums(spark, *cv.whole, 0.1, 0.5), fit_model(spark, cleaned, 0.1, 0.5)
    assert found.state.levels == expected.state.levels and found.state.medians == expected.state.medians
    assert found.intercept == pytest.approx(expected.intercept, rel=1e-5)
    assert found.weights() == pytest.approx(expected.weights(), rel=1e-4, abs=1e-3)
