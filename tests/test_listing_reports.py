"""Listing jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tabprice.plans import listing_reports as L
from tests.conftest import assert_same_rows, run_duckdb, sf_dir

CASES = [
    (L.make_km_price_summary, L.MAKE_KM_PRICE_SUMMARY_SQL),
    (L.dedup_listings, L.DEDUP_LISTINGS_SQL),
    (L.duplicate_listing_groups, L.DUPLICATE_LISTING_GROUPS_SQL),
    (L.null_profile, L.NULL_PROFILE_SQL),
    (L.category_levels, L.CATEGORY_LEVELS_SQL),
    (L.parse_listing_numbers, L.PARSE_LISTING_NUMBERS_SQL),
    (L.parse_test_dates, L.PARSE_TEST_DATES_SQL),
    (L.test_days, L.TEST_DAYS_SQL),
    (L.test_date_audit, L.TEST_DATE_AUDIT_SQL),
    (L.unparseable_number_texts, L.UNPARSEABLE_NUMBER_TEXTS_SQL),
    (L.fill_sampled_categories, L.FILL_SAMPLED_CATEGORIES_SQL),
    (L.fill_global_modes, L.FILL_GLOBAL_MODES_SQL),
    (L.fill_test_date_mode, L.FILL_TEST_DATE_MODE_SQL),
    (L.fill_pic_num_median, L.FILL_PIC_NUM_MEDIAN_SQL),
    (L.fill_group_medians, L.FILL_GROUP_MEDIANS_SQL),
    (L.fill_engine_type_by_model, L.FILL_ENGINE_TYPE_BY_MODEL_SQL),
    (L.km_median_by_year, L.KM_MEDIAN_BY_YEAR_SQL),
    (L.capacity_median_by_make_model, L.CAPACITY_MEDIAN_BY_MAKE_MODEL_SQL),
    (L.supply_median_by_make, L.SUPPLY_MEDIAN_BY_MAKE_SQL),
    (L.engine_type_mode_by_model, L.ENGINE_TYPE_MODE_BY_MODEL_SQL),
    (L.column_stats, L.COLUMN_STATS_SQL),
    (L.quantile_fences, L.QUANTILE_FENCES_SQL),
    (L.filter_outliers, L.FILTER_OUTLIERS_SQL),
    (L.outlier_counts_by_column, L.OUTLIER_COUNTS_BY_COLUMN_SQL),
    (L.null_group_key_rows, L.NULL_GROUP_KEY_ROWS_SQL),
    (L.normalize_listing_manufacturers, L.NORMALIZE_LISTING_MANUFACTURERS_SQL),
    (L.training_input_check, L.TRAINING_INPUT_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale) if scale != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(job(spark, folder), run_duckdb(sql, folder))


@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_clean_listings_matches_sql(spark, scale):
    folder = sf_dir(scale) if scale != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(L.clean_listings(spark, folder), run_duckdb(L.CLEAN_LISTINGS_SQL, folder))


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_approx_group_medians_within_tolerance(spark, scale):
    folder = sf_dir(scale) if scale != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    exact = run_duckdb(
        f"{L.S.PARSED_WITH} SELECT Year, count(*) AS n_rows, count(Km) AS n_km, "
        "quantile_cont(Km, 0.49) AS lo, quantile_cont(Km, 0.51) AS hi FROM parsed WHERE Year IS NOT NULL GROUP BY Year",
        folder,
    )
    bounds = {int(r.Year): r for r in exact.itertuples()}
    got = L.approx_group_medians(spark, folder).collect()
    assert len(got) == len(bounds)
    for r in got:
        b = bounds[r.Year]
        assert (r.n_rows, r.n_km) == (b.n_rows, b.n_km)
        if r.n_km == 0:
            assert r.median_km is None
        else:
            assert b.lo - 1e-9 <= r.median_km <= b.hi + 1e-9


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_approx_quantile_fences_within_tolerance(spark, scale):
    folder = sf_dir(scale) if scale != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    cols = ["Year", "Hand", "capacity_Engine", "Km", "Test_days", "Supply_score", "Pic_num"]
    sql = (
        f"{L.S.PARSED_WITH}, p2 AS (SELECT *, {L.S.days_sql('test_date')} AS Test_days FROM parsed) "
        + " UNION ALL ".join(
            f"SELECT '{c}' AS c, quantile_cont({c}, 0.149) AS a, quantile_cont({c}, 0.151) AS b, "
            f"quantile_cont({c}, 0.849) AS x, quantile_cont({c}, 0.851) AS y FROM p2"
            for c in cols
        )
    )
    bounds = {r.c: r for r in run_duckdb(sql, folder).itertuples()}
    for r in L.approx_quantile_fences(spark, folder).collect():
        b = bounds[r.column_name]
        assert b.a - 1e-9 <= r.q15 <= b.b + 1e-9 and b.x - 1e-9 <= r.q85 <= b.y + 1e-9
        assert r.low == pytest.approx(r.q15 - 1.5 * (r.q85 - r.q15))
        assert r.high == pytest.approx(r.q85 + 1.5 * (r.q85 - r.q15))


def test_cleaning_report_matches_sql(spark):
    folder = sf_dir("0.001")
    assert_same_rows(L.cleaning_report(spark, folder), run_duckdb(L.CLEANING_REPORT_SQL, folder))
