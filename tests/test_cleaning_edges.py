"""Cleaning and feature fitting on small hand-built exports with empty columns and odd rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tabprice.columns import LISTING_SCHEMA
from tabprice.plans.cleaning import clean_listings
from tabprice.plans.features import feature_pipeline, fit_feature_state


def _export(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _row(i, make="Kia", year=2018, model="M1", km="10,000", test="2024-01-01", color=None, price=50000.0, supply=None):
    return (i, make, year, model, 1, None, "1,600", None, None, None, None, "City", km, test, supply, float(i % 4), color,
            price, "made-up description")


def test_all_empty_columns_get_defaults_or_drop_out(spark):
    rows = [_row(i, km=str(10000 + 1000 * i), test=None) for i in range(1, 13)]
    rows.append((13, *rows[2][1:]))  # same as row 3 except the id: a repeated line
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = clean_listings(_export(spark, rows), out, as_of="2024-08-01 12:00:00", seed=42)
    cleaned = run.cleaned
    assert cleaned.count() == 12
    row = cleaned.agg(
        F.max("Test_days").alias("td"), F.countDistinct("Color").alias("nc"), F.max("Color").alias("c"),
        F.count("Supply_score").alias("ns"), F.max("Gear").alias("g"), F.max("Engine_type").alias("e"),
    ).first()
    assert row.td == 0  # no parseable test date: every row takes as_of
    assert (row.nc, row.c) == (1, "Unknown")
    assert row.ns == 0  # no supply score anywhere: stays empty
    assert row.g == "Unknown" and row.e == "Unknown"
    state = fit_feature_state(cleaned)
    assert "Supply_score" not in state.numeric and "Year" in state.numeric
    vectors = feature_pipeline(spark, state).transform(cleaned).select("features").collect()
    assert all(len(r.features) == len(state.layout()) for r in vectors)


def test_null_group_keys_erase_values_and_dates_in_the_future(spark):
    rows = [_row(i, km=str(20000 + 500 * i), test="2024-08-02") for i in range(1, 11)]
    rows.append(_row(11, year=None, km="22,345", test="2024-08-02 00:00:00"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cleaned = clean_listings(_export(spark, rows), out, as_of=dt.datetime(2024, 8, 1, 12)).cleaned
    by_id = {r.listing_id: r for r in cleaned.collect()}
    assert by_id[11].Km is None  # mileage is filled by year, and this row has no year
    assert by_id[1].Test_days == -1 and by_id[11].Test_days == -1
