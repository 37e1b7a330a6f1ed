"""Jobs on a later export: merging, unseen ads, the backtest and the choice between two models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabprice.columns import LISTING_SCHEMA
from tabprice.plans import later_exports as E
from tabprice.plans import model_reports as M
from tabprice.plans.cleaning import clean_listings
from tabprice.plans.model_store import ModelStore
from tabprice.sources import csv
from tabprice.sources.csv import read_csv_export, write_csv_export
from tabprice.sources.tables import read_listings
from tests.conftest import assert_same_rows, run_duckdb, sf_dir

SMALL = sf_dir("0.001")


@pytest.mark.parametrize("folder", [sf_dir("0.01"), os.path.join(os.path.dirname(SMALL), "odd")])
def test_merged_exports_match_sql_and_keep_every_row(spark, folder):
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    merged = E.merge_listing_exports(spark, folder)
    assert_same_rows(merged, run_duckdb(E.MERGE_LISTING_EXPORTS_SQL, folder))
    counts = dict(merged.groupBy("change").count().collect())
    sizes = [read_listings(spark, folder, t).count() for t in (E.LATER, "listings")]
    shared = counts.get("same", 0) + counts.get("changed", 0)
    assert sizes == [counts.get("new", 0) + shared, counts.get("gone", 0) + shared]


def ad(i, **changes):
    row = dict(manufactor="Kia", Year=2018, model="M1", Hand=1, Gear=None, capacity_Engine="1,600", Engine_type=None, Prev_ownership=None,
               Curr_ownership=None, Area=None, City="x", Km="10", Test=None, Supply_score=float("nan"), Pic_num=None, Color=None, Price=5.0, Description=None)
    return (i, *(row | changes).values())


def test_known_ads_are_recognised_by_id_and_by_content(spark):
    table = lambda rows: spark.createDataFrame(rows, LISTING_SCHEMA)
    earlier = table([ad(1), ad(2, Km="20")])
    later = table([ad(2, Km="21"), ad(7), ad(8, Km="1,0"), ad(9, Km="1,0"), ad(10, Supply_score=None)])  # 7 is ad 1 posted again
    assert sorted(r.listing_id for r in E.unseen_listings(earlier, later).collect()) == [8, 10]
    assert {r.listing_id: (r.change, r.previous_price) for r in E.merge_exports(earlier, later).collect()} == {
        1: ("gone", 5.0), 2: ("changed", 5.0), 7: ("new", None), 8: ("new", None), 9: ("new", None), 10: ("new", None)}


def test_backtest_prices_each_unseen_ad_on_its_own(spark):
    found = E.backtest_later_listings(spark, SMALL)
    assert_same_rows(found.select("listing_id", "Price"), run_duckdb(E.UNSEEN_LISTINGS_SQL, SMALL))
    assert found.where("prediction IS NULL OR in_range IS NULL OR abs(Price - prediction - residual) > 1e-6").count() == 0
    some = read_listings(spark, SMALL, E.LATER).where(F.col("listing_id").isin([r[0] for r in found.select("listing_id").take(5)]))
    alone = M.training_run(spark, SMALL).model.pipeline.transform(E.priceable(some, E.LATER_AS_OF))
    both = alone.select("listing_id", F.col("prediction").alias("alone")).join(found, "listing_id").collect()
    assert len(both) == 5 and all(r.alone == pytest.approx(r.prediction) for r in both)


def test_retraining_compares_both_models_on_unseen_ads(spark):
    saved = M.training_run(spark, SMALL)
    before = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(saved.model_path).select("path", "modificationTime")
    files = sorted(before.collect())
    rows = E.retrain_on_later_listings(spark, SMALL).collect()
    kept = M.training_run(spark, SMALL, table=E.LATER, as_of=E.LATER_AS_OF).cleaned.select("listing_id")
    unseen = E.backtest_later_listings(spark, SMALL).join(kept, "listing_id", "left_semi").count()
    assert sum(r.n_compared for r in rows) == unseen
    whole = {c: sum(r.n_compared * r[c] ** 2 for r in rows) for c in ("saved_rmse", "new_rmse")}
    assert {r.replaced for r in rows} == {whole["new_rmse"] < whole["saved_rmse"]}
    assert sorted(before.collect()) == files


def test_the_last_choice_of_a_model_counts(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.in_use() is None
    store.put_in_use("a", "first")
    store.put_in_use("b", "better")
    store.put_in_use("a", "back again")
    assert store.in_use() == "a"


def test_csv_columns_are_found_by_the_header_of_each_file(spark, tmp_path):
    rows = read_listings(spark, SMALL).limit(300).cache()
    folder, plain = str(tmp_path / "csv"), str(tmp_path / "plain")
    odd = F.col("listing_id") % 2 == 1
    write_csv_export(rows.where(odd).withColumn("Ad.source", F.lit("app")), f"{folder}/a")
    write_csv_export(rows.where(~odd).select(*reversed(rows.columns)), f"{folder}/b")
    write_csv_export(rows, plain)
    mixed = read_csv_export(spark, f"{folder}/*", keep_others=True)
    assert mixed.columns == [*rows.columns, "Ad.source"]
    as_json = lambda df: sorted(r[0] for r in df.select(F.to_json(F.struct(*rows.columns))).collect())
    assert as_json(mixed) == as_json(read_csv_export(spark, plain))
    cleaned = clean_listings(mixed, str(tmp_path / "clean")).cleaned
    sources = cleaned.select("listing_id", "`Ad.source`").collect()
    assert sources and all(r[1] == ("app" if r[0] % 2 else None) for r in sources)
    write_csv_export(rows.drop("Km"), f"{folder}/c")
    with pytest.raises(ValueError, match="Km"):
        read_csv_export(spark, f"{folder}/*")


def test_long_exports_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    rows = read_listings(spark, SMALL).limit(35).coalesce(1).localCheckpoint()
    write_csv_export(rows, str(tmp_path / "csv"))
    written = spark.read.text(str(tmp_path / "csv")).select("_metadata.file_path").distinct().count()
    assert written == 4 and read_csv_export(spark, str(tmp_path / "csv")).count() == 35
