"""Jobs on a later export of the same marketplace: merge it, test the saved model on its new ads, retrain on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import ID, LABEL, LISTING_COLUMNS
from tabprice.functions import as_of_micros, days_between
from tabprice.functions.parse import micros_to_timestamp
from tabprice.operators.joins import settled
from tabprice.operators.outliers import inside_fences
from tabprice.plans.cleaning import parsed_listings
from tabprice.plans.model_reports import training_run
from tabprice.plans.model_store import ModelStore
from tabprice.plans.training import load_model
from tabprice.sources.tables import new_run_folder, read_listings, write_table

LATER = "later_listings"
LATER_AS_OF = "2025-02-01 12:00:00"  # when the later export was taken

log = logging.getLogger(__name__)

_SAME_SQL = " AND ".join(f"o.{c} IS NOT DISTINCT FROM l.{c}" for c in LISTING_COLUMNS)

MERGE_LISTING_EXPORTS_SQL = f"""
SELECT coalesce(l.listing_id, o.listing_id) AS listing_id,
  {", ".join(f"CASE WHEN l.listing_id IS NULL THEN o.{c} ELSE l.{c} END AS {c}" for c in LISTING_COLUMNS)},
  CASE WHEN o.listing_id IS NULL THEN 'new' WHEN l.listing_id IS NULL THEN 'gone'
       WHEN {_SAME_SQL} THEN 'same' ELSE 'changed' END AS change,
  o.Price AS previous_price
FROM listings o FULL JOIN later_listings l ON o.listing_id = l.listing_id
"""

UNSEEN_LISTINGS_SQL = f"""
SELECT min(l.listing_id) AS listing_id, l.Price FROM later_listings l
WHERE NOT EXISTS (SELECT 1 FROM listings o WHERE {_SAME_SQL})
GROUP BY {", ".join(f"l.{c}" for c in LISTING_COLUMNS)}
HAVING min(l.listing_id) NOT IN (SELECT listing_id FROM listings)
"""


def merge_exports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row for each ad of either export, as the later one has it, else the earlier one.

    ``change`` tells ``new``, ``gone``, ``same`` and ``changed`` ads apart; NULL equals NULL, NaN equals NaN, and text
    is compared exactly. ``previous_price`` is the price in the earlier export. Ids must be unique in each export.
    """
    packed = lambda df, name: df.select(ID, F.struct(*LISTING_COLUMNS).alias(name))
    both = packed(earlier, "before").join(packed(later, "after"), ID, "full")
    before, after = F.col("before"), F.col("after")
    change = (
        F.when(before.isNull(), "new").when(after.isNull(), "gone").when(before.eqNullSafe(after), "same").otherwise("changed")
    )
    latest = both.select(ID, F.coalesce(after, before).alias("ad"), change.alias("change"), F.col("before.Price").alias("previous_price"))
    return latest.select(ID, "ad.*", "change", "previous_price")


def merge_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings table brought up to date with the later export, written as a table."""
    merged = merge_exports(read_listings(spark, data_dir), read_listings(spark, data_dir, LATER))
    return write_table(merged, new_run_folder(spark, "merged-listings"))


def unseen_listings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct ads of the later export that the earlier one holds neither by id nor by content.

    An ad that was taken down and posted again has a new id but equals its old row in every other column. Both
    exports are grouped by content at once, so that repeated ads combine on each task.
    """
    both = later.withColumn("_known", F.lit(False)).unionByName(earlier.withColumn("_known", F.lit(True)))
    first = F.min(F.when(~F.col("_known"), F.col(ID))).alias(ID)
    groups = both.groupBy(*LISTING_COLUMNS).agg(first, F.bool_or("_known").alias("_known"))
    fresh = groups.where(~F.col("_known")).select(ID, *LISTING_COLUMNS)
    return fresh.join(earlier.select(ID), ID, "left_anti")


def priceable(ads: DataFrame, as_of: str) -> DataFrame:
    """Raw ads with the columns that a price model reads. Nothing is learned from them: what is missing, other than the test date
    (``as_of``), is left to the fills that the model has stored."""
    moment = as_of_micros(as_of)
    days = days_between(F.coalesce(F.col("test_date"), micros_to_timestamp(moment)), moment)
    return parsed_listings(ads).withColumn("Test_days", days).drop("Test", "test_date")


def root_mean_square(error) -> F.Column:
    return F.sqrt(F.avg(error * error))


def backtest_later_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that the saved model gives to ads it has never seen, and whether they lie within the training fences.

    The errors over all ads and over those in range are written beside the prices, with the cross-validated one.
    """
    run = training_run(spark, data_dir)
    ads = priceable(unseen_listings(read_listings(spark, data_dir), read_listings(spark, data_dir, LATER)), LATER_AS_OF)
    priced = load_model(spark, run.model_path).pipeline.transform(ads.withColumn("in_range", inside_fences(run.bounds)))
    residual = F.col(LABEL) - F.col("prediction")
    folder = new_run_folder(spark, "backtest")
    out = write_table(priced.select(ID, LABEL, "prediction", residual.alias("residual"), "in_range"), f"{folder}/prices")
    in_range = F.when(F.col("in_range"), F.col("residual"))
    errors = out.agg(root_mean_square(F.col("residual")).alias("rmse"), root_mean_square(in_range).alias("in_range_rmse"))
    errors = write_table(errors.withColumn("cross_validated_rmse", F.lit(run.best_mean)), f"{folder}/errors")
    log.info("Backtest on later listings: %s", errors.first())
    return out


def retrain_on_later_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the later export and compare both models, make by make, on ads that the saved one has never seen.

    The new model prices each ad out of fold. It is put in use only if its error over all these ads is lower; both
    models stay saved as they are.
    """
    saved = training_run(spark, data_dir)
    new = training_run(spark, data_dir, table=LATER, as_of=LATER_AS_OF)
    store = ModelStore(spark, new_run_folder(spark, "models"))
    store.put_in_use(saved.model_path, "trained on the listings export")
    unseen = unseen_listings(read_listings(spark, data_dir), read_listings(spark, data_dir, LATER)).select(ID)
    ads = new.out_of_fold().withColumnRenamed("prediction", "new_price").join(unseen, ID, "left_semi")
    both = settled(load_model(spark, saved.model_path).pipeline.transform(ads).select("manufactor", LABEL, "new_price", "prediction"), "compared")
    saved_rmse, new_rmse = (root_mean_square(F.col(LABEL) - F.col(c)) for c in ("prediction", "new_price"))
    whole = both.agg(saved_rmse.alias("saved"), new_rmse.alias("new")).first()
    replaced = whole["new"] is not None and whole["new"] < whole["saved"]
    if replaced:
        store.put_in_use(new.model_path, f"error {whole['new']:.2f} on unseen ads, {whole['saved']:.2f} before")
    return both.groupBy("manufactor").agg(
        F.count(F.lit(1)).alias("n_compared"), saved_rmse.alias("saved_rmse"), new_rmse.alias("new_rmse"), F.lit(replaced).alias("replaced")
    )
