"""Pricing jobs over the request feed with the tuned model, each a function of ``(spark, data_dir)``.

The model is the one the training run saves for the same listings; it is loaded from its folder
once per job. Predictions are written as Parquet under the work folder and read back.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import UNKNOWN
from tabprice.functions import normalize_make
from tabprice.operators.joins import settled
from tabprice.operators.stats import group_median
from tabprice.plans.cleaning import EXPORT_AS_OF
from tabprice.plans.model_reports import training_run
from tabprice.plans.scoring import PREDICTION_COLUMNS, merge_new_keys, score_requests as price_requests
from tabprice.plans.training import load_model
from tabprice.sources.requests import dedup_requests
from tabprice.sources.tables import new_run_folder, read_requests, write_table
from tabprice.streaming.request_stream import (
    latest_counts,
    run_scoring_stream,
    run_validation_counts_stream,
    set_last_commit_aside,
    utc_day,
)

PORTIONS = 4  # parts in which the recovery rehearsal receives its requests


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every distinct request with the saved model; rejected requests keep their reason."""
    run = training_run(spark, data_dir)
    model = load_model(spark, run.model_path).pipeline
    out = new_run_folder(spark, "predictions")
    return write_table(price_requests(model, read_requests(spark, data_dir), EXPORT_AS_OF), out)


def prediction_summary_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical make of the distinct requests: how many were priced, refused a negative price or
    rejected by the form rules, and the median of the prices given."""
    run = training_run(spark, data_dir)
    model = load_model(spark, run.model_path).pipeline
    requests = dedup_requests(read_requests(spark, data_dir)).withColumn(
        "_make", normalize_make(F.coalesce(F.col("manufacturer"), F.lit(UNKNOWN)))
    )
    scored = price_requests(model, requests, EXPORT_AS_OF, distinct=False, passthrough=("_make",))
    prices = settled(scored.select(F.col("_make").alias("manufactor"), "status", "predicted_price"), "prices")
    counts = prices.groupBy("manufactor").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "invalid_prediction").alias("n_invalid"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
    )
    medians = group_median(prices, ["manufactor"], "predicted_price", "median_predicted_price")
    return counts.join(medians, "manufactor", "left")


def score_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the predictions of one UTC submission day after another, in day order, into one table by request_id
    (a day already merged adds nothing when run again).

    A price depends on its own request alone, so the daily batches are priced by one job that stores them by day.
    Planning and compiling the model for each day would take far longer than the day's rows. The table is
    partitioned by day too, and every copy of a post falls in its own ``ts`` day, so a day's merge reads only that
    day's batch and keys.
    """
    run = training_run(spark, data_dir)
    model = load_model(spark, run.model_path).pipeline
    requests = dedup_requests(read_requests(spark, data_dir)).withColumn("day", utc_day(F.col("ts")))
    scored = price_requests(model, requests, EXPORT_AS_OF, distinct=False, passthrough=("day",))
    folder = new_run_folder(spark, "predictions-daily")
    batches, table = f"{folder}/batches", f"{folder}/predictions"
    scored.write.partitionBy("day").parquet(batches)
    rows = scored.drop("day").schema
    for (day,) in spark.read.parquet(batches).select("day").distinct().orderBy("day").collect():
        merge_new_keys(table, spark.read.schema(rows).parquet(f"{batches}/day={day}"), partition=("day", day))
    return spark.read.parquet(table).select(*PREDICTION_COLUMNS)


def _request_files(data_dir: str) -> str:
    """The request table as a stream source. A glob finds it whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/price_requests.parque[t]"


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the request feed read as a stream, appending one prediction per request to a folder."""
    run = training_run(spark, data_dir)
    model = load_model(spark, run.model_path).pipeline
    folder = new_run_folder(spark, "stream-predictions")
    run_scoring_stream(spark, model, _request_files(data_dir), f"{folder}/out", f"{folder}/checkpoint", EXPORT_AS_OF)
    return spark.read.parquet(f"{folder}/out").select(*PREDICTION_COLUMNS)


def write_in_portions(rows: DataFrame, folder: str, portions: int) -> None:
    """Write ``rows`` to ``folder`` one portion after another, in row order. ``rows`` must be stored: each portion reads it."""
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    ends = placed.approxQuantile("_place", [i / portions for i in range(1, portions + 1)], 0.01)
    bounds = [-1.0, *ends[:-1], float("inf")]
    for after, upto in zip(bounds, bounds[1:]):
        placed.where((F.col("_place") > after) & (F.col("_place") <= upto)).drop("_place").write.mode("append").parquet(folder)


def rehearse_restart(spark: SparkSession, model: PipelineModel, source: str, folder: str, as_of: str | None) -> DataFrame:
    """Price the files of ``source`` as a stream that is stopped twice, and compare with a stream that is not.

    The first stop comes after a batch is recorded. The second comes after a batch's prices are written but before it is
    recorded, so the restarted stream meets it again. Returns for each request what the restarted stream wrote,
    how often, and what the other one wrote. Raises ``RuntimeError`` if they differ or a request was written twice.
    """
    stopped, whole = f"{folder}/stopped", f"{folder}/whole"
    files = math.ceil(len(spark.read.parquet(source).inputFiles()) / PORTIONS)  # of one batch
    restarted = lambda one_batch: run_scoring_stream(
        spark, model, source, f"{stopped}/out", f"{stopped}/checkpoint", as_of, files, one_batch
    )
    restarted(True)
    restarted(True)
    set_last_commit_aside(spark, f"{stopped}/checkpoint")
    restarted(False)
    run_scoring_stream(spark, model, source, f"{whole}/out", f"{whole}/checkpoint", as_of, files)
    written = spark.read.parquet(f"{stopped}/out").groupBy("request_id").agg(
        F.first(F.struct("predicted_price", "status", "reason")).alias("row"), F.count("*").alias("n_written")
    )
    expected = spark.read.parquet(f"{whole}/out").select(
        "request_id", F.col("predicted_price").alias("whole_price"), F.col("status").alias("whole_status")
    )
    both = written.select("request_id", "row.*", "n_written").join(expected, "request_id", "full")
    both = write_table(both.withColumn("n_written", F.coalesce("n_written", F.lit(0).cast("long"))), f"{folder}/compared")
    same = F.col("predicted_price").eqNullSafe(F.col("whole_price")) & F.col("status").eqNullSafe(F.col("whole_status"))
    wrong = both.where(~same | (F.col("n_written") != 1)).count()
    if wrong:
        raise RuntimeError(f"{wrong} requests differ between the restarted and the uninterrupted stream")
    return both


def score_request_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse a stop and restart of the pricing stream over all requests, received in portions."""
    model = load_model(spark, training_run(spark, data_dir).model_path).pipeline
    folder = new_run_folder(spark, "stream-restart")
    write_in_portions(read_requests(spark, data_dir), f"{folder}/requests", PORTIONS)
    return rehearse_restart(spark, model, f"{folder}/requests", folder, EXPORT_AS_OF)


def stream_validation_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of accepted and rejected distinct requests per UTC submission day, kept over the
    request stream."""
    folder = new_run_folder(spark, "stream-counts")
    run_validation_counts_stream(spark, _request_files(data_dir), f"{folder}/out", f"{folder}/checkpoint")
    return latest_counts(spark, f"{folder}/out")
