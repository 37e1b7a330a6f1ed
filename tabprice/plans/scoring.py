"""Pricing request posts with a saved model, one output row per request.

Each request is priced on its own: it is validated, decoded, given its test age and an empty supply
score, and passed through the stored preprocessing and weights. Nothing is learned from the batch,
so a price never depends on the other requests, the batch size or the arrival order, and the plan
needs no shuffle beyond collapsing redelivered posts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprice.columns import REQUEST_FIELDS
from tabprice.functions import as_of_micros, days_between
from tabprice.functions.parse import micros_to_timestamp, parse_date_strict
from tabprice.plans.request_checks import request_reason
from tabprice.sources.requests import decode_requests, dedup_requests

PREDICTION_COLUMNS = ["request_id", "predicted_price", "status", "reason"]


def prepared_requests(requests: DataFrame, as_of: str | None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Decoded model inputs of each post plus ``Test_days`` and an empty ``Supply_score``.

    The test date is the decoded text read as 'yyyy-MM-dd'; blank or unreadable text falls back to
    ``as_of``, giving 0 days. Requests carry no supply score, so it is NULL (the model's fill value
    applies).
    """
    as_of_us = as_of_micros(as_of)
    decoded = decode_requests(requests, keep=keep)
    test_date = F.coalesce(parse_date_strict("Test"), micros_to_timestamp(as_of_us))
    return decoded.withColumn("Test_days", days_between(test_date, as_of_us)).withColumn(
        "Supply_score", F.lit(None).cast("double")
    )


def _raw_name(field: str) -> str:
    return f"_raw_{field}"


def guard(prediction: F.Column, reason: F.Column) -> list[F.Column]:
    """``predicted_price``, ``status``, ``reason``: rejected requests and negative prices carry no price."""
    status = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(prediction < 0, F.lit("invalid_prediction"))
        .otherwise(F.lit("ok"))
    )
    price = F.when(reason.isNull() & (prediction >= 0), prediction)
    return [price.alias("predicted_price"), status.alias("status"), reason.alias("reason")]


def score_requests(
    model: PipelineModel,
    requests: DataFrame,
    as_of: str | None,
    distinct: bool = True,
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """``request_id, predicted_price, status, reason`` for every distinct request, rejected ones included.

    With ``distinct`` redelivered posts are collapsed first (one hash-aggregate shuffle); a caller
    that already holds one row per id (a de-duplicated stream) passes ``False``. The raw form fields
    ride through the model under private names and the validation rules are applied after it, which
    keeps the plan the model stages analyse small. ``passthrough`` columns of the input are kept.
    """
    rows = dedup_requests(requests) if distinct else requests
    raw = rows.select("*", *[F.col(f).alias(_raw_name(f)) for f in REQUEST_FIELDS])
    keep = ("request_id", *passthrough, *[_raw_name(f) for f in REQUEST_FIELDS])
    prepared = prepared_requests(raw, as_of, keep=keep)
    scored = model.transform(prepared).select(
        "request_id", *passthrough, "prediction", *[F.col(_raw_name(f)).alias(f) for f in REQUEST_FIELDS]
    )
    return scored.select("request_id", *guard(F.col("prediction"), request_reason()), *passthrough)


def merge_new_keys(
    table_path: str,
    batch: DataFrame,
    key: str = "request_id",
    partition: tuple[str, object] | None = None,
) -> None:
    """Insert the rows of ``batch`` whose key is not yet in the Parquet table at ``table_path``.

    Existing keys are left as they are, so re-running a batch changes nothing. With
    ``partition=(column, value)`` the table is partitioned by ``column`` and every key of the batch
    can only live in partition ``value``; the merge then reads that partition's keys alone and
    appends to it, so its cost does not grow with the rest of the table.
    """
    spark = batch.sparkSession
    fresh = batch
    if partition is not None:
        column, value = partition
        part_path = f"{table_path}/{column}={value}"
        if _exists(spark, part_path):
            existing = spark.read.parquet(part_path).select(key)
            fresh = batch.join(existing, key, "left_anti")
        fresh.withColumn(column, F.lit(value)).write.mode("append").partitionBy(column).parquet(table_path)
        return
    if _exists(spark, table_path):
        fresh = batch.join(spark.read.parquet(table_path).select(key), key, "left_anti")
    fresh.write.mode("append").parquet(table_path)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
