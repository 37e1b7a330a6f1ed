"""Streaming jobs: restarting from the checkpoint with more files neither loses nor repeats a request."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabprice.plans import model_reports as M
from tabprice.plans import pricing
from tabprice.plans.scoring import score_requests
from tabprice.plans.training import load_model
from tabprice.sources.tables import read_requests
from tabprice.streaming.request_stream import (
    latest_counts,
    run_scoring_stream,
    run_validation_counts_stream,
    utc_day,
    write_version,
)
from tests.conftest import sf_dir

SMALL = sf_dir("0.001")
AS_OF = "2024-08-01 12:00:00"


def _split_feed(spark, folder: str, parts: int) -> list[str]:
    """Write the request feed as ``parts`` files in arrival order; copies of a post may straddle files."""
    rows = read_requests(spark, SMALL).withColumn("_part", F.ntile(parts).over(Window.orderBy("ts", "request_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def test_scoring_stream_resumes_from_checkpoint(spark, tmp_path):
    run = M.training_run(spark, SMALL)
    model = load_model(spark, run.model_path).pipeline
    paths = _split_feed(spark, str(tmp_path / "parts"), 6)
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _publish(paths[:3], source)
    run_scoring_stream(spark, model, source, out, ckpt, AS_OF, max_files_per_trigger=1)
    first = spark.read.parquet(out).count()
    _publish(paths[3:], source)
    run_scoring_stream(spark, model, source, out, ckpt, AS_OF, max_files_per_trigger=1)
    streamed = spark.read.parquet(out)
    batch = score_requests(model, read_requests(spark, SMALL), AS_OF)
    assert 0 < first < streamed.count()
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_restart_rehearsal_writes_every_request_once(spark, tmp_path):
    formula = SQLTransformer(statement="SELECT *, request_id * 3.0 - 500 AS prediction FROM __THIS__")
    model = PipelineModel(stages=[formula])
    requests = read_requests(spark, SMALL)
    source = str(tmp_path / "requests")
    pricing.write_in_portions(requests.coalesce(1), source, 3)
    pricing.write_in_portions(requests.limit(20), source, 1)  # copies on both sides of the stops
    assert spark.read.parquet(source).count() == requests.count() + 20
    found = pricing.rehearse_restart(spark, model, source, str(tmp_path / "run"), AS_OF)
    assert os.path.exists(tmp_path / "run/stopped/checkpoint/unrecorded")
    assert {r["n_written"] for r in found.select("n_written").collect()} == {1}
    batch = score_requests(model, requests, AS_OF)
    restarted = found.select(*batch.columns)
    assert batch.exceptAll(restarted).count() == 0 and restarted.exceptAll(batch).count() == 0


def test_validation_counts_resume_and_match_batch(spark, tmp_path):
    paths = _split_feed(spark, str(tmp_path / "parts"), 4)
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _publish(paths[:2], source)
    run_validation_counts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _publish(paths[2:], source)
    run_validation_counts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    got = {(r.day, r.accepted): r.n_requests for r in latest_counts(spark, out).collect()}
    from tabprice.plans.request_checks import request_reason

    distinct = read_requests(spark, SMALL).dropDuplicates(["request_id"])
    exp = distinct.groupBy(utc_day(F.col("ts")).alias("day"), request_reason().isNull().alias("accepted")).count()
    assert got == {(r.day, r.accepted): r["count"] for r in exp.collect()}
    assert sum(got.values()) == distinct.count()


def test_daily_merge_inserts_new_keys_and_leaves_existing_ones(spark, tmp_path):
    import datetime as dt

    from tabprice.plans.scoring import merge_new_keys

    table = str(tmp_path / "predictions")
    day = dt.date(2024, 5, 1)
    schema = "request_id long, predicted_price double, status string, reason string"
    first = spark.createDataFrame([(1, 10.0, "ok", None), (2, None, "rejected", "year:range")], schema)
    merge_new_keys(table, first, partition=("day", day))
    merge_new_keys(table, first, partition=("day", day))  # the same day again
    changed = spark.createDataFrame([(2, 99.0, "ok", None), (3, 5.0, "ok", None)], schema)
    merge_new_keys(table, changed, partition=("day", day))
    rows = sorted((r.request_id, r.predicted_price, r.status) for r in spark.read.parquet(table).collect())
    assert rows == [(1, 10.0, "ok"), (2, None, "rejected"), (3, 5.0, "ok")]


def test_daily_job_merges_stored_batches_in_day_order(spark, monkeypatch):
    from types import SimpleNamespace

    formula = SQLTransformer(statement="SELECT *, request_id * 3.0 - 500 AS prediction FROM __THIS__")
    model = PipelineModel(stages=[formula])
    monkeypatch.setattr(pricing, "training_run", lambda *_: SimpleNamespace(model_path=""))
    monkeypatch.setattr(pricing, "load_model", lambda *_: SimpleNamespace(pipeline=model))
    days, merge = [], pricing.merge_new_keys

    def watched(table, batch, partition):
        days.append(partition[1])
        assert all(f"day={partition[1]}/" in file for file in batch.inputFiles())  # not the whole feed once more
        merge(table, batch, partition=partition)

    monkeypatch.setattr(pricing, "merge_new_keys", watched)
    found = pricing.score_requests_daily(spark, SMALL)
    batch = score_requests(model, read_requests(spark, SMALL), AS_OF)
    assert len(days) > 1 and days == sorted(set(days))
    assert batch.exceptAll(found).count() == 0 and found.exceptAll(batch).count() == 0


def test_streams_read_a_request_table_of_several_files(spark, tmp_path):
    from tabprice.plans.pricing import stream_validation_counts_by_day

    rows = spark.read.parquet(f"{SMALL}/price_requests.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "price_requests.parquet"))
    key = lambda r: (r["day"], r["accepted"])
    folder = sorted(stream_validation_counts_by_day(spark, str(tmp_path)).collect(), key=key)
    assert folder and folder == sorted(stream_validation_counts_by_day(spark, SMALL).collect(), key=key)


def test_gathering_a_version_leaves_its_states_in_their_own_tasks(spark, tmp_path):
    states = spark.range(4, numPartitions=4).select("id", F.spark_partition_id().alias("task"))
    write_version(states, str(tmp_path), 0)
    assert sorted(r.task for r in latest_counts(spark, str(tmp_path)).collect()) == [0, 1, 2, 3]


def test_restart_rehearsal_takes_as_many_batches_whatever_the_number_of_files(spark, tmp_path):
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1.0 AS prediction FROM __THIS__")])
    source = str(tmp_path / "requests")
    read_requests(spark, SMALL).limit(60).repartition(12).write.parquet(source)
    found = pricing.rehearse_restart(spark, model, source, str(tmp_path / "run"), AS_OF)
    commits = [f for f in os.listdir(tmp_path / "run/whole/checkpoint/commits") if f.isdigit()]
    assert len(commits) == pricing.PORTIONS and found.count() > 0
