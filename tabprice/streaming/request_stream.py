"""Streaming jobs over price-request posts read from a Parquet folder or file.

Both jobs drop redelivered posts with a keyed ``dropDuplicates`` on ``request_id``. Its state lives in
the checkpoint, so a restart with the same checkpoint neither repeats nor loses a request, and copies
that fall into different micro-batches are still written once. No watermark is set: a late post is
processed like any other and nothing is dropped for lateness, at the price of keeping one state entry
per request id (held in the partitioned state store, not on the driver).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import REQUEST_SCHEMA
from tabprice.plans.request_checks import request_reason
from tabprice.plans.scoring import score_requests

_MICROS_PER_DAY = 86_400_000_000


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw request posts, collapsed to the first delivery of each id.

    ``source`` is a folder of Parquet files or a glob path. Request ids are kept in RocksDB on the
    executors' disks, as their number grows with the feed.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", True)  # a batch stores its changes alone
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["request_id"])


def run_scoring_stream(
    spark: SparkSession,
    model: PipelineModel,
    source: str,
    output: str,
    checkpoint: str,
    as_of: str | None,
    max_files_per_trigger: int | None = None,
    one_batch: bool = False,
) -> None:
    """Price every request arriving at ``source`` and append one prediction per request to ``output``.

    The model is loaded by the caller once per run. The file sink and the checkpoint together make
    the output exactly-once; the query runs until the source is drained (``availableNow``), or with
    ``one_batch`` stops after its next micro-batch and leaves the rest unread.
    """
    stream = request_stream(spark, source, max_files_per_trigger)
    scored = score_requests(model, stream, as_of, distinct=False)
    query = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**({"processingTime": "1000 days"} if one_batch else {"availableNow": True}))
        .start()
    )
    if one_batch:
        while not query.status["message"].startswith("Waiting") and not query.awaitTermination(0.2):
            pass
        query.stop()
    else:
        query.awaitTermination()


def set_last_commit_aside(spark: SparkSession, checkpoint: str) -> None:
    """Put ``checkpoint`` in the state that a crash leaves between writing a batch and recording it as done.

    The record is kept beside the others under the name ``unrecorded``.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    commits = path(f"{checkpoint}/commits")
    files = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [f.getPath() for f in files.listStatus(commits) if f.getPath().getName().isdigit()]
    files.rename(max(done, key=lambda record: int(record.getName())), path(f"{checkpoint}/unrecorded"))


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int"))


def write_version(counts: DataFrame, output: str, version: int) -> None:
    """Write the small table ``counts`` as one file. A shuffle gathers it, so that each of its aggregation states stays in a task of its own."""
    counts.repartition(1).write.mode("overwrite").parquet(f"{output}/version={version}")


def run_validation_counts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per (submission day, accepted) counts of distinct requests up to date in the table ``output``.

    The running counts are streaming aggregation state (one entry per day and outcome); each
    micro-batch writes the whole small table from that state as a new version, so readers always find a
    complete one (``latest_counts``), and re-running a batch after a failure leaves the same table.
    """
    rows = request_stream(spark, source, max_files_per_trigger).select(
        utc_day(F.col("ts")).alias("day"), request_reason().isNull().alias("accepted")
    )
    counts = rows.groupBy("day", "accepted").agg(F.count(F.lit(1)).alias("n_requests"))

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, epoch: write_version(batch, output, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest version of the table that ``run_validation_counts_stream`` keeps in ``output``."""
    versions = spark.read.parquet(output)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
