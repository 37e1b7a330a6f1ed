"""Reading corpus tables, folds, and the bounded labelled samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.sources.tables import table_path


BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about ``BATCH_BYTES``, for the whole session.

    Texts differ widely in length, so a bound on rows alone says little about memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def fold_of(key: str | Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``; NULL for a NULL key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, train: Column) -> DataFrame:
    """At most ``rows`` distinct labelled documents as ``doc_id, text, label`` (label 0 or 1).

    Rows are taken in the order of a hash of ``doc_id``, so the sample does not depend on
    partitioning. ``train`` selects the rows that may be learned from. NULL ids, texts and labels are
    left out; of several labels for one document the largest counts, and repeated documents count once.
    """
    chosen = (
        labels.where(train & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("label").alias("label")
    )


def long_text_chunks(docs: DataFrame, chunk: int, overlap: int = 0) -> DataFrame:
    """Cut the texts longer than ``chunk`` characters into chunks that are spread over the cluster.

    Returns ``row, doc_id, start, text``: ``row`` numbers the long documents (ids may repeat or be NULL),
    ``start`` is the chunk's position, and each chunk reaches ``overlap`` characters into the next.
    Row numbers follow partition and position, so a recomputed scan gives the same ones.
    """
    return (
        docs.where(F.length("text") > chunk)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))))
        .select("row", "doc_id", "start", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("text"))
        .repartition("row", "start")
    )


def with_row_number(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a number for each row under a name that ``docs`` does not have, and return that name.

    Numbers follow partition and position, so every scan of a stored table gives the same ones.
    """
    name = "row_number"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name
