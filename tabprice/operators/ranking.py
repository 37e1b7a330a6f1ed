"""Global row ranks without funnelling a whole table into one task.

A window ordered over the whole table (no ``partitionBy``) moves every row to a single partition.
These helpers cut the order into buckets instead, work out each bucket's offset from a tiny table
of per-bucket counts, and add it to a rank computed inside the bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprice.operators.joins import settled


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_ranks(
    df: DataFrame, order_col: str, out_col: str = "rank", num_partitions: int | None = None
) -> DataFrame:
    """Add the 0-based position of each row in the order of the numeric column ``order_col``.

    Rows are cut into about ``num_partitions`` buckets at approximate quantiles of ``order_col``
    (a deterministic summary, so every recomputation, e.g. after an executor loss, gives the same
    buckets); a row's rank is its bucket's offset plus its ``row_number`` inside the bucket. Only
    one count per bucket reaches the driver. ``order_col`` should be unique, or ties are ordered
    arbitrarily and share a bucket.
    """
    parts = _partitions(df, num_partitions)
    splits = QuantileDiscretizer(
        numBuckets=parts, inputCol="_key", outputCol="_part", relativeError=1.0 / (4 * parts), handleInvalid="keep"
    ).fit(df.select(F.col(order_col).cast("double").alias("_key")))
    bucketed = splits.transform(df.withColumn("_key", F.col(order_col).cast("double")))
    offsets = _offsets(bucketed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")))
    position = F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    return bucketed.withColumn(out_col, _offset_of(offsets) + position).drop("_part", "_key")


def _offsets(per_part: DataFrame) -> list[int]:
    counts = {int(r["_part"]): int(r["_n"] or 0) for r in per_part.collect() if r["_part"] is not None}
    size = (max(counts) + 1) if counts else 0
    offsets, total = [], 0
    for part in range(size):
        offsets.append(total)
        total += counts.get(part, 0)
    return offsets


def _offset_of(offsets: list[int]):
    if not offsets:
        return F.lit(0).cast("bigint")
    table = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return F.element_at(table, F.col("_part").cast("int") + 1)


def assign_folds(df: DataFrame, order_col: str, k: int = 10, out_col: str = "fold") -> DataFrame:
    """Split rows into ``k`` contiguous folds in ``order_col`` order, the first ``n % k`` one row larger.

    Equals ``ntile(k) - 1`` over the whole table. Only the keys are ranked: the folds lie between the keys of their first
    rows, so the rows themselves stay where they are. They are ranked too if equal keys fall in two folds, or a key is NULL.
    """
    n, keys = df.agg(F.count(F.lit(1)), F.count(order_col)).first()
    if n < k:
        raise ValueError(f"need at least {k} rows for {k} folds, got {n}")
    q, r = divmod(n, k)
    firsts = [f * q + min(f, r) for f in range(1, k)]
    ends = row_ranks(df.select(order_col), order_col, out_col="_i").where(F.col("_i").isin([i - d for i in firsts for d in (0, 1)]))
    key_at = {row["_i"]: row[order_col] for row in ends.collect()}
    if keys == n and all(key_at[i - 1] < key_at[i] for i in firsts):
        fold = sum((F.col(order_col) >= F.lit(key_at[i])).cast("int") for i in firsts) if firsts else F.lit(0)
        return df.withColumn(out_col, fold.cast("int"))
    ranked = row_ranks(df, order_col, out_col="_i")
    fold = sum((F.col("_i") >= i).cast("int") for i in firsts).cast("int")
    return settled(ranked.withColumn(out_col, fold).drop("_i"), "folds")  # equal keys have no fixed order
