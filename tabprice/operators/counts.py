"""Exact order statistics from value counts, spread over the cluster.

Rows are first counted for each (group, column, value), which combines on every task before the shuffle, so a
group that holds a third of all rows is no larger than its distinct values. Ranks are running totals of these counts.
They are taken in two steps: totals of *bands* of neighbouring values, of which a group has a bounded
number, and totals inside a band. No task sees all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprice.operators.joins import settled

NAME, VALUE, COUNT = "column_name", "value", "n"
# Bands for each factor e between two numbers: neighbours in a band differ by less than one in 4,096.
BANDS = 4096


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, value, n``: how often each non-null value of ``cols`` (of one type) occurs in each group."""
    cells = F.array(*[F.struct(F.lit(c).alias(NAME), F.col(c).alias(VALUE)) for c in cols])
    present = df.select(*by, F.inline(cells)).where(F.col(VALUE).isNotNull())
    return present.groupBy(*by, NAME, VALUE).agg(F.count(F.lit(1)).alias(COUNT))


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``by`` where NULL keys match each other; the keys of ``left`` are kept."""
    renamed = right.select(*[F.col(c).alias(f"_key_{c}" if c in by else c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in by]
    return left.join(renamed, same, how).drop(*[f"_key_{c}" for c in by])


def number_band(value: str | Column) -> Column:
    """Number of the band of a numeric value; it never falls as the value rises."""
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS)


def text_band(value: str | Column) -> Column:
    """Band of a text: its first two characters."""
    return F.substring(value, 1, 2)


def ranked_counts(counts: DataFrame, by: Sequence[str], band: Column, wanted: Column | None = None) -> DataFrame:
    """Add ``first`` (the rank of a value's first row in its group, from 0) and ``total`` (the group's rows).

    ``wanted`` can select bands by ``_start``, ``_rows`` and ``total`` before their values are ranked. The counts meet
    their bands in a shuffle: a planner that finds the counts small would send them all through the driver.
    """
    banded = counts.withColumn("_band", band)
    bands = banded.groupBy(*by, "_band").agg(F.sum(COUNT).alias("_rows"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    placed = bands.select(
        "*", (F.sum("_rows").over(group.orderBy("_band")) - F.col("_rows")).alias("_start"), F.sum("_rows").over(group).alias("total")
    )
    if wanted is not None:
        placed = placed.where(wanted)
    inside = Window.partitionBy(*by, "_band").orderBy(VALUE)
    ranked = join_groups(banded, placed.hint("shuffle_hash"), [*by, "_band"], "inner").withColumn(
        "first", F.col("_start") + F.sum(COUNT).over(inside) - F.col(COUNT)
    )
    return ranked.drop("_band", "_start", "_rows")


def quantiles(counts: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``by..., total, q0, q1, ...``: interpolated quantiles of the counted numbers of each group.

    The quantile ``p`` lies at position ``p * (total - 1)`` of the sorted rows, linear between neighbours. The counts
    are read twice, so they are written first.
    """
    counts = settled(counts, "counts")
    positions = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    holds = lambda start, rows, rank: (start <= rank) & (rank < start + rows)
    wanted = F.lit(False)
    for at in positions:
        for rank in (F.floor(at), F.ceil(at)):
            wanted = wanted | holds(F.col("_start"), F.col("_rows"), rank)
    ranked = ranked_counts(counts, by, number_band(VALUE), wanted)
    at_rank = lambda rank: F.max(F.when(holds(F.col("first"), F.col(COUNT), rank), F.col(VALUE).cast("double")))
    ends = [e.alias(f"_{side}{i}") for i, p in enumerate(positions) for side, e in (("low", at_rank(F.floor(p))), ("high", at_rank(F.ceil(p))))]
    found = ranked.groupBy(*by, "total").agg(*ends)
    out = []
    for i, at in enumerate(positions):
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        out.append(F.when(low == high, low).otherwise(between).alias(f"q{i}"))
    return found.select(*by, "total", *out)


def modes(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., value, n, total``: the most frequent value of each group, a tie going to the smallest."""
    best = F.min(F.struct((-F.col(COUNT)).alias("less"), F.col(VALUE))).alias("_best")
    found = counts.groupBy(*by).agg(best, F.sum(COUNT).alias("total"))
    return found.select(*by, F.col(f"_best.{VALUE}").alias(VALUE), (-F.col("_best.less")).alias(COUNT), "total")


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, int]]:
    """``{column: (median, values)}`` of numeric columns; a column without values is left out."""
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return {r[NAME]: (r["q0"], r["total"]) for r in quantiles(value_counts(numbers, cols), [NAME], [0.5]).collect()}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """``{column: (mode, values)}`` of columns of one type; a column without values is left out."""
    return {r[NAME]: (r[VALUE], r["total"]) for r in modes(value_counts(df, cols), [NAME]).collect()}
