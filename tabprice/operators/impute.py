"""Missing-value fills: constants, group statistics and frequency-weighted random draws.

Every fill can take its statistics from a separate ``donors`` table. A cleaning chain passes one
parsed snapshot to all of its fills, so no fill reads another's output and the plan stays flat.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprice.operators.counts import ranked_counts, text_band, value_counts
from tabprice.operators.joins import attach_statistics, settled

# Rank space of a sampled fill is cut into this many buckets so the level lookup is an equi-join.
SAMPLE_BUCKETS = 4096


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its constant (a ``None`` constant leaves the column as is)."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
    return out


def fill_from_groups(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    value: str,
    stat_col: str,
    null_keys: str = "keep",
) -> DataFrame:
    """Fill NULL ``value`` with the group statistic ``stat_col`` of its key ``by``.

    ``stats`` has one row per non-null key. A row whose key (any part) is NULL belongs to no group:
    with ``null_keys='keep'`` its value is left alone, with ``'erase'`` it becomes NULL even when
    observed. The statistics table is broadcast if it is small in bytes, so the large table is not shuffled.
    """
    if null_keys not in ("keep", "erase"):
        raise ValueError("null_keys must be 'keep' or 'erase'")
    joined = attach_statistics(df, stats.select(*by, F.col(stat_col).alias("_stat")), by)
    has_key = None
    for key in by:
        cond = F.col(key).isNotNull()
        has_key = cond if has_key is None else has_key & cond
    filled = F.coalesce(F.col(value), F.col("_stat").cast(df.schema[value].dataType))
    if null_keys == "erase":
        filled = F.when(has_key, filled)
    else:
        filled = F.when(has_key, filled).otherwise(F.col(value))
    return joined.withColumn(value, filled).drop("_stat").select(*df.columns)


def draw_index(seed: int, column: str, id_col: str, n: Column | int) -> Column:
    """A reproducible uniform draw in ``[0, n)`` per row, from a hash of (seed, column, row id).

    The hash is the first 15 hex digits of ``md5('<seed>:<column>:<id>')`` read as a number, so it
    depends only on the row's id (never on partitioning or row order) and can be recomputed by any
    SQL engine with ``md5``.
    """
    key = F.concat(F.lit(f"{int(seed)}:{column}:"), F.col(id_col).cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n)))


def level_ranges(donors: DataFrame, column: str) -> DataFrame:
    """Observed levels of ``column`` with their counts ``n`` and half-open cumulative ranges ``[lo, hi)``, in
    code-point order."""
    ranked = ranked_counts(value_counts(donors, [column]), [], text_band("value"))
    lo = F.col("first").cast("bigint")
    return ranked.select(F.col("value").alias(column), "n", lo.alias("lo"), (lo + F.col("n")).alias("hi"))


def fill_sampled(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str,
    seed: int,
    donors: DataFrame | None = None,
    fallback: str = "Unknown",
) -> DataFrame:
    """Fill NULLs by draws with replacement from the column's observed values, weighted by frequency.

    Level ``L`` is drawn with probability ``count(L) / n_observed`` independently per row and
    column; a column with no observed value is filled with ``fallback``. Draws come from a hash of
    (seed, column, id), so the output is the same on any partitioning.

    Each draw is a rank ``r`` in ``[0, n_observed)``; the level whose cumulative range holds ``r``
    is found by an equi-join on ``r // width`` (each level is listed under every bucket it spans),
    so the lookup is a hash join of at most ``levels + SAMPLE_BUCKETS`` rows rather than a range scan.
    Observed rows carry a negative, spread-out bucket that never matches, so no join key is NULL
    and no partition receives all of them.
    """
    donors = df if donors is None else donors
    out = df
    for c in cols:
        ranges = settled(level_ranges(donors, c), "levels")
        n_obs = int(ranges.agg(F.sum("n")).first()[0] or 0)
        if n_obs == 0:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(fallback)))
            continue
        width = max(1, math.ceil(n_obs / SAMPLE_BUCKETS))
        lookup = ranges.select(
            F.col(c).alias("_level"),
            "lo",
            "hi",
            F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("_b"),
        )
        r = F.when(F.col(c).isNull(), draw_index(seed, c, id_col, n_obs))
        salt = -1 - F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20))
        keyed = out.withColumn("_r", r).withColumn(
            "_b", F.when(F.col(c).isNull(), F.floor(F.col("_r") / width)).otherwise(salt).cast("bigint")
        )
        cond = (keyed["_b"] == lookup["_b"]) & (lookup["lo"] <= keyed["_r"]) & (keyed["_r"] < lookup["hi"])
        joined = keyed.join(lookup, cond, "left")
        out = joined.select(
            *[F.coalesce(F.col(c), F.col("_level")).alias(c) if x == c else keyed[x] for x in df.columns]
        )
    return out
