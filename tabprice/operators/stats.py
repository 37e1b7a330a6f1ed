"""Column statistics: medians, modes and percentile fences of whole tables and of groups.

The exact ones come from value counts (``operators.counts``), so no task holds all values of a group. The ``approx_*``
ones use KLL sketches: one small sketch for each task and group, merged on demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprice.operators.counts import NAME, join_groups, modes, quantiles, value_counts

GRID = 8192  # ranks read from a sketch


def one_row(df: DataFrame) -> dict:
    """The single row of a global aggregate as a dict (a bounded statistics row, never data)."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one statistics row, got {len(rows)}")
    return rows[0].asDict()


def rows_from_columns(df: DataFrame, name_col: str, per_column: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry of ``per_column`` (an ordered unpivot)."""
    structs = [
        F.struct(F.lit(col_name).alias(name_col), *[e.alias(n) for e, n in zip(exprs, names)])
        for col_name, exprs in per_column.items()
    ]
    return df.select(F.inline(F.array(*structs)))


def numbers(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    return df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])


def percentile_fences(
    df: DataFrame, cols: Sequence[str], lo: float = 0.15, hi: float = 0.85, k: float = 1.5
) -> DataFrame:
    """Per column: interpolated ``lo``/``hi`` percentiles and the fences ``k`` spreads beyond them.

    Output columns: ``column_name, q15, q85, low, high`` (named for the default 0.15 and 0.85); NULL for a
    column without values.
    """
    found = quantiles(value_counts(numbers(df, cols), cols), [NAME], [lo, hi])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{NAME} string")
    return _with_fences(names.join(found, NAME, "left"), k)


def approx_percentile_fences(
    df: DataFrame, cols: Sequence[str], lo: float = 0.15, hi: float = 0.85, k: float = 1.5, rank_tolerance: float = 0.001
) -> DataFrame:
    """As ``percentile_fences`` but within ``rank_tolerance`` of the exact quantiles, in bounded memory."""
    wide = df.agg(*[sketch(c, rank_tolerance).alias(c) for c in cols])
    per_column = {c: sketch_quantiles(F.col(c), [lo, hi]) for c in cols}
    return _with_fences(rows_from_columns(wide, NAME, per_column, ["q0", "q1"]), k)


def _with_fences(found: DataFrame, k: float) -> DataFrame:
    q15, q85 = F.col("q0"), F.col("q1")
    reach = F.lit(k) * (q85 - q15)
    return found.select(NAME, q15.alias("q15"), q85.alias("q85"), (q15 - reach).alias("low"), (q85 + reach).alias("high"))


def fence_dict(fences: DataFrame) -> dict[str, tuple]:
    """Collect fence rows (one per column, a bounded statistic) as ``{column: (low, high)}``."""
    return {r[NAME]: (r["low"], r["high"]) for r in fences.collect()}


def sketch(c: str | Column, rank_tolerance: float) -> Column:
    """Aggregate: a KLL sketch whose ranks are within ``rank_tolerance``.

    A sketch of size ``k`` errs by about ``2.3 / k ** 0.9`` (at 99% confidence); a fifth of the tolerance is aimed at.
    """
    size = min(65_535, max(200, int((5 * 2.3 / rank_tolerance) ** (1 / 0.9))))
    return F.kll_sketch_agg_double(F.col(c).cast("double") if isinstance(c, str) else c.cast("double"), F.lit(size))


def sketch_quantiles(merged: Column, probs: Sequence[float]) -> list[Column]:
    """Quantiles of a sketch, linear between the two rows next to their position; NULL for no values.

    A sketch answers only for constant ranks, so a whole grid of them is read. It is finer than the rows of any group
    for which the difference between two neighbours could matter.
    """
    grid = F.split(F.lit(",".join(str(i / GRID) for i in range(GRID + 1))), ",").cast("array<double>")
    values, total = F.kll_sketch_get_quantile_double(merged, grid), F.kll_sketch_get_n_double(merged)
    row = lambda i: F.element_at(values, F.round((i + 0.5) / total * GRID).cast("int") + 1)
    out = []
    for p in probs:
        at = F.lit(float(p)) * (total - 1)
        low, high = row(F.floor(at)), row(F.ceil(at))
        out.append(F.when(total > 0, low + (high - low) * (at - F.floor(at))))
    return out


def with_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows that belong to a group: every part of the key is present."""
    for key in by:
        df = df.where(F.col(key).isNotNull())
    return df


def group_median(
    df: DataFrame, by: Sequence[str], value: str, out: str, count_rows: str | None = None, count_values: str | None = None
) -> DataFrame:
    """Exact median of ``value`` per group of ``by``; groups with a NULL key part are left out.

    Without row counts, groups in which ``value`` is always NULL are left out too.
    """
    keyed = with_keys(df, by)
    medians = quantiles(value_counts(numbers(keyed, [value], by), [value], by), by, [0.5]).select(*by, F.col("q0").alias(out))
    sizes = [F.count(F.lit(1)).alias(count_rows)] if count_rows else []
    sizes += [F.count(value).alias(count_values)] if count_values else []
    return join_groups(keyed.groupBy(*by).agg(*sizes), medians, by) if sizes else medians


def approx_group_median(
    df: DataFrame, by: Sequence[str], value: str, out: str, rank_tolerance: float = 0.01
) -> DataFrame:
    """``by..., n_rows, n_values, out``: medians within ``rank_tolerance`` of the exact ones, in memory bounded per group."""
    merged = with_keys(df, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_values"), sketch(value, rank_tolerance).alias("_sketch")
    )
    return merged.select(*by, "n_rows", "n_values", sketch_quantiles(F.col("_sketch"), [0.5])[0].alias(out))


def group_mode(
    df: DataFrame, by: Sequence[str], value: str, out: str, fallback: str | None = None, with_count: bool = True
) -> DataFrame:
    """Most frequent non-null ``value`` per group (ties to the smallest), with the group's row count.

    Returns ``by..., n_rows, out`` and, with ``with_count``, ``<out>_count`` (rows carrying the mode);
    an all-null group gets ``fallback`` and count 0.
    """
    keyed = with_keys(df, by)
    found = modes(value_counts(keyed, [value], by), by)
    found = found.select(*by, F.col("value").alias(out), F.col("n").alias(f"{out}_count"))
    joined = join_groups(keyed.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows")), found, by)
    filled = F.coalesce(F.col(out), F.lit(fallback)) if fallback is not None else F.col(out)
    counted = [F.coalesce(F.col(f"{out}_count"), F.lit(0)).cast("bigint").alias(f"{out}_count")] if with_count else []
    return joined.select(*by, "n_rows", filled.alias(out), *counted)
