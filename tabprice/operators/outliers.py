"""Outlier fences applied as a filter, and per-column counts of what the filter removes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprice.operators.stats import rows_from_columns


def inside_fences(bounds: Mapping[str, tuple]) -> Column:
    """True unless some column is non-null and strictly outside its fences.

    ``bounds`` maps a column to ``(low, high)``; NULL bounds (a column without values) never drop a
    row. The fences are literals, so the predicate compiles into the scan's generated code.
    """
    keep = F.lit(True)
    for c, (low, high) in bounds.items():
        if low is None or high is None:
            continue
        inside = (F.col(c) >= F.lit(float(low))) & (F.col(c) <= F.lit(float(high)))
        keep = keep & F.coalesce(inside, F.lit(True))
    return keep


def filter_outliers(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Drop rows with any value strictly outside its column's fences; NULL values never cause a drop."""
    return df.where(inside_fences(bounds))


def outlier_counts(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Per column: rows strictly below the low fence, strictly above the high fence, and NULL rows."""
    aggs, per_col = [], {}
    for i, (c, (low, high)) in enumerate(bounds.items()):
        below = F.count_if(F.col(c) < F.lit(float(low))) if low is not None else F.lit(0)
        above = F.count_if(F.col(c) > F.lit(float(high))) if high is not None else F.lit(0)
        aggs += [below.cast("bigint").alias(f"b{i}"), above.cast("bigint").alias(f"a{i}"),
                 F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}")]
        per_col[c] = [F.col(f"b{i}"), F.col(f"a{i}"), F.col(f"n{i}")]
    return rows_from_columns(df.agg(*aggs), "column_name", per_col, ["n_below", "n_above", "n_null"])
