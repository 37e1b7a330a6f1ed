"""Table profiles: missing-value counts and category dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabprice.operators.stats import rows_from_columns


def _is_missing(df: DataFrame, c: str):
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n_null, n_observed`` per column in one pass; NaN counts as missing."""
    aggs, per_col = [], {}
    for i, c in enumerate(cols):
        aggs += [F.count_if(_is_missing(df, c)).alias(f"m{i}"), F.count(F.lit(1)).alias(f"t{i}")]
        per_col[c] = [F.col(f"m{i}"), F.col(f"t{i}") - F.col(f"m{i}")]
    return rows_from_columns(df.agg(*aggs), "column_name", per_col, ["n_null", "n_observed"])


def unpivot_text(df: DataFrame, cols: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per (row, column) holding the column's value as text; NULL values are kept."""
    structs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols]
    return df.select(F.inline(F.array(*structs)))


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, level, code, n_rows``: each column's distinct non-null values in code-point order.

    Counting is a partial aggregate; only the (small) table of distinct levels is ranked, one window
    partition per column.
    """
    counts = (
        unpivot_text(df, cols, value_col="level")
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return counts.select("column_name", "level", code.cast("int").alias("code"), "n_rows")
