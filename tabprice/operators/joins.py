"""Join a table of statistics to the rows that it was taken from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabprice.sources.tables import new_run_folder, write_table


def settled(df: DataFrame, label: str = "statistics") -> DataFrame:
    """Write a derived table and read it back: it is computed once, and the planner knows its size in bytes.

    A later join then broadcasts it only if it is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both
    sides are shuffled and adaptive execution splits hot keys.
    """
    return write_table(df, new_run_folder(df.sparkSession, label))


def attach_statistics(rows: DataFrame, statistics: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of ``statistics`` by equal keys; NULL keys never match."""
    return rows.join(settled(statistics), list(on), "left")
