"""Whole-row de-duplication keyed on an ordered row id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprice.operators.joins import settled

CONTENT = "_content"
FEW = 5_000_000  # content hashes that every executor can hold


def dedup_rows(df: DataFrame, id_col: str) -> DataFrame:
    """One row per group of rows equal in every column but ``id_col``, keeping the smallest id.

    Grouping compares NULL with NULL and NaN with NaN as equal, and text exactly. Rows are first counted by a hash of
    their content. One whose hash occurs once has no copy and is passed on as it is; only the others are grouped by all
    columns. So wide rows are neither sorted nor held in memory, and as a rule few of them are shuffled.
    """
    others = [c for c in df.columns if c != id_col]
    content = F.xxhash64(*[f"`{c}`" for c in others]).alias(CONTENT)
    counts = df.select(content).groupBy(CONTENT).agg(F.count(F.lit(1)).alias("n"))
    repeated = settled(counts.where("n > 1").select(CONTENT), "repeated")
    repeated = repeated.hint("broadcast" if repeated.count() <= FEW else "shuffle_hash")
    hashed = df.select("*", content)
    alone = hashed.join(repeated, CONTENT, "left_anti").select(*df.columns)
    copies = hashed.join(repeated, CONTENT, "left_semi")
    return alone.union(copies.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*df.columns))


def duplicate_groups(df: DataFrame, id_col: str) -> DataFrame:
    """Each group of two or more repeated rows: ``kept_id``, ``n_rows`` and the sorted ``dropped_ids``.

    A first hash aggregate (no lists) finds the groups with repeats; only the rows of those groups
    are then joined back (NULL-safe on every column, broadcast if the group table is small in bytes) to
    gather their ids, so no list is built for the many rows without a repeat. A group's list still
    holds all of its ids, as the output requires.
    """
    others = [c for c in df.columns if c != id_col]
    keys = [f"_k{i}" for i in range(len(others))]
    repeated = settled(
        df.groupBy(*others)
        .agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(*[F.col(c).alias(k) for c, k in zip(others, keys)], "kept_id", "n_rows"),
        "repeated",
    )
    cond = None
    for c, k in zip(others, keys):
        eq = F.col(c).eqNullSafe(F.col(k))
        cond = eq if cond is None else cond & eq
    members = df.select(*others, id_col).join(repeated, cond, "inner")
    dropped = members.where(F.col(id_col) != F.col("kept_id"))
    return dropped.groupBy("kept_id", "n_rows").agg(F.array_sort(F.collect_list(id_col)).alias("dropped_ids"))
