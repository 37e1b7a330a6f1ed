"""Ordered validation rules evaluated as one column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Code of the first check whose failure predicate is true, else NULL (a NULL predicate passes)."""
    expr = None
    for code, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr if expr is not None else F.lit(None).cast("string")
