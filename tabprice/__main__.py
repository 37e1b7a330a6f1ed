"""Command line: ``python -m tabprice JOB DATA_DIR OUTPUT_DIR`` runs one job and writes its result as Parquet.

``python -m tabprice --list`` prints the job names. The work folder for intermediate tables, models
and streaming checkpoints is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import sys

from tabprice.plans import listing_reports, model_reports, pricing, request_reports
from tabprice.session import configure

def _jobs() -> dict:
    """Every public ``(spark, data_dir)`` job defined in the plans modules, by its function name."""
    jobs = {}
    for module in (listing_reports, request_reports, model_reports, pricing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


JOBS = _jobs()


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"tabprice-{argv[0]}").getOrCreate())
    JOBS[argv[0]](spark, argv[1]).write.mode("errorifexists").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
