"""Session settings the jobs are designed for.

The jobs read ``spark.checkpoint.dir`` for their work folder and assume UTC session time for the
rendering of timestamps; parsing and day arithmetic are done in UTC explicitly. Adaptive execution
coalesces small shuffle partitions and splits skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL settings that can be applied to a running session.
RECOMMENDED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings to ``spark`` and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "tabprice", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session for trying the jobs on one machine (the Spark UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
