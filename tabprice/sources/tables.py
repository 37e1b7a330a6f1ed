"""Reading the input tables and writing intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabprice.columns import LISTING_SCHEMA, REQUEST_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_listings(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    """A raw listings export, with the declared listings schema."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(data_dir, table))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price-request posts, with every form field as text."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, "price_requests"))


def read_search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning candidates: ``candidate_id, alpha, l1_ratio``."""
    return spark.read.schema("candidate_id int, alpha double, l1_ratio double").parquet(
        table_path(data_dir, "search_grid")
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; intermediate tables go under it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach, or pass explicit paths"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tabprice/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
