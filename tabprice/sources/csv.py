"""Listings exports delivered as CSV files with a header.

Every field is read as text first, then the usual missing-value tokens become NULL and the declared
types are applied with ``try_cast``; a typed read would turn tokens such as ``NA`` into errors or
keep ``NaN`` as a number. Quoted fields may span lines (descriptions hold commas, quotes and
newlines), so the reader runs in multi-line mode.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabprice.columns import LISTING_SCHEMA

FILE_ROWS = 100_000
# Field texts read as missing: blank and the usual spellings of "not available" and not-a-number.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers among the CSV files at ``path``, each with its files, from the first line of every file."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    starts = lines.where("file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
    found: dict[tuple[str, ...], list[str]] = {}
    for file, line in sorted(starts.groupBy("file_path").agg(F.min_by("value", "at")).collect()):
        found.setdefault(tuple(next(csv.reader([line]))), []).append(file)
    return found


def read_csv_export(
    spark: SparkSession, path: str, schema: str | StructType = LISTING_SCHEMA, keep_others: bool = False
) -> DataFrame:
    """Read CSV files with headers into ``schema``: tokens become NULL, other text is kept exactly.

    Columns are found by name in the header of each file, in any order. A file that lacks one is an error. Columns that
    the schema does not know are left out, or kept as text with ``keep_others`` (NULL where a file has none).
    """
    typed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    known = {f.name: f.dataType for f in typed.fields}
    tables = []
    for header, files in headers(spark, path).items():
        if missing := [name for name in known if name not in header]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        reader = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("enforceSchema", False)
        )
        raw = reader.schema(StructType([StructField(name, StringType(), True) for name in header])).csv(files)
        others = {name: StringType() for name in header if name not in known} if keep_others else {}
        cols = []
        for name, kind in (known | others).items():
            value = F.col(f"`{name}`")
            text = F.when(~value.isin(NULL_TOKENS), value)
            cols.append((text if isinstance(kind, StringType) else text.try_cast(kind)).alias(name))
        tables.append(raw.select(*cols))
    if not tables:
        return spark.createDataFrame([], typed)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, quoting where needed and NULL as an empty field.

    A file whose fields may span lines is read by one task, so none holds more than ``FILE_ROWS`` rows.
    """
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
