"""Column expressions used across the jobs. All are built-in Spark expressions (no Python UDFs)."""

from tabprice.functions.names import BRAND_ALIASES, normalize_make
from tabprice.functions.parse import (
    DATE_PATTERN,
    DATE_TIME_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    as_of_micros,
    days_between,
    is_number_text,
    micros_to_timestamp,
    nan_to_null,
    parse_date_strict,
    parse_int,
    parse_number,
    parse_timestamp_strict,
)

__all__ = [
    "BRAND_ALIASES", "normalize_make", "DATE_PATTERN", "DATE_TIME_PATTERN", "INTEGER_PATTERN",
    "NUMBER_PATTERN", "as_of_micros", "days_between", "is_number_text", "micros_to_timestamp",
    "nan_to_null", "parse_date_strict", "parse_int", "parse_number", "parse_timestamp_strict",
]
