"""Price-request posts: collapsing redeliveries and decoding the raw form fields.

Every form field arrives as text. NULL means the field was absent from the post and ``''`` that
it was sent blank; the two decode differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprice.columns import REQUEST_FIELDS, UNKNOWN
from tabprice.functions import normalize_make, parse_int, parse_number
from tabprice.functions.parse import is_number_text, parse_date_strict

# Values a field takes when it is absent (text fields) or absent, blank or unparseable (numbers).
TEXT_DEFAULTS = {
    "model": UNKNOWN,
    "gear": "Manual",
    "engine_type": "Petrol",
    "prev_ownership": "1",
    "curr_ownership": "1",
    "area": UNKNOWN,
    "city": UNKNOWN,
    "test": "2022-01-01",
    "color": UNKNOWN,
}
NUMBER_DEFAULTS = {"hand": 1, "pic_num": 1, "capacity_engine": 1.0, "km": 0.0}
INTEGER_FIELDS = ["year", "hand", "pic_num"]
DOUBLE_FIELDS = ["capacity_engine", "km"]

# Decoded column name of each form field.
DECODED_NAMES = {
    "year": "Year", "manufacturer": "manufactor", "model": "model", "hand": "Hand", "gear": "Gear",
    "capacity_engine": "capacity_Engine", "engine_type": "Engine_type", "prev_ownership": "Prev_ownership",
    "curr_ownership": "Curr_ownership", "area": "Area", "city": "City", "km": "Km", "test": "Test",
    "pic_num": "Pic_num", "color": "Color",
}


def dedup_requests(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per ``request_id``; redelivered posts repeat the whole row, so any copy stands for all.

    Because copies are identical, a whole-row distinct is one row per id; it runs as a hash
    aggregate that collapses copies map-side (keying on the id alone would need a sort-based
    ``first()`` over every text column). With ``count_col`` the number of deliveries is added.
    """
    if count_col:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
    return df.dropDuplicates()


def field_value(field: str) -> Column:
    """The parsed value of a numeric form field, NULL when absent, blank or unparseable."""
    if field in INTEGER_FIELDS:
        return parse_int(field)
    return parse_number(field)


def unparseable(field: str) -> Column:
    """Sent, non-blank text that the field's decode rule cannot read (always false for free text)."""
    sent = F.col(field).isNotNull() & (F.col(field) != "")
    if field in INTEGER_FIELDS or field in DOUBLE_FIELDS:
        return sent & field_value(field).isNull()
    if field == "test":
        return sent & parse_date_strict(field).isNull()
    return F.lit(False)


def decoded_column(field: str) -> Column:
    """Decoded, typed value of one form field under its model column name."""
    name = DECODED_NAMES[field]
    if field == "year":
        return parse_int("year").alias(name)
    if field == "manufacturer":
        return normalize_make(F.coalesce(F.col("manufacturer"), F.lit(UNKNOWN))).alias(name)
    if field in NUMBER_DEFAULTS:
        kind = "int" if field in INTEGER_FIELDS else "double"
        return F.coalesce(field_value(field), F.lit(NUMBER_DEFAULTS[field]).cast(kind)).alias(name)
    return F.coalesce(F.col(field), F.lit(TEXT_DEFAULTS[field])).alias(name)


def decode_requests(df: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed model inputs of each post, with per-field defaults and the make normalised.

    Everything happens in one ``select`` from the raw fields: Spark resolves names case-insensitively,
    so adding ``Year`` next to the raw ``year`` column would replace it.
    """
    return df.select(*keep, *[decoded_column(f) for f in REQUEST_FIELDS])


def is_number(field: str) -> Column:
    return is_number_text(F.col(field))


__all__ = ["dedup_requests", "decode_requests", "decoded_column", "field_value", "unparseable", "is_number"]
