"""Lenient number parsing and strict date parsing as column expressions.

Spark's own casts are too forgiving for messy exports (``'12d'`` casts to 12.0 and ``'1_000'`` is
accepted elsewhere), so every parse is guarded by a regular expression first and then cast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
# A decimal number, optionally signed, with an optional exponent; surrounding spaces allowed.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# A whole number, optionally signed; surrounding spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# 'yyyy-MM-dd' with nothing before or after.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' with nothing before or after.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_MAX_DOUBLE = 1.7976931348623157e308
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that later fills and comparisons see one kind of missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``); NULL for NULL input."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str, strip_commas: bool = False) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL.

    With ``strip_commas`` every comma is removed first, so ``'1,598'`` parses as 1598. Words such as
    ``'NaN'`` or ``'inf'``, units (``'120 km'``) and blanks give NULL, as does an overflow to infinity.
    """
    text = _col(c)
    if strip_commas:
        text = F.regexp_replace(text, ",", "")
    value = F.trim(text).try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def parse_int(c: Column | str) -> Column:
    """Text to int; only an optionally signed run of digits (spaces around allowed) parses."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def _strict_instant(text: Column, with_time: bool) -> Column:
    seconds = F.substring(text, 18, 2).try_cast("int") if with_time else F.lit(0)
    hours = F.substring(text, 12, 2).try_cast("int") if with_time else F.lit(0)
    minutes = F.substring(text, 15, 2).try_cast("int") if with_time else F.lit(0)
    made = F.try_make_timestamp(
        F.substring(text, 1, 4).try_cast("int"),
        F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"),
        hours,
        minutes,
        seconds.cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    # make_timestamp rolls second 60 into the next minute; a strict parse rejects it.
    return F.when(seconds <= 59, made)


def parse_timestamp_strict(c: Column | str) -> Column:
    """'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real instant, read as UTC; anything else NULL."""
    text = _col(c)
    has_time = F.length(text) > 10
    return F.when(
        text.rlike(DATE_TIME_PATTERN),
        F.when(has_time, _strict_instant(text, True)).otherwise(_strict_instant(text, False)),
    )


def parse_date_strict(c: Column | str) -> Column:
    """'yyyy-MM-dd' naming a real date, as midnight UTC; anything else NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), _strict_instant(text, False))


def as_of_micros(as_of: str | _dt.datetime | None) -> int:
    """A moment as microseconds since the epoch.

    A string is read as 'yyyy-MM-dd HH:mm:ss' in UTC, a naive datetime is taken as UTC, and ``None``
    means the current time.
    """
    if as_of is None:
        moment = _dt.datetime.now(_dt.timezone.utc)
    elif isinstance(as_of, str):
        moment = _dt.datetime.fromisoformat(as_of)
    else:
        moment = as_of
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    delta = moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_to_timestamp(micros: int) -> Column:
    """A timestamp literal for the given epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def days_between(ts: Column | str, as_of: int) -> Column:
    """Whole days from ``ts`` to ``as_of`` (epoch micros), floored; negative for later timestamps."""
    diff = F.lit(as_of) - F.unix_micros(_col(ts))
    return F.floor(diff / F.lit(float(_MICROS_PER_DAY))).cast("bigint")
