"""Request form rules as column expressions: field constraints, then ranges, then the verdict.

The form enforces its field constraints first (required fields, whole numbers, 0.1 steps, minimum
zero, a real date) and then its range rules (year 1980-2024, nothing negative). The first failed
rule is the request's reason; a request without one is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprice.functions.parse import is_number_text, parse_date_strict, parse_number
from tabprice.operators.validate import first_failure

_HUGE = 1e18  # doubles this large have no fractional part
# Plain texts of multiples of 1 and of 0.1, which need no arithmetic.
_PLAIN = {
    1: r"^ *[+-]?([0-9]{1,18}([.]0{0,18})?|[.]0{1,18}) *\z",
    10: r"^ *[+-]?([0-9]{1,18}([.][0-9]?0{0,17})?|[.][0-9]0{0,17}) *\z",
}


def _empty(field: str) -> Column:
    return F.col(field).isNull() | (F.col(field) == "")


def _number(field: str) -> Column:
    return parse_number(field)


def _negative(field: str) -> Column:
    """Below zero; only a text with a minus sign has to be read as a number."""
    return F.col(field).contains("-") & (_number(field) < 0)


def _exact_multiple(text: Column, step_scale: int) -> Column:
    dec = F.when(is_number_text(text), F.trim(text).try_cast("decimal(38,18)"))
    # The decimal is rounded to 18 places, so it must still be the same number: 1e-30 is no multiple of 0.1.
    whole = ((dec * F.lit(step_scale)) % 1 == 0) & (dec.cast("double") == parse_number(text))
    huge = F.abs(parse_number(text)) >= F.lit(_HUGE)
    return is_number_text(text) & F.coalesce(whole, huge, F.lit(False))


def _multiple_of(field: str, step_scale: int) -> Column:
    """The text is a number and ``value * step_scale`` is whole (``step_scale`` 1: whole, 10: 0.1 steps).

    Few texts need the decimal arithmetic. As a lambda it stays out of the code compiled for every row, which would
    otherwise be too long for the JVM to optimise.
    """
    exact = F.exists(F.array(field), lambda text: _exact_multiple(text, step_scale))
    return F.when(F.col(field).rlike(_PLAIN[step_scale]), F.lit(True)).otherwise(exact)


def field_reason() -> Column:
    """First failed field constraint, in form order; NULL if none."""
    checks = [
        ("year:required", _empty("year")),
        ("year:whole", ~_multiple_of("year", 1)),
        ("manufacturer:required", _empty("manufacturer")),
        ("model:required", _empty("model")),
    ]
    for field, kind in [("hand", 1), ("capacity_engine", 10), ("km", 10)]:
        code = "whole" if kind == 1 else "step"
        checks.append((f"{field}:{code}", ~_empty(field) & ~_multiple_of(field, kind)))
        checks.append((f"{field}:min", ~_empty(field) & _negative(field)))
    checks.append(("test:date", ~_empty("test") & parse_date_strict("test").isNull()))
    checks.append(("pic_num:whole", ~_empty("pic_num") & ~_multiple_of("pic_num", 1)))
    checks.append(("pic_num:min", ~_empty("pic_num") & _negative("pic_num")))
    return first_failure(checks)


def _range_value(field: str) -> Column:
    """Empty counts as 0, a number as its value; other text is NULL, which passes every check."""
    return F.when(_empty(field), F.lit(0.0)).otherwise(_number(field))


def range_reason() -> Column:
    """First failed range rule: year outside 1980-2024, then negative km, capacity, hand, photos."""
    year = _range_value("year")
    checks = [("year:range", (year < 1980) | (year > 2024))]
    for field in ["km", "capacity_engine", "hand", "pic_num"]:
        checks.append((f"{field}:min", _negative(field)))
    return first_failure(checks)


def request_reason() -> Column:
    """The field reason if any, else the range reason, else NULL (accepted)."""
    return F.coalesce(field_reason(), range_reason())
