"""Request jobs: de-duplication, decoding, validation and audits, each a function of ``(spark, data_dir)``.

All of them work on distinct ``request_id`` values: a redelivered post is one request. ``*_SQL``
constants state the same results in DuckDB SQL over a table named ``price_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import REQUEST_FIELDS, UNKNOWN
from tabprice.functions import as_of_micros, days_between, normalize_make
from tabprice.functions.parse import micros_to_timestamp, parse_date_strict
from tabprice.plans.cleaning import EXPORT_AS_OF
from tabprice.plans.request_checks import field_reason, range_reason, request_reason
from tabprice.sources.requests import (
    INTEGER_FIELDS,
    NUMBER_DEFAULTS,
    decode_requests as decode_fields,
    dedup_requests as collapse_redeliveries,
    unparseable,
)
from tabprice.sources.tables import read_requests

_AS_OF = as_of_micros(EXPORT_AS_OF)
_NUM_RE = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
_INT_RE = " *[+-]?[0-9]+ *"
_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request feed with redelivered posts collapsed to one row per ``request_id``."""
    return collapse_redeliveries(read_requests(spark, data_dir))


# SQL pieces (DuckDB) mirroring the decode and validation rules.
_DISTINCT = "d AS (SELECT DISTINCT * FROM price_requests)"


def _sql_empty(f: str) -> str:
    return f"({f} IS NULL OR {f} = '')"


def _sql_num(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '{_NUM_RE}') THEN TRY_CAST(trim({f}) AS DOUBLE) END)"


def _sql_int(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '{_INT_RE}') THEN TRY_CAST(trim({f}) AS INTEGER) END)"


def _sql_multiple(f: str, scale: int) -> str:
    dec = f"TRY_CAST(trim({f}) AS DECIMAL(38,18))"
    return f"(regexp_full_match({f}, '{_NUM_RE}') AND coalesce(({dec} * {scale}) % 1 = 0, abs({_sql_num(f)}) >= 1e18, false))"


def _sql_date(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '{_DATE_RE}') THEN try_strptime({f}, '%Y-%m-%d') END)"


def _sql_first(checks: list[tuple[str, str]]) -> str:
    return "(CASE " + " ".join(f"WHEN coalesce({c}, false) THEN '{code}'" for code, c in checks) + " END)"


def _sql_field_reason() -> str:
    checks = [
        ("year:required", _sql_empty("year")),
        ("year:whole", f"NOT {_sql_multiple('year', 1)}"),
        ("manufacturer:required", _sql_empty("manufacturer")),
        ("model:required", _sql_empty("model")),
    ]
    for f, scale in [("hand", 1), ("capacity_engine", 10), ("km", 10)]:
        checks.append((f"{f}:{'whole' if scale == 1 else 'step'}", f"NOT {_sql_empty(f)} AND NOT {_sql_multiple(f, scale)}"))
        checks.append((f"{f}:min", f"NOT {_sql_empty(f)} AND {_sql_num(f)} < 0"))
    checks.append(("test:date", f"NOT {_sql_empty('test')} AND {_sql_date('test')} IS NULL"))
    checks.append(("pic_num:whole", f"NOT {_sql_empty('pic_num')} AND NOT {_sql_multiple('pic_num', 1)}"))
    checks.append(("pic_num:min", f"NOT {_sql_empty('pic_num')} AND {_sql_num('pic_num')} < 0"))
    return _sql_first(checks)


def _sql_range_reason() -> str:
    def v(f):
        return f"(CASE WHEN {_sql_empty(f)} THEN 0.0 ELSE {_sql_num(f)} END)"

    checks = [("year:range", f"{v('year')} < 1980 OR {v('year')} > 2024")]
    checks += [(f"{f}:min", f"{v(f)} < 0") for f in ["km", "capacity_engine", "hand", "pic_num"]]
    return _sql_first(checks)


def _sql_normalize(expr: str) -> str:
    s = f"lower({expr})"
    return (
        f"(CASE WHEN {s} LIKE '%mazda%' OR {s} LIKE '%מזדה%' OR {s} LIKE '%מאזדה%' THEN 'Mazda' "
        f"WHEN {s} LIKE '%hyundai%' OR {s} LIKE '%יונדאי%' THEN 'Hyundai' "
        f"WHEN {s} LIKE '%toyota%' OR {s} LIKE '%טויוטה%' THEN 'Toyota' "
        f"WHEN {s} LIKE '%ford%' OR {s} LIKE '%פורד%' THEN 'Ford' "
        f"WHEN {s} LIKE '%peugeot%' OR {s} LIKE '%פיגו%' OR {s} LIKE '%פיג''ו%' THEN 'Peugeot' "
        f"WHEN {s} LIKE '%kia%' OR {s} LIKE '%קאיה%' OR {s} LIKE '%קיה%' THEN 'Kia' "
        f"ELSE upper(substr({s}, 1, 1)) || substr({s}, 2) END)"
    )


FIELD_REASON_SQL = _sql_field_reason()
RANGE_REASON_SQL = _sql_range_reason()
NORMALIZED_MAKE_SQL = _sql_normalize("coalesce(manufacturer, 'Unknown')")

DECODED_SELECT_SQL = (
    f"request_id, {_sql_int('year')} AS Year, {NORMALIZED_MAKE_SQL} AS manufactor, "
    "coalesce(model, 'Unknown') AS model, "
    f"coalesce({_sql_int('hand')}, 1) AS Hand, coalesce(gear, 'Manual') AS Gear, "
    f"coalesce({_sql_num('capacity_engine')}, 1.0) AS capacity_Engine, coalesce(engine_type, 'Petrol') AS Engine_type, "
    "coalesce(prev_ownership, '1') AS Prev_ownership, coalesce(curr_ownership, '1') AS Curr_ownership, "
    "coalesce(area, 'Unknown') AS Area, coalesce(city, 'Unknown') AS City, "
    f"coalesce({_sql_num('km')}, 0.0) AS Km, coalesce(test, '2022-01-01') AS Test, "
    f"coalesce({_sql_int('pic_num')}, 1) AS Pic_num, coalesce(color, 'Unknown') AS Color"
)


# --------------------------------------------------------------------------------------------

DEDUP_REQUESTS_SQL = "SELECT *, count(*) AS n_deliveries FROM price_requests GROUP BY ALL"


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id with its fields and how many times the post arrived."""
    return collapse_redeliveries(read_requests(spark, data_dir), count_col="n_deliveries")


DECODE_REQUESTS_SQL = f"WITH {_DISTINCT} SELECT {DECODED_SELECT_SQL} FROM d"


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model inputs of each request with per-field defaults and the make normalised."""
    return decode_fields(distinct_requests(spark, data_dir))


NORMALIZE_MANUFACTURERS_SQL = f"WITH {_DISTINCT} SELECT request_id, manufacturer, {NORMALIZED_MAKE_SQL} AS manufactor FROM d"


def normalize_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's typed make and the canonical brand (or capitalised form) it maps to."""
    rows = distinct_requests(spark, data_dir)
    return rows.select(
        "request_id", "manufacturer", normalize_make(F.coalesce(F.col("manufacturer"), F.lit(UNKNOWN))).alias("manufactor")
    )


BRAND_ALIAS_COUNTS_SQL = (
    f"WITH {_DISTINCT} SELECT manufacturer, {NORMALIZED_MAKE_SQL} AS manufactor, count(*) AS n_requests "
    "FROM d GROUP BY manufacturer"
)


def brand_alias_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct typed make (absent included) with its brand and how many requests sent it."""
    counts = distinct_requests(spark, data_dir).groupBy("manufacturer").agg(F.count(F.lit(1)).alias("n_requests"))
    brand = normalize_make(F.coalesce(F.col("manufacturer"), F.lit(UNKNOWN)))
    return counts.select("manufacturer", brand.alias("manufactor"), "n_requests")


VALIDATE_REQUEST_FIELDS_SQL = f"WITH {_DISTINCT} SELECT request_id, {FIELD_REASON_SQL} AS reason FROM d"


def validate_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failed field constraint per request (required, whole, 0.1 step, minimum, date)."""
    return distinct_requests(spark, data_dir).select("request_id", field_reason().alias("reason"))


VALIDATE_REQUEST_RANGES_SQL = f"WITH {_DISTINCT} SELECT request_id, {RANGE_REASON_SQL} AS reason FROM d"


def validate_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failed range rule per request (year 1980-2024, no negative numbers)."""
    return distinct_requests(spark, data_dir).select("request_id", range_reason().alias("reason"))


VALIDATE_REQUESTS_SQL = (
    f"WITH {_DISTINCT}, r AS (SELECT request_id, coalesce({FIELD_REASON_SQL}, {RANGE_REASON_SQL}) AS reason FROM d) "
    "SELECT request_id, reason IS NULL AS accepted, reason FROM r"
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request is accepted, with the first failed rule when it is not."""
    reason = request_reason()
    return distinct_requests(spark, data_dir).select("request_id", reason.isNull().alias("accepted"), reason.alias("reason"))


REQUEST_REJECTION_COUNTS_SQL = (
    f"WITH {_DISTINCT}, r AS (SELECT coalesce({FIELD_REASON_SQL}, {RANGE_REASON_SQL}, 'none') AS reason FROM d) "
    "SELECT reason, count(*) AS n_requests, count(*) / (SELECT count(*) FROM d) AS share FROM r GROUP BY reason"
)


def request_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per validation outcome ('none' for accepted) and each outcome's share."""
    reasons = distinct_requests(spark, data_dir).select(F.coalesce(request_reason(), F.lit("none")).alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n_requests"))
    total = F.sum("n_requests").over(_whole())
    return counts.select("reason", "n_requests", (F.col("n_requests") / total).alias("share"))


def _whole():
    from pyspark.sql import Window

    # The table being windowed holds one row per distinct reason (a few dozen at most).
    return Window.partitionBy()


def _audit_sql() -> str:
    parts = []
    for f in REQUEST_FIELDS:
        if f in INTEGER_FIELDS:
            bad = f"{f} <> '' AND {_sql_int(f)} IS NULL"
        elif f in ("capacity_engine", "km"):
            bad = f"{f} <> '' AND {_sql_num(f)} IS NULL"
        elif f == "test":
            bad = f"test <> '' AND {_sql_date('test')} IS NULL"
        else:
            bad = "false"
        if f == "year":
            defaulted = "false"
        elif f in NUMBER_DEFAULTS:
            defaulted = f"{f} IS NULL OR {f} = '' OR ({bad})"
        else:
            defaulted = f"{f} IS NULL"
        parts.append(
            f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS n_absent, "
            f"count(*) FILTER (WHERE {f} = '') AS n_blank, count(*) FILTER (WHERE {bad}) AS n_unparseable, "
            f"count(*) FILTER (WHERE {defaulted}) AS n_defaulted FROM d"
        )
    return f"WITH {_DISTINCT} " + " UNION ALL ".join(parts)


REQUEST_FIELD_AUDIT_SQL = _audit_sql()


def request_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form field: how often it was absent, blank or unparseable and how often a default was used."""
    rows = distinct_requests(spark, data_dir)
    aggs, structs = [], []
    for i, f in enumerate(REQUEST_FIELDS):
        bad = unparseable(f)
        if f == "year":
            defaulted = F.lit(False)
        elif f in NUMBER_DEFAULTS:
            defaulted = F.col(f).isNull() | (F.col(f) == "") | bad
        else:
            defaulted = F.col(f).isNull()
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"a{i}"),
            F.count_if(F.col(f) == "").alias(f"b{i}"),
            F.count_if(bad).alias(f"u{i}"),
            F.count_if(defaulted).alias(f"d{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(f).alias("field"),
                *[F.col(f"{p}{i}").cast("bigint").alias(n) for p, n in
                  [("a", "n_absent"), ("b", "n_blank"), ("u", "n_unparseable"), ("d", "n_defaulted")]],
            )
        )
    return rows.agg(*aggs).select(F.inline(F.array(*structs)))


REQUEST_TEST_DAYS_SQL = (
    f"WITH {_DISTINCT}, t AS (SELECT request_id, coalesce({_sql_date('coalesce(test, ' + chr(39) + '2022-01-01' + chr(39) + ')')}, "
    "TIMESTAMP '2024-08-01 12:00:00') AS test_date FROM d) "
    "SELECT request_id, test_date, CAST(floor((epoch_us(TIMESTAMP '2024-08-01 12:00:00') - epoch_us(test_date)) "
    "/ 86400000000.0) AS BIGINT) AS Test_days FROM t"
)


def request_test_date(test_text) -> F.Column:
    """Decoded test text as a date (midnight UTC); blank or bad text falls back to the export time."""
    return F.coalesce(parse_date_strict(test_text), micros_to_timestamp(_AS_OF))


def request_test_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each request's decoded test date to the export time (bad dates give 0)."""
    decoded = decode_fields(distinct_requests(spark, data_dir)).select("request_id", "Test")
    dated = decoded.select("request_id", request_test_date(F.col("Test")).alias("test_date"))
    return dated.withColumn("Test_days", days_between("test_date", _AS_OF))
