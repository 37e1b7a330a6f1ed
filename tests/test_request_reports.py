"""Request jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tabprice.columns import REQUEST_FIELDS
from tabprice.plans import request_checks
from tabprice.plans import request_reports as R
from tests.conftest import assert_same_rows, run_duckdb, sf_dir

CASES = [
    (R.dedup_requests, R.DEDUP_REQUESTS_SQL),
    (R.decode_requests, R.DECODE_REQUESTS_SQL),
    (R.normalize_manufacturers, R.NORMALIZE_MANUFACTURERS_SQL),
    (R.brand_alias_counts, R.BRAND_ALIAS_COUNTS_SQL),
    (R.validate_request_fields, R.VALIDATE_REQUEST_FIELDS_SQL),
    (R.validate_request_ranges, R.VALIDATE_REQUEST_RANGES_SQL),
    (R.validate_requests, R.VALIDATE_REQUESTS_SQL),
    (R.request_rejection_counts, R.REQUEST_REJECTION_COUNTS_SQL),
    (R.request_field_audit, R.REQUEST_FIELD_AUDIT_SQL),
    (R.request_test_days, R.REQUEST_TEST_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale) if scale != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(job(spark, folder), run_duckdb(sql, folder))


def test_plain_multiples_are_told_without_arithmetic_as_with_it(spark, monkeypatch):
    texts = ["5", " 5 ", "-0", "+.0", "5.", ".5", "1.50", "1.55", "1e1", "1e-1", "-1.0", "x", "", " ", None, "0.0000001", "5\n", "9" * 18, "9" * 400]
    rows = spark.createDataFrame([(t,) for t in texts], "km string")
    judged = lambda: [tuple(r) for r in rows.select(*[request_checks._multiple_of("km", s) for s in (1, 10)]).collect()]
    found = judged()
    monkeypatch.setattr(request_checks, "_PLAIN", {1: "^never$", 10: "^never$"})
    assert found == judged() and found[:5] == [(True, True)] * 5 and found[5:8] == [(False, True), (False, True), (False, False)]


def test_form_rules_compile_to_methods_that_the_jvm_optimises(spark, capsys):
    posts = spark.range(1).select(*[F.col("id").cast("string").alias(field) for field in REQUEST_FIELDS])
    posts.select(request_checks.request_reason()).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000  # bytes; longer ones are interpreted
