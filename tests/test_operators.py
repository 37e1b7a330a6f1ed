"""Hand-sized cases for the column-generic operators and column functions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprice.functions import as_of_micros, days_between, normalize_make, parse_number, parse_timestamp_strict
from tabprice.operators.counts import column_medians, column_modes, quantiles, ranked_counts, value_counts
from tabprice.operators.dedup import dedup_rows, duplicate_groups
from tabprice.operators.impute import fill_constants, fill_from_groups, fill_sampled
from tabprice.operators.outliers import filter_outliers, outlier_counts
from tabprice.operators.ranking import assign_folds, row_ranks
from tabprice.operators.stats import (
    approx_percentile_fences,
    fence_dict,
    group_median,
    group_mode,
    percentile_fences,
)


def test_dedup_keeps_smallest_id_and_compares_raw_text(spark):
    df = spark.createDataFrame(
        [(1, "1,600", None), (2, "1,600", None), (3, "1600", None), (4, "1600", float("nan")), (5, "1600", float("nan"))],
        "id long, cap string, x double",
    )
    assert sorted(r.id for r in dedup_rows(df, "id").collect()) == [1, 3, 4]
    groups = {r.kept_id: (r.n_rows, list(r.dropped_ids)) for r in duplicate_groups(df, "id").collect()}
    assert groups == {1: (2, [2]), 4: (2, [5])}


def test_rows_without_a_copy_stay_in_their_partition(spark):
    rows = spark.range(400, numPartitions=4).select(
        "id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("n"), F.lit(0.0).alias("x"), F.spark_partition_id().alias("part")
    )
    copies = rows.where("id IN (1, 3, 8)").select((F.col("id") + 1000).alias("id"), "n", F.lit(-0.0).alias("x"), F.lit(0).alias("part"))
    found = dedup_rows(rows.union(copies).localCheckpoint(), "id").select("*", F.spark_partition_id().alias("now")).collect()
    assert sorted(r.id for r in found) == sorted([*range(0, 100, 2), 1, *(i for i in range(100, 400) if i % 2 == 0), 101, 201, 301])
    assert all(r.part == r.now for r in found if r.n is not None and r.n != 8)


def test_folds_leave_rows_in_place_and_split_equal_keys(spark):
    rows = spark.range(103, numPartitions=4).select((F.col("id") * 7 - 300).alias("id"), F.spark_partition_id().alias("part"))
    folded = assign_folds(rows, "id", 10).select("*", F.spark_partition_id().alias("now")).orderBy("id").collect()
    assert [r.fold for r in folded] == sorted([*range(10)] * 10 + [0, 1, 2])
    assert all(r.part == r.now for r in folded)
    odd = spark.createDataFrame([(5,)] * 15 + [(7,)] * 8, "id long")
    sizes = {r.fold: r["count"] for r in assign_folds(odd, "id", 10).groupBy("fold").count().collect()}
    assert [sizes[f] for f in range(10)] == [3, 3, 3] + [2] * 7


def test_percentile_fences_and_filter(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 11)) + [100]] + [(None,)], "v double")
    fences = fence_dict(percentile_fences(df, ["v"]))
    assert fences["v"] == (-8.0, 20.0)
    kept = sorted(r.v for r in filter_outliers(df, fences).collect() if r.v is not None)
    assert kept == [float(v) for v in range(1, 11)]
    assert filter_outliers(df, fences).where(F.col("v").isNull()).count() == 1
    counts = outlier_counts(df, fences).first()
    assert (counts.n_below, counts.n_above, counts.n_null) == (0, 1, 1)


def test_fence_value_on_the_fence_stays_and_zero_spread_drops(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 11)) + [20]], "v double")
    fences = fence_dict(percentile_fences(df, ["v"]))
    assert filter_outliers(df, fences).count() == 11
    flat = spark.createDataFrame([(1.0,)] * 10 + [(2.0,)], "v double")
    assert [r.v for r in filter_outliers(flat, fence_dict(percentile_fences(flat, ["v"]))).collect()] == [1.0] * 10


@pytest.mark.parametrize("rows", [3, 1999, 2001, 20_000])
def test_approx_fences_within_tolerance(spark, rows):
    values = [float((i * 7919) % 10007) for i in range(rows)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = approx_percentile_fences(df, ["v"], rank_tolerance=0.001).first()
    s = sorted(values)

    def q(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        return s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo)

    assert q(0.149) <= got.q15 <= q(0.151)
    assert q(0.849) <= got.q85 <= q(0.851)


def test_median_and_mode_ties(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (4.0, "b"), (10.0, "a"), (None, None)], "v double, s string")
    assert column_medians(df, ["v"]) == {"v": (3.0, 4)} and column_modes(df, ["s"]) == {"s": ("a", 4)}


def test_group_median_fill_with_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "x", 1.0), (2, "x", 4.0), (3, "x", None), (4, "y", None), (5, None, 7.0)], "id long, k string, v double"
    )
    stats = group_median(df, ["k"], "v", "_stat")
    erase = {r.id: r.v for r in fill_from_groups(df, stats, ["k"], "v", "_stat", "erase").collect()}
    keep = {r.id: r.v for r in fill_from_groups(df, stats, ["k"], "v", "_stat", "keep").collect()}
    assert erase == {1: 1.0, 2: 4.0, 3: 2.5, 4: None, 5: None}
    assert keep[5] == 7.0


def test_group_mode_fill(spark):
    df = spark.createDataFrame(
        [(1, "x", "P"), (2, "x", "D"), (3, "x", None), (4, "y", None), (5, None, "P")], "id long, k string, v string"
    )
    stats = group_mode(df, ["k"], "v", "_stat", fallback="Unknown")
    out = {r.id: r.v for r in fill_from_groups(df, stats, ["k"], "v", "_stat", "erase").collect()}
    assert out == {1: "P", 2: "D", 3: "D", 4: "Unknown", 5: None}


def test_global_mode_fill(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "g string")
    mode = column_modes(df, ["g"])["g"][0]
    assert [r.g for r in fill_constants(df, {"g": mode}).collect()][-1] == "a"


def test_sampled_fill_distribution_and_partitioning(spark):
    rows = [(i, v) for i, v in enumerate(["a", "a", "a", "b"])] + [(100 + i, None) for i in range(10000)]
    df = spark.createDataFrame(rows, "id long, c string")
    out = fill_sampled(df, ["c"], "id", seed=42)
    counts = {r.c: r["count"] for r in out.groupBy("c").count().collect()}
    assert set(counts) == {"a", "b"}
    share = (counts["a"] - 3) / 10000
    assert abs(share - 0.75) < 4 * (0.75 * 0.25 / 10000) ** 0.5 + 0.002
    again = fill_sampled(df.repartition(7), ["c"], "id", seed=42)
    assert sorted(out.collect()) == sorted(again.collect())
    observed = {r.id: r.c for r in out.where("id < 4").collect()}
    assert observed == {0: "a", 1: "a", 2: "a", 3: "b"}


def test_sampled_fill_without_donors(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, c string")
    assert [r.c for r in fill_sampled(df, ["c"], "id", seed=1).collect()] == ["Unknown", "Unknown"]


def test_number_parsing(spark):
    texts = ["1,600", "1,6", " 12 ", "1e3", "12d", "NaN", "", "inf", "-5", "1.2e5", "120 km", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number("t", strip_commas=True).alias("v")).collect()]
    assert got == [1600.0, 16.0, 12.0, 1000.0, None, None, None, None, -5.0, 120000.0, None, None]


def test_strict_dates_and_days(spark):
    texts = ["2022-01-01", "2022-02-30", "", "2024-02-29 13:01:02", "01/02/2023", "2024-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_timestamp_strict("t").alias("d")).collect()]
    assert got[0] == dt.datetime(2022, 1, 1) and got[3] == dt.datetime(2024, 2, 29, 13, 1, 2)
    assert got[1] is None and got[2] is None and got[4] is None and got[5] is None
    as_of = as_of_micros("2024-08-01 12:00:00")
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 8, 2),), (dt.datetime(2024, 7, 31, 18),), (dt.datetime(2022, 1, 1),)], "t timestamp"
    )
    assert [r.d for r in ts.select(days_between("t", as_of).alias("d")).collect()] == [-1, 0, 943]


def test_make_normalisation(spark):
    # Typed makes as a seller might send them, including Hebrew spellings.
    names = ["MAZDA 3", "kia or ford", "Nokia", "ALFA ROMEO", " bmw", "", "פיג'ו", "מאזדה", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.m for r in df.select(normalize_make("n").alias("m")).collect()]
    assert got == ["Mazda", "Ford", "Kia", "Alfa romeo", " bmw", "", "Peugeot", "Mazda", None]


def test_folds_are_contiguous_and_sized_like_ntile(spark):
    df = spark.createDataFrame([(i * 3 + 7,) for i in range(23)], "id long").repartition(5)
    folds = sorted((r.id, r.fold) for r in assign_folds(df, "id", 10).collect())
    sizes = [sum(1 for _i, f in folds if f == k) for k in range(10)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert [f for _i, f in folds] == sorted(f for _i, f in folds)


def test_ranks_and_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3 + 1) for i in range(50)], "k long, w long").repartition(4)
    ranks = {r.k: r["rank"] for r in row_ranks(df, "k", num_partitions=3).collect()}
    assert ranks == {i: i for i in range(50)}
    counts = df.select(F.col("k").alias("value"), F.col("w").alias("n"))
    totals = {r.value: r["first"] for r in ranked_counts(counts, [], F.floor(F.col("value") / 7)).collect()}
    expect, acc = {}, 0
    for i in range(50):
        expect[i] = acc
        acc += i % 3 + 1
    assert totals == expect


def test_quantiles_from_counts_equal_sorted_rows(spark):
    draw = random.Random(2)
    values = {g: [draw.choice([-2.5, 0.0, 1e-9, 3.0, draw.uniform(-9, 9) * 10 ** draw.randrange(7)]) for _ in range(n)]
              for g, n in [("a", 1), ("b", 2), (None, 301), ("d", 1000)]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("a", None), ("none", None)]
    counts = value_counts(spark.createDataFrame(rows, "g string, v double").repartition(5), ["v"], ["g"])
    found = {r.g: [r.q0, r.q1, r.q2, r.q3] for r in quantiles(counts, ["g"], [0, 0.15, 0.5, 1]).collect()}
    assert found.keys() == values.keys()
    for g, vs in values.items():
        assert found[g] == pytest.approx(np.quantile(vs, [0, 0.15, 0.5, 1]).tolist(), rel=1e-12)


def test_folds_are_stable_across_evaluations(spark):
    df = spark.createDataFrame([((i * 7919) % 100003,) for i in range(20000)], "id long").repartition(6)
    folds = assign_folds(df, "id", 10)
    first = sorted(tuple(r) for r in folds.collect())
    second = sorted(tuple(r) for r in folds.collect())
    assert first == second
    ordered = [f for _i, f in first]
    assert ordered == sorted(ordered)
    assert [ordered.count(k) for k in range(10)] == [2000] * 10


def test_text_before_a_line_break_is_not_parsed(spark):
    from tabprice.functions.parse import parse_date_strict, parse_int, parse_number, parse_timestamp_strict

    row = spark.sql("SELECT '2023-01-01\\n' AS d, '2017\\n' AS n").select(
        parse_timestamp_strict("d"), parse_date_strict("d"), parse_number("n"), parse_int("n")
    ).first()
    assert list(row) == [None] * 4


def test_tiny_numbers_are_no_multiple_of_a_tenth(spark):
    from tabprice.plans.request_checks import _multiple_of

    df = spark.createDataFrame([("1e-30",), ("0.1",), ("12.30",), ("0.15",), ("1e3",)], "km string")
    assert [r[0] for r in df.select(_multiple_of("km", 10)).collect()] == [False, True, True, False, True]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    from tabprice.sources.csv import read_csv_export

    (tmp_path / "x.csv").write_text("b,extra,a\n1,z,2\n")
    assert read_csv_export(spark, str(tmp_path), "a int, b int").collect() == [(2, 1)]
    with pytest.raises(ValueError, match="no column c"):
        read_csv_export(spark, str(tmp_path), "a int, c int")


def test_counts_are_ranked_without_a_broadcast(spark):
    counts = spark.range(2000).select(F.lit("a").alias("g"), F.col("id").alias("value"), F.lit(1).alias("n"))
    median = quantiles(counts, ["g"], [0.5])
    assert median.first()["q0"] == 999.5
    assert "BroadcastExchange" not in median._jdf.queryExecution().executedPlan().toString()
