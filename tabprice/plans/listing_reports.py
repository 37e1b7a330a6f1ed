"""Listing jobs and audits over the raw listings export, each a function of ``(spark, data_dir)``.

Every job reads the whole ``listings`` table from ``data_dir`` and returns a DataFrame. Where a
job's result can be stated exactly in SQL, a ``*_SQL`` constant next to it does so (DuckDB dialect,
over a table named ``listings``); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import (
    CATEGORY_FEATURES,
    ID,
    LISTING_COLUMNS,
    NUMBER_TEXT_COLUMNS,
    NUMERIC_FEATURES,
    SAMPLED_COLUMNS,
    UNKNOWN,
)
from tabprice.functions import as_of_micros, days_between, normalize_make, parse_number
from tabprice.functions.parse import DATE_PATTERN, micros_to_timestamp
from tabprice.operators.counts import NAME, column_medians, column_modes, join_groups, quantiles, value_counts
from tabprice.operators.dedup import dedup_rows, duplicate_groups
from tabprice.operators.impute import fill_constants, fill_from_groups, fill_sampled
from tabprice.operators.outliers import filter_outliers as drop_outside_fences
from tabprice.operators.outliers import outlier_counts
from tabprice.operators.profile import category_levels as level_dictionary
from tabprice.operators.profile import null_profile as missing_counts
from tabprice.operators.profile import unpivot_text
from tabprice.operators.stats import (
    approx_group_median,
    approx_percentile_fences,
    fence_dict,
    group_median,
    group_mode,
    one_row,
    percentile_fences,
    rows_from_columns,
)
from tabprice.plans import sql_parts as S
from tabprice.plans.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_SEED,
    GROUP_FILLS,
    EXPORT_AS_OF,
    clean_listings as run_cleaning,
    group_statistics_for,
    parse_numbers,
    parsed_listings,
    with_test_date,
)
from tabprice.sources.tables import new_run_folder, read_listings, write_table

_AS_OF = as_of_micros(EXPORT_AS_OF)


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_rows(read_listings(spark, data_dir), ID)


def _snapshot(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table that several statistics read, and read it back (cuts the lineage)."""
    return write_table(df, new_run_folder(spark, label))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, NaN as NULL, numbers and test date parsed, ``Test_days`` unfilled."""
    parsed = parsed_listings(_deduped(spark, data_dir))
    return parsed.withColumn("Test_days", days_between("test_date", _AS_OF))


# --------------------------------------------------------------------------------------------
# Entry query: per make after a light cleaning, listing count, median mileage and median price.

MAKE_KM_PRICE_SUMMARY_SQL = f"""
{S.PARSED_WITH},
km_by_year AS (SELECT Year, median(Km) AS m FROM parsed WHERE Year IS NOT NULL GROUP BY Year),
filled AS (
  SELECT p.listing_id, p.manufactor, p.Price,
         CASE WHEN p.Year IS NULL THEN p.Km ELSE coalesce(p.Km, k.m) END AS Km
  FROM parsed p LEFT JOIN km_by_year k ON p.Year = k.Year),
q AS (SELECT quantile_cont(Km, 0.15) AS q15, quantile_cont(Km, 0.85) AS q85 FROM filled),
kept AS (
  SELECT f.* FROM filled f, q
  WHERE f.Km IS NULL OR q.q15 IS NULL
     OR (f.Km >= q.q15 - 1.5 * (q.q85 - q.q15) AND f.Km <= q.q85 + 1.5 * (q.q85 - q.q15)))
SELECT manufactor, count(*) AS n_listings, median(Km) AS median_km, median(Price) AS median_price
FROM kept GROUP BY manufactor
"""


def make_km_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make (exact text, NULL its own group): listings, median mileage and median price after
    de-duplication, mileage parsing, a by-year median fill of mileage and a mileage fence filter."""
    deduped = _deduped(spark, data_dir).select("listing_id", "manufactor", "Year", "Km", "Price")
    parsed = _snapshot(spark, deduped.withColumn("Km", parse_number("Km", strip_commas=True)), "make-km")
    by_year = group_median(parsed, ["Year"], "Km", "_stat")
    filled = fill_from_groups(parsed, by_year, ["Year"], "Km", "_stat", null_keys="keep")
    bounds = fence_dict(percentile_fences(filled, ["Km"]))
    kept = drop_outside_fences(filled, bounds)
    medians = quantiles(value_counts(kept, ["Km", "Price"], ["manufactor"]), ["manufactor", NAME], [0.5])
    of = lambda c: F.max(F.when(F.col(NAME) == c, F.col("q0")))
    by_make = medians.groupBy("manufactor").agg(of("Km").alias("median_km"), of("Price").alias("median_price"))
    sizes = kept.groupBy("manufactor").agg(F.count(F.lit(1)).alias("n_listings"))
    return join_groups(sizes, by_make, ["manufactor"])


# --------------------------------------------------------------------------------------------
# De-duplication.

DEDUP_LISTINGS_SQL = f"WITH {S.DEDUP_CTE} SELECT listing_id, {S.RAW_COLUMNS} FROM dedup"


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings without repeated lines (equal in every column but ``listing_id``), first kept."""
    return _deduped(spark, data_dir)


DUPLICATE_LISTING_GROUPS_SQL = f"""
SELECT min(listing_id) AS kept_id, count(*) AS n_rows,
       list_sort(list(listing_id))[2:] AS dropped_ids
FROM listings GROUP BY {S.RAW_COLUMNS} HAVING count(*) > 1
"""


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group of repeated listing lines: the id kept, the group size and the ids dropped."""
    return duplicate_groups(read_listings(spark, data_dir), ID)


# --------------------------------------------------------------------------------------------
# Profiles.

NULL_PROFILE_SQL = f"""
WITH {S.DEDUP_CTE}
SELECT column_name, n_null, n_rows - n_null AS n_observed FROM (
  SELECT count(*) AS n_rows,
    {", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('Supply_score', 'Pic_num', 'Price') else ''}) AS {c}"
        for c in LISTING_COLUMNS)}
  FROM dedup
) UNPIVOT (n_null FOR column_name IN ({", ".join(LISTING_COLUMNS)}))
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present cells per listings column over de-duplicated rows (NaN counts as missing)."""
    return missing_counts(_deduped(spark, data_dir), LISTING_COLUMNS)


CATEGORY_LEVELS_SQL = f"""
WITH {S.DEDUP_CTE},
cells AS (SELECT column_name, level FROM (SELECT {", ".join(CATEGORY_FEATURES)} FROM dedup)
          UNPIVOT (level FOR column_name IN ({", ".join(CATEGORY_FEATURES)}))),
counts AS (SELECT column_name, level, count(*) AS n_rows FROM cells WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code, n_rows
FROM counts
"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct raw values of each category column with a 0-based code and a row count."""
    return level_dictionary(_deduped(spark, data_dir), CATEGORY_FEATURES)


# --------------------------------------------------------------------------------------------
# Parsing.

PARSE_LISTING_NUMBERS_SQL = f"""
SELECT listing_id, {S.number_sql('capacity_Engine')} AS capacity_Engine, {S.number_sql('Km')} AS Km FROM listings
"""


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine size and mileage of every raw row as numbers (commas stripped, junk NULL)."""
    return parse_numbers(read_listings(spark, data_dir).select(ID, *NUMBER_TEXT_COLUMNS))


PARSE_TEST_DATES_SQL = f"SELECT listing_id, {S.test_date_sql('Test')} AS test_date FROM listings"


def parse_test_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test date of every raw row as a UTC timestamp; other formats and impossible dates NULL."""
    return with_test_date(read_listings(spark, data_dir).select(ID, "Test")).select(ID, "test_date")


TEST_DAYS_SQL = f"SELECT listing_id, {S.days_sql(S.test_date_sql('Test'))} AS Test_days FROM listings"


def test_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each raw row's test date to the export time (NULL without a date)."""
    dated = with_test_date(read_listings(spark, data_dir).select(ID, "Test"))
    return dated.select(ID, days_between("test_date", _AS_OF).alias("Test_days"))


TEST_DATE_AUDIT_SQL = f"""
WITH {S.DEDUP_CTE},
k AS (SELECT {S.test_date_sql('Test')} AS t,
        CASE WHEN Test IS NULL THEN 'null'
             WHEN {S.test_date_sql('Test')} IS NULL THEN 'unparseable'
             WHEN length(Test) = 10 THEN 'date' ELSE 'date_time' END AS kind
      FROM dedup)
SELECT kind, count(*) AS n_rows, count(*) FILTER (WHERE t > {S.AS_OF_SQL}) AS n_future FROM k GROUP BY kind
"""


def test_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-date text by form (null, date, date_time, unparseable) with counts of future dates."""
    dated = with_test_date(_deduped(spark, data_dir).select("Test"))
    kind = (
        F.when(F.col("Test").isNull(), "null")
        .when(F.col("test_date").isNull(), "unparseable")
        .when(F.col("Test").rlike(DATE_PATTERN), "date")
        .otherwise("date_time")
    )
    future = F.col("test_date") > micros_to_timestamp(_AS_OF)
    return dated.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(future).cast("bigint").alias("n_future")
    )


UNPARSEABLE_NUMBER_TEXTS_SQL = f"""
WITH {S.DEDUP_CTE},
cells AS (SELECT column_name, raw_text FROM (SELECT capacity_Engine, Km FROM dedup)
          UNPIVOT (raw_text FOR column_name IN (capacity_Engine, Km)))
SELECT column_name, raw_text, count(*) AS n_rows FROM cells
WHERE raw_text IS NOT NULL AND {S.number_sql('raw_text')} IS NULL GROUP BY 1, 2
"""


def unparseable_number_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engine-size and mileage texts that do not parse as numbers, with their counts."""
    cells = unpivot_text(_deduped(spark, data_dir), NUMBER_TEXT_COLUMNS, value_col="raw_text")
    bad = cells.where(F.col("raw_text").isNotNull() & parse_number("raw_text", strip_commas=True).isNull())
    return bad.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("n_rows"))


# --------------------------------------------------------------------------------------------
# Fills, each on the de-duplicated parsed rows with statistics from the same rows.

FILL_SAMPLED_CATEGORIES_SQL = f"""
{S.PARSED_WITH}, {S.sampled_fill_ctes(DEFAULT_SEED, SAMPLED_COLUMNS)}
SELECT p.listing_id, {", ".join(S.sampled_fill_sql(DEFAULT_SEED, c) + " AS " + c for c in SAMPLED_COLUMNS)}
FROM parsed p
"""


def fill_sampled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership and colour NULLs filled by seeded frequency-weighted draws from observed values."""
    rows = _snapshot(spark, _deduped(spark, data_dir).select(ID, *SAMPLED_COLUMNS), "sampled")
    return fill_sampled(rows, SAMPLED_COLUMNS, ID, DEFAULT_SEED, fallback=UNKNOWN)


FILL_GLOBAL_MODES_SQL = f"""
{S.PARSED_WITH}
SELECT listing_id, coalesce(Gear, {S.mode_sql('Gear')}, 'Unknown') AS Gear,
       coalesce(Area, {S.mode_sql('Area')}, 'Unknown') AS Area FROM parsed
"""


def fill_global_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gearbox and area NULLs filled with each column's most frequent value (ties to the smallest)."""
    rows = _snapshot(spark, _deduped(spark, data_dir).select(ID, "Gear", "Area"), "modes")
    found = column_modes(rows, ["Gear", "Area"])
    return fill_constants(rows, {c: found.get(c, (UNKNOWN,))[0] for c in ("Gear", "Area")})


FILL_TEST_DATE_MODE_SQL = f"""
{S.PARSED_WITH},
m AS (SELECT test_date AS t FROM parsed WHERE test_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
f AS (SELECT listing_id, coalesce(test_date, (SELECT t FROM m), {S.AS_OF_SQL}) AS test_date FROM parsed)
SELECT listing_id, test_date, {S.days_sql('test_date')} AS Test_days FROM f
"""


def fill_test_date_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unparseable test dates filled with the most common one, then test age in days."""
    rows = _snapshot(spark, with_test_date(_deduped(spark, data_dir).select(ID, "Test")), "test-dates")
    mode, _ = column_modes(rows.select(F.unix_micros("test_date").alias("t")), ["t"]).get("t", (_AS_OF, 0))
    filled = F.coalesce(F.col("test_date"), micros_to_timestamp(mode))
    out = rows.select(ID, filled.alias("test_date"))
    return out.withColumn("Test_days", days_between("test_date", _AS_OF))


FILL_PIC_NUM_MEDIAN_SQL = f"""
{S.PARSED_WITH}
SELECT listing_id, coalesce(Pic_num, (SELECT median(Pic_num) FROM parsed)) AS Pic_num FROM parsed
"""


def fill_pic_num_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo-count NULLs (NaN included) filled with the median over all de-duplicated listings."""
    rows = _snapshot(spark, parsed_listings(_deduped(spark, data_dir)).select(ID, "Pic_num"), "pic-num")
    median, _ = column_medians(rows, ["Pic_num"]).get("Pic_num", (None, 0))
    return fill_constants(rows, {"Pic_num": median})


FILL_GROUP_MEDIANS_SQL = f"""
{S.PARSED_WITH},
cap AS (SELECT manufactor, model, median(capacity_Engine) AS m FROM parsed
        WHERE manufactor IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2),
km AS (SELECT Year, median(Km) AS m FROM parsed WHERE Year IS NOT NULL GROUP BY 1),
sup AS (SELECT manufactor, median(Supply_score) AS m FROM parsed WHERE manufactor IS NOT NULL GROUP BY 1)
SELECT p.listing_id,
  CASE WHEN p.manufactor IS NULL OR p.model IS NULL THEN NULL ELSE coalesce(p.capacity_Engine, cap.m) END AS capacity_Engine,
  CASE WHEN p.Year IS NULL THEN NULL ELSE coalesce(p.Km, km.m) END AS Km,
  CASE WHEN p.manufactor IS NULL THEN NULL ELSE coalesce(p.Supply_score, sup.m) END AS Supply_score
FROM parsed p
LEFT JOIN cap ON p.manufactor = cap.manufactor AND p.model = cap.model
LEFT JOIN km ON p.Year = km.Year
LEFT JOIN sup ON p.manufactor = sup.manufactor
"""


def fill_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine size by make and model, mileage by year, supply score by make: NULLs take the group
    median; a row with a NULL key part gets NULL."""
    rows = _snapshot(
        spark,
        parsed_listings(_deduped(spark, data_dir)).select(ID, "manufactor", "model", "Year", "capacity_Engine", "Km", "Supply_score"),
        "group-medians",
    )
    out = rows
    for value, by, kind in GROUP_FILLS:
        if kind == "median":
            out = fill_from_groups(out, group_statistics_for(rows, value), by, value, "_stat", null_keys="erase")
    return out.select(ID, "capacity_Engine", "Km", "Supply_score")


FILL_ENGINE_TYPE_BY_MODEL_SQL = f"""
{S.PARSED_WITH},
c AS (SELECT model, Engine_type, count(*) AS n FROM parsed WHERE model IS NOT NULL AND Engine_type IS NOT NULL GROUP BY 1, 2),
m AS (SELECT model, first(Engine_type ORDER BY n DESC, Engine_type) AS mode FROM c GROUP BY 1)
SELECT p.listing_id,
  CASE WHEN p.model IS NULL THEN NULL ELSE coalesce(p.Engine_type, m.mode, 'Unknown') END AS Engine_type
FROM parsed p LEFT JOIN m ON p.model = m.model
"""


def fill_engine_type_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine-type NULLs take their model's most frequent engine type ('Unknown' if none); a row
    without a model gets NULL."""
    rows = _snapshot(spark, _deduped(spark, data_dir).select(ID, "model", "Engine_type"), "engine-type")
    stats = group_statistics_for(rows, "Engine_type")
    return fill_from_groups(rows, stats, ["model"], "Engine_type", "_stat", null_keys="erase").select(ID, "Engine_type")


# --------------------------------------------------------------------------------------------
# Fill statistics.

KM_MEDIAN_BY_YEAR_SQL = f"""
{S.PARSED_WITH}
SELECT Year, count(*) AS n_rows, count(Km) AS n_km, median(Km) AS median_km FROM parsed
WHERE Year IS NOT NULL GROUP BY Year
"""


def km_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: rows, rows with mileage, and the exact median mileage."""
    rows = parse_numbers(_deduped(spark, data_dir).select("Year", "Km"))
    return group_median(rows, ["Year"], "Km", "median_km", count_rows="n_rows", count_values="n_km").select(
        "Year", "n_rows", "n_km", "median_km"
    )


APPROX_GROUP_MEDIANS_COLUMNS = ["Year", "n_rows", "n_km", "median_km"]


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: exact row counts and a median mileage within 1% in rank of the exact one."""
    rows = _snapshot(spark, parse_numbers(_deduped(spark, data_dir).select("Year", "Km")), "km-by-year")
    out = approx_group_median(rows, ["Year"], "Km", "median_km", rank_tolerance=0.01)
    return out.select("Year", "n_rows", F.col("n_values").alias("n_km"), "median_km")


CAPACITY_MEDIAN_BY_MAKE_MODEL_SQL = f"""
{S.PARSED_WITH}
SELECT manufactor, model, count(*) AS n_rows, median(capacity_Engine) AS median_capacity FROM parsed
WHERE manufactor IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2
"""


def capacity_median_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (make, model) pair: rows and the exact median engine size."""
    rows = parse_numbers(_deduped(spark, data_dir).select("manufactor", "model", "capacity_Engine"))
    return group_median(rows, ["manufactor", "model"], "capacity_Engine", "median_capacity", count_rows="n_rows").select(
        "manufactor", "model", "n_rows", "median_capacity"
    )


SUPPLY_MEDIAN_BY_MAKE_SQL = f"""
{S.PARSED_WITH}
SELECT manufactor, count(*) AS n_rows, count(Supply_score) AS n_supply, median(Supply_score) AS median_supply
FROM parsed WHERE manufactor IS NOT NULL GROUP BY 1
"""


def supply_median_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make: rows, rows with a supply score, and the exact median supply score."""
    rows = parsed_listings(_deduped(spark, data_dir)).select("manufactor", "Supply_score")
    return group_median(rows, ["manufactor"], "Supply_score", "median_supply", count_rows="n_rows", count_values="n_supply").select(
        "manufactor", "n_rows", "n_supply", "median_supply"
    )


ENGINE_TYPE_MODE_BY_MODEL_SQL = f"""
WITH {S.DEDUP_CTE},
c AS (SELECT model, Engine_type, count(*) AS n FROM dedup WHERE model IS NOT NULL AND Engine_type IS NOT NULL GROUP BY 1, 2),
m AS (SELECT model, first(Engine_type ORDER BY n DESC, Engine_type) AS mode, max(n) AS mode_count FROM c GROUP BY 1),
r AS (SELECT model, count(*) AS n_rows FROM dedup WHERE model IS NOT NULL GROUP BY 1)
SELECT r.model, r.n_rows, coalesce(m.mode, 'Unknown') AS mode_engine_type, coalesce(m.mode_count, 0) AS mode_count
FROM r LEFT JOIN m ON r.model = m.model
"""


def engine_type_mode_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, the most frequent engine type ('Unknown' if none) and how many rows carry it."""
    rows = _deduped(spark, data_dir).select("model", "Engine_type")
    out = group_mode(rows, ["model"], "Engine_type", "mode_engine_type", fallback=UNKNOWN)
    return out.select("model", "n_rows", "mode_engine_type", "mode_engine_type_count").withColumnRenamed(
        "mode_engine_type_count", "mode_count"
    )


def _column_stats_sql() -> str:
    parts = []
    for c in CATEGORY_FEATURES:
        parts.append(
            f"SELECT '{c}' AS column_name, 'mode' AS stat, {S.mode_sql(c, 'p2')} AS text_value, "
            f"CAST(NULL AS DOUBLE) AS num_value, (SELECT count({c}) FROM p2) AS n_used"
        )
    for c in NUMERIC_FEATURES:
        parts.append(
            f"SELECT '{c}', 'median', CAST(NULL AS VARCHAR), (SELECT CAST(median({c}) AS DOUBLE) FROM p2), "
            f"(SELECT count({c}) FROM p2)"
        )
    return (
        f"{S.PARSED_WITH}, p2 AS (SELECT *, {S.days_sql('test_date')} AS Test_days FROM parsed)\n"
        + "\nUNION ALL ".join(parts)
    )


COLUMN_STATS_SQL = _column_stats_sql()


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mode of each category column and exact median of each numeric column."""
    rows = _snapshot(spark, _parsed(spark, data_dir).select(*CATEGORY_FEATURES, *NUMERIC_FEATURES), "column-stats")
    texts, medians = column_modes(rows, CATEGORY_FEATURES), column_medians(rows, NUMERIC_FEATURES)
    out = [(c, "mode", texts.get(c, (None, 0))[0], None, texts.get(c, (None, 0))[1]) for c in CATEGORY_FEATURES]
    out += [(c, "median", None, *medians.get(c, (None, 0))) for c in NUMERIC_FEATURES]
    return spark.createDataFrame(out, "column_name string, stat string, text_value string, num_value double, n_used bigint")


# --------------------------------------------------------------------------------------------
# Fences and the outlier filter on the de-duplicated, parsed, unfilled rows.

_FENCE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.15) AS q15, quantile_cont({c}, 0.85) AS q85 FROM p2"
    for c in NUMERIC_FEATURES
)

QUANTILE_FENCES_SQL = f"""
{S.PARSED_WITH}, p2 AS (SELECT *, {S.days_sql('test_date')} AS Test_days FROM parsed),
q AS ({_FENCE_ROWS_SQL})
SELECT column_name, q15, q85, q15 - 1.5 * (q85 - q15) AS low, q85 + 1.5 * (q85 - q15) AS high FROM q
"""


def quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: interpolated 15th and 85th percentiles and fences 1.5 spreads beyond."""
    return percentile_fences(_parsed(spark, data_dir), NUMERIC_FEATURES)


def approx_quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``quantile_fences`` with percentiles within 0.1% in rank, in bounded memory."""
    rows = _snapshot(spark, _parsed(spark, data_dir).select(*NUMERIC_FEATURES), "approx-fences")
    return approx_percentile_fences(rows, NUMERIC_FEATURES, rank_tolerance=0.001)


def _fences_cte() -> str:
    return f"{S.PARSED_WITH}, p2 AS (SELECT *, {S.days_sql('test_date')} AS Test_days FROM parsed), " + ", ".join(
        f"f_{c} AS (SELECT quantile_cont({c}, 0.15) - 1.5 * (quantile_cont({c}, 0.85) - quantile_cont({c}, 0.15)) AS lo, "
        f"quantile_cont({c}, 0.85) + 1.5 * (quantile_cont({c}, 0.85) - quantile_cont({c}, 0.15)) AS hi FROM p2)"
        for c in NUMERIC_FEATURES
    )


FILTER_OUTLIERS_SQL = (
    _fences_cte()
    + f"\nSELECT listing_id, {', '.join(NUMERIC_FEATURES)} FROM p2 WHERE "
    + " AND ".join(
        f"NOT coalesce({c} < (SELECT lo FROM f_{c}) OR {c} > (SELECT hi FROM f_{c}), false)" for c in NUMERIC_FEATURES
    )
)


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, unfilled rows with every numeric value inside its fences (NULLs never drop a row)."""
    rows = _snapshot(spark, _parsed(spark, data_dir).select(ID, *NUMERIC_FEATURES), "fence-filter")
    bounds = fence_dict(percentile_fences(rows, NUMERIC_FEATURES))
    return drop_outside_fences(rows, bounds)


OUTLIER_COUNTS_BY_COLUMN_SQL = (
    _fences_cte()
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < (SELECT lo FROM f_{c})) AS n_below, "
        f"count(*) FILTER (WHERE {c} > (SELECT hi FROM f_{c})) AS n_above, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM p2"
        for c in NUMERIC_FEATURES
    )
)


def outlier_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: rows below and above its fences and rows without a value."""
    rows = _snapshot(spark, _parsed(spark, data_dir).select(*NUMERIC_FEATURES), "fence-counts")
    bounds = fence_dict(percentile_fences(rows, NUMERIC_FEATURES))
    return outlier_counts(rows, {c: bounds[c] for c in NUMERIC_FEATURES})


# --------------------------------------------------------------------------------------------
# Rows that group fills cannot serve.

NULL_GROUP_KEY_ROWS_SQL = f"""
{S.PARSED_WITH}
SELECT listing_id, 'capacity_Engine' AS column_name, capacity_Engine IS NOT NULL AS was_observed FROM parsed
  WHERE manufactor IS NULL OR model IS NULL
UNION ALL SELECT listing_id, 'Engine_type', Engine_type IS NOT NULL FROM parsed WHERE model IS NULL
UNION ALL SELECT listing_id, 'Km', Km IS NOT NULL FROM parsed WHERE Year IS NULL
UNION ALL SELECT listing_id, 'Supply_score', Supply_score IS NOT NULL FROM parsed WHERE manufactor IS NULL
"""


def null_group_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(listing, column) pairs whose group key is missing, and whether an observed value is erased."""
    rows = parsed_listings(_deduped(spark, data_dir))
    structs = []
    for value, by, _kind in GROUP_FILLS:
        missing_key = None
        for key in by:
            cond = F.col(key).isNull()
            missing_key = cond if missing_key is None else missing_key | cond
        structs.append(
            F.struct(
                F.lit(value).alias("column_name"),
                missing_key.alias("_hit"),
                F.col(value).isNotNull().alias("was_observed"),
            )
        )
    exploded = rows.select(ID, F.inline(F.array(*structs)))
    return exploded.where("_hit").select(ID, "column_name", "was_observed")


# --------------------------------------------------------------------------------------------
# Make normalisation over listing spellings.

NORMALIZE_LISTING_MANUFACTURERS_SQL = f"""
WITH {S.DEDUP_CTE},
l AS (SELECT manufactor, lower(manufactor) AS s FROM dedup WHERE manufactor IS NOT NULL)
SELECT manufactor,
  CASE WHEN s LIKE '%mazda%' OR s LIKE '%מזדה%' OR s LIKE '%מאזדה%' THEN 'Mazda'
       WHEN s LIKE '%hyundai%' OR s LIKE '%יונדאי%' THEN 'Hyundai'
       WHEN s LIKE '%toyota%' OR s LIKE '%טויוטה%' THEN 'Toyota'
       WHEN s LIKE '%ford%' OR s LIKE '%פורד%' THEN 'Ford'
       WHEN s LIKE '%peugeot%' OR s LIKE '%פיגו%' OR s LIKE '%פיג''ו%' THEN 'Peugeot'
       WHEN s LIKE '%kia%' OR s LIKE '%קאיה%' OR s LIKE '%קיה%' THEN 'Kia'
       ELSE upper(substr(s, 1, 1)) || substr(s, 2) END AS normalized,
  count(*) AS n_rows
FROM l GROUP BY manufactor, s
"""


def normalize_listing_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw make spelling with the brand the request-side normalisation maps it to."""
    rows = _deduped(spark, data_dir).select("manufactor").where(F.col("manufactor").isNotNull())
    counts = rows.groupBy("manufactor").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("manufactor", normalize_make("manufactor").alias("normalized"), "n_rows")


# --------------------------------------------------------------------------------------------
# Fitness of the export for training.

_FEATURES_RAW = [
    "manufactor", "Year", "model", "Hand", "Gear", "capacity_Engine", "Engine_type", "Prev_ownership",
    "Curr_ownership", "Area", "City", "Km", "Test", "Supply_score", "Pic_num", "Color",
]

TRAINING_INPUT_CHECK_SQL = f"""
WITH {S.DEDUP_CTE},
s AS (SELECT count(*) AS n_rows,
        count(*) FILTER (WHERE Price IS NULL OR isnan(Price)) AS n_null_price,
        count(*) FILTER (WHERE Price <= 0) AS n_nonpositive_price,
        {", ".join(
            f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c in ('Supply_score', 'Pic_num') else ''}) AS {c}"
            for c in _FEATURES_RAW)}
      FROM listings)
SELECT n_rows, n_null_price, n_nonpositive_price, (SELECT count(*) FROM dedup) AS n_distinct_rows,
  coalesce(array_to_string(list_sort([{", ".join(f"CASE WHEN {c} = 0 THEN '{c}' END" for c in _FEATURES_RAW)}]), ','), '') AS all_null_features,
  n_null_price = 0 AND (SELECT count(*) FROM dedup) >= 10 AS trainable
FROM s
"""


def input_check(raw: DataFrame, folds: int = 10, distinct: DataFrame | None = None) -> DataFrame:
    """One row judging whether a raw listings table can be trained on: label gaps, size, empty features.

    Two single-row aggregates (over the raw rows and over the de-duplicated rows) are combined on
    the driver; only their counters leave the executors. ``distinct`` are the de-duplicated rows, if they are stored already.
    """
    present = []
    for c in _FEATURES_RAW:
        observed = F.col(c).isNotNull()
        if c in ("Supply_score", "Pic_num"):
            observed = observed & ~F.isnan(F.col(c))
        present.append(F.count_if(observed).alias(c))
    stats = one_row(
        raw.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("Price").isNull() | F.isnan("Price")).alias("n_null_price"),
            F.count_if(F.col("Price") <= 0).alias("n_nonpositive_price"),
            *present,
        )
    )
    n_distinct = (dedup_rows(raw, ID) if distinct is None else distinct).count()
    empty = ",".join(sorted(c for c in _FEATURES_RAW if stats[c] == 0))
    row = (
        int(stats["n_rows"]),
        int(stats["n_null_price"]),
        int(stats["n_nonpositive_price"]),
        int(n_distinct),
        empty,
        stats["n_null_price"] == 0 and n_distinct >= folds,
    )
    schema = (
        "n_rows bigint, n_null_price bigint, n_nonpositive_price bigint, n_distinct_rows bigint, "
        "all_null_features string, trainable boolean"
    )
    return raw.sparkSession.createDataFrame([row], schema)


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row judging whether the raw export can be trained on: label gaps, size, empty features."""
    return input_check(read_listings(spark, data_dir))


def assert_trainable(check: DataFrame) -> dict:
    """Raise with a clear message when the export is not fit to train on; returns the check row."""
    row = one_row(check)
    if not row["trainable"]:
        raise ValueError(
            "listings are not trainable: "
            f"{row['n_null_price']} rows without a price, {row['n_distinct_rows']} distinct rows"
        )
    return row


# --------------------------------------------------------------------------------------------
# The full cleaning job and its report.


CLEAN_LISTINGS_SQL = f"{S.CLEANED_WITH} SELECT {', '.join(CLEAN_COLUMNS)} FROM cleaned"


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training table (written as Parquet under the work folder) as of the export time."""
    run = run_cleaning(read_listings(spark, data_dir), new_run_folder(spark, "clean"), EXPORT_AS_OF, DEFAULT_SEED)
    return run.cleaned


PROJECT_FEATURES_SQL = (
    f"{S.CLEANED_WITH} SELECT listing_id, manufactor, Year, model, Hand, Gear, capacity_Engine, Engine_type, "
    "Prev_ownership, Curr_ownership, Area, City, Km, Test_days, Supply_score, Pic_num, Color, Price FROM cleaned"
)


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen model features and the price of each cleaned listing, in model order."""
    from tabprice.columns import FEATURES, LABEL

    return clean_listings(spark, data_dir).select(ID, *FEATURES, LABEL)


_FILLED_REPORT_COLUMNS = [
    "Prev_ownership", "Curr_ownership", "Color", "Test", "Gear", "capacity_Engine", "Km", "Engine_type",
    "Area", "Pic_num", "Supply_score",
]
_STILL_NULL_COLUMNS = _FILLED_REPORT_COLUMNS[:3] + ["Test_days"] + _FILLED_REPORT_COLUMNS[4:] + [
    "manufactor", "Year", "model", "Hand", "City",
]


def _cleaning_report_sql() -> str:
    filled = " UNION ALL ".join(
        f"SELECT 'filled', '{c}', count(*) - count({'test_date' if c == 'Test' else c}) FROM parsed"
        for c in _FILLED_REPORT_COLUMNS
    )
    still = " UNION ALL ".join(
        f"SELECT 'still_null', '{'Test' if c == 'Test_days' else c}', count(*) - count({c}) FROM cleaned"
        for c in _STILL_NULL_COLUMNS
    )
    return (
        f"{S.CLEANED_WITH}, report(stage, column_name, n) AS ("
        "SELECT 'dedup', '*', (SELECT count(*) FROM listings) - (SELECT count(*) FROM dedup) "
        "UNION ALL SELECT 'outliers', '*', (SELECT count(*) FROM parsed) - (SELECT count(*) FROM cleaned) "
        f"UNION ALL {filled} UNION ALL {still}) SELECT stage, column_name, CAST(n AS BIGINT) AS n FROM report"
    )


CLEANING_REPORT_SQL = _cleaning_report_sql()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by de-duplication and by the fences, cells filled per column, and NULLs left."""
    raw = read_listings(spark, data_dir)
    run = run_cleaning(raw, new_run_folder(spark, "clean-report"), EXPORT_AS_OF, DEFAULT_SEED)
    snap = run.snapshot
    n_raw = raw.count()
    n_snap = snap.count()
    n_clean = run.cleaned.count()
    before = one_row(
        snap.agg(
            *[
                F.count_if(F.col("test_date" if c == "Test" else c).isNull()).alias(c)
                for c in _FILLED_REPORT_COLUMNS
            ]
        )
    )
    after = one_row(run.cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in _STILL_NULL_COLUMNS]))
    rows = [("dedup", "*", n_raw - n_snap), ("outliers", "*", n_snap - n_clean)]
    rows += [("filled", c, int(before[c])) for c in _FILLED_REPORT_COLUMNS]
    rows += [("still_null", "Test" if c == "Test_days" else c, int(after[c])) for c in _STILL_NULL_COLUMNS]
    return spark.createDataFrame(rows, "stage string, column_name string, n bigint")
