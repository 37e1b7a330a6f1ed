"""The listing cleaning chain: de-duplicate, parse, impute, derive test age, remove outliers.

Order of work (each fill takes its statistics from one de-duplicated, parsed snapshot, so no fill
reads another fill's output):

1. drop repeated rows (all columns but ``listing_id`` equal), keeping the smallest id;
2. NaN becomes NULL; engine size and mileage text become numbers; the test date is parsed strictly;
3. the snapshot is written as Parquet, which cuts the lineage and feeds every statistic;
4. ownership and colour NULLs are filled by seeded draws from their observed values;
5. the test date is filled with its mode (or ``as_of``) and turned into whole days before ``as_of``;
6. gearbox and area take the global mode, photo count the global median;
7. engine size, mileage and supply score take the median of their group, engine type the mode of
   its model; a row whose group key is NULL gets NULL;
8. rows with any numeric value strictly outside the 15/85 percentile fences (computed on the filled
   table) are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprice.columns import (
    DOUBLE_COLUMNS,
    ID,
    LISTING_COLUMNS,
    NUMBER_TEXT_COLUMNS,
    NUMERIC_FEATURES,
    SAMPLED_COLUMNS,
    UNKNOWN,
)
from tabprice.functions import as_of_micros, days_between, nan_to_null, parse_number, parse_timestamp_strict
from tabprice.functions.parse import micros_to_timestamp
from tabprice.operators.counts import column_medians, column_modes
from tabprice.operators.dedup import dedup_rows
from tabprice.operators.impute import fill_constants, fill_from_groups, fill_sampled
from tabprice.operators.outliers import filter_outliers
from tabprice.operators.stats import (
    fence_dict,
    group_median,
    group_mode,
    percentile_fences,
)
from tabprice.sources.tables import write_table

# "Now" of the bundled listings export and request feed, used for test ages.
EXPORT_AS_OF = "2024-08-01 12:00:00"
DEFAULT_SEED = 42
CARRIED = "_carried"  # columns that cleaning does not know

# Group fills: (value column, group key, statistic kind).
GROUP_FILLS = [
    ("capacity_Engine", ["manufactor", "model"], "median"),
    ("Engine_type", ["model"], "mode"),
    ("Km", ["Year"], "median"),
    ("Supply_score", ["manufactor"], "median"),
]

CLEAN_COLUMNS = [
    "listing_id", "manufactor", "Year", "model", "Hand", "Gear", "capacity_Engine", "Engine_type",
    "Prev_ownership", "Curr_ownership", "Area", "City", "Km", "Supply_score", "Pic_num", "Color",
    "Price", "Description", "Test_days",
]


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in the stored double columns becomes NULL."""
    present = [c for c in DOUBLE_COLUMNS if c in df.columns]
    return df.select(*[nan_to_null(c).alias(c) if c in present else F.col(c) for c in df.columns])


def parse_numbers(df: DataFrame) -> DataFrame:
    """Engine size and mileage text to double: commas removed, anything unparseable NULL."""
    return df.select(
        *[parse_number(c, strip_commas=True).alias(c) if c in NUMBER_TEXT_COLUMNS else F.col(c) for c in df.columns]
    )


def with_test_date(df: DataFrame) -> DataFrame:
    """Add ``test_date``: ``Test`` parsed strictly as 'yyyy-MM-dd[ HH:mm:ss]' in UTC, else NULL."""
    return df.withColumn("test_date", parse_timestamp_strict("Test"))


def parsed_listings(deduped: DataFrame) -> DataFrame:
    """The de-duplicated rows with NaN as NULL, numbers parsed and ``test_date`` added (no fills)."""
    return with_test_date(parse_numbers(nan_as_null(deduped)))


def global_fill_values(snapshot: DataFrame) -> dict:
    """Modes of gearbox, area and test date (in microseconds) and the photo-count median; None without values."""
    found = column_modes(snapshot, ["Gear", "Area"]) | column_medians(snapshot, ["Pic_num"])
    found |= column_modes(snapshot.select(F.unix_micros("test_date").alias("test_date")), ["test_date"])
    return {c: found.get(c, (None,))[0] for c in ("Gear", "Area", "Pic_num", "test_date")}


def fill_numbers(snapshot: DataFrame, as_of: int, null_keys: str = "erase") -> DataFrame:
    """Fill the numeric columns of the parsed snapshot and turn its test date into ``Test_days``."""
    glob = global_fill_values(snapshot)
    fill_ts = micros_to_timestamp(glob["test_date"] if glob["test_date"] is not None else as_of)
    days = days_between(F.coalesce(F.col("test_date"), fill_ts), as_of)
    out = fill_constants(snapshot.withColumn("Test_days", days), {"Pic_num": glob["Pic_num"]})
    out = fill_constants(out, {c: glob[c] if glob[c] is not None else UNKNOWN for c in ("Gear", "Area")})
    return _fill_groups(out, snapshot, "median", null_keys).drop("Test", "test_date")


def fill_listings(numbered: DataFrame, snapshot: DataFrame, seed: int, null_keys: str = "erase") -> DataFrame:
    """Apply the remaining fills, with statistics from the snapshot, to a table from ``fill_numbers``."""
    out = fill_sampled(numbered, SAMPLED_COLUMNS, ID, seed, donors=snapshot, fallback=UNKNOWN)
    return _fill_groups(out, snapshot, "mode", null_keys)


def _fill_groups(rows: DataFrame, snapshot: DataFrame, kind: str, null_keys: str) -> DataFrame:
    for value, by, statistic in GROUP_FILLS:
        if statistic == kind:
            rows = fill_from_groups(rows, group_statistics_for(snapshot, value), by, value, "_stat", null_keys=null_keys)
    return rows


def group_statistics_for(snapshot: DataFrame, value: str) -> DataFrame:
    for v, by, kind in GROUP_FILLS:
        if v == value:
            if kind == "median":
                return group_median(snapshot, by, value, "_stat")
            return group_mode(snapshot, by, value, "_stat", fallback=UNKNOWN, with_count=False).select(*by, "_stat")
    raise KeyError(value)


def outlier_bounds(filled: DataFrame, cols=NUMERIC_FEATURES) -> dict:
    """Fences (low, high) per numeric column of the filled table, as a small dict."""
    return fence_dict(percentile_fences(filled, list(cols)))


@dataclass
class CleaningRun:
    """Tables and statistics of one cleaning run (all lazily readable DataFrames)."""

    raw: DataFrame
    snapshot: DataFrame  # de-duplicated and parsed, written to Parquet
    filled: DataFrame
    bounds: dict
    cleaned: DataFrame  # written to Parquet


def clean_listings(
    raw: DataFrame,
    out_folder: str,
    as_of: str | None = EXPORT_AS_OF,
    seed: int = DEFAULT_SEED,
    null_keys: str = "erase",
) -> CleaningRun:
    """Run the whole cleaning chain on a raw listings table; writes ``snapshot`` and ``cleaned`` Parquet
    tables under ``out_folder`` and returns them with the fences used.

    ``as_of`` is the moment test ages are measured to ('yyyy-MM-dd HH:mm:ss' UTC, ``None`` for now).
    ``null_keys='erase'`` nulls a group-filled value whose group key is NULL (the export's semantics);
    ``'keep'`` leaves such values alone. Columns that the export has beside the listing columns count when
    repeated rows are dropped, and follow the cleaned ones unchanged.
    """
    extra = [f"`{c}`" for c in raw.columns if c not in [ID, *LISTING_COLUMNS]]
    if extra:  # kept together, so that no name can clash
        raw = raw.select(ID, *LISTING_COLUMNS, F.struct(*extra).alias(CARRIED))
    snapshot = write_table(parsed_listings(dedup_rows(raw, ID)), f"{out_folder}/snapshot")
    numbered = fill_numbers(snapshot, as_of_micros(as_of), null_keys)
    bounds = outlier_bounds(numbered)  # reads the numeric columns only
    filled = fill_listings(numbered, snapshot, seed, null_keys)
    kept = filter_outliers(filled, bounds).select(*CLEAN_COLUMNS, *([f"{CARRIED}.*"] if extra else []))
    cleaned = write_table(kept, f"{out_folder}/cleaned")
    return CleaningRun(raw=raw, snapshot=snapshot, filled=filled, bounds=bounds, cleaned=cleaned)
