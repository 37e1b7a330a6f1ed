"""Column names shared by the listing and request jobs.

Names keep the spelling of the listings export, including ``manufactor``.
"""

ID = "listing_id"
LABEL = "Price"

# Numeric model features, in model order.
NUMERIC_FEATURES = ["Year", "Hand", "capacity_Engine", "Km", "Test_days", "Supply_score", "Pic_num"]

# Category model features, in model order.
CATEGORY_FEATURES = [
    "manufactor", "model", "Gear", "Engine_type", "Prev_ownership",
    "Curr_ownership", "Area", "City", "Color",
]

# The sixteen model inputs in the order the model reads them.
FEATURES = [
    "manufactor", "Year", "model", "Hand", "Gear", "capacity_Engine", "Engine_type",
    "Prev_ownership", "Curr_ownership", "Area", "City", "Km", "Test_days",
    "Supply_score", "Pic_num", "Color",
]

# Raw listings columns other than the id, in export order.
LISTING_COLUMNS = [
    "manufactor", "Year", "model", "Hand", "Gear", "capacity_Engine", "Engine_type",
    "Prev_ownership", "Curr_ownership", "Area", "City", "Km", "Test", "Supply_score",
    "Pic_num", "Color", "Price", "Description",
]

LISTING_SCHEMA = (
    "listing_id bigint, manufactor string, Year int, model string, Hand int, Gear string, "
    "capacity_Engine string, Engine_type string, Prev_ownership string, Curr_ownership string, "
    "Area string, City string, Km string, Test string, Supply_score double, Pic_num double, "
    "Color string, Price double, Description string"
)

# Columns stored as numbers in the export (NaN is read as missing).
DOUBLE_COLUMNS = ["Supply_score", "Pic_num", "Price"]

# Number-as-text columns that cleaning parses.
NUMBER_TEXT_COLUMNS = ["capacity_Engine", "Km"]

# Category columns filled by random draws from their observed values.
SAMPLED_COLUMNS = ["Prev_ownership", "Curr_ownership", "Color"]

# Category columns filled with their whole-table mode.
MODE_FILLED_COLUMNS = ["Gear", "Area"]

# Request form fields, in form order.
REQUEST_FIELDS = [
    "year", "manufacturer", "model", "hand", "gear", "capacity_engine", "engine_type",
    "prev_ownership", "curr_ownership", "area", "city", "km", "test", "pic_num", "color",
]

REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp, year string, manufacturer string, model string, hand string, "
    "gear string, capacity_engine string, engine_type string, prev_ownership string, "
    "curr_ownership string, area string, city string, km string, test string, pic_num string, "
    "color string"
)

UNKNOWN = "Unknown"
