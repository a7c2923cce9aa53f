"""Field lists, declared types and the portal's fixed default values."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 search fields the load job keeps, in their stored order.
SEARCH_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.StringType()),
    ("priceLow", T.LongType()),
    ("priceHigh", T.LongType()),
    ("areaIDs", T.ArrayType(T.LongType())),
    ("category", T.StringType()),
    ("listingType", T.StringType()),
    ("livingAreaLow", T.LongType()),
    ("livingAreaHigh", T.LongType()),
    ("newDevelopment", T.BooleanType()),
    ("garage", T.BooleanType()),
    ("balcony", T.BooleanType()),
    ("secureDoor", T.BooleanType()),
    ("alarm", T.BooleanType()),
    ("fireplace", T.BooleanType()),
    ("elevator", T.BooleanType()),
    ("garden", T.BooleanType()),
    ("roomsLow", T.LongType()),
    ("roomsHigh", T.LongType()),
    ("petsAllowed", T.BooleanType()),
    ("brokerID", T.LongType()),
    ("brokerIDs", T.ArrayType(T.LongType())),
]

SEARCH_COLUMNS: list[str] = [name for name, _ in SEARCH_FIELDS]
SEARCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SEARCH_FIELDS])

BROKER_COLUMNS: list[str] = ["brokerID", "brokerIDs"]

# The 19 columns of the clean dataset: the search fields without the broker columns.
CLEAN_COLUMNS: list[str] = [c for c in SEARCH_COLUMNS if c not in BROKER_COLUMNS]
CLEAN_SCHEMA = T.StructType([f for f in SEARCH_SCHEMA.fields if f.name in CLEAN_COLUMNS])

# The 20 columns of the enriched dataset: one row per searched area.
ENRICHED_COLUMNS: list[str] = [c for c in CLEAN_COLUMNS if c != "areaIDs"] + ["areaID", "country"]
ENRICHED_SCHEMA = T.StructType(
    [f for f in CLEAN_SCHEMA.fields if f.name != "areaIDs"]
    + [T.StructField("areaID", T.LongType(), True), T.StructField("country", T.StringType(), True)]
)

# The nine amenity flags a search can set.
AMENITY_COLUMNS: list[str] = [
    "newDevelopment", "garage", "balcony", "secureDoor", "alarm",
    "fireplace", "elevator", "garden", "petsAllowed",
]

# Fields that only some log writers emit, plus the two optional extra keys.
OPTIONAL_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("petsAllowed", T.BooleanType()),
    ("elevator", T.BooleanType()),
    ("brokerIDs", T.ArrayType(T.LongType())),
    ("sortBy", T.StringType()),
    ("page", T.LongType()),
]

# Portal defaults for missing range bounds.
LIVING_AREA_DEFAULTS: dict[str, int] = {"livingAreaLow": 3, "livingAreaHigh": 99999999}
# Price defaults by exact listing type: {listingType: {column: default}}.
PRICE_DEFAULTS: dict[str, dict[str, int]] = {
    "sale": {"priceLow": 998, "priceHigh": 99999999},
    "rent": {"priceLow": 9, "priceHigh": 999999},
}

# Geography input columns and the hierarchy levels below a country.
GEOGRAPHY_SCHEMA = T.StructType([
    T.StructField("geographyId", T.LongType(), True),
    T.StructField("parentId", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("areaType", T.StringType(), True),
])
AREA_LEVELS: list[str] = ["region", "prefecture", "municipality"]


def ddl(schema: T.StructType) -> str:
    """Render a schema as a DDL string usable by readers and ``from_json``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
