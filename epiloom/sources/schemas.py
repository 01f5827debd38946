"""Schemas of the raw feeds, and the key columns that identify locations and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

CASE_LOCATION_KEY = ("country_region", "province_state", "admin2")
CASE_REPORT_KEY = (*CASE_LOCATION_KEY, "date")
CASE_COUNTS = ("confirmed", "deaths", "recovered", "active")
CASE_ATTRIBUTES = ("latitude", "longitude", "fips", "combined_key")

# Updates to the same report are ordered by these columns; the latest is the current one.
UPDATE_ORDER = ("received_at", "update_id")

MOBILITY_LOCATION_KEY = ("country_region", "sub_region_1", "sub_region_2")

# Maps the short name of each mobility measure to its column name in the feed.
MOBILITY_COLUMNS = {
    "retail_and_rec": "retail_and_recreation_percent_change_from_baseline",
    "grocery_and_pharm": "grocery_and_pharmacy_percent_change_from_baseline",
    "parks": "parks_percent_change_from_baseline",
    "transit_stations": "transit_stations_percent_change_from_baseline",
    "workplaces": "workplaces_percent_change_from_baseline",
    "residential": "residential_percent_change_from_baseline",
}
MOBILITY_MEASURES = tuple(MOBILITY_COLUMNS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CASE_RAW = build_schema(
    province_state=STRING,
    country_region=STRING,
    date=DATE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **dict.fromkeys(CASE_COUNTS, BIGINT),
    fips=STRING,
    admin2=STRING,
    combined_key=STRING,
)
CASE_UPDATES = StructType(
    [*build_schema(update_id=BIGINT, received_at=TIMESTAMP), *CASE_RAW]
)
COUNTY_RAW = build_schema(
    county_fips_code=STRING,
    county_name=STRING,
    state=STRING,
    state_fips_code=STRING,
    date=DATE,
    confirmed_cases=BIGINT,
    deaths=BIGINT,
)
MOBILITY_RAW = build_schema(
    country_region_code=STRING,
    **dict.fromkeys(MOBILITY_LOCATION_KEY, STRING),
    date=DATE,
    **dict.fromkeys(MOBILITY_COLUMNS.values(), BIGINT),
)
CSV_LINES = build_schema(
    file_name=STRING, line_no=BIGINT, delivered_at=TIMESTAMP, line_text=STRING
)

MAIN_FEEDS = ("case_raw", "county_raw", "mobility_raw")
FEED_SCHEMAS = {
    "case_raw": CASE_RAW,
    "case_updates": CASE_UPDATES,
    "county_raw": COUNTY_RAW,
    "mobility_raw": MOBILITY_RAW,
    "mobility_csv": CSV_LINES,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate column names and types against `schema` and return `df`. Allows extra columns."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate `df` and select the schema's columns in order, without casting or filling."""
    return validate_schema(df, schema, name).select(*schema.names)
