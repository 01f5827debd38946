"""Table names and transformations for the dimensional model.

Each flat feed is split into a fact table with one row per feed row and dimensions of distinct
locations. Dimensions are deduplicated on all columns rather than on the key, so a key with two sets
of attributes appears twice and a join on it duplicates the matching fact rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from epiloom.functions.codes import parse_integer_code
from epiloom.functions.fingerprint import fingerprint
from epiloom.functions.places import (
    CASE_FEED_US,
    case_location_key_input,
    normalize_country_name,
    mobility_location_key_input,
    extract_county,
    extract_state,
    state_name,
)
from epiloom.sources.feeds import rename_mobility_measures
from epiloom.sources.schemas import CASE_COUNTS, MOBILITY_MEASURES

MOBILITY_KEYED = "mobility.mobility_keyed"
MOBILITY_LOCATION = "mobility.mobility_location"
MOBILITY_FACT = "mobility.mobility_fact"

CASE_KEYED = "cases.case_keyed"
CASE_LOCATION_DETAIL = "cases.case_location_detail"
CASE_LOCATION = "cases.case_location"
CASE_US_LOCATION = "cases.case_us_location"
CASE_FACT = "cases.case_fact"
CASE_LOCATION_CLEAN = "cases.case_location_clean"
CASE_US_LOCATION_CLEAN = "cases.case_us_location_clean"

COUNTY_DIM = "counties.county_dim"
STATE_DIM = "counties.state_dim"
COUNTY_FACT = "counties.county_fact"
STATE_DIM_CLEAN = "counties.state_dim_clean"

# Columns that define a location in each feed's location dimension.
MOBILITY_NAMES = (
    "country_region_code",
    "sub_region_1",
    "sub_region_2",
    "country_region",
)
CASE_NAMES = ("province_state", "country_region")
CASE_DETAILS = (*CASE_NAMES, "latitude", "longitude", "fips", "admin2", "combined_key")
COUNTY_NAMES = ("county_fips_code", "state_fips_code", "county_name", "state")

# Maps a location string to its location key.
KeyFunction = Callable[[Column], Column]


def text_key(text: Column) -> Column:
    """Use the unhashed location string as an equivalent join key for tables that are never stored."""
    return text


def with_null_key(rows: DataFrame) -> DataFrame:
    """Prepend a null `id` column to be backfilled by a later update."""
    return rows.select(lit(None).cast("long").alias("id"), "*")


def with_mobility_key(rows: DataFrame, key: KeyFunction = fingerprint) -> DataFrame:
    """Prepend the location key column `id` to mobility rows."""
    return rows.select(key(mobility_location_key_input()).alias("id"), "*")


def mobility_locations(rows: DataFrame, key: KeyFunction = fingerprint) -> DataFrame:
    """Build the mobility location dimension, with one row per location and country code."""
    return with_mobility_key(rows.select(*MOBILITY_NAMES).distinct(), key)


def mobility_facts(keyed: DataFrame) -> DataFrame:
    """Select the location key, date and six measures from keyed mobility rows."""
    location_id = col("id").alias("location_id")
    return rename_mobility_measures(keyed).select(
        location_id, "date", *MOBILITY_MEASURES
    )


def with_case_key(rows: DataFrame, key: KeyFunction = fingerprint) -> DataFrame:
    """Prepend the location key column `id` to case rows."""
    return rows.select(key(case_location_key_input()).alias("id"), "*")


def case_location_details(feed: DataFrame, key: KeyFunction = fingerprint) -> DataFrame:
    """Return distinct location details. Keys are not unique, so do not join facts to this table."""
    return with_case_key(feed.select(*CASE_DETAILS).distinct(), key)


def case_locations(rows: DataFrame, key: KeyFunction = fingerprint) -> DataFrame:
    """Build the case location dimension at the grain of its key: province and country."""
    return with_case_key(rows.select(*CASE_NAMES).distinct(), key)


def get_distinct_places(
    keyed: DataFrame, columns: tuple[str, ...], counted: bool = False
) -> DataFrame:
    """Return distinct locations, reusing the stored keys to avoid rehashing.

    If `counted` is True, include the number of rows per location as `count`.
    """
    return (
        keyed.groupBy("id", *columns).count()
        if counted
        else keyed.select("id", *columns).distinct()
    )


def case_us_locations(locations: DataFrame) -> DataFrame:
    """Select the key and raw location string of each US case location."""
    return locations.filter(col("country_region") == CASE_FEED_US).select(
        "id", "province_state"
    )


def case_facts(keyed: DataFrame, *leading: str) -> DataFrame:
    """Select any `leading` columns, then the key, date and four counts from keyed case rows."""
    return keyed.select(*leading, col("id").alias("location_id"), "date", *CASE_COUNTS)


def counties(feed: DataFrame) -> DataFrame:
    """Build the county dimension from distinct integer FIPS codes and county names."""
    return feed.select(_cast_code("county_fips_code"), "county_name").distinct()


def states(feed: DataFrame) -> DataFrame:
    """Build the state dimension from distinct integer FIPS codes and postal codes."""
    return feed.select(_cast_code("state_fips_code"), "state").distinct()


def county_facts(feed: DataFrame, *leading: str) -> DataFrame:
    """Select any `leading` columns, then the integer FIPS codes, date, cases and deaths."""
    fips_codes = _cast_code("county_fips_code"), _cast_code("state_fips_code")
    return feed.select(*leading, *fips_codes, "date", "confirmed_cases", "deaths")


def harmonize_countries(locations: DataFrame) -> DataFrame:
    """Spell the country "US" as "United States", as the mobility feed does."""
    return locations.withColumn("country_region", normalize_country_name())


def split_us_places(locations: DataFrame) -> DataFrame:
    """Split "Travis County, TX" into `city_county` and the state's name, null if it is unknown."""
    location = col("province_state")
    other_cols = locations.drop("city_county", "province_state").columns
    county = extract_county(location)
    state = extract_state(location)
    return locations.select(
        *other_cols, county.alias("city_county"), state.alias("province_state")
    )


def expand_state_codes(states: DataFrame) -> DataFrame:
    """Replace the postal code in `state` with the state name, or null if the code is unknown."""
    return states.withColumn("state", state_name(col("state")))


def _cast_code(column: str) -> Column:
    return parse_integer_code(column).alias(column)
