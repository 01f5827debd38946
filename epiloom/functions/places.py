"""Location name parsing and normalization for cross-feed joins, and location key hash inputs."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
    when,
)

# The name of the United States in the case feed and the mobility feed, respectively.
CASE_FEED_US = "US"
UNITED_STATES = "United States"

# Delimiter between county and postal code in a location string such as "Travis County, TX".
PLACE_SEPARATOR = ", "

# Name suffixes of counties and county equivalents.
COUNTY_SUFFIXES = ("County", "Parish", "Borough")

# US postal codes and names: the 50 states, DC, the territories and a national-level entry.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
    "DC": "District of Columbia",
    "AS": "American Samoa",
    "GU": "Guam",
    "MP": "Northern Mariana Islands",
    "PR": "Puerto Rico",
    "VI": "Virgin Islands",
    "NA": "National",
}


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a constant mapping by exact match; null if it is missing."""
    map_literal = from_json(lit(json.dumps(dict(mapping))), "map<string, string>")
    return try_element_at(map_literal, key)


def state_name(postal_code: Column) -> Column:
    """Return the state name for a postal code; null if the code is unknown or lowercase."""
    return lookup(postal_code, STATE_NAMES)


def state_postal_code(name: Column) -> Column:
    """Return the postal code for a state name; null if there is no exact match."""
    return lookup(name, {state: code for code, state in STATE_NAMES.items()})


def normalize_country_name() -> Column:
    """Normalize the case feed's `country_region` to the mobility feed's spelling."""
    country = col("country_region")
    return when(country == CASE_FEED_US, UNITED_STATES).otherwise(country)


def extract_county(location: Column) -> Column:
    """Extract the city or county from a "county, code" string; null for other formats."""
    return when(
        location.contains(PLACE_SEPARATOR),
        substring_index(location, PLACE_SEPARATOR, 1),
    )


def extract_postal_code(location: Column) -> Column:
    """Extract the code from "county, code", ignoring trailing parts; null for other formats."""
    code = substring_index(
        substring_index(location, PLACE_SEPARATOR, 2), PLACE_SEPARATOR, -1
    )
    return when(location.contains(PLACE_SEPARATOR), code)


def extract_state(location: Column) -> Column:
    """Resolve a "county, code" string to its state name; leave other strings unchanged."""
    resolved_state = state_name(extract_postal_code(location))
    return when(location.contains(PLACE_SEPARATOR), resolved_state).otherwise(location)


def strip_county_suffix(name: Column) -> Column:
    """Remove one trailing " County", " Parish" or " Borough" from a name."""
    return regexp_replace(name, rf" (?:{'|'.join(COUNTY_SUFFIXES)})\z", "")


def normalize_county_name(name: Column) -> Column:
    """Trim and lowercase a name, then remove its county suffix."""
    suffix_pattern = rf" (?:{'|'.join(COUNTY_SUFFIXES).lower()})\z"
    return regexp_replace(lower(trim(name)), suffix_pattern, "")


def case_location_key_input() -> Column:
    """Build the hash input for a case row's location key. All counties in a state share it."""
    return _location_key_input("province_state")


def mobility_location_key_input() -> Column:
    """Build the hash input for a mobility row's location key. The country code is excluded."""
    return _location_key_input("sub_region_1", "sub_region_2")


def _location_key_input(*region_columns: str) -> Column:
    # Persisted keys depend on this exact string, so do not add a separator, even though locations
    # can collide without one. Null regions are skipped; a null country makes the result null.
    return concat(
        *(coalesce(column, lit("")) for column in region_columns), "country_region"
    )


def has_valid_coordinates() -> Column:
    """Check that a case row's coordinates are in range and not the (0, 0) sentinel for unknown."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))
