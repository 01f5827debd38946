"""Listings of the raw key and code values in each feed, for debugging rows that fail to join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epiloom.functions.aggregates import feed_coverage_aggregates
from epiloom.functions.fingerprint import fingerprint
from epiloom.functions.places import (
    CASE_FEED_US,
    case_location_key_input,
    mobility_location_key_input,
    extract_county,
    extract_postal_code,
    state_name,
)
from epiloom.plans.models import summarize_code_parsing
from epiloom.sources.feeds import read_feed


def place_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the concatenated names that are hashed into location keys, with coverage statistics."""
    case_key_inputs, mobility_key_inputs = (
        read_feed(spark, data_dir, f"{feed}_raw").select(
            lit(feed).alias("feed"), key_input.alias("place_text"), "date"
        )
        for feed, key_input in (
            ("case", case_location_key_input()),
            ("mobility", mobility_location_key_input()),
        )
    )
    return (
        case_key_inputs.unionByName(mobility_key_inputs)
        .groupBy("feed", "place_text")
        .agg(*feed_coverage_aggregates())
    )


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every location key in the case and mobility feeds with its source string."""
    key = fingerprint(col("place_text")).alias("id")
    return place_texts(spark, data_dir).select("feed", key, "place_text")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mobility feed's country codes. Multiple codes split a country in some reports."""
    mobility = read_feed(spark, data_dir, "mobility_raw")
    return mobility.select("country_region", "country_region_code").distinct()


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and parsed values of each county and state code in the county feed."""
    return summarize_code_parsing(read_feed(spark, data_dir, "county_raw"))


def county_feed_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county feed's postal codes with their state names (null for unknown codes)."""
    by_code = read_feed(spark, data_dir, "county_raw").groupBy(
        col("state").alias("postal_code")
    )
    return by_code.agg(*feed_coverage_aggregates()).withColumn(
        "state", state_name(col("postal_code"))
    )


def case_feed_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw county and postal code from each "county, code" string in the case feed."""
    location = col("province_state")
    return (
        read_feed(spark, data_dir, "case_raw")
        .filter(
            (col("country_region") == CASE_FEED_US)
            & extract_county(location).isNotNull()
        )
        .withColumns(
            {
                "city_county": extract_county(location),
                "postal_code": extract_postal_code(location),
            }
        )
        .groupBy("city_county", "postal_code")
        .agg(*feed_coverage_aggregates())
    )
