"""Modeled and cleaned tables computed directly from the feeds, for use without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.plans import tables
from epiloom.plans.lineage import from_feeds
from epiloom.sources.feeds import read_feed, rename_mobility_measures


def mobility_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobility feed with a deterministic 64-bit location key as the first column."""
    return from_feeds(spark, data_dir)(tables.MOBILITY_KEYED)


def mobility_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mobility feed's locations with their keys."""
    return from_feeds(spark, data_dir)(tables.MOBILITY_LOCATION)


def mobility_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key, date and six measures of every mobility row."""
    return from_feeds(spark, data_dir)(tables.MOBILITY_FACT)


def case_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case feed with a deterministic 64-bit location key as the first column."""
    return from_feeds(spark, data_dir)(tables.CASE_KEYED)


def case_location_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case feed's distinct location records, including coordinates and county."""
    return from_feeds(spark, data_dir)(tables.CASE_LOCATION_DETAIL)


def case_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case feed's provinces and countries with their keys."""
    return from_feeds(spark, data_dir)(tables.CASE_LOCATION)


def case_us_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case feed's raw US location strings with their keys."""
    return from_feeds(spark, data_dir)(tables.CASE_US_LOCATION)


def case_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key, date and four counts of every case row."""
    return from_feeds(spark, data_dir)(tables.CASE_FACT)


def county_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the county feed's counties with integer FIPS codes."""
    return from_feeds(spark, data_dir)(tables.COUNTY_DIM)


def state_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the county feed's states with integer FIPS codes."""
    return from_feeds(spark, data_dir)(tables.STATE_DIM)


def county_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the integer FIPS codes, date and two counts of every county row."""
    return from_feeds(spark, data_dir)(tables.COUNTY_FACT)


def case_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case feed with the keyed table's columns and a null key."""
    return tables.with_null_key(read_feed(spark, data_dir, "case_raw"))


def mobility_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobility feed with its measures renamed to the short names used in all reports."""
    return rename_mobility_measures(read_feed(spark, data_dir, "mobility_raw"))


def case_location_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case locations with standardized country names, without writing anything."""
    return from_feeds(spark, data_dir)(tables.CASE_LOCATION_CLEAN)


def case_us_location_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US case locations split into county and state, without writing anything."""
    return from_feeds(spark, data_dir)(tables.CASE_US_LOCATION_CLEAN)


def state_dim_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state dimension with postal abbreviations expanded, without writing anything."""
    return from_feeds(spark, data_dir)(tables.STATE_DIM_CLEAN)
