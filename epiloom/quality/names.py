"""Find location names that do not match across feeds and suggest likely matches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from epiloom.functions.aggregates import feed_coverage_aggregates
from epiloom.functions.codes import parse_positive_code
from epiloom.functions.places import (
    CASE_FEED_US,
    PLACE_SEPARATOR,
    UNITED_STATES,
    normalize_county_name,
    normalize_country_name,
    extract_state,
    state_name,
    state_postal_code,
)
from epiloom.functions.words import word_set
from epiloom.operators.joins import null_safe_join
from epiloom.operators.reuse import materialize
from epiloom.operators.spelling import fuzzy_match_names
from epiloom.session import run_concurrently
from epiloom.sources.feeds import read_feed
from epiloom.sources.warehouse import Warehouse

COUNTY_CROSSWALK = "mobility.county_crosswalk"


def find_unmatched_countries(cases: DataFrame, mobility: DataFrame) -> DataFrame:
    """Find country names in only one feed; suggest a name from the other with the same word set."""
    combined = cases.select(
        lit("case").alias("feed"),
        normalize_country_name().alias("country_region"),
        "date",
    ).unionByName(
        mobility.select(lit("mobility").alias("feed"), "country_region", "date")
    )
    grouped = combined.filter(col("country_region").isNotNull()).groupBy(
        "feed", "country_region"
    )
    countries = materialize(
        grouped.agg(*feed_coverage_aggregates()).withColumn(
            "words", word_set(col("country_region"))
        )
    )

    other_feed = when(col("feed") == "case", "mobility").otherwise("case")
    candidates = countries.select(other_feed.alias("feed"), "country_region", "words")
    suggestions = (
        candidates.filter(size("words") > 0)
        .groupBy("feed", "words")
        .agg(F.min("country_region").alias("suggestion"))
    )
    unmatched = countries.join(candidates, ["feed", "country_region"], "left_anti")
    return null_safe_join(unmatched, suggestions, ["feed", "words"], "left").drop(
        "words"
    )


def find_us_places_without_state(cases: DataFrame) -> DataFrame:
    """Find US location strings that cleaning cannot resolve to a state, each with a `reason`."""
    location = col("province_state")
    reason = (
        when(location.isNull() | (location == ""), "missing")
        .when(location.contains(PLACE_SEPARATOR), "unknown_code")
        .otherwise("not_a_state")
    )
    return (
        cases.filter(col("country_region") == CASE_FEED_US)
        .filter(state_postal_code(extract_state(location)).isNull())
        .groupBy(location, reason.alias("reason"))
        .agg(*feed_coverage_aggregates(), F.max("confirmed").alias("max_confirmed"))
    )


def match_mobility_counties(mobility: DataFrame, counties: DataFrame) -> DataFrame:
    """Map US counties in the mobility feed to FIPS codes by fuzzy name matching within each state.

    Matching ignores case, surrounding spaces and county suffixes, with a maximum edit distance of 2.
    """
    mobility_counties = (
        mobility.filter(col("country_region") == UNITED_STATES)
        .select("sub_region_1", "sub_region_2")
        .dropna()
        .distinct()
        .withColumn("name", normalize_county_name(col("sub_region_2")))
    )
    distinct_counties = counties.select(
        "state", "county_name", "county_fips_code"
    ).distinct()
    lookup = distinct_counties.select(
        state_name(col("state")).alias("sub_region_1"),
        normalize_county_name(col("county_name")).alias("name"),
        parse_positive_code("county_fips_code").alias("county_fips_code"),
    )
    mobility_counties, lookup = run_concurrently(
        mobility.sparkSession,
        partial(materialize, mobility_counties),
        partial(materialize, lookup),
    )
    matches = fuzzy_match_names(
        mobility_counties, lookup.dropna(), ["sub_region_1"], "county_fips_code"
    )
    return mobility_counties.join(matches, ["sub_region_1", "name"], "left").drop(
        "name"
    )


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries dropped when cases and mobility are joined, with a suggested match."""
    cases = read_feed(spark, data_dir, "case_raw")
    return find_unmatched_countries(cases, read_feed(spark, data_dir, "mobility_raw"))


def unresolved_us_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the US location strings that do not resolve to a state, with coverage statistics."""
    return find_us_places_without_state(read_feed(spark, data_dir, "case_raw"))


def county_name_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a crosswalk table that maps the mobility feed's US counties to FIPS codes."""
    mobility = read_feed(spark, data_dir, "mobility_raw")
    crosswalk = match_mobility_counties(
        mobility, read_feed(spark, data_dir, "county_raw")
    )
    return Warehouse.at(spark, output).replace(COUNTY_CROSSWALK, crosswalk)
