"""Full-history reports, computed directly from the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from epiloom.functions.aggregates import sum_columns
from epiloom.operators.joins import salted_join
from epiloom.plans import tables
from epiloom.reports import definitions
from epiloom.reports.definitions import (
    DEFAULT_COUNTRY,
    DEFAULT_COUNTRY_CODE,
    DEFAULT_STATE,
    DEFAULT_STATE_CODE,
    Report,
)
from epiloom.reports.relations import FILE_POSITION, Feeds
from epiloom.sources.feeds import read_feed

_STATE = ["state_fips_code"]
_COUNTY = ["state_fips_code", "county_fips_code"]


def _run_history_report(
    report: Report, spark: SparkSession, data_dir: str, **parameters: str
) -> DataFrame:
    return report.history(Feeds(spark, data_dir), **parameters)


def _read_named_county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_feed(spark, data_dir, "county_raw").selectExpr("*", FILE_POSITION)
    fact_df = tables.county_facts(feed_df, "file_position", "state", "county_name")
    column_renames = {"county_name": "county", "confirmed_cases": "confirmed"}
    return tables.expand_state_codes(fact_df).withColumnsRenamed(column_renames)


def _get_most_frequent_names(
    df: DataFrame, key_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Return each key's row `count` and most frequent name, breaking ties by ascending name."""
    sort_key = when(isnotnull(name_col), struct(-col("count"), name_col))
    name_counts_df = df.groupBy(*key_cols, name_col).count()
    return name_counts_df.groupBy(*key_cols).agg(
        F.min(sort_key)[name_col].alias(name_col), *sum_columns(["count"])
    )


def place_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case totals per province and country, using cleaned location names."""
    return _run_history_report(definitions.PLACE_CASES, spark, data_dir)


def place_case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case totals for all locations, sorted by date descending, then by name."""
    return definitions.PLACE_CASES.listing(Feeds(spark, data_dir))


def nationwide_mobility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mobility per country, using country-level rows only."""
    return _run_history_report(definitions.NATIONWIDE_MOBILITY, spark, data_dir)


def country_code_mobility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mobility means per country and country code."""
    return _run_history_report(definitions.MOBILITY_BY_COUNTRY_CODE, spark, data_dir)


def world_cross_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed cases joined with mobility for each date and country in both feeds."""
    return _run_history_report(definitions.WORLD_CROSS, spark, data_dir)


def world_cross_history_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed cases joined with mobility, one row per date, country and country code."""
    return _run_history_report(definitions.WORLD_CROSS_BY_CODE, spark, data_dir)


def country_case_history(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return daily case totals for one country."""
    return _run_history_report(
        definitions.COUNTRY_CASES, spark, data_dir, country=country
    )


def country_cross_history(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    code: str = DEFAULT_COUNTRY_CODE,
) -> DataFrame:
    """Return one country's four case totals and six mobility means, joined on date."""
    return _run_history_report(
        definitions.COUNTRY_CROSS, spark, data_dir, country=country, code=code
    )


def county_feed_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the county feed's cases and deaths by date and state.

    Each row is counted once, under the most frequent state name for its state code. Rows whose code
    is missing or never appears with a known postal code are summed under a null state.
    """
    county_df = _read_named_county_rows(spark, data_dir)
    sum_exprs = sum_columns(["confirmed", "deaths"])
    code_totals_df = county_df.groupBy("date", *_STATE).agg(*sum_exprs)
    joined_df = code_totals_df.join(
        _get_most_frequent_names(county_df, _STATE, "state"), _STATE, "left"
    )
    return joined_df.groupBy("date", "state").agg(*sum_exprs)


def case_feed_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case feed totals for each date and US state also present in the county feed."""
    return _run_history_report(definitions.US_CASES_BY_STATE, spark, data_dir)


def state_case_history(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    code: str = DEFAULT_STATE_CODE,
) -> DataFrame:
    """Return daily case totals across locations matching a state's name or postal code."""
    return _run_history_report(
        definitions.STATE_CASES, spark, data_dir, state=state, code=code
    )


def county_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county feed row exactly once, with canonical state and county names.

    A code with several names resolves to the most frequent one. A missing code, or one that never
    appears with a name, resolves to null. Counties are keyed by both state and county code.
    """
    result_df = county_df = _read_named_county_rows(spark, data_dir)
    for key_cols, name_col in ((_STATE, "state"), (_COUNTY, "county")):
        lookup_df = _get_most_frequent_names(county_df, key_cols, name_col)
        result_df = salted_join(
            result_df.drop(name_col),
            lookup_df,
            key_cols,
            ["file_position"],
            "left",
            counts=lookup_df,
        )
        result_df = result_df.drop("count")
    return result_df.select("date", "state", "county", "confirmed", "deaths")


def county_feeds_side_by_side(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Left join a state's county feed rows to the case feed totals on date and county name."""
    county_df = _run_history_report(
        definitions.STATE_COUNTY_ROWS, spark, data_dir, state=state
    )
    case_df = _run_history_report(
        definitions.CASE_FEED_BY_COUNTY, spark, data_dir, state=state
    )
    joined_df = salted_join(
        county_df, case_df, ["date", "county"], by=["file_position"], how="left"
    )
    return joined_df.drop("file_position")
