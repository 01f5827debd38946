"""Reconcile the worldwide case feed with the US county feed.

The feeds are unioned and then aggregated. This has the effect of a full outer join, but needs only
one shuffle and allows partial aggregation before it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, every, lit, some, when

from epiloom.functions.codes import parse_positive_code
from epiloom.functions.places import (
    CASE_FEED_US,
    STATE_NAMES,
    extract_state,
    state_name,
)
from epiloom.sources.feeds import read_feed


def compare_states(cases: DataFrame, counties: DataFrame) -> DataFrame:
    """Compare confirmed cases per date and state, for every date present in either feed."""
    us_cases = cases.filter(col("country_region") == CASE_FEED_US)
    case_state = extract_state(col("province_state"))
    county_state = state_name(col("state"))
    from_cases = col("from_cases")
    found_in = when(every(from_cases), "case").when(some(from_cases), "both")
    return (
        _union_feeds(us_cases, case_state, counties, county_state, "state")
        .filter(col("state").isin(*STATE_NAMES.values()))
        .groupBy("date", "state")
        .agg(
            F.sum("in_cases").alias("case_confirmed"),
            F.sum("in_counties").alias("county_confirmed"),
            (F.sum("in_cases") - F.sum("in_counties")).alias("difference"),
            found_in.otherwise("county").alias("found_in"),
        )
    )


def compare_counties(cases: DataFrame, counties: DataFrame) -> DataFrame:
    """Compare the feeds' date coverage and daily maximum confirmed counts per county FIPS code."""
    fips_col = "county_fips_code"
    case_count = col("in_cases")
    county_count = col("in_counties")
    return (
        _union_feeds(
            cases,
            parse_positive_code("fips"),
            counties,
            parse_positive_code(fips_col),
            fips_col,
        )
        .filter(
            col(fips_col).isNotNull() & coalesce(case_count, county_count).isNotNull()
        )
        .groupBy(fips_col, "date")
        .agg(
            F.max(case_count).alias("in_cases"),
            F.max(county_count).alias("in_counties"),
        )
        .groupBy(fips_col)
        .agg(
            count_if(case_count.isNotNull() & county_count.isNotNull()).alias(
                "days_both"
            ),
            count_if(county_count.isNull()).alias("days_case_only"),
            count_if(case_count.isNull()).alias("days_county_only"),
            count_if(case_count != county_count).alias("days_differing"),
            F.max(F.abs(case_count - county_count)).alias("max_difference"),
        )
    )


def _union_feeds(
    cases: DataFrame,
    case_key: Column,
    counties: DataFrame,
    county_key: Column,
    key_name: str,
) -> DataFrame:
    case_rows = cases.select(
        "date",
        case_key.alias(key_name),
        lit(True).alias("from_cases"),
        col("confirmed").alias("in_cases"),
    )
    county_rows = counties.select(
        "date",
        county_key.alias(key_name),
        lit(False).alias("from_cases"),
        col("confirmed_cases").alias("in_counties"),
    )
    combined = case_rows.unionByName(county_rows, allowMissingColumns=True)
    return combined.filter(col("date").isNotNull())


def state_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two case sources' daily totals per US state."""
    cases = read_feed(spark, data_dir, "case_raw")
    return compare_states(cases, read_feed(spark, data_dir, "county_raw"))


def county_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily discrepancies between the two case sources per county."""
    cases = read_feed(spark, data_dir, "case_raw")
    return compare_counties(cases, read_feed(spark, data_dir, "county_raw"))
