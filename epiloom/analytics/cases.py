"""Aggregate totals and epidemic curves from the global case feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    grouping,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from epiloom.functions.aggregates import sum_columns
from epiloom.functions.dates import time_series_window
from epiloom.functions.places import normalize_country_name
from epiloom.operators.ranking import greatest_per_key
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import CASE_COUNTS, CASE_LOCATION_KEY, CASE_REPORT_KEY

OUTBREAK_CASE_THRESHOLD = 100


def get_daily_place_counts(cases: DataFrame) -> DataFrame:
    """Deduplicate to one row per location and date, keeping the maximum non-null `confirmed`."""
    valid_cases = cases.filter(has_country_and_date() & col("confirmed").isNotNull())
    return valid_cases.groupBy(*CASE_REPORT_KEY).agg(
        F.max("confirmed").alias("confirmed")
    )


def aggregate_totals_by_level(cases: DataFrame) -> DataFrame:
    """Compute daily totals and the fatality ratio at province, country and world level."""
    group_cols = ["date", "country_region", "province_state"]
    # Pre-aggregate by province, because grouping sets replicate each input row once per level.
    province_totals = (
        cases.filter(has_country_and_date())
        .withColumn("country_region", normalize_country_name())
        .groupBy(*group_cols)
        .agg(*sum_columns(CASE_COUNTS))
    )
    level = (
        when(grouping("country_region") == 1, "world")
        .when(grouping("province_state") == 1, "country")
        .otherwise("province")
    )
    grouped = province_totals.groupingSets(
        [group_cols[:depth] for depth in (1, 2, 3)], *group_cols
    )
    ratio = when(col("confirmed") > 0, col("deaths") / col("confirmed"))
    return grouped.agg(level.alias("level"), *sum_columns(CASE_COUNTS)).select(
        "date", "level", *group_cols[1:], *CASE_COUNTS, ratio.alias("fatality_ratio")
    )


def get_latest_reports(cases: DataFrame) -> DataFrame:
    """Return the latest report per location and its lag in days behind the feed's latest date."""
    valid_cases = cases.filter(has_country_and_date())
    max_date = valid_cases.select(F.max("date")).scalar()
    latest_reports = greatest_per_key(
        valid_cases, CASE_LOCATION_KEY, ["date", *CASE_COUNTS]
    )
    return latest_reports.withColumn("days_behind", datediff(max_date, "date"))


def compute_forward_filled_country_totals(counts: DataFrame) -> DataFrame:
    """Compute daily country totals, forward-filling gaps between each location's reports."""
    next_date = lead("date").over(time_series_window(CASE_LOCATION_KEY))
    days_missed = coalesce(datediff(next_date, "date") - 1, lit(0))
    return (
        counts.withColumn("days_missed", days_missed)
        .withColumn("age", explode(sequence(lit(0), "days_missed")))
        .withColumns(
            {
                "date": date_add("date", "age"),
                "country_region": normalize_country_name(),
            }
        )
        .groupBy("date", "country_region")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            count("*").alias("places"),
            count_if(col("age") > 0).alias("places_carried"),
        )
    )


def align_outbreak_curves(
    counts: DataFrame, threshold: int = OUTBREAK_CASE_THRESHOLD
) -> DataFrame:
    """Return each province's totals from the date they first reach `threshold` (day 0) onward."""
    province_key = ["country_region", "province_state"]
    onset_candidate = when(col("confirmed") >= threshold, struct("date", "confirmed"))
    return (
        counts.groupBy(*province_key, "date")
        .agg(F.sum("confirmed").alias("confirmed"))
        .withColumn(
            "start",
            first(onset_candidate, ignorenulls=True).over(
                time_series_window(province_key)
            ),
        )
        .filter(col("start").isNotNull())
        .select(
            *province_key,
            datediff("date", "start.date").alias("day_no"),
            "date",
            "confirmed",
            try_divide("confirmed", "start.confirmed").alias("multiple"),
        )
    )


def case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily case totals and the fatality ratio at world, country and province level."""
    return aggregate_totals_by_level(read_feed(spark, data_dir, "case_raw"))


def latest_place_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest case counts for each location and their staleness in days."""
    return get_latest_reports(read_feed(spark, data_dir, "case_raw"))


def country_totals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily country totals with each location's reporting gaps forward-filled."""
    return compute_forward_filled_country_totals(
        get_daily_place_counts(read_feed(spark, data_dir, "case_raw"))
    )


def outbreak_aligned_curves(
    spark: SparkSession, data_dir: str, threshold: int = OUTBREAK_CASE_THRESHOLD
) -> DataFrame:
    """Align province case curves by outbreak onset date for comparison."""
    return align_outbreak_curves(
        get_daily_place_counts(read_feed(spark, data_dir, "case_raw")), threshold
    )
