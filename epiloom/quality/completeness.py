"""Completeness checks for daily reporting: duplicates, gaps, coverage and location skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
    trunc,
    xxhash64,
)

from epiloom.functions.dates import time_series_window, week_start
from epiloom.operators.joins import salted_null_safe_join
from epiloom.operators.reuse import materialize
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import CASE_COUNTS, CASE_REPORT_KEY, MOBILITY_LOCATION_KEY
from epiloom.sources.warehouse import Warehouse

DAILY_PLACE_SKETCHES = "quality.daily_place_sketches"

# A sketch has 2**14 buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14

HEAVY_HITTER_PERCENT = 1.0


def find_duplicate_place_days(cases: DataFrame) -> DataFrame:
    """Find duplicate location-date keys with their `copies`, distinct `versions` and excess cases."""
    # Duplicates are rare, so count key hashes first to keep the shuffle small. Only the candidate
    # rows are then compared on the full key, which also rules out hash collisions.
    hashed = cases.filter(has_country_and_date()).withColumn(
        "hash", xxhash64(*CASE_REPORT_KEY)
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    confirmed = col("confirmed")
    return (
        salted_null_safe_join(
            hashed, materialize(duplicate_hashes), ["hash"], "left_semi"
        )
        .groupBy(*CASE_REPORT_KEY, *CASE_COUNTS)
        .count()
        .groupBy(*CASE_REPORT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            (F.sum(confirmed * col("count")) - F.max(confirmed)).alias(
                "excess_confirmed"
            ),
        )
        .filter(col("copies") > 1)
    )


def find_reporting_gaps(mobility: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each location's reported dates.

    Reported days are packed into one bitmask per location and month to reduce shuffle size.
    """
    monthly_masks = (
        mobility.filter(has_country_and_date())
        .groupBy(*MOBILITY_LOCATION_KEY, trunc("date", "month").alias("month"))
        .agg(bit_or(expr("shiftleft(1L, day(date) - 1)")).alias("reported"))
    )
    day_mask = col("reported")
    starts = _bitmask_to_dates(day_mask.bitwiseAND(bitwise_not(shiftleft(day_mask, 1))))
    ends = _bitmask_to_dates(day_mask.bitwiseAND(bitwise_not(shiftright(day_mask, 1))))
    date_ranges = monthly_masks.select(
        *MOBILITY_LOCATION_KEY, inline(arrays_zip(starts, ends)).alias("date", "end")
    )
    next_start = lead("date").over(time_series_window(MOBILITY_LOCATION_KEY))
    return date_ranges.select(
        *MOBILITY_LOCATION_KEY,
        date_add("end", 1).alias("gap_start"),
        date_sub(next_start, 1).alias("gap_end"),
        (datediff(next_start, "end") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def _bitmask_to_dates(bitmask: Column) -> Column:
    offsets = F.filter(
        sequence(lit(0), lit(30)), lambda day: bit_get(bitmask, day) == 1
    )
    return transform(offsets, lambda day: date_add("month", day))


def daily_place_sketches(cases: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the reporting locations per country and day."""
    # xxhash64 skips nulls, so the flag distinguishes (name, null) from (null, name).
    location_hash = xxhash64(isnull("province_state"), "province_state", "admin2")
    by_country_date = cases.filter(has_country_and_date()).groupBy(
        "country_region", "date"
    )
    return by_country_date.agg(
        hll_sketch_agg(location_hash, SKETCH_BITS).alias("sketch")
    )


def estimate_places_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per country by day, week and month from the daily sketches."""
    periods = sketches.withColumns(
        {
            "day": col("date"),
            "week": week_start("date"),
            "month": trunc("date", "month"),
        }
    ).unpivot(
        ["country_region", "sketch"], ["day", "week", "month"], "period", "period_start"
    )
    merged_sketch = hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on input order. Union the sketch with itself so that
    # the estimate depends only on the set of locations.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return periods.groupBy("country_region", "period", "period_start").agg(
        estimate.alias("places")
    )


def find_heavy_hitter_locations(
    cases: DataFrame, percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find the locations that account for at least `percent` percent of all rows.

    Counts are exact. Each location has many rows, so the partial aggregates are about as small as
    a frequency sketch would be.
    """
    row_count = col("estimated_rows")
    location_counts = cases.groupBy("province_state", "country_region").agg(
        count("*").alias("estimated_rows")
    )
    return location_counts.filter(
        row_count * 100 >= cases.select(count("*")).scalar() * percent
    )


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate location-date keys in the case feed and how much they inflate totals."""
    return find_duplicate_place_days(read_feed(spark, data_dir, "case_raw"))


def mobility_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each location's mobility time series."""
    return find_reporting_gaps(read_feed(spark, data_dir, "mobility_raw"))


def approx_reporting_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate reporting locations per day, week and month."""
    sketches = daily_place_sketches(read_feed(spark, data_dir, "case_raw"))
    return estimate_places_per_period(
        Warehouse.at(spark, output).replace(DAILY_PLACE_SKETCHES, sketches)
    )


def approx_heavy_places(
    spark: SparkSession, data_dir: str, percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find the heavy-hitter locations that cause join skew in the case feed."""
    return find_heavy_hitter_locations(read_feed(spark, data_dir, "case_raw"), percent)
