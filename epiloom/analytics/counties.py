"""Time series analysis of cumulative county counts: new cases, corrections, spikes and growth."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    get,
    lag,
    log,
    regr_slope,
    shiftright,
    some,
    sort_array,
    when,
)

from epiloom.functions.codes import parse_positive_code
from epiloom.functions.dates import (
    date_range_window,
    is_sunday,
    change_over_days,
    time_series_window,
    week_end,
)
from epiloom.operators.ranking import top_per_group
from epiloom.sources.feeds import read_feed

COUNTY_KEY = "county_fips_code"

# A spike is at least 20 new cases and more than five times the median of the preceding two weeks.
# The baseline window must contain at least seven observations.
SPIKE_MIN_CASES = 20
SPIKE_FACTOR = 5
BASELINE_WINDOW_DAYS = 14
BASELINE_MIN_OBSERVATIONS = 7

# A growth fit needs at least seven observations. Daily slopes below the minimum count as no growth.
GROWTH_MIN_OBSERVATIONS = 7
GROWTH_MIN_SLOPE = 1e-6

TOP_COUNTIES = 10


def get_daily_county_counts(counties: DataFrame, *extra_code_cols: str) -> DataFrame:
    """Return one row per valid county and date, with the maximum cumulative count as `confirmed`."""
    code_cols = [*extra_code_cols, COUNTY_KEY]
    parsed_df = counties.withColumns(
        {column: parse_positive_code(column) for column in code_cols}
    )
    return (
        parsed_df.dropna(subset=[*code_cols, "date", "confirmed_cases"])
        .groupBy(*code_cols, "date")
        .agg(F.max("confirmed_cases").alias("confirmed"))
    )


def new_cases(counts: DataFrame) -> DataFrame:
    """Add new cases since the previous report and their moving average over seven calendar days."""
    delta = col("confirmed") - lag("confirmed").over(time_series_window([COUNTY_KEY]))
    rolling_sum = F.sum("new_cases").over(date_range_window([COUNTY_KEY], -6, 0))
    return counts.withColumn("new_cases", delta).withColumn("avg_7d", rolling_sum / 7)


def enforce_monotonic_counts(counts: DataFrame) -> DataFrame:
    """Cap each count at the minimum later count, treating downward corrections as authoritative."""
    reverse_window = time_series_window([COUNTY_KEY]).orderBy(desc("date"))
    return counts.select(
        COUNTY_KEY,
        "date",
        col("confirmed").alias("reported"),
        F.min("confirmed").over(reverse_window).alias("repaired"),
    ).withColumn("changed", col("reported") != col("repaired"))


def detect_spikes(counts: DataFrame) -> DataFrame:
    """Return the dates on which daily new cases far exceed the county's rolling median (`usual`)."""
    daily_cases = counts.withColumn(
        "new_cases", change_over_days(1, "confirmed", [COUNTY_KEY])
    )
    baseline_values = collect_list("new_cases").over(
        date_range_window([COUNTY_KEY], -BASELINE_WINDOW_DAYS, -1)
    )
    return (
        daily_cases.withColumn("before", baseline_values)
        .filter(
            (col("new_cases") >= SPIKE_MIN_CASES)
            & (F.size("before") >= BASELINE_MIN_OBSERVATIONS)
        )
        .select(COUNTY_KEY, "date", "new_cases", _median(col("before")).alias("usual"))
        .filter(col("new_cases") > SPIKE_FACTOR * col("usual"))
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    lower, upper = (
        get(sorted_values, shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    return (lower + upper) / 2


def estimate_doubling_times(counts: DataFrame) -> DataFrame:
    """Estimate doubling times from a trailing 14-day log-linear fit for each Sunday with a count."""
    sunday = week_end("date")
    observations = counts.filter(col("confirmed") > 0).withColumn(
        "week_end", explode(array(sunday, date_add(sunday, 7)))
    )
    day_offset = datediff("date", "week_end")
    slope = col("slope")
    fits = observations.groupBy(COUNTY_KEY, "week_end").agg(
        F.count("*").cast("int").alias("points"),
        some(day_offset == 0).alias("has_sunday"),
        regr_slope(log("confirmed"), day_offset).alias("slope"),
    )
    return fits.filter(
        col("has_sunday") & (col("points") >= GROWTH_MIN_OBSERVATIONS)
    ).select(
        COUNTY_KEY,
        "week_end",
        "points",
        exp(slope).alias("daily_factor"),
        when(slope >= GROWTH_MIN_SLOPE, math.log(2) / slope).alias("doubling_days"),
    )


def rank_counties_by_weekly_increase(
    counties: DataFrame, top_n: int = TOP_COUNTIES
) -> DataFrame:
    """Return the top N counties by new cases for each state and week in the county feed."""
    state_col = "state_fips_code"
    weekly_cases = (
        get_daily_county_counts(counties.filter(is_sunday("date")), state_col)
        .withColumn(
            "new_cases", change_over_days(7, "confirmed", [state_col, COUNTY_KEY])
        )
        .filter(col("new_cases") > 0)
        .withColumnRenamed("date", "week_end")
    )
    order_by = [desc("new_cases"), COUNTY_KEY]
    top_counties = top_per_group(
        weekly_cases, [state_col, "week_end"], order_by, top_n, "rank_no"
    )
    return top_counties.select(
        state_col, "week_end", "rank_no", COUNTY_KEY, "new_cases"
    )


def county_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative county counts to daily new cases with a seven-day moving average."""
    return new_cases(get_daily_county_counts(read_feed(spark, data_dir, "county_raw")))


def county_counts_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downward corrections retroactively so cumulative counts are non-decreasing."""
    return enforce_monotonic_counts(
        get_daily_county_counts(read_feed(spark, data_dir, "county_raw"))
    )


def county_reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each county's daily new cases, which often indicate a reporting backlog."""
    return detect_spikes(
        get_daily_county_counts(read_feed(spark, data_dir, "county_raw"))
    )


def county_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the doubling time of cumulative cases, in days, for each county and week."""
    return estimate_doubling_times(
        get_daily_county_counts(read_feed(spark, data_dir, "county_raw"))
    )


def weekly_top_counties(
    spark: SparkSession, data_dir: str, count: int = TOP_COUNTIES
) -> DataFrame:
    """Rank the counties with the most new cases in each state and week."""
    return rank_counties_by_weekly_increase(
        read_feed(spark, data_dir, "county_raw"), count
    )
