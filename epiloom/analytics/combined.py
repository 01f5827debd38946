"""Joins, correlations and regressions between case and mobility data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    lag,
    last,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from epiloom.functions.aggregates import mean_columns, has_multiple_values
from epiloom.functions.dates import (
    date_range_window,
    is_sunday,
    change_over_days,
    time_series_window,
    week_end,
)
from epiloom.functions.places import (
    STATE_NAMES,
    UNITED_STATES,
    normalize_country_name,
    state_name,
    state_postal_code,
)
from epiloom.sources.feeds import clean_mobility, has_country_and_date, read_feed
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNTY_PANEL_TABLE = "exports.county_daily_panel"

# The mobility feed has no county FIPS codes, so it is joined to the county feed by name.
COUNTY_NAME_KEYS = ("state", "county_name")

WORK_AND_HOME_MEASURES = ("workplaces", "residential")

# Mobility data older than this is too stale to match to a day's case counts.
PANEL_MAX_STALENESS_DAYS = 6

MAX_LAG_DAYS = 28
MIN_CORRELATION_PAIRS = 3

REGRESSION_LAG_DAYS = 14
MIN_REGRESSION_OBSERVATIONS = 10


def get_us_county_mobility(mobility: DataFrame) -> DataFrame:
    """Return dated US county mobility rows with the join keys `state` and `county_name`."""
    is_us_state = col("sub_region_1").isin(*STATE_NAMES.values())
    return (
        clean_mobility(mobility)
        .filter((col("country_region") == UNITED_STATES) & is_us_state)
        .filter(col("sub_region_2").isNotNull())
        .withColumn("state", state_postal_code(col("sub_region_1")))
        .withColumnRenamed("sub_region_2", "county_name")
    )


def join_state_totals_with_mobility(
    counties: DataFrame, mobility: DataFrame
) -> DataFrame:
    """Left-join daily state totals with state-level mobility."""
    state_totals = (
        counties.filter(col("date").isNotNull() & col("state").isin(*STATE_NAMES))
        .groupBy("date", "state")
        .agg(
            F.sum("confirmed_cases").alias("confirmed"), F.sum("deaths").alias("deaths")
        )
        .withColumn("state", state_name(col("state")))
    )
    state_mobility = (
        clean_mobility(mobility)
        .filter((col("country_region") == UNITED_STATES) & col("sub_region_2").isNull())
        .groupBy("date", col("sub_region_1").alias("state"))
        .agg(*mean_columns(WORK_AND_HOME_MEASURES))
    )
    return state_totals.join(state_mobility, ["date", "state"], "left")


def build_county_panel(counties: DataFrame, mobility: DataFrame) -> DataFrame:
    """As-of join daily county counts with the latest mobility from the trailing seven days.

    Unions both feeds into one time series per county, then forward-fills the mobility values.
    """
    county_date_key = [*COUNTY_NAME_KEYS, "date"]
    counts = counties.dropna(subset=county_date_key).select(
        *county_date_key, "confirmed_cases", "deaths", lit(True).alias("is_count")
    )
    county_mobility = get_us_county_mobility(mobility).select(
        *county_date_key, *WORK_AND_HOME_MEASURES, col("date").alias("mobility_date")
    )
    daily_records = (
        counts.unionByName(county_mobility, allowMissingColumns=True)
        .groupBy(*county_date_key)
        .agg(
            F.max("confirmed_cases").alias("confirmed"),
            *(
                F.max(column).alias(column)
                for column in ("deaths", "is_count", "mobility_date")
            ),
            *mean_columns(WORK_AND_HOME_MEASURES),
        )
    )
    mobility_struct = when(
        col("mobility_date").isNotNull(),
        struct("mobility_date", *WORK_AND_HOME_MEASURES),
    )
    county_window = time_series_window(COUNTY_NAME_KEYS)
    is_recent = datediff("date", "latest.mobility_date") <= PANEL_MAX_STALENESS_DAYS
    return (
        daily_records.withColumn(
            "latest", last(mobility_struct, ignorenulls=True).over(county_window)
        )
        .filter("is_count")
        .withColumn("latest", when(is_recent, col("latest")))
        .select(*county_date_key, "confirmed", "deaths", "latest.*")
    )


def compute_lagged_correlations(
    cases: DataFrame, mobility: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate weekly case growth with lagged workplace mobility for each country and lag."""
    prev_week_window = date_range_window(["country_region"], -7, -7)
    growth = (
        cases.filter(has_country_and_date())
        .groupBy(normalize_country_name().alias("country_region"), "date")
        .agg(F.sum("confirmed").alias("total"))
        .filter(col("total") > 0)
        .withColumn(
            "growth", F.log(col("total") / F.max("total").over(prev_week_window))
        )
        .filter(col("growth").isNotNull())
    )
    lagged_mobility = (
        clean_mobility(mobility)
        .filter(col("workplaces").isNotNull())
        .groupBy("country_region", "date")
        .agg(avg("workplaces").alias("workplaces"))
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
        .withColumn("date", date_add("date", "lag_days"))
    )
    stddev_product = stddev_pop("growth") * stddev_pop("workplaces")
    pearson = try_divide(covar_pop("growth", "workplaces"), stddev_product)
    return (
        growth.join(lagged_mobility, ["country_region", "date"])
        .groupBy("country_region", "lag_days")
        .agg(
            count("*").alias("pairs"),
            when(
                has_multiple_values("growth") & has_multiple_values("workplaces"),
                pearson,
            ).alias("correlation"),
        )
        .filter(col("pairs") >= MIN_CORRELATION_PAIRS)
    )


def regress_growth_on_mobility(counties: DataFrame, mobility: DataFrame) -> DataFrame:
    """Fit a per-state OLS regression of weekly new-case growth on lagged workplace mobility."""
    county_week_key = [*COUNTY_NAME_KEYS, "date"]
    weekly_increase = col("rise")
    smoothed = 1 + when(weekly_increase < 0, 0).otherwise(weekly_increase)
    # `rise` is non-null only when the previous row is the prior week, so a one-row lag is safe.
    prev_smoothed = lag(smoothed).over(time_series_window(COUNTY_NAME_KEYS))
    growth = (
        counties.filter(is_sunday("date"))
        .dropna(subset=[*COUNTY_NAME_KEYS, "confirmed_cases"])
        .groupBy(*county_week_key)
        .agg(F.max("confirmed_cases").alias("confirmed"))
        .withColumn("rise", change_over_days(7, "confirmed", COUNTY_NAME_KEYS))
        .select(*county_week_key, F.log(smoothed / prev_smoothed).alias("y"))
    )
    effect_date = date_add(week_end("date"), REGRESSION_LAG_DAYS)
    lagged_mobility = (
        get_us_county_mobility(mobility)
        .groupBy(*COUNTY_NAME_KEYS, effect_date.alias("date"))
        .agg(avg("workplaces").alias("x"))
    )
    return (
        growth.join(lagged_mobility, county_week_key)
        .dropna(subset=["x", "y"])
        .groupBy("state")
        .agg(
            count("*").alias("observations"),
            when(has_multiple_values("x"), regr_slope("y", "x")).alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            when(has_multiple_values("y"), regr_r2("y", "x")).alias("r_squared"),
        )
        .filter(
            (col("observations") >= MIN_REGRESSION_OBSERVATIONS)
            & col("slope").isNotNull()
        )
    )


def state_cases_vs_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cases and deaths with state-level mobility for each US state and date."""
    counties = read_feed(spark, data_dir, "county_raw")
    return join_state_totals_with_mobility(
        counties, read_feed(spark, data_dir, "mobility_raw")
    )


def county_daily_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a daily county panel of cases and recent mobility, overwriting the previous export."""
    counties = read_feed(spark, data_dir, "county_raw")
    panel = build_county_panel(counties, read_feed(spark, data_dir, "mobility_raw"))
    warehouse = Warehouse.at(spark, output)
    exported_panel = warehouse.replace(COUNTY_PANEL_TABLE, panel)
    log.info("the county panel is in %s", warehouse.folder(COUNTY_PANEL_TABLE))
    return exported_panel


def mobility_case_lag_correlation(
    spark: SparkSession, data_dir: str, longest_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each country's workplace mobility with case growth up to four weeks later."""
    cases = read_feed(spark, data_dir, "case_raw")
    return compute_lagged_correlations(
        cases, read_feed(spark, data_dir, "mobility_raw"), longest_lag
    )


def mobility_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly county case growth on mobility lagged by two weeks, for each state."""
    counties = read_feed(spark, data_dir, "county_raw")
    return regress_growth_on_mobility(
        counties, read_feed(spark, data_dir, "mobility_raw")
    )
