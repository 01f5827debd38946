"""Summary statistics and sampling for the mobility feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from epiloom.functions.aggregates import mean_columns
from epiloom.functions.dates import time_series_window, week_start
from epiloom.operators.joins import salted_null_safe_join
from epiloom.operators.ranking import stratified_sample
from epiloom.operators.reuse import materialize
from epiloom.sources.feeds import clean_mobility, has_country_and_date, read_feed
from epiloom.sources.schemas import MOBILITY_MEASURES, MOBILITY_LOCATION_KEY
from epiloom.sources.warehouse import Warehouse

MOBILITY_SAMPLE_TABLE = "mobility.mobility_sample"

# A drop is at least seven consecutive days with workplace visits 30% or more below baseline.
DROP_THRESHOLD_PERCENT = -30
DROP_MIN_DAYS = 7

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Approximate quantiles have a relative rank error of at most 1/500.
QUANTILE_ACCURACY = 500


def compute_weekly_means_by_level(mobility: DataFrame) -> DataFrame:
    """Compute weekly means by country and administrative level (country, region or district)."""
    level = (
        when(col("sub_region_2").isNotNull(), "district")
        .when(col("sub_region_1").isNotNull(), "region")
        .otherwise("country")
    )
    return (
        clean_mobility(mobility)
        .groupBy(
            week_start("date").alias("week_start"),
            "country_region",
            level.alias("level"),
        )
        .agg(count("*").alias("feed_rows"), *mean_columns(MOBILITY_MEASURES))
    )


def find_mobility_drop_periods(
    mobility: DataFrame,
    threshold_percent: int = DROP_THRESHOLD_PERCENT,
    min_days: int = DROP_MIN_DAYS,
) -> DataFrame:
    """Find runs of consecutive days where a location's minimum `workplaces` <= the threshold."""
    low_mobility_days = (
        clean_mobility(mobility)
        .filter(col("workplaces") <= threshold_percent)
        .groupBy(*MOBILITY_LOCATION_KEY, "date")
        .agg(F.min("workplaces").alias("change"))
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(time_series_window(MOBILITY_LOCATION_KEY))
    return (
        low_mobility_days.withColumn("run", unix_date("date") - row_number)
        .groupBy(*MOBILITY_LOCATION_KEY, "run")
        .agg(
            F.min("date").alias("spell_start"),
            F.max("date").alias("spell_end"),
            count("*").cast("int").alias("spell_days"),
            F.min("change").alias("lowest"),
            avg("change").alias("mean_change"),
        )
        .filter(col("spell_days") >= min_days)
        .drop("run")
    )


def compute_daily_quantiles(mobility: DataFrame) -> DataFrame:
    """Compute approximate quantiles per date, country and measure using mergeable sketches."""
    summary_aggs = [
        struct(
            count(measure).alias("value_count"),
            percentile_approx(
                measure, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        ).alias(measure)
        for measure in MOBILITY_MEASURES
    ]
    group_cols = ["date", "country_region"]
    quantiles = [
        get("summary.at", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        clean_mobility(mobility)
        .groupBy(*group_cols)
        .agg(*summary_aggs)
        .unpivot(group_cols, list(MOBILITY_MEASURES), "measure", "summary")
        .select(*group_cols, "measure", "summary.value_count", *quantiles)
        .filter(col("value_count") > 0)
    )


def sample_places(mobility: DataFrame, one_in_n: int, seed: int) -> DataFrame:
    """Sample 1 in N locations per country and return all their dated rows with a sample `weight`."""
    valid_mobility = mobility.filter(has_country_and_date())
    locations = materialize(valid_mobility.select(*MOBILITY_LOCATION_KEY).distinct())
    sampled_locations = materialize(
        stratified_sample(locations, "country_region", one_in_n, seed)
    )
    return salted_null_safe_join(
        valid_mobility, sampled_locations, MOBILITY_LOCATION_KEY
    )


def mobility_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mobility means per country, separately for each administrative level."""
    return compute_weekly_means_by_level(read_feed(spark, data_dir, "mobility_raw"))


def mobility_drop_spells(
    spark: SparkSession,
    data_dir: str,
    percent: int = DROP_THRESHOLD_PERCENT,
    least_days: int = DROP_MIN_DAYS,
) -> DataFrame:
    """Find periods in which a location's workplace visits stayed well below baseline."""
    return find_mobility_drop_periods(
        read_feed(spark, data_dir, "mobility_raw"), percent, least_days
    )


def approx_mobility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each measure to show the within-country variation that means hide."""
    return compute_daily_quantiles(read_feed(spark, data_dir, "mobility_raw"))


def mobility_place_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Reproducibly sample locations by country, save their full time series and list them."""
    sample = sample_places(read_feed(spark, data_dir, "mobility_raw"), one_in, seed)
    saved_sample = Warehouse.at(spark, output).replace(MOBILITY_SAMPLE_TABLE, sample)
    return saved_sample.groupBy(*MOBILITY_LOCATION_KEY).agg(
        count("*").alias("feed_rows"), F.max("weight").alias("weight")
    )
