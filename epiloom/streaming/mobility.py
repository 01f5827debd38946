"""Streaming jobs for mobility CSV deliveries and mobility reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence, try_divide

from epiloom.functions.aggregates import sum_columns
from epiloom.plans.ingest import StagingConfig, stage_lines
from epiloom.sources.deliveries import stream_deliveries
from epiloom.sources.feeds import stream_feed, rename_mobility_measures
from epiloom.sources.schemas import MOBILITY_MEASURES, MOBILITY_RAW
from epiloom.sources.warehouse import Warehouse
from epiloom.streaming.runner import run_available_now

LIVE_STAGING = StagingConfig(
    "live.mobility_deliveries", MOBILITY_RAW, date_column="date"
)
STATE_WINDOWS = "live.state_mobility_windows"

WINDOW_DAYS = 7


def aggregate_daily_by_state(mobility: DataFrame) -> DataFrame:
    """Compute the row count and each measure's sum and non-null count per US state and date."""
    agg_exprs = [
        agg_expr
        for measure in MOBILITY_MEASURES
        for agg_expr in (
            F.sum(col(measure).cast("double")).alias(f"{measure}_sum"),
            count(measure).alias(f"{measure}_values"),
        )
    ]
    return (
        rename_mobility_measures(mobility.filter(col("country_region_code") == "US"))
        .dropna(subset=["sub_region_1", "date"])
        .groupBy(col("sub_region_1").alias("state"), "date")
        .agg(count("*").alias("feed_rows"), *agg_exprs)
    )


def compute_sliding_means(daily_df: DataFrame) -> DataFrame:
    """Compute seven-day sliding means from daily aggregates to avoid exploding raw feed rows."""
    window_starts = sequence(date_sub("date", WINDOW_DAYS - 1), "date")
    window_means = [
        try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_values")).alias(measure)
        for measure in MOBILITY_MEASURES
    ]
    windows = daily_df.withColumn("window_start", explode(window_starts)).groupBy(
        "state", "window_start"
    )
    return windows.agg(*sum_columns(["feed_rows"]), *window_means)


def stream_mobility_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage delivered CSV lines as they arrive, and return the load log with one row per file."""
    warehouse = Warehouse.at(spark, output)
    deliveries, extract_lines = stream_deliveries(spark, data_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_lines(warehouse, LIVE_STAGING, extract_lines(batch_df), batch_id)

    run_available_now(warehouse, "mobility_ingest", deliveries, write_batch)
    # A single file may span multiple micro-batches.
    return (
        warehouse.table(LIVE_STAGING.load_log)
        .groupBy("file_name")
        .agg(
            *sum_columns(["accepted_lines", "rejected_lines"]),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def stream_mobility_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain seven-day sliding mobility means per US state as reports arrive."""
    warehouse = Warehouse.at(spark, output)

    def write_batch(daily_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(STATE_WINDOWS, compute_sliding_means(daily_df))

    daily_aggregates = aggregate_daily_by_state(
        stream_feed(spark, data_dir, "mobility_raw")
    )
    run_available_now(
        warehouse, "mobility_windows", daily_aggregates, write_batch, "complete"
    )
    return warehouse.table(STATE_WINDOWS)
