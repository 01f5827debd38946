"""Streaming jobs for county reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from epiloom.functions.codes import parse_positive_code
from epiloom.incremental.batches import (
    WEEK_COLUMN,
    build_date_filter,
    collect_distinct_dates,
    anti_join_history,
    with_week,
)
from epiloom.operators.reuse import materialize
from epiloom.sources.feeds import stream_feed
from epiloom.sources.warehouse import Warehouse
from epiloom.streaming.runner import run_available_now

COUNTY_MILESTONES = "live.county_milestones"

THRESHOLDS = (100, 1_000, 10_000)


def compute_milestones(counties_df: DataFrame) -> DataFrame:
    """Return the first date each county reached each threshold, with that date's maximum count.

    Streaming state is one row per county and threshold, which a late report for an earlier date
    updates.
    """
    confirmed = col("confirmed_cases")
    earliest = F.min(struct("date", (-confirmed).alias("negated")))
    return (
        counties_df.filter(col("date").isNotNull() & (confirmed >= min(THRESHOLDS)))
        .withColumn("county_fips_code", parse_positive_code("county_fips_code"))
        .withColumn("threshold", explode(lit(list(THRESHOLDS))))
        .filter(col("county_fips_code").isNotNull() & (confirmed >= col("threshold")))
        .groupBy("county_fips_code", "threshold")
        .agg(
            earliest["date"].alias("reached_on"),
            (-earliest["negated"]).alias("confirmed"),
        )
    )


def upsert_milestones(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert new and changed milestones, rewriting only their old and new week partitions."""
    updates_df = with_week(updates_df, "reached_on")
    merge_key = ["county_fips_code", "threshold"]
    if not warehouse.exists(COUNTY_MILESTONES):
        warehouse.replace(COUNTY_MILESTONES, updates_df, WEEK_COLUMN)
        return
    target_df = warehouse.table(COUNTY_MILESTONES)
    changed_df = materialize(
        anti_join_history(materialize(updates_df), target_df, updates_df.columns)
    )
    weeks = collect_distinct_dates(
        changed_df.unionByName(target_df.join(changed_df, merge_key, "left_semi")),
        WEEK_COLUMN,
    )
    if weeks:
        unchanged_df = target_df.filter(build_date_filter(weeks, WEEK_COLUMN)).join(
            changed_df, merge_key, "left_anti"
        )
        warehouse.replace_partitions(
            COUNTY_MILESTONES, unchanged_df.unionByName(changed_df), WEEK_COLUMN, weeks
        )


def stream_county_milestones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the date on which each county first reached 100, 1,000 and 10,000 cases."""
    warehouse = Warehouse.at(spark, output)
    milestones_df = compute_milestones(stream_feed(spark, data_dir, "county_raw"))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_milestones(warehouse, batch_df)

    run_available_now(
        warehouse, "county_milestones", milestones_df, write_batch, "update"
    )
    return warehouse.table(COUNTY_MILESTONES).drop(WEEK_COLUMN)
