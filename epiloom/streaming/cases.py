"""Streaming jobs for late and corrected case reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, datediff, struct

from epiloom.functions.aggregates import sum_columns
from epiloom.functions.dates import utc_date
from epiloom.incremental.batches import (
    WEEK_COLUMN,
    append_new_rows,
    collect_distinct_dates,
    filter_by_dates,
    anti_join_history,
    with_week,
)
from epiloom.incremental.totals import RunningTotals
from epiloom.operators.joins import salted_null_safe_join
from epiloom.operators.reuse import materialize_with_metric
from epiloom.plans import tables
from epiloom.sources.feeds import has_country_and_date, read_feed, stream_feed
from epiloom.sources.schemas import CASE_COUNTS, CASE_REPORT_KEY
from epiloom.sources.warehouse import LOAD_NO, Warehouse
from epiloom.streaming.runner import run_available_now

LIVE_CASE_REPORTS = "live.case_reports"
LIVE_CASE_FACT = "live.case_fact"
LIVE_CASE_LOCATION = "live.case_location"
LIVE_WORLD_CASES = "live.world_cases"
REVISIONS = "live.revisions"
REVISION_COUNTS = "live.revision_counts"
PUBLISHED_COUNTS = "live.published_counts"

VERY_LATE_DAYS = 7


def append_new_updates(
    warehouse: Warehouse, table: str, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate a micro-batch against earlier batches, then append and return the new updates.

    Seen IDs are tracked in the table rather than in streaming state, since a redelivery may arrive
    at any time. Duplicates within the batch are also removed before the shuffle, which streaming
    `dropDuplicates` would not do.
    """
    updates_df = updates_df.distinct()
    if batch_id:
        id_bounds = array(F.min("update_id"), F.max("update_id"))
        updates_df, (min_id, max_id) = materialize_with_metric(updates_df, id_bounds)
        # IDs roughly increase over time, so this filter prunes most of the table's row groups.
        in_range = col("update_id").between(min_id, max_id)
        history_df = warehouse.loads_before(table, batch_id).filter(in_range)
        updates_df = anti_join_history(updates_df, history_df, ["update_id"])
    return warehouse.append(table, updates_df, batch_id)


def count_revisions(updates_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Count total, new, changed and very late updates per received date and country.

    `updates_df` must be deduplicated and have non-null dates. It is compared with `cases_df`, the
    feed's reports partitioned by week.
    """
    report_keys_df = updates_df.select(*CASE_REPORT_KEY).distinct()
    candidates_df = filter_by_dates(cases_df, collect_distinct_dates(updates_df))
    matched_df = salted_null_safe_join(
        candidates_df, report_keys_df, CASE_REPORT_KEY, "semi"
    )
    published_df = matched_df.groupBy(*CASE_REPORT_KEY).agg(
        struct(F.max("confirmed").alias("confirmed")).alias("published")
    )
    is_new = col("published").isNull()
    is_unchanged = col("confirmed").eqNullSafe(col("published.confirmed"))
    return (
        salted_null_safe_join(updates_df, published_df, CASE_REPORT_KEY, "left")
        .withColumn("received_day", utc_date("received_at"))
        .groupBy("received_day", "country_region")
        .agg(
            count("*").alias("updates"),
            count_if(is_new).alias("new_reports"),
            count_if(~is_new & ~is_unchanged).alias("changed"),
            count_if(datediff("received_day", "date") > VERY_LATE_DAYS).alias(
                "very_late"
            ),
        )
    )


def stream_case_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append deduplicated, keyed reports to the fact table and new locations to the dimension."""
    warehouse = Warehouse.at(spark, output)
    location_key = ["province_state", "country_region"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_updates(warehouse, LIVE_CASE_REPORTS, batch_df, batch_id)
        # Write locations first, so readers never see a fact without its location.
        append_new_rows(
            warehouse, LIVE_CASE_LOCATION, tables.case_locations(new_df), location_key
        )
        facts_df = tables.case_facts(tables.with_case_key(new_df), "update_id")
        warehouse.append(LIVE_CASE_FACT, facts_df, batch_id)

    updates_df = stream_feed(spark, data_dir, "case_updates")
    reports_df = updates_df.select("update_id", *location_key, "date", *CASE_COUNTS)
    run_available_now(warehouse, "case_model", reports_df, write_batch)
    return warehouse.table(LIVE_CASE_FACT).drop(LOAD_NO)


def stream_world_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily country totals from incoming reports. Corrections replace earlier values."""
    warehouse = Warehouse.at(spark, output)
    totals = RunningTotals(warehouse, LIVE_WORLD_CASES)
    updates_df = stream_feed(spark, data_dir, "case_updates")
    run_available_now(
        warehouse, "world_cases", updates_df, lambda df, _: totals.apply(df)
    )
    report_count = col("updated_reports").alias("reports")
    return warehouse.table(totals.table).select(
        "date", "country_region", report_count, *CASE_COUNTS
    )


def stream_revision_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count new, changed and very late reports per received date and country."""
    warehouse = Warehouse.at(spark, output)
    if not warehouse.exists(PUBLISHED_COUNTS):
        feed_df = read_feed(spark, data_dir, "case_raw").filter(has_country_and_date())
        warehouse.replace(
            PUBLISHED_COUNTS,
            with_week(feed_df.select(*CASE_REPORT_KEY, "confirmed")),
            WEEK_COLUMN,
        )
    cases_df = warehouse.table(PUBLISHED_COUNTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = append_new_updates(warehouse, REVISIONS, batch_df, batch_id)
        warehouse.append(
            REVISION_COUNTS, count_revisions(revisions_df, cases_df), batch_id
        )

    updates_df = stream_feed(spark, data_dir, "case_updates").filter(
        has_country_and_date()
    )
    reports_df = updates_df.select(
        "update_id", "received_at", *CASE_REPORT_KEY, "confirmed"
    )
    run_available_now(warehouse, "revision_monitor", reports_df, write_batch)
    grouped_counts = warehouse.table(REVISION_COUNTS).groupBy(
        "received_day", "country_region"
    )
    return grouped_counts.agg(
        *sum_columns(["updates", "new_reports", "changed", "very_late"])
    )
