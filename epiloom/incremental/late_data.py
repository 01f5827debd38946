"""Propagate corrected reports and new deliveries through the warehouse model to the views."""

import logging

from pyspark.sql import DataFrame, SparkSession

from epiloom.incremental import merges
from epiloom.incremental.batches import WEEK_COLUMN
from epiloom.incremental.dimensions import insert_new_case_places, insert_unseen
from epiloom.operators.reuse import working_tables
from epiloom.plans import tables, views
from epiloom.plans.lineage import LINEAGE, store_missing
from epiloom.session import run_concurrently
from epiloom.sources.deliveries import is_accepted, read_deliveries
from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import CASE_RAW
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_case_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Merge updates into the case model, loading dimensions first to avoid orphaned facts."""
    was_rebuilt = _was_rebuilt(warehouse, tables.CASE_KEYED)
    cases_df = warehouse.table(tables.CASE_KEYED) if was_rebuilt else None
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_case_places(warehouse, updates_df),
        lambda: merges.merge_case_updates(warehouse, updates_df, cases_df),
    )
    reports_df = warehouse.table(merges.CASE_REPORTS_TABLE).select(*CASE_RAW.names)
    keyed_df = _replace_keyed_table(
        warehouse, tables.CASE_KEYED, tables.with_case_key(reports_df)
    )
    warehouse.replace(tables.CASE_FACT, tables.case_facts(keyed_df))
    rejects_table = merges.REJECTED_CASE_REPORTS_TABLE
    log.info(
        "%d unusable rows are set aside in %s",
        warehouse.table(rejects_table).count(),
        rejects_table,
    )


def apply_deliveries(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Merge delivered lines into the mobility model, loading dimensions before facts."""
    if _was_rebuilt(warehouse, tables.MOBILITY_KEYED):
        merges.store_mobility(
            warehouse, warehouse.table(tables.MOBILITY_KEYED).drop("id")
        )
    parsed_df = merges.parse_deliveries(lines_df)
    locations_df = tables.mobility_locations(parsed_df.filter(is_accepted()))
    run_concurrently(
        warehouse.spark,
        lambda: insert_unseen(warehouse, tables.MOBILITY_LOCATION, locations_df),
        lambda: merges.merge_deliveries(warehouse, lines_df, parsed_df),
    )
    merged_df = warehouse.table(merges.MOBILITY_CURRENT_TABLE).drop(
        *merges.DELIVERY_ORDER, WEEK_COLUMN
    )
    keyed_df = _replace_keyed_table(
        warehouse, tables.MOBILITY_KEYED, tables.with_mobility_key(merged_df)
    )
    warehouse.replace(tables.MOBILITY_FACT, tables.mobility_facts(keyed_df))


def _replace_keyed_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a keyed table with the merged rows and record the resulting table version."""
    stored_df = warehouse.replace(table, df)
    merge_log = warehouse.versions(f"{table}_merges")
    merge_log.publish(
        merge_log.next_name(), version=warehouse.versions(table).current()["name"]
    )
    return stored_df


def _was_rebuilt(warehouse: Warehouse, table: str) -> bool:
    """Check whether a keyed table was last written by another job and may hold unmerged rows."""
    last_merge = warehouse.versions(f"{table}_merges").current() or {}
    return last_merge.get("version") != warehouse.versions(table).current()["name"]


def late_data_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply late-arriving reports and deliveries, and return the joined case and mobility view.

    Every step is idempotent: it keeps the highest-ranked version of a row or adds only missing
    data. To recover from an interrupted run, rerun the job.
    """
    warehouse = Warehouse.at(spark, output)
    with working_tables(spark):
        updates_df = read_feed(spark, data_dir, "case_updates")
        lines_df = read_deliveries(spark, data_dir)
        store_missing(warehouse, data_dir, [tables.CASE_KEYED, tables.MOBILITY_KEYED])
        store_missing(warehouse, data_dir, LINEAGE)
        views.publish(warehouse, views.list_unpublished_views(warehouse))
        run_concurrently(
            spark,
            lambda: apply_case_updates(warehouse, updates_df),
            lambda: apply_deliveries(warehouse, lines_df),
        )
    return spark.table(warehouse.sql_name("views.v_world_cross"))
