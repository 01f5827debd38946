"""Inspection jobs for models and feeds: row counts, null keys, and first and last rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, broadcast, desc, lit, row_number

from epiloom.operators.joins import null_safe_join
from epiloom.plans import tables
from epiloom.plans.build_reports import (
    PREVIEW_ROWS,
    SORTED_PREVIEW_ROWS,
    date_extremes,
    preview_location_keys,
    preview,
    count_table_rows,
)
from epiloom.plans.lineage import from_warehouse, store_missing
from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import MAIN_FEEDS
from epiloom.sources.warehouse import Warehouse

TABLES_WITH_HASHED_KEYS = (
    tables.MOBILITY_KEYED,
    tables.MOBILITY_LOCATION,
    tables.MOBILITY_FACT,
    tables.CASE_KEYED,
    tables.CASE_LOCATION_DETAIL,
    tables.CASE_LOCATION,
    tables.CASE_US_LOCATION,
    tables.CASE_FACT,
)


def model_row_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total rows and null keys in each warehouse table that uses hashed keys.

    A missing table is derived on the fly and counted without being written.
    """
    get_table = from_warehouse(Warehouse.at(spark, output), data_dir)
    return count_table_rows(
        {name.partition(".")[2]: get_table(name) for name in TABLES_WITH_HASHED_KEYS}
    )


def case_key_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the keyed case table's first five rows by location name, to spot-check the keys."""
    warehouse = Warehouse.at(spark, output)
    store_missing(warehouse, data_dir, [tables.CASE_KEYED])
    preview_df = preview_location_keys(
        warehouse.table(tables.CASE_KEYED), *tables.CASE_NAMES
    )
    row_no = row_number().over(Window.partitionBy(lit(0)).orderBy(*tables.CASE_NAMES))
    return preview_df.select(row_no.alias("row_no"), "*")


def case_fact_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest case facts, to check the feed's date range."""
    candidates_df = _filter_to_boundary_dates(read_feed(spark, data_dir, "case_raw"))
    return date_extremes(tables.case_facts(tables.with_case_key(candidates_df)))


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three main feeds, which their fact tables must match."""
    feed_dfs = {feed: read_feed(spark, data_dir, feed) for feed in MAIN_FEEDS}
    return count_table_rows(feed_dfs).drop("null_id_count")


def keyless_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the case rows with a null location key, which are excluded from every report."""
    keyed_df = tables.with_case_key(
        read_feed(spark, data_dir, "case_raw"), tables.text_key
    )
    return count_table_rows({"case_keyed": keyed_df}).select("null_id_count")


def feed_preview(
    spark: SparkSession,
    data_dir: str,
    feed: str = "mobility_raw",
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a small, arbitrary sample of a feed's rows."""
    return preview(read_feed(spark, data_dir, feed), rows)


def mobility_fact_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest mobility facts, to check the feed's date range."""
    candidates_df = _filter_to_boundary_dates(
        read_feed(spark, data_dir, "mobility_raw")
    )
    return date_extremes(tables.mobility_facts(tables.with_mobility_key(candidates_df)))


def _filter_to_boundary_dates(df: DataFrame) -> DataFrame:
    """Keep rows that can rank among the earliest or latest; only these need a tie-breaking key."""
    earliest_df, latest_df = (
        df.select("date").orderBy(sort_order).limit(SORTED_PREVIEW_ROWS)
        for sort_order in (asc("date"), desc("date"))
    )
    return null_safe_join(
        df, broadcast(earliest_df.union(latest_df)), ["date"], "left_semi"
    )
