"""Location dimension maintenance: inserts of new locations and SCD Type 2 attribute history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lag, lead, row_number, struct

from epiloom.functions.dates import time_series_window
from epiloom.incremental.batches import append_new_rows, anti_join_history
from epiloom.operators.joins import null_safe_join
from epiloom.operators.ranking import greatest_per_key
from epiloom.operators.reuse import materialize, working_tables
from epiloom.plans import tables
from epiloom.plans.lineage import store_missing
from epiloom.session import run_concurrently
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import CASE_ATTRIBUTES, CASE_LOCATION_KEY, CASE_REPORT_KEY
from epiloom.sources.warehouse import LOAD_NO, Warehouse

CASE_LOCATION_ADDED_TABLE = "cases.case_location_added"
PLACE_HISTORY_TABLE = "cases.place_history"


def insert_unseen(warehouse: Warehouse, table: str, places: DataFrame) -> None:
    """Insert new locations into a dimension, keeping existing rows. `places` must be distinct."""
    new_df = materialize(
        anti_join_history(places, warehouse.table(table), places.columns)
    )
    if not new_df.isEmpty():
        warehouse.insert(table, new_df)


def insert_new_case_places(warehouse: Warehouse, reports_df: DataFrame) -> None:
    """Insert new case locations into the cleaned dimension and all other existing location tables.

    New locations are recorded in `CASE_LOCATION_ADDED_TABLE` first, so they can still be
    identified as new after an interrupted run.
    """
    with working_tables(warehouse.spark):
        details_df = materialize(tables.case_location_details(reports_df))
        locations_df = tables.get_distinct_places(details_df, tables.CASE_NAMES)
        us_locations_df = tables.case_us_locations(locations_df)
        cleaned_df = tables.harmonize_countries(locations_df)
        new_df = anti_join_history(
            cleaned_df, warehouse.table(tables.CASE_LOCATION_CLEAN), cleaned_df.columns
        )
        append_new_rows(
            warehouse, CASE_LOCATION_ADDED_TABLE, new_df, cleaned_df.columns
        )
        locations_by_table = {
            tables.CASE_LOCATION_DETAIL: details_df,
            tables.CASE_LOCATION: locations_df,
            tables.CASE_LOCATION_CLEAN: cleaned_df,
            tables.CASE_US_LOCATION: us_locations_df,
            tables.CASE_US_LOCATION_CLEAN: tables.split_us_places(us_locations_df),
        }
        existing_tables = filter(warehouse.exists, locations_by_table)
        inserts = (
            partial(insert_unseen, warehouse, table, locations_by_table[table])
            for table in existing_tables
        )
        run_concurrently(warehouse.spark, *inserts)


def build_attribute_versions(cases_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's coordinates, code and label.

    Consecutive reports with identical attributes form one version, valid from `valid_from`
    (inclusive) to `valid_to` (exclusive, null for the current version). Each dated fact therefore
    joins to exactly one version.
    """
    window = time_series_window(CASE_LOCATION_KEY)
    attributes = struct(*CASE_ATTRIBUTES)
    return (
        greatest_per_key(
            cases_df.filter(has_country_and_date()), CASE_REPORT_KEY, CASE_ATTRIBUTES
        )
        .withColumn("unchanged", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter(~col("unchanged"))
        .select(
            *CASE_LOCATION_KEY,
            row_number().over(window).alias("version"),
            *CASE_ATTRIBUTES,
            col("date").alias("valid_from"),
            lead("date").over(window).alias("valid_to"),
        )
    )


def case_location_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add newly reported locations to the cleaned dimension without changing existing keys."""
    warehouse = Warehouse.at(spark, output)
    store_missing(warehouse, data_dir, [tables.CASE_LOCATION_CLEAN])
    insert_new_case_places(warehouse, read_feed(spark, data_dir, "case_updates"))
    dimension_df, added_df = map(
        warehouse.table, (tables.CASE_LOCATION_CLEAN, CASE_LOCATION_ADDED_TABLE)
    )
    joined_df = null_safe_join(dimension_df, added_df, dimension_df.columns, "left")
    return joined_df.select(*dimension_df.columns, isnotnull(LOAD_NO).alias("is_new"))


def place_attribute_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each location's coordinates, county code and label."""
    history_df = build_attribute_versions(read_feed(spark, data_dir, "case_raw"))
    return Warehouse.at(spark, output).replace(PLACE_HISTORY_TABLE, history_df)
