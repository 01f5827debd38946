"""Build and write the star schema for each feed. A rerun fully overwrites every table.

Each build computes its feed's row counts per location once. The dimensions and reported row counts
are all derived from that aggregate, since keyed and fact tables have one row per feed row.
"""

import logging
from functools import reduce
from itertools import compress, product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, isnotnull, isnull, lit, when

from epiloom.functions.codes import parse_integer_code
from epiloom.functions.fingerprint import fingerprint
from epiloom.operators.reuse import materialize, working_tables
from epiloom.plans import tables
from epiloom.plans.build_reports import (
    BuildReport,
    date_extremes,
    preview_location_keys,
    preview,
    report_build,
    expand_counts_to_rows,
)
from epiloom.plans.ingest import MOBILITY_STAGING, read_current_rows, load_new_files
from epiloom.plans.lineage import read_current_feed
from epiloom.quality.validation import CASE_VALID, validate_cases
from epiloom.sources.deliveries import create_delivery_reader
from epiloom.sources.feeds import read_feed
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNREADABLE_CODES = "quality.unreadable_codes"

# Keys are backfilled in staging copies so a failed run never leaves the model tables without keys.
CASE_BACKFILL = "staging.case_key_backfill"
MOBILITY_BACKFILL = "staging.mobility_key_backfill"

_CODES = ["county_fips_code", "state_fips_code"]


class UnreadableCodesError(ValueError):
    """Raised when the county feed has county or state FIPS codes that are not integers."""


def build_mobility_model(warehouse: Warehouse, feed: DataFrame) -> BuildReport:
    """Write the keyed copy of the mobility feed, then its location dimension and fact table."""
    keyed_df = warehouse.replace(tables.MOBILITY_KEYED, tables.with_mobility_key(feed))
    with working_tables(warehouse.spark):
        locations_df = materialize(
            tables.get_distinct_places(keyed_df, tables.MOBILITY_NAMES, counted=True)
        )
        built_tables = {tables.MOBILITY_KEYED: keyed_df} | warehouse.replace_all(
            {
                tables.MOBILITY_LOCATION: locations_df.drop("count"),
                tables.MOBILITY_FACT: tables.mobility_facts(keyed_df),
            }
        )
        name_columns = "sub_region_1", "sub_region_2", "country_region"
        previews = {
            "first places": preview_location_keys(
                expand_counts_to_rows(locations_df), *name_columns
            ),
            tables.MOBILITY_LOCATION: preview(built_tables[tables.MOBILITY_LOCATION]),
            "earliest and latest facts": date_extremes(
                built_tables[tables.MOBILITY_FACT]
            ),
        }
        precomputed_counts = {
            tables.MOBILITY_KEYED: locations_df,
            tables.MOBILITY_FACT: locations_df,
        }
        return report_build(built_tables, previews, precomputed_counts)


def build_case_model(warehouse: Warehouse, feed: DataFrame) -> BuildReport:
    """Write the keyed copy of the case feed, its three location dimensions and its fact table."""
    keyed_df = warehouse.replace(tables.CASE_KEYED, tables.with_case_key(feed))
    with working_tables(warehouse.spark):
        locations_df = materialize(
            tables.get_distinct_places(keyed_df, tables.CASE_DETAILS, counted=True)
        )
        built_tables = {tables.CASE_KEYED: keyed_df} | warehouse.replace_all(
            {
                tables.CASE_LOCATION_DETAIL: locations_df.drop("count"),
                tables.CASE_LOCATION: tables.get_distinct_places(
                    locations_df, tables.CASE_NAMES
                ),
                tables.CASE_FACT: tables.case_facts(keyed_df),
            }
        )
        us_locations_df = tables.case_us_locations(built_tables[tables.CASE_LOCATION])
        built_tables[tables.CASE_US_LOCATION] = warehouse.replace(
            tables.CASE_US_LOCATION, us_locations_df
        )
        previews = {
            "first places": preview_location_keys(
                expand_counts_to_rows(locations_df), *tables.CASE_NAMES
            )
        }
        previews |= {name: preview(df) for name, df in built_tables.items()}
        return report_build(
            built_tables,
            previews,
            {tables.CASE_KEYED: locations_df, tables.CASE_FACT: locations_df},
        )


def build_county_model(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> BuildReport:
    """Write the county feed's two dimensions and its fact table.

    Non-integer FIPS codes are stored as null and all listed in `UNREADABLE_CODES`. With `strict`,
    they raise `UnreadableCodesError` before anything is written to the warehouse.
    """
    with working_tables(warehouse.spark):
        locations_df = materialize(
            feed.groupBy(*_CODES, "county_name", "state").count()
        )
        parsed_codes_df = summarize_code_parsing(locations_df, col("count"))
        invalid_df = parsed_codes_df.filter(isnull("read_as")).drop("read_as")
        most_frequent_df = preview(
            invalid_df.orderBy(desc("feed_rows"), "column_name", "code")
        )
        if strict and (num_invalid := invalid_df.count()):
            examples = most_frequent_df.collect()
            raise UnreadableCodesError(
                f"{num_invalid} codes are not integers, such as {examples}"
            )
        built_tables = warehouse.replace_all(
            {
                tables.COUNTY_DIM: tables.counties(locations_df),
                tables.STATE_DIM: tables.states(locations_df),
                tables.COUNTY_FACT: tables.county_facts(feed),
                UNREADABLE_CODES: invalid_df,
            }
        )
        previews = {name: preview(df) for name, df in built_tables.items()}
        report = report_build(
            built_tables, previews, {tables.COUNTY_FACT: locations_df}
        )
    if num_invalid := report.row_counts[UNREADABLE_CODES]:
        log.warning(
            "%d codes were stored as null; %s lists them all",
            num_invalid,
            UNREADABLE_CODES,
        )
    return report


def summarize_code_parsing(feed: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Return each raw `code` in the county feed with its parsed value (`read_as`) and row count."""
    weighted_df = feed.withColumn("feed_rows", lit(row_weight))
    return (
        weighted_df.unpivot("feed_rows", _CODES, "column_name", "code")
        .filter(col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.sum("feed_rows").alias("feed_rows"))
        .withColumn("read_as", parse_integer_code("code"))
    )


def backfill_keys(warehouse: Warehouse, table: str, *region_columns: str) -> DataFrame:
    """Backfill a stored feed's `id` column, with one update per combination of null region columns.

    Each row matches exactly one condition, so the updates are order-independent and idempotent.
    """
    updates = []
    for non_null_mask in product((False, True), repeat=len(region_columns)):
        predicates = (
            isnotnull(column) == present
            for column, present in zip(region_columns, non_null_mask)
        )
        condition = reduce(and_, predicates)
        # Spark evaluates a Python UDF on every row, so pass null for rows that do not match.
        hash_input = when(
            condition,
            concat(*compress(region_columns, non_null_mask), "country_region"),
        )
        updates.append((condition, fingerprint(hash_input)))
    backfilled_df = warehouse.update(table, "id", *updates)
    report_build({table: backfilled_df}, {})
    return backfilled_df


def mobility_model_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model the mobility feed with all deliveries loaded so far; return the stored fact table."""
    warehouse = Warehouse.at(spark, output)
    build_mobility_model(
        warehouse, read_current_feed(warehouse, data_dir, "mobility_raw")
    )
    return warehouse.table(tables.MOBILITY_FACT)


def mobility_load_and_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and model only the delivered CSV files, for deployments with no other mobility feed."""
    warehouse = Warehouse.at(spark, output)
    load_new_files(warehouse, MOBILITY_STAGING, create_delivery_reader(spark, data_dir))
    build_mobility_model(warehouse, read_current_rows(warehouse, MOBILITY_STAGING))
    return warehouse.table(tables.MOBILITY_FACT)


def case_model_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    valid_only: bool = False,
) -> DataFrame:
    """Model the case feed with all updates merged so far, and return its stored fact table.

    With `valid_only`, rows that fail validation are quarantined and excluded from the model.
    """
    warehouse = Warehouse.at(spark, output)
    feed_df = read_current_feed(warehouse, data_dir, "case_raw")
    if valid_only:
        validate_cases(warehouse, feed_df)
        feed_df = warehouse.table(CASE_VALID)
    build_case_model(warehouse, feed_df)
    return warehouse.table(tables.CASE_FACT)


def county_model_build(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Model the US county feed and return its stored fact table."""
    warehouse = Warehouse.at(spark, output)
    build_county_model(warehouse, read_feed(spark, data_dir, "county_raw"), strict)
    return warehouse.table(tables.COUNTY_FACT)


def case_key_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the case feed with a null key column, then update the table to backfill the keys."""
    warehouse = Warehouse.at(spark, output)
    feed_df = read_feed(spark, data_dir, "case_raw")
    warehouse.replace(CASE_BACKFILL, tables.with_null_key(feed_df))
    return backfill_keys(warehouse, CASE_BACKFILL, "province_state")


def mobility_key_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the mobility feed with a null key column, then update the table to backfill the keys."""
    warehouse = Warehouse.at(spark, output)
    feed_df = read_feed(spark, data_dir, "mobility_raw")
    warehouse.replace(MOBILITY_BACKFILL, tables.with_null_key(feed_df))
    return backfill_keys(warehouse, MOBILITY_BACKFILL, "sub_region_1", "sub_region_2")
