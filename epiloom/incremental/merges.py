"""Upserts into the warehouse's case and mobility tables.

Both are partitioned by week, since deliveries restate about a week at a time. A merge reads and
rewrites only the partitions affected by its batch. Within those, only rows that may have a key
conflict are shuffled; all others are written by the task that read them.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, some, when

from epiloom.incremental.batches import (
    WEEK_COLUMN,
    append_new_rows,
    build_batch_date_filter,
    with_week,
)
from epiloom.operators.joins import salted_null_safe_join
from epiloom.operators.key_filters import split_matching, split_duplicate_candidates
from epiloom.operators.ranking import greatest_per_key
from epiloom.operators.reuse import materialize, working_tables
from epiloom.session import run_concurrently
from epiloom.sources.deliveries import HEADER, is_accepted, parse_lines, read_deliveries
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import (
    CASE_ATTRIBUTES,
    CASE_COUNTS,
    CASE_RAW,
    CASE_REPORT_KEY,
    CASE_UPDATES,
    CSV_LINES,
    MOBILITY_LOCATION_KEY,
    MOBILITY_RAW,
    UPDATE_ORDER,
)
from epiloom.sources.warehouse import Warehouse, compact_partitions

log = logging.getLogger(__name__)

CASE_REPORTS_TABLE = "cases.case_reports"
REJECTED_CASE_REPORTS_TABLE = "cases.case_reports_set_aside"
MOBILITY_CURRENT_TABLE = "staging.mobility_current"
REJECTED_MOBILITY_LINES_TABLE = "staging.mobility_lines_left_out"

# Deduplication order: for each location and date, the highest-ranked line is the current one.
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")

_CASE_VALUE_COLUMNS = (*CASE_COUNTS, *CASE_ATTRIBUTES)
_PLACE_DAY_KEYS = (*MOBILITY_LOCATION_KEY, "date")


def store_case_reports(warehouse: Warehouse, cases_df: DataFrame) -> None:
    """Rebuild the case table from a feed, one row per location and date, keeping merged updates."""
    _replace_table(
        warehouse, CASE_REPORTS_TABLE, _build_case_reports(warehouse, cases_df)
    )


def _build_case_reports(warehouse: Warehouse, cases_df: DataFrame) -> DataFrame:
    """Build case table rows from a feed. On the initial load, eagerly quarantine invalid rows."""
    cases_df = cases_df.select(*CASE_RAW.names)
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        cases_df.filter(has_country_and_date()), CASE_REPORT_KEY
    )
    deduplicated_df = unique_df.unionByName(
        greatest_per_key(duplicate_candidates_df, CASE_REPORT_KEY, _CASE_VALUE_COLUMNS)
    )
    reports_df = deduplicated_df.to(CASE_UPDATES).withColumn("was_published", lit(True))
    if warehouse.exists(CASE_REPORTS_TABLE):
        reports_df = _upsert_rows(
            reports_df, _read_updated_reports(warehouse), CASE_REPORT_KEY
        )
    else:
        rejected_df = cases_df.filter(~has_country_and_date()).to(CASE_UPDATES)
        warehouse.append(
            REJECTED_CASE_REPORTS_TABLE, compact_partitions(rejected_df), load_no=0
        )
    return reports_df


def merge_case_updates(
    warehouse: Warehouse, updates_df: DataFrame, cases_df: DataFrame | None = None
) -> None:
    """Upsert updates into the case table, and quarantine those without a country or date.

    If `cases_df` is given, the table is first rebuilt from it as in `store_case_reports`, with a
    single write covering both steps.
    """
    updates_df = updates_df.select(*CASE_UPDATES.names)
    valid_df = updates_df.filter(has_country_and_date()).withColumn(
        "was_published", lit(False)
    )
    source_df = materialize(valid_df)
    if cases_df is None:
        target_df, write_fn = (
            _filter_affected_weeks(warehouse.table(CASE_REPORTS_TABLE), source_df),
            _replace_week_partitions,
        )
    else:
        target_df, write_fn = _build_case_reports(warehouse, cases_df), _replace_table
    match_candidates_df, unmatched_df = split_matching(
        target_df, source_df, CASE_REPORT_KEY
    )
    merged_df = unmatched_df.unionByName(
        _select_latest_versions(match_candidates_df.unionByName(source_df))
    )
    rejected_df = updates_df.filter(~has_country_and_date()).distinct()
    run_concurrently(
        warehouse.spark,
        lambda: write_fn(warehouse, CASE_REPORTS_TABLE, merged_df),
        lambda: append_new_rows(
            warehouse, REJECTED_CASE_REPORTS_TABLE, rejected_df, ["update_id"]
        ),
    )


def with_merged_updates(warehouse: Warehouse, cases_df: DataFrame) -> DataFrame:
    """Apply previously merged updates to the case feed and deduplicate by report key.

    The feed is returned unchanged if the case table does not exist.
    """
    if not warehouse.exists(CASE_REPORTS_TABLE):
        return cases_df
    published_df = cases_df.filter(has_country_and_date()).select(*CASE_RAW.names)
    versions_df = _read_updated_reports(warehouse).unionByName(
        published_df, allowMissingColumns=True
    )
    return _select_latest_versions(versions_df).select(*CASE_RAW.names)


def with_merged_deliveries(warehouse: Warehouse, mobility_df: DataFrame) -> DataFrame:
    """Upsert previously merged deliveries into the mobility feed by location and date."""
    if not warehouse.exists(MOBILITY_CURRENT_TABLE):
        return mobility_df
    return _upsert_rows(
        mobility_df,
        _read_delivered_rows(warehouse).drop(*DELIVERY_ORDER),
        _PLACE_DAY_KEYS,
    )


def _read_updated_reports(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table(CASE_REPORTS_TABLE)
        .filter(isnotnull("update_id"))
        .drop(WEEK_COLUMN)
    )


def _read_delivered_rows(warehouse: Warehouse) -> DataFrame:
    delivered_df = warehouse.table(MOBILITY_CURRENT_TABLE).filter(
        isnotnull("delivered_at")
    )
    return delivered_df.select(*MOBILITY_RAW.names, *DELIVERY_ORDER)


def _upsert_rows(
    rows: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unmatched_df = salted_null_safe_join(
        rows, updates_df.select(*keys), keys, "left_anti"
    )
    return unmatched_df.unionByName(updates_df, allowMissingColumns=True)


def _select_latest_versions(versions_df: DataFrame) -> DataFrame:
    # Published rows have no received timestamp, so any update takes precedence.
    was_published = some("was_published").alias("was_published")
    return greatest_per_key(
        versions_df,
        CASE_REPORT_KEY,
        [*UPDATE_ORDER, *_CASE_VALUE_COLUMNS],
        was_published,
    )


def store_mobility(warehouse: Warehouse, mobility_df: DataFrame) -> None:
    """Rebuild the mobility table from a feed's rows as is, keeping merged deliveries."""
    null_delivery_columns = {
        name: lit(None).cast(CSV_LINES[name].dataType) for name in DELIVERY_ORDER
    }
    staged_df = mobility_df.withColumns(null_delivery_columns)
    if warehouse.exists(MOBILITY_CURRENT_TABLE):
        staged_df = _upsert_rows(
            staged_df, _read_delivered_rows(warehouse), _PLACE_DAY_KEYS
        )
    _replace_table(warehouse, MOBILITY_CURRENT_TABLE, staged_df)


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Materialize each non-header line's parsed fields and `status`, plus raw text if invalid."""
    return materialize(
        parse_lines(lines_df, MOBILITY_RAW)
        .filter(col("status") != HEADER)
        .select("record.*", *DELIVERY_ORDER, "line_text", "status")
        .withColumn("line_text", when(~_is_valid_line(), col("line_text")))
    )


def _is_valid_line() -> Column:
    return is_accepted() & has_country_and_date()


def merge_deliveries(
    warehouse: Warehouse, lines_df: DataFrame, parsed_df: DataFrame | None = None
) -> dict[str, int]:
    """Upsert the latest delivered line per location and date, replacing all rows with that key.

    Quarantine invalid lines in a separate table and return their counts by rejection reason.
    Pass the output of `parse_deliveries` as `parsed_df` to avoid parsing the lines again.
    """
    is_valid = _is_valid_line()
    parsed_df = parse_deliveries(lines_df) if parsed_df is None else parsed_df
    source_df = parsed_df.filter(is_valid).drop("line_text", "status")
    reason = when(is_accepted(), "no_country_or_date").otherwise(col("status"))
    rejected_df = parsed_df.filter(~is_valid).select(
        *DELIVERY_ORDER, "line_text", reason.alias("reason")
    )

    target_df = _filter_affected_weeks(
        warehouse.table(MOBILITY_CURRENT_TABLE), source_df
    )
    was_delivered = col("delivered_at").isNotNull()
    value_columns = [name for name in MOBILITY_RAW.names if name not in _PLACE_DAY_KEYS]
    versions_df = source_df.unionByName(
        target_df.filter(was_delivered).select(*source_df.columns)
    )
    latest_df = greatest_per_key(
        versions_df, _PLACE_DAY_KEYS, [*DELIVERY_ORDER, *value_columns]
    )
    source_keys_df = source_df.select(*_PLACE_DAY_KEYS).distinct()
    match_candidates_df, unmatched_df = split_matching(
        target_df.filter(~was_delivered), source_df, _PLACE_DAY_KEYS
    )
    unmatched_candidates_df = salted_null_safe_join(
        match_candidates_df, source_keys_df, _PLACE_DAY_KEYS, "left_anti"
    )
    merged_df = unmatched_df.unionByName(unmatched_candidates_df).unionByName(
        latest_df, allowMissingColumns=True
    )

    *_, rejection_counts = run_concurrently(
        warehouse.spark,
        lambda: _replace_week_partitions(warehouse, MOBILITY_CURRENT_TABLE, merged_df),
        lambda: append_new_rows(
            warehouse, REJECTED_MOBILITY_LINES_TABLE, rejected_df, DELIVERY_ORDER
        ),
        lambda: dict(rejected_df.groupBy("reason").count().collect()),
    )
    log.info(
        "lines left out, listed in %s: %s",
        REJECTED_MOBILITY_LINES_TABLE,
        rejection_counts,
    )
    return rejection_counts


def _filter_affected_weeks(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return target_df.filter(
        build_batch_date_filter(with_week(batch_df), WEEK_COLUMN)
    ).drop(WEEK_COLUMN)


def _replace_table(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    warehouse.replace(table, with_week(rows), WEEK_COLUMN, gather=False)


def _replace_week_partitions(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    warehouse.replace_partitions(table, with_week(rows), WEEK_COLUMN, gather=False)


def case_updates_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late and corrected reports into the case table; return rows with their merge action."""
    warehouse = Warehouse.at(spark, output)
    with working_tables(spark):
        if not warehouse.exists(CASE_REPORTS_TABLE):
            store_case_reports(warehouse, read_feed(spark, data_dir, "case_raw"))
        merge_case_updates(warehouse, read_feed(spark, data_dir, "case_updates"))
    action = (
        when(col("update_id").isNull(), "kept")
        .when(col("was_published"), "updated")
        .otherwise("inserted")
    )
    merged_df = warehouse.table(CASE_REPORTS_TABLE)
    return merged_df.select(
        *CASE_REPORT_KEY, *CASE_COUNTS, "update_id", action.alias("action")
    )


def mobility_delivery_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping deliveries into the mobility staging table, overwriting restated rows."""
    warehouse = Warehouse.at(spark, output)
    if not warehouse.exists(MOBILITY_CURRENT_TABLE):
        store_mobility(warehouse, read_feed(spark, data_dir, "mobility_raw"))
    merge_deliveries(warehouse, read_deliveries(spark, data_dir))
    return warehouse.table(MOBILITY_CURRENT_TABLE).select(*MOBILITY_RAW.names)
