"""Run all standard reports together over the model stored by the last refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from epiloom.plans.lineage import LINEAGE, store_missing
from epiloom.plans.refresh import refresh
from epiloom.reports import definitions
from epiloom.reports.latest import DAY_ROWS, PLACE_ROWS
from epiloom.reports.summaries import summarize
from epiloom.sources.schemas import CASE_COUNTS, MOBILITY_MEASURES
from epiloom.sources.warehouse import Warehouse

# Report name -> (definition, row limit, location column or None).
STANDARD_REPORTS = {
    "world_cases": (definitions.WORLD_CASES, PLACE_ROWS, "country_region"),
    "world_mobility": (definitions.WORLD_MOBILITY, PLACE_ROWS, "country_region"),
    "world_cases_vs_mobility": (
        definitions.WORLD_CROSS_BY_CODE,
        PLACE_ROWS,
        "country_region",
    ),
    "us_cases": (definitions.COUNTRY_CASES, DAY_ROWS, None),
    "us_mobility": (definitions.COUNTRY_MOBILITY, DAY_ROWS, None),
    "us_cases_by_state": (definitions.US_CASES_BY_STATE, PLACE_ROWS, "state"),
    "state_cases": (definitions.STATE_CASES, DAY_ROWS, None),
    "state_mobility": (definitions.STATE_MOBILITY, DAY_ROWS, None),
    "state_cases_by_county": (definitions.STATE_CASES_BY_COUNTY, PLACE_ROWS, "county"),
}


def run_standard_reports(warehouse: Warehouse) -> DataFrame:
    """Union the latest rows of all standard reports, with row numbers. Missing measures are null.

    Seven reports share the same two fact-dimension joins, which are aggregated once and reused.
    """
    region_filters = {
        "cases": definitions.STATE_CASES.condition("cases"),
        "mobility": definitions.STATE_MOBILITY.condition("mobility"),
    }
    summaries = summarize(warehouse, region_filters)
    report_dfs = (
        report.latest(
            summaries if report.tables <= summaries.tables else warehouse, limit
        ).selectExpr(
            f"'{name}' AS report",
            f"row_number() OVER (PARTITION BY 0 ORDER BY {report.order}) AS row_no",
            f"{location_col or 'NULL'} AS place",
            "*",
        )
        for name, (report, limit, location_col) in STANDARD_REPORTS.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report", "row_no", "date", "place", *CASE_COUNTS, *MOBILITY_MEASURES
    )


def stored_model_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all nine reports over the stored model, refreshing first if no model exists yet."""
    warehouse = Warehouse.at(spark, output)
    if not any(map(warehouse.exists, LINEAGE)):
        refresh(warehouse, data_dir)
    required_tables = (
        table for report, _, _ in STANDARD_REPORTS.values() for table in report.tables
    )
    store_missing(warehouse, data_dir, required_tables)
    return run_standard_reports(warehouse)
