"""The most recent rows of each standard report.

If `output` points to a warehouse, a report queries its stored model and so includes all loaded and
merged data. Otherwise it is computed directly from the raw feeds.
"""

from pyspark.sql import DataFrame, SparkSession

from epiloom.plans.lineage import store_missing
from epiloom.reports import definitions
from epiloom.reports.definitions import (
    DEFAULT_COUNTRY,
    DEFAULT_COUNTRY_CODE,
    DEFAULT_STATE,
    DEFAULT_STATE_CODE,
    Report,
)
from epiloom.reports.relations import Feeds
from epiloom.sources.warehouse import Warehouse

# Default row limits for multi-location reports and single-location daily reports, respectively.
PLACE_ROWS = 12
DAY_ROWS = 5


def _run_latest_report(
    report: Report,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    rows: int,
    **parameters: str
) -> DataFrame:
    if not output:
        return report.latest(Feeds(spark, data_dir), rows, **parameters)
    warehouse = Warehouse(spark, output)
    store_missing(warehouse, data_dir, report.tables)
    return report.latest(warehouse, rows, **parameters)


def world_cases(
    spark: SparkSession,
    data_dir: str,
    rows: int = PLACE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest case totals per country."""
    return _run_latest_report(definitions.WORLD_CASES, spark, data_dir, output, rows)


def world_mobility(
    spark: SparkSession,
    data_dir: str,
    rows: int = PLACE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest mean changes in mobility per country."""
    return _run_latest_report(definitions.WORLD_MOBILITY, spark, data_dir, output, rows)


def world_cases_vs_mobility(
    spark: SparkSession,
    data_dir: str,
    rows: int = PLACE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return each country's latest confirmed cases with workplace and residential mobility."""
    return _run_latest_report(
        definitions.WORLD_CROSS_BY_CODE, spark, data_dir, output, rows
    )


def country_cases(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    rows: int = DAY_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest daily case totals for one country."""
    return _run_latest_report(
        definitions.COUNTRY_CASES, spark, data_dir, output, rows, country=country
    )


def country_mobility(
    spark: SparkSession,
    data_dir: str,
    code: str = DEFAULT_COUNTRY_CODE,
    rows: int = DAY_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest daily mean changes in mobility for one country."""
    return _run_latest_report(
        definitions.COUNTRY_MOBILITY, spark, data_dir, output, rows, code=code
    )


def us_cases_by_state(
    spark: SparkSession,
    data_dir: str,
    rows: int = PLACE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest case feed totals for US states also present in the county feed."""
    return _run_latest_report(
        definitions.US_CASES_BY_STATE, spark, data_dir, output, rows
    )


def state_cases(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    code: str = DEFAULT_STATE_CODE,
    rows: int = DAY_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest daily case totals across locations matching a state name or postal code."""
    return _run_latest_report(
        definitions.STATE_CASES, spark, data_dir, output, rows, state=state, code=code
    )


def state_mobility(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    rows: int = DAY_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest daily mean changes in mobility for one state."""
    return _run_latest_report(
        definitions.STATE_MOBILITY, spark, data_dir, output, rows, state=state
    )


def state_cases_by_county(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    rows: int = PLACE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest cases and deaths in the counties of one state."""
    return _run_latest_report(
        definitions.STATE_CASES_BY_COUNTY, spark, data_dir, output, rows, state=state
    )
